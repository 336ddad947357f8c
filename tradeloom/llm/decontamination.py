"""Detect and remove benchmark passages in training text by broadcasting the benchmark."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from tradeloom.execution import create_scratch_folder
from tradeloom.llm.suffix_automaton import SuffixAutomaton
from tradeloom.llm.tables import with_struct_fields
from tradeloom.llm.texts import (
    Texts,
    Words,
    byte_classes,
    merged,
    apply_text_udf,
    to_struct_array,
    text_bytes,
    to_tuple_lists,
)

# After ASCII lowercasing, a word is a run of digits, a-z and non-ASCII characters.
WORD_BYTES = byte_classes(rb"[0-9a-z\x80-\xFF]")

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_MATCHES_SCHEMA = (
    "n_words long, n_hit long, longest_match int, spans array<struct<start:int, stop:int>>, "
    "item_ids array<string>, clean_text binary"
)
_NULL_MATCH_COLUMNS = {
    "longest_match": "CAST(NULL AS int)",
    "spans": "CAST(NULL AS array<struct<start:int, stop:int>>)",
    "item_ids": "CAST(NULL AS array<string>)",
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_hit_percent: int = 5,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Match each document against a suffix automaton of the ``benchmark`` items (``item_id``, ``text``).

    A match must cover at least ``window`` words, or an entire item if the item is shorter. Adds:

    - ``n_words``, ``n_hit`` (the matched word count), and ``spans``, the half-open ranges of matched words
    - ``longest_match``: the length in words of the longest match with a single item, or 0 if none
    - ``item_ids``: the ids of the matched items, as sorted strings
    - ``contaminated``: whether any words match and they make up at least ``max_hit_percent`` of all words
    - ``clean_text``: the text with the spans removed

    At most about ``shard_bytes`` of items are collected and broadcast at a time; the automaton takes
    roughly 120 times that much memory in a Python worker. The corpus is scanned once per shard and never
    written: only matches from earlier shards are persisted, and the final pass joins them back to the texts.

    Rows are evaluated independently of their id, so duplicates are preserved. Null or empty text has
    no words and is clean; long texts are not truncated. Items without words match nothing, duplicate
    items count once, and items with a null id can match but are omitted from ``item_ids``.
    An empty benchmark flags no documents.
    """
    *prior_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)
    matches = with_struct_fields(
        _with_prior_matches(docs, prior_shards, window),
        _match_shard(_broadcast_shard(last_shard), window),
        _MATCHES_SCHEMA,
    )
    return matches.withColumns(
        {
            "clean_text": coalesce(col("clean_text").cast("string"), "text"),
            "contaminated": (col("n_hit") > 0)
            & (100 * col("n_hit") >= max_hit_percent * col("n_words")),
        }
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, preserving the input columns."""
    matches = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    clean_docs = matches.where(~col("contaminated"))
    return clean_docs.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")


class _Matcher:
    """Matches texts against the vocabulary and suffix automaton of one benchmark shard."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        words = Texts.of(text for _, text in items).lower().words(WORD_BYTES)
        word_ids, vocabulary = pd.factorize(words.hashes())
        self._vocabulary = pd.Index(vocabulary)
        sequences = (
            word_ids[start:stop].tolist() for start, stop in pairwise(words.bounds)
        )
        self._automaton = SuffixAutomaton(
            [(item_id, seq) for (item_id, _), seq in zip(items, sequences)], window
        )

    def add_findings(
        self, texts: Texts, longest: pa.Array, spans: pa.Array, item_ids: pa.Array
    ) -> pa.Array:
        """Merge this shard's matches with those from earlier shards."""
        longest, spans, item_ids = (
            longest.fill_null(0).to_numpy().copy(),
            to_tuple_lists(spans),
            item_ids.to_pylist(),
        )
        words = texts.lower().words(WORD_BYTES)
        item_sets = [{} for _ in spans]
        for row, offset, run in self._known_runs(words):
            for stop, size, match_length, items in self._automaton.windows_in(run):
                spans[row].append((offset + stop - size, offset + stop))
                longest[row] = max(longest[row], match_length)
                item_sets[row][id(items)] = items
        spans = [merged(row_spans) for row_spans in spans]
        item_ids = [
            sorted(set(old or ()).union(*new.values()) - {None})
            for old, new in zip(item_ids, item_sets)
        ]
        cased_words = replace(words, texts=texts)
        clean_texts = [
            cased_words.without(row, row_spans) if row_spans else None
            for row, row_spans in enumerate(spans)
        ]
        return to_struct_array(
            n_words=words.counts(),
            n_hit=np.array(
                [sum(stop - start for start, stop in row_spans) for row_spans in spans],
                np.int64,
            ),
            longest_match=longest,
            spans=pa.array(spans, _SPANS_TYPE),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            clean_text=pa.array(clean_texts, pa.binary()),
        )

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield in-vocabulary runs long enough to match, since an out-of-vocabulary word resets the automaton."""
        word_ids = self._vocabulary.get_indexer(words.hashes())
        oov_positions = np.flatnonzero(word_ids < 0)
        starts = np.sort(
            np.concatenate([words.bounds[:-1], oov_positions + 1]), kind="stable"
        )
        stops = np.sort(
            np.concatenate([words.bounds[1:], oov_positions]), kind="stable"
        )
        long_enough = stops - starts >= self._automaton.shortest_window
        starts = starts[long_enough]
        stops = stops[long_enough]
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        for row, offset, start, stop in zip(
            *np.stack([rows, starts - words.bounds[rows], starts, stops]).tolist()
        ):
            yield row, offset, word_ids[start:stop].tolist()


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("text"))
    total_bytes = (
        items.agg(F.sum(length("text") + length(concat_ws("", "item_id")) + 1)).first()[
            0
        ]
        or 0
    )
    n_shards = max(1, math.ceil(total_bytes / shard_bytes))
    return [
        items.where(pmod(xxhash64("item_id", "text"), n_shards) == shard).distinct()
        for shard in range(n_shards)
    ]


def _broadcast_shard(shard: DataFrame) -> Broadcast:
    return shard.sparkSession.sparkContext.broadcast(
        {"items": [(item_id, bytes(text)) for item_id, text in shard.collect()]}
    )


def _with_prior_matches(
    docs: DataFrame, shards: list[DataFrame], window: int
) -> DataFrame:
    """Add the matches from ``shards``. Matches are keyed by text hash, so duplicate texts share one row per shard."""
    null_columns = {name: expr(value) for name, value in _NULL_MATCH_COLUMNS.items()}
    if not shards:
        return docs.withColumns(null_columns)
    path = str(create_scratch_folder(docs.sparkSession, "benchmark-matches"))
    digest = sha2(text_bytes(), 256)
    for shard in map(_broadcast_shard, shards):
        matches = with_struct_fields(
            docs.select("text").withColumns(null_columns),
            _match_shard(shard, window),
            _MATCHES_SCHEMA,
        )
        hits = (
            matches.where("n_hit > 0")
            .select(digest.alias("digest"), *null_columns)
            .distinct()
        )
        hits.write.mode("append").parquet(path)
        shard.destroy()
    array_aggs = (
        flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    hits = docs.sparkSession.read.schema(hits.schema).parquet(path)
    hits = hits.groupBy("digest").agg(
        F.max("longest_match").alias("longest_match"), *array_aggs
    )
    return (
        docs.drop(*null_columns)
        .join(hits, digest.eqNullSafe(hits["digest"]), "left")
        .drop(hits["digest"])
    )


def _match_shard(shard: Broadcast, window: int) -> Column:
    def find_matches(texts, *prior_matches):
        # Python workers cache broadcast values across tasks, so the automaton is built once per worker.
        if "matcher" not in shard.value:
            shard.value["matcher"] = _Matcher(shard.value["items"], window)
        return shard.value["matcher"].add_findings(texts, *prior_matches)

    return apply_text_udf(find_matches, _MATCHES_SCHEMA, *_NULL_MATCH_COLUMNS)
