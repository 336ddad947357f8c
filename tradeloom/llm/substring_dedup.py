"""Exact substring deduplication using relative Lempel-Ziv parsing against earlier text in the corpus.

1. Index. Each window of words is represented by its anchor (minimizer): the n-gram of ``anchor``
   words with the smallest hash. Equal windows have equal anchors. A single index over all reference
   blocks maps each repeated anchor to its first occurrence.
2. Parse. Each passage is joined to the reference block its anchors point to and greedily factorized
   against it at word level. Factors at least one window long are duplicate spans.
3. Check boundaries. A window that crosses a factor boundary does not occur in the block. If it
   occurs earlier elsewhere, its first occurrence also crossed a boundary, so these windows only
   need to be compared with each other, by 128-bit digest. This step makes the result exact.

Texts with no shared anchors are never parsed. Even a passage repeated in a third of the corpus needs
only one index entry and one block, and adaptive query execution splits the resulting skewed joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tradeloom.llm.tables import (
    materialize_and_release_shuffle,
    deduplicate_by_id,
    with_struct_fields,
)
from tradeloom.llm.texts import (
    Texts,
    changes,
    ngram_hashes,
    merged,
    apply_text_udf,
    slices,
    to_struct_array,
    text_bytes,
    to_tuple_lists,
)

# (start, stop, anchor_pos, source_pos): the word range covered by an anchor's windows, the anchor's
# position, and the position of its first occurrence.
Seed = tuple[int, int, int, int]

_PARSED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
        "digest": pa.binary(),
    }
)


def find_duplicate_spans(
    docs: DataFrame, window: int = 20, anchor: int = 8, block_words: int = 256
) -> DataFrame:
    """Return duplicate word spans (``doc_id``, ``start``, ``stop``) with their ``source_id`` and ``source_start``.

    Words are split on ASCII whitespace and compared without normalization. Spans may overlap, and
    cover exactly the windows of ``window`` words that also occur earlier, either in a document with a
    smaller id or in the same document. ``anchor`` and ``block_words`` only affect performance.

    Rows with a null id are dropped and the rest are deduplicated by id (see ``deduplicate_by_id``).
    Null, empty and short texts have no windows. Long texts are never truncated.
    """
    return _find_spans(
        deduplicate_by_id(docs.select("doc_id", "text")), window, anchor, block_words
    )


def remove_duplicate_spans(
    docs: DataFrame, window: int = 20, anchor: int = 8, block_words: int = 256
) -> DataFrame:
    """Remove the spans reported by ``find_duplicate_spans`` from each text.

    Returns one row per id, with ``n_words``, ``n_removed`` and the deduplicated ``kept_text``.
    The first occurrence of a passage and the whitespace between retained words are preserved.
    Null texts stay null, and empty input produces an empty DataFrame.
    """
    docs = deduplicate_by_id(docs)
    spans = _find_spans(docs, window, anchor, block_words)
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "stop")).alias("kept_text")
    )
    schema = "n_words long, n_removed long, kept_text binary"
    joined = docs.drop("kept_text").join(spans_by_doc, "doc_id", "left")
    deduplicated = with_struct_fields(
        joined, apply_text_udf(_remove_spans, schema, "kept_text"), schema
    )
    return deduplicated.withColumn(
        "kept_text", coalesce(col("kept_text").cast("string"), "text")
    )


def factorize(
    words: list[bytes], block: list[bytes], seeds: Iterable[Seed], window: int
) -> tuple[list[tuple[int, int, int]], list[int]]:
    """Factorize a passage against a reference block, left to right.

    Each seed not covered by the current factor is extended in both directions to a maximal match.
    Returns the factors of at least ``window`` words, as (start, stop, start in the block), and the
    start positions of the seed windows that cross a factor boundary.
    """
    factors, crossing_starts = [], []
    begin = end = 0
    for start, stop, anchor_pos, source_pos in seeds:
        if begin <= start and stop <= end:
            continue
        shift, begin, end = source_pos - anchor_pos, anchor_pos, anchor_pos
        min_begin = max(0, -shift)
        max_end = min(len(words), len(block) - shift)
        while begin > min_begin and words[begin - 1] == block[begin - 1 + shift]:
            begin -= 1
        while end < max_end and words[end] == block[end + shift]:
            end += 1
        if end - begin >= window:
            factors.append((begin, end, begin + shift))
        crossing_starts += [
            pos
            for pos in range(start, stop - window + 1)
            if pos < begin or pos + window > end
        ]
    return factors, crossing_starts


def _find_spans(
    docs: DataFrame, window: int, anchor: int, block_words: int
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    anchors = texts.withColumn("text", text_bytes()).mapInArrow(
        partial(_find_anchors, window=window, anchor=min(anchor, window)),
        "anchor long, doc_id long, at int, before short, after short",
    )
    seeds = materialize_and_release_shuffle(
        _with_first_occurrence(anchors, "anchor", "at", "source_at").drop("anchor"),
        "seeds",
    )
    parsed = materialize_and_release_shuffle(
        _parse(texts, seeds, window, block_words), "factors"
    )
    crossing_windows = parsed.where(isnotnull("digest")).drop(
        "source_id", "source_start"
    )
    duplicate_windows = _with_first_occurrence(
        crossing_windows, "digest", "start", "source_start"
    )
    return parsed.where(isnull("digest")).unionByName(duplicate_windows).drop("digest")


def _with_first_occurrence(
    df: DataFrame, key: str, position_col: str, source_position_col: str
) -> DataFrame:
    """Return all but the first occurrence of each key, adding the first occurrence's document id and position."""
    location = struct(
        col("doc_id").alias("source_id"), col(position_col).alias(source_position_col)
    )
    index = (
        df.groupBy(key)
        .agg(F.min(location).alias("first"), count("*").alias("count"))
        .where("count > 1")
    )
    index = materialize_and_release_shuffle(
        index.select(key, "first.*"), "first-occurrences"
    )
    return df.join(index, key).where(
        f"doc_id != source_id OR {position_col} != {source_position_col}"
    )


def _parse(
    texts: DataFrame, seeds: DataFrame, window: int, block_words: int
) -> DataFrame:
    seeds = seeds.withColumns(
        {
            "start": expr("at - before"),
            "stop": expr("at + after"),
            "block": expr(f"int(source_at DIV {block_words})"),
            "stretch": expr(f"at DIV {block_words}"),
        }
    )
    passages = seeds.groupBy("doc_id", "stretch", "source_id", "block").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        sort_array(collect_list(struct("start", "stop", "at", "source_at"))).alias(
            "seeds"
        ),
    )
    # Extend each block by one window on both sides so it contains every window of its anchors.
    blocks = seeds.selectExpr("source_id AS doc_id", "block").distinct()
    blocks = blocks.withColumns(
        {
            "start": greatest(col("block") * block_words - window, lit(0)),
            "stop": (col("block") + 1) * block_words + window,
        }
    )
    blocks = _with_words(blocks, texts).selectExpr(
        "doc_id AS source_id", "block", "start AS block_start", "words AS block_words"
    )
    joined = _with_words(passages.drop("stretch"), texts).join(
        blocks, ["source_id", "block"]
    )
    return joined.mapInArrow(
        partial(_factorize_batches, window=window), from_arrow_schema(_PARSED_SCHEMA)
    )


def _with_words(ranges: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each range's text as ``words``. Ranges are grouped by document so each text is joined only once."""
    grouped = ranges.groupBy("doc_id").agg(
        collect_list(struct(*ranges.drop("doc_id").columns)).alias("ranges")
    )
    bounds = arrays_zip("ranges.start", "ranges.stop")
    joined = texts.join(grouped, "doc_id").withColumn(
        "words", apply_text_udf(_extract_ranges, "array<binary>", bounds)
    )
    return joined.select("doc_id", inline(arrays_zip("ranges", "words"))).select(
        "doc_id", "ranges.*", "words"
    )


def _find_anchors(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows sharing an anchor, with the run's extent before and after the anchor."""
    for batch in batches:
        for row_slice, texts in slices(batch["text"]):
            words = texts.words()
            hashes = ngram_hashes(words.hashes(), anchor)
            window_starts = words.run_starts(window)
            minimizers = _minimizer_positions(hashes, window - anchor + 1)[
                window_starts
            ]
            first_windows = changes(minimizers)
            positions = minimizers[first_windows]
            last_windows = np.append(first_windows, len(window_starts))[1:] - 1
            row_indices = np.searchsorted(words.bounds, positions, "right") - 1
            yield pa.record_batch(
                {
                    "anchor": hashes[positions].view(np.int64),
                    "doc_id": batch["doc_id"][row_slice].take(row_indices),
                    "at": (positions - words.bounds[row_indices]).astype(np.int32),
                    "before": (positions - window_starts[first_windows]).astype(
                        np.int16
                    ),
                    "after": (window_starts[last_windows] + window - positions).astype(
                        np.int16
                    ),
                }
            )


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _extract_ranges(texts: Texts, ranges: pa.Array) -> pa.Array:
    words = texts.words()
    counts = ranges.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(texts)), counts)
    starts, stops = (
        words.bounds[row_indices] + field.to_numpy()
        for field in ranges.flatten().flatten()
    )
    last_idx = np.minimum(stops, words.bounds[row_indices + 1]) - 1
    parts = [
        texts.data[begin:end]
        for begin, end in zip(
            words.starts[starts].tolist(), words.ends[last_idx].tolist()
        )
    ]
    return pa.ListArray.from_arrays(
        np.cumsum([0, *counts]), pa.array(parts, pa.binary())
    )


def _factorize_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    column_names = (
        "doc_id",
        "start",
        "words",
        "source_id",
        "block_start",
        "block_words",
    )
    prev_block_text, block = None, []
    for batch in batches:
        for row_slice, _ in slices(batch["block_words"]):
            columns = (
                batch[name][row_slice].to_numpy(zero_copy_only=False).tolist()
                for name in column_names
            )
            records = []
            for (
                seeds,
                doc_id,
                offset,
                passage,
                source_id,
                source_offset,
                block_text,
            ) in zip(to_tuple_lists(batch["seeds"][row_slice]), *columns):
                if block_text != prev_block_text:
                    prev_block_text = block_text
                    block = block_text.split()
                words = passage.split()
                local_seeds = [
                    (a - offset, b - offset, pos - offset, src - source_offset)
                    for a, b, pos, src in seeds
                ]
                factors, crossing_starts = factorize(words, block, local_seeds, window)
                for start, stop, src_start in factors:
                    records.append(
                        (
                            doc_id,
                            offset + start,
                            offset + stop,
                            source_id,
                            source_offset + src_start,
                            None,
                        )
                    )
                for start in crossing_starts:
                    digest = xxhash.xxh3_128_digest(
                        b" ".join(words[start : start + window])
                    )
                    records.append(
                        (
                            doc_id,
                            offset + start,
                            offset + start + window,
                            None,
                            None,
                            digest,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(records, pa.struct(_PARSED_SCHEMA))
            )


def _remove_spans(texts: Texts, spans: pa.Array) -> pa.Array:
    words, spans = texts.words(), [merged(ranges) for ranges in to_tuple_lists(spans)]
    return to_struct_array(
        n_words=words.counts(),
        n_removed=np.array(
            [sum(stop - start for start, stop in ranges) for ranges in spans], np.int64
        ),
        kept_text=pa.array(
            [
                words.without(i, ranges) if ranges else None
                for i, ranges in enumerate(spans)
            ],
            "binary",
        ),
    )
