"""Select raw documents that resemble a target corpus using importance resampling (Xie et al., 2023)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit, log, when

from tradeloom.execution import run_concurrently, materialize
from tradeloom.llm.tables import with_prefix_sums, uniform, with_struct_fields
from tradeloom.llm.texts import (
    Texts,
    byte_classes,
    ngram_hashes,
    apply_text_udf,
    slices,
    to_struct_array,
    segment_sums,
    text_bytes,
)

# A token is a run of word characters or a run of punctuation.
_TOKEN_BYTES = byte_classes(rb"[0-9A-Za-z_\x80-\xFF]", rb"[\x21-\x7E]")
_WEIGHTS_SCHEMA = "n_grams long, log_weight double"


@dataclass
class ImportanceModel:
    """Log ratio of target to raw probability for each hash bucket of unigrams and bigrams."""

    log_ratios: np.ndarray

    def weigh(self, texts: Texts) -> pa.Array:
        ngrams = _ngram_buckets(texts, len(self.log_ratios))
        return to_struct_array(
            n_grams=sum(np.diff(bounds) for _, bounds in ngrams),
            log_weight=sum(
                segment_sums(self.log_ratios.take(buckets), bounds)
                for buckets, bounds in ngrams
            ),
        )


def fit_importance(
    target: DataFrame, raw: DataFrame, buckets: int = 1 << 14, smoothing: float = 8.0
) -> ImportanceModel:
    """Fit an importance model from hashed unigram and bigram counts over all texts in both tables.

    The target distribution is smoothed toward the raw one with ``smoothing`` pseudo-counts per bucket, so
    a small target gives conservative weights and an empty one gives every document the same weight.
    """
    target_counts, raw_counts = run_concurrently(
        raw.sparkSession,
        lambda: _bucket_counts(target, buckets),
        lambda: _bucket_counts(raw, buckets),
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    prior_weight = smoothing * buckets
    target_probs = (target_counts + prior_weight * raw_probs) / (
        target_counts.sum() + prior_weight
    )
    return ImportanceModel(np.log(target_probs / raw_probs))


def with_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_grams`` and ``log_weight``, the log likelihood ratio of the whole text. Both are 0 without tokens."""
    return with_struct_fields(
        docs, apply_text_udf(model.weigh, _WEIGHTS_SCHEMA), _WEIGHTS_SCHEMA
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    share: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents, or the fraction ``share``, without replacement and in proportion to their weights.

    Returns every row's ``doc_id``, ``n_grams``, ``log_weight``, one-based ``rank`` by log weight plus
    Gumbel noise, and a ``selected`` flag. Ranking uses a distributed sort, so ``k`` can be
    arbitrarily large. The noise depends only on ``seed`` and the id.

    Texts without tokens rank last. Ties are broken by ascending id, with nulls last; duplicate rows
    get consecutive ranks. Other columns are ignored, and empty input produces an empty result.
    """
    if (k is None) == (share is None):
        raise ValueError("give either k or share")
    weights = materialize(
        with_importance_weights(docs.select("doc_id", "text"), model).drop("text"),
        "importance",
    )
    sort_key = when(
        col("n_grams") > 0, col("log_weight") - log(-log(uniform(seed, "doc_id")))
    )
    order = [desc_nulls_last("key"), asc_nulls_last("doc_id")]
    ranked = with_prefix_sums(
        weights.withColumn("key", sort_key), [], order, ahead=lit(1)
    )
    is_selected = col("ahead") < (round(share * weights.count()) if k is None else k)
    return ranked.select(
        *weights.columns,
        (col("ahead") + 1).alias("rank"),
        is_selected.alias("selected"),
    )


def _ngram_buckets(texts: Texts, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (bucket ids, per-text offsets) for unigrams and for bigrams."""
    tokens = texts.lower().words(_TOKEN_BYTES)
    hashes = tokens.hashes()
    starts = tokens.run_starts(2)
    ngrams = (hashes, tokens.bounds), (
        ngram_hashes(hashes, 2)[starts],
        np.searchsorted(starts, tokens.bounds),
    )
    shift = np.uint64(32)
    return [
        (((hashed >> shift) * np.uint64(buckets) >> shift).view(np.int64), bounds)
        for hashed, bounds in ngrams
    ]


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_ngrams(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in slices(batch[0]):
                for bucket_ids, _ in _ngram_buckets(texts, buckets):
                    counts += np.bincount(bucket_ids, minlength=buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    partial_counts = docs.select(text_bytes()).mapInArrow(
        count_ngrams, "bucket long, count long"
    )
    table = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(table["bucket"].to_numpy(), table["count"].to_numpy(), buckets)
