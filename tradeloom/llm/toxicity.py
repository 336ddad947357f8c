"""Toxicity scoring with gradient-boosted trees over dense text features."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, length, pmod, sqrt, when, xxhash64

from tradeloom.execution import materialize
from tradeloom.llm.boosting import BoostedTrees, IsotonicCurve, fit_calibrated
from tradeloom.llm.tables import sample_labelled_docs
from tradeloom.llm.texts import Texts, apply_text_udf, slices, text_bytes
from tradeloom.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    count_stem_occurrences,
)

FOLDS = 5
# Minimum association between a stem and the toxic label, as a log-likelihood ratio.
MIN_EVIDENCE = 10.0
# Cap on a stem's occurrences per text, so that one repetitive text cannot dominate the counts.
_SATURATION_COUNT = 8
_PRIOR_COUNT = 4.0


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCurve

    def scores(self, texts: Texts) -> pa.Array:
        return pa.array(
            self.calibration(
                self.trees.margins(extract_dense_features(texts, self.lexicon))
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_stems: int = 50_000,
    trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_rows`` documents found in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Spark counts word stem occurrences in toxic and clean texts. The lexicon is built from the
    ``max_stems`` most discriminative stems, so any language with labels is supported. The trees are
    trained on out-of-fold lexicon features and calibrated on out-of-fold margins. All features are
    derived from the text alone.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. If there
    are no toxic examples, every text gets the same score, below 0.5.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sample = sample_labelled_docs(docs, valid_labels, max_rows).select(
        text_bytes().alias("text"), "toxic"
    )
    # Assign folds by text hash so that duplicate texts cannot leak labels across folds.
    sample = sample.withColumn("fold", pmod(xxhash64("text"), FOLDS).cast("int"))
    sample = materialize(
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism),
        "labelled-texts",
    )
    stem_counts = _StemCounts(sample, max_stems)
    fold_lexicons = [stem_counts.lexicon(leave_out=fold) for fold in range(FOLDS)]

    def extract_out_of_fold_features(batches):
        for batch in batches:
            for fold, lexicon in enumerate(fold_lexicons):
                held_out = batch.filter(pa.array(batch["fold"].to_numpy() == fold))
                for rows, texts in slices(held_out["text"]):
                    features = dict(
                        zip(FEATURES, extract_dense_features(texts, lexicon).T)
                    )
                    yield pa.record_batch(
                        {
                            "toxic": held_out["toxic"][rows],
                            "fold": held_out["fold"][rows],
                            **features,
                        }
                    )

    schema = ", ".join(
        ["toxic int", "fold int", *(f"{name} double" for name in FEATURES)]
    )
    matrix = _collect_matrix(
        sample.mapInArrow(extract_out_of_fold_features, schema).distinct(), np.float64
    )
    matrix = matrix[np.lexsort(matrix.T)]
    params = {"trees": trees, "depth": depth, "learning_rate": learning_rate}
    return ToxicityModel(
        stem_counts.lexicon(),
        *fit_calibrated(matrix[:, 2:], matrix[:, 0], matrix[:, 1], **params),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that the whole text is toxic. Requires no shuffle.

    Rows are scored independently, so duplicates are preserved and identical texts get the same
    score. A null text is scored as an empty string.
    """
    return docs.withColumn("score", apply_text_udf(model.scores, "double"))


class _StemCounts:
    """Document and term frequencies of the most discriminative stems, by fold and label."""

    def __init__(self, sample: DataFrame, max_stems: int):
        sample = sample.select("text", expr("2 * fold + toxic").alias("cell"))
        self._sizes = np.zeros(2 * FOLDS)
        for cell, size in sample.groupBy("cell").agg(F.sum(length("text"))).collect():
            self._sizes[cell] = size
        base_rate = _smoothed_toxic_rate(self._sizes.reshape(FOLDS, 2).sum(axis=0))
        counts = sample.mapInArrow(
            _count_stems_in_batches, "stem long, cell int, texts long, uses long"
        )
        aggs = {
            f"{name}_{cell}": F.sum(when(col("cell") == cell, col(name)).otherwise(0))
            for name in ("texts", "uses")
            for cell in range(2 * FOLDS)
        }
        n_toxic = F.sum(expr("cell % 2 * uses"))
        n_total = F.sum("uses")
        aggs["lean"] = when(
            F.sum(expr("cell % 2 * texts")) > 1,
            (n_toxic - base_rate * n_total) / sqrt(n_total),
        )
        stems = (
            counts.groupBy("stem")
            .agg(*(column.alias(name) for name, column in aggs.items()))
            .where("lean > 0")
        )
        matrix = _collect_matrix(
            stems.orderBy(desc("lean"), "stem").limit(max_stems).drop("lean"), np.int64
        )
        self._stems = matrix[:, 0].astype(np.uint64)
        self._texts, self._uses = (
            matrix[:, 1:].reshape(-1, 2, FOLDS, 2).transpose(1, 2, 3, 0)
        )

    def lexicon(self, leave_out: int | None = None) -> Lexicon:
        fold_mask = np.arange(FOLDS) != leave_out
        base_rate = _smoothed_toxic_rate(
            self._sizes.reshape(FOLDS, 2)[fold_mask].sum(axis=0)
        )
        doc_freq = self._texts[fold_mask].sum(axis=0)
        term_freq = self._uses[fold_mask].sum(axis=0)
        expected = np.outer(
            [1 - base_rate, base_rate], np.maximum(term_freq.sum(axis=0), 1)
        )
        evidence = (term_freq * np.log(np.maximum(term_freq, 1) / expected)).sum(axis=0)
        selected = (
            (doc_freq[1] > 1)
            & (term_freq[1] > 2 * expected[1] / (1 + base_rate))
            & (evidence >= MIN_EVIDENCE)
        )
        weights = (term_freq[1] + base_rate * _PRIOR_COUNT) / (
            term_freq.sum(axis=0) + _PRIOR_COUNT
        )
        return Lexicon(self._stems[selected], weights[selected])


def _smoothed_toxic_rate(class_totals: np.ndarray) -> float:
    return float((class_totals[1] + 0.5) / (class_totals.sum() + 1))


def _count_stems_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["cell"].to_numpy()
        for cell in np.unique(cells):
            for _, texts in slices(batch["text"].filter(pa.array(cells == cell))):
                for _, stems, term_freq in count_stem_occurrences(texts):
                    stem_ids, stems = pd.factorize(stems)
                    term_freq = np.bincount(
                        stem_ids, np.minimum(term_freq, _SATURATION_COUNT)
                    ).astype(np.int64)
                    counts = {"texts": np.bincount(stem_ids), "uses": term_freq}
                    yield pa.record_batch(
                        {
                            "stem": stems.view(np.int64),
                            "cell": np.full(len(stems), cell),
                            **counts,
                        }
                    )


def _collect_matrix(df: DataFrame, dtype: type) -> np.ndarray:
    return np.stack(
        [column.to_numpy().astype(dtype) for column in df.toArrow().columns], axis=1
    )
