"""Tests for importance weights and Gumbel top-k sampling."""

import math
from collections import Counter

import pytest

from tests.llm.corpora import documents, random_words, text_of, with_conflicting_columns
from tests.support import values
from tradeloom.llm.importance import fit_importance, resample, with_importance_weights
from tradeloom.llm.jobs import quality_selection
from tradeloom.llm.tables import read_table


def grams(text):
    words = text.split()
    return [*words, *zip(words, words[1:])]


def test_weights_match_log_likelihood_ratio_of_unhashed_models(spark):
    raw = [text_of(random_words(seed, 400, 3 + seed % 3)) for seed in range(30)]
    n_buckets, prior_count = 1 << 20, 16
    model = fit_importance(
        documents(spark, raw[::3]),
        documents(spark, raw),
        n_buckets,
        prior_count / n_buckets,
    )
    target_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in grams(text))
        for texts in (raw[::3], raw)
    )

    def log_ratio(ngram):
        p_raw = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (target_counts[ngram] + prior_count * p_raw)
            / (target_counts.total() + prior_count)
            / p_raw
        )

    actual = [
        weight
        for _, weight in values(
            with_importance_weights(documents(spark, raw), model),
            "doc_id",
            "log_weight",
        )
    ]
    assert actual == pytest.approx([sum(map(log_ratio, grams(text))) for text in raw])


def test_small_sample_follows_target_distribution(spark, many_partitions):
    raw_df = documents(
        spark, ["rare" if n % 10 == 0 else "common" for n in range(20_000)]
    )
    model = fit_importance(
        documents(spark, ["rare", "common"] * 500), raw_df, buckets=64, smoothing=0.01
    )
    ranked_rows = resample(raw_df, model, k=300).collect()
    assert sorted(row.rank for row in ranked_rows) == list(range(1, 20_001))
    selected_ids = [row.doc_id for row in ranked_rows if row.selected]
    assert (
        len(selected_ids) == 300
        and 120 < sum(doc_id % 10 == 0 for doc_id in selected_ids) < 175
    )


def test_edge_case_rows_and_empty_inputs(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "word, " * 100_000),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    empty_df = documents(spark, [])
    resampled_df = resample(docs, fit_importance(empty_df, docs), k=4)
    assert values(
        resampled_df.selectExpr("doc_id", "n_grams", "round(log_weight, 6)", "selected")
    ) == [
        (None, 3, 0, True),
        (1, 0, 0, False),
        (2, 0, 0, False),
        (3, 399_999, 0, True),
        *[(4, 1, 0, True)] * 2,
    ]
    assert (
        resample(empty_df, fit_importance(empty_df, empty_df), share=0.5).collect()
        == []
    )


def test_selection_separates_high_and_low_quality_held_out_documents(spark, samples):
    sf_dir = str(samples / "sf0.1")
    eval_df = (
        quality_selection(spark, sf_dir)
        .filter("held_out")
        .join(read_table(spark, sf_dir, "labels"), "doc_id")
    )
    selection_rates = dict(
        eval_df.selectExpr("quality", "int(selected)")
        .groupBy("quality")
        .avg("selected")
        .collect()
    )
    assert selection_rates[1] >= 0.85 and selection_rates[0] <= 0.15
