"""Tests for toxicity feature extraction, training and scoring. All insults are synthetic test data."""

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    random_words,
    text_of,
    with_conflicting_columns,
)
from tests.support import values
from tradeloom.llm.boosting import IsotonicCurve, fit_calibrated
from tradeloom.llm.jobs import toxicity_scores
from tradeloom.llm.models import load_model, save_model
from tradeloom.llm.tables import read_table
from tradeloom.llm.texts import Texts
from tradeloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tradeloom.llm.toxicity_features import FEATURES, Lexicon, extract_dense_features

EMPTY_LEXICON = Lexicon(np.empty(0, np.uint64), np.empty(0))
LABELS_SCHEMA = "doc_id long, toxic int"


def features(*texts):
    rows = extract_dense_features(
        Texts.of((text or "").encode() for text in texts), EMPTY_LEXICON
    )
    return [
        {name: value for name, value in zip(FEATURES, row) if value} for row in rows
    ]


def test_extracts_features_from_obfuscated_insult():
    (actual,) = features("YOU st0pid 1d10t!!! sooo b a d")
    assert (
        actual["insult_count"],
        actual["hits_near_second_person"],
        actual["disguised_hit_share"],
    ) == (1, 1, 1)
    assert actual["capital_rate"] == 3 / 30 and actual["exclamation_rate"] == 3 / 7
    assert (
        actual["masked_letter_rate"]
        == actual["stretched_letter_rate"]
        == actual["spaced_letter_rate"]
        == 1 / 7
    )


def test_features_do_not_cross_text_boundaries():
    texts = ["you a b", "c idiot aa", "a1", "b", *EDGE_CASE_TEXTS]
    assert features(*texts) == [features(text)[0] for text in texts] and features(
        ""
    ) == [{}]


def test_isotonic_curve_pools_adjacent_violators():
    curve = IsotonicCurve.fit(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]))
    assert curve(np.array([-99, 1, 2.5, 4, 99])).tolist() == [0, 0, 0.5, 1, 1]


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    rows = rng.random((6_000, 3))
    true_probs = np.where((rows[:, 0] > 0.4) & (rows[:, 1] < 0.7), 0.8, 0.1)
    labels = (rng.random(6_000) < true_probs).astype(float)
    trees, curve = fit_calibrated(
        rows[:4_000],
        labels[:4_000],
        np.arange(4_000) % 3,
        trees=20,
        depth=2,
        learning_rate=0.3,
    )
    assert np.abs(curve(trees.margins(rows[4_000:])) - true_probs[4_000:]).mean() < 0.04


def test_model_learns_new_insults_and_scores_edge_cases_after_reload(spark, output):
    texts = [
        text_of(random_words(n, 30), [f"grobl{n}", "groblish"] * (n % 4 == 0))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (4, 0),
        (999, 1),
    ]
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, texts)),
        frame(spark, labels, LABELS_SCHEMA),
    )
    save_model(spark, model, str(output))
    model = load_model(spark, ToxicityModel, str(output))
    assert model.lexicon.readable()["grobl"] > 0.9

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, text_of(random_words(500, 100_000), ["GR0BLED"] * 9_000))] * 2,
    ]
    scores = values(
        score_toxicity(with_conflicting_columns(documents(spark, rows)), model),
        "doc_id",
        "score",
    )
    assert [score >= 0.5 for _, score in scores] == [True, True] + [False] * len(
        EDGE_CASE_TEXTS
    )
    assert scores[0] == scores[1] and scores[2][1] == scores[3][1]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = documents(spark, ["you idiot", None])
    model = fit_toxicity(docs_df, frame(spark, labels, LABELS_SCHEMA))
    (score,) = set(values(score_toxicity(docs_df, model), "score"))
    assert (
        0 <= score < 0.5 and score_toxicity(documents(spark, []), model).collect() == []
    )


def test_held_out_precision_and_recall(spark, samples):
    folder = str(samples / "sf0.1")
    scored_df = (
        toxicity_scores(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    outcomes = values(scored_df, "toxic", "predicted")
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives >= 9 * false_negatives
        and true_positives >= 9 * false_positives
        and true_positives > 50
    )
