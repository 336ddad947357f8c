"""Tests for source mixing: per-source targets, upsampling and Pareto sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpora import frame, with_conflicting_columns, words_of
from tests.support import read_input_rows, values
from tradeloom.llm.jobs import source_mix
from tradeloom.llm.mixing import SourceMix, named_weights, round_robin_weights


def table(spark, rows):
    return frame(spark, rows, "doc_id long, source string, text string")


def assert_valid_mix_plan(plan, rows):
    """Check the plan against targets computed by iteratively capping sources and redistributing the excess."""
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(words_of(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while weights:
        remaining_budget = 1.5 * sizes.total() - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        targets |= {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        } or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(
        (n, len(words_of(text))) for n, _, text in rows
    )
    for source, target in targets.items():
        group = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in group
        )
        assert all(row.copies in (0, 1, 2) for row in group)
        assert (
            abs(sum(row.size * row.copies for row in group) - target)
            <= max(row.size for row in group) / 2 + 1e-6
        )


def test_targets_are_capped_and_redistributed_and_plan_is_deterministic(
    spark, many_partitions
):
    rng = random.Random(7)
    sources = rng.choices(
        ["hot", "b", "C", "é", "￿", "😀", None], [30, 20, 1, 8, 2, 9, 5], k=600
    )
    rows = [
        (n, source, "w\t" * rng.randrange(80)) for n, source in enumerate(sources)
    ] + [(600, "blank", None)]
    plan = SourceMix(table(spark, rows), round_robin_weights(3, 1, 2)).plan().collect()
    assert_valid_mix_plan(plan, rows)
    rerun = SourceMix(
        table(spark, rows[::-1]).repartition(5), round_robin_weights(3, 1, 2)
    )
    assert set(rerun.plan().collect()) == set(plan)
    assert values(rerun.documents(), "doc_id") == sorted(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_fixed_size_sample_preserves_unequal_inclusion_probabilities(spark):
    docs = spark.range(6_010).selectExpr(
        "id AS doc_id", "'a' AS source", "if(id < 6000, 1 + id % 3, 999) AS merit"
    )
    plan = SourceMix(
        docs, named_weights({"a": 1}), 2_410 / 6_010, size=lit(1), priority=col("merit")
    ).plan()
    sample_counts = dict(plan.groupBy(F.round("inclusion", 9)).sum("copies").collect())
    assert sum(sample_counts.values()) == 2_410 and sample_counts.pop(1.0) == 10
    assert sample_counts == pytest.approx({0.2: 400, 0.4: 800, 0.6: 1_200}, abs=55)


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    rows = [
        *[(1, "a", "word " * 100_000)] * 2,
        (2, "a", None),
        (3, None, "unwanted"),
        (None, "a", "no id"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    mixed_df = SourceMix(docs, named_weights({"a": 1}), total_share=5).documents()
    assert mixed_df.columns == docs.columns
    assert values(mixed_df, "doc_id", "copies", "size") == [
        (n, "extra", "extra") for n in (1, 1, 2, 2)
    ]


def test_empty_input(spark):
    assert SourceMix(table(spark, []), round_robin_weights(1)).plan().collect() == []


def test_job_produces_valid_mix_plan(spark, small):
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in read_input_rows(small, "documents")
    ]
    assert_valid_mix_plan(source_mix(spark, small).collect(), rows)
