"""Tests for the operators against brute-force references, with groups that span many blocks and partitions."""

import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta
from difflib import SequenceMatcher
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support import physical_plan, values
from tradeloom.execution import materialize
from tradeloom.operators import joins, similarity
from tradeloom.operators.baseline import validate_run_counts
from tradeloom.operators.choosing import (
    collect_examples,
    keep_first_per_key,
    keep_latest_version,
)
from tradeloom.operators.compare import (
    union_versions,
    diff_columns,
    compute_ordered_fingerprints,
    reconcile,
    has_same_rows,
)
from tradeloom.operators.ordering import (
    get_block_id,
    forward_fill,
    with_row_number,
    with_running_total,
)


def test_joins_handle_null_keys(spark):
    facts_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "b")], "id int, k string"
    )
    lookup_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3)], "k string, v int"
    )
    assert values(joins.lookup(facts_df, lookup_df, ["k"]), "id", "v") == [
        (1, 1),
        (1, 2),
        (2, None),
        (3, None),
    ]
    assert values(
        joins.match(facts_df, lookup_df, ["k"], null_matches=True), "id", "v"
    ) == [(1, 1), (1, 2), (2, 3)]
    assert values(joins.semi_join(facts_df, lookup_df, ["k"]), "id") == [1]
    assert values(
        joins.anti_join(facts_df, lookup_df, ["k"], null_matches=True), "id"
    ) == [3]


def test_update_on_match_overwrites_even_with_null(spark):
    facts_df = spark.createDataFrame(
        [("a", "own"), ("b", "own")], "k string, city string"
    )
    updates_df = spark.createDataFrame([("a", None)], "k string, city string")
    assert values(joins.update_on_match(facts_df, updates_df, ["k"], "hit")) == [
        ("a", None, True),
        ("b", "own", False),
    ]


@pytest.fixture
def hot_facts(spark):
    """Return a skewed fact table where one key accounts for a third of the rows."""
    return materialize(
        spark.range(120_000, numPartitions=12).selectExpr(
            "id", "if(id % 3 = 0, -1, id % 5000) AS k", "md5(string(id)) AS pad"
        )
    )


def test_skewed_partition_is_split_when_lookup_is_too_large_to_broadcast(
    hot_facts, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        }
    )
    joined_df = joins.lookup(hot_facts, hot_facts.groupBy("k").count(), ["k"])
    totals_df = joined_df.agg(F.count("count"), F.max("count"), F.max("pad"))
    assert totals_df.collect()[0][:2] == (120_000, 40_000)
    assert "skew=true" in physical_plan(totals_df)


def test_detected_hot_key_is_salted_without_adaptive_execution(
    hot_facts, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    df = hot_facts.selectExpr("id", "nullif(k, -1) AS k", "id DIV 60000 AS version")
    latest_rows = (
        keep_latest_version(df, ["k"], ["version"], "id")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in latest_rows) == list(range(60_000, 120_000))
    assert (
        max(Counter(row.task for row in latest_rows if row.k is None).values()) < 12_000
    )


def test_small_materialized_aggregate_is_broadcast_without_shuffling_facts(
    hot_facts, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    counts_df = hot_facts.groupBy("k").count()
    assert "hashpartitioning" in physical_plan(hot_facts.join(counts_df, "k", "left"))
    assert "hashpartitioning" not in physical_plan(
        joins.lookup(hot_facts, materialize(counts_df), ["k"])
    )


def test_many_to_many_join_distributes_null_keys_across_partitions(
    spark, many_partitions
):
    left_df = spark.range(50).selectExpr("id", "if(id > 0, NULL, 'a') AS k")
    right_df = spark.range(2_000).selectExpr("id AS v", "if(id > 1, NULL, 'a') AS k")
    partition_counts_df = (
        joins.join_many_to_many(left_df, right_df, ["k"], null_matches=True)
        .groupBy(spark_partition_id())
        .count()
    )
    assert (
        sum(values(partition_counts_df, "count")) == 2 + 49 * 1_998
        and max(values(partition_counts_df, "count")) < 40_000
    )


def test_selects_first_row_latest_version_and_examples_per_key(spark):
    df = spark.createDataFrame(
        [
            ("a", 2, "x", 1),
            ("a", 1, None, 2),
            ("a", 3, "y", 2),
            (None, 5, "z", 1),
            (None, 4, "w", 1),
        ],
        "k string, row_id int, v string, version int",
    )
    assert values(keep_first_per_key(df, ["k"]), "k", "v") == [(None, "w"), ("a", None)]
    assert values(keep_latest_version(df, ["k"], ["version"]), "row_id") == [1, 3, 4, 5]
    examples_df = collect_examples(
        df.dropna(), ["k"], "v", order="row_id", count=1, separator="|", name="first"
    )
    assert values(examples_df) == [("a", "x")]
    assert "Partial" in physical_plan(examples_df)


def test_prunable_lookup_is_eliminated_only_when_result_is_unchanged(
    spark, many_partitions
):
    facts_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, None), (3, "")], "id int, k string"
    )
    lookup_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3)], "k string, v int"
    )
    deduplicated_df = keep_first_per_key(lookup_df, ["k"], "v")
    joined_df = joins.lookup(facts_df, deduplicated_df, ["k"], prunable=True)
    assert values(joined_df, "id", "v") == [(1, 1), (1, 1), (2, None), (3, None)]
    assert "Join" not in physical_plan(joined_df.select("id"))
    assert values(joins.lookup(facts_df, lookup_df, ["k"], prunable=True), "id") == [
        1,
        1,
        1,
        1,
        2,
        3,
    ]
    # The lookup side must keep its own shuffle, otherwise a skewed partition could not be split.
    assert physical_plan(joined_df).count("Exchange") == physical_plan(
        joins.lookup(facts_df, deduplicated_df, ["k"])
    ).count("Exchange")


def test_forward_fill_and_running_total_cross_block_boundaries(spark, many_partitions):
    rng = random.Random(1)
    positions = sorted(rng.sample(range(-500_000, 500_000), 900))
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            p,
            p if rng.random() < 0.05 else None,
        )
        for p in positions
    ]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "g string, p long, v long")
    expected_filled, expected_totals = {}, {}
    for group in ("hot", "cold", None):
        group_rows = [row for row in rows if row[0] == group]
        group_positions = [row[1] for row in group_rows]
        expected_filled |= zip(
            group_positions,
            accumulate(
                (row[2] for row in group_rows), lambda acc, x: acc if x is None else x
            ),
        )
        expected_totals |= zip(group_positions, accumulate(group_positions))
    assert (
        dict(values(forward_fill(df, ["g"], "p", ["v"]), "p", "v")) == expected_filled
    )
    assert (
        dict(values(with_running_total(df, ["g"], "p", col("p"), "sum"), "p", "sum"))
        == expected_totals
    )


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 7 > 0 THEN id % 7 END AS g"
    )
    assert values(with_row_number(df, [], [desc("id")], "n"), "id", "n") == [
        (n, 3000 - n) for n in range(3000)
    ]
    group_counts = {}
    for row_id, group, row_number in values(with_row_number(df, ["g"], ["id"], "n")):
        group_counts[group] = group_counts.get(group, 0) + 1
        assert row_number == group_counts[group], row_id


@pytest.mark.parametrize("group", [["g"], []])
def test_block_and_range_partitioning_give_same_row_numbers_and_fingerprints(
    spark, many_partitions, group
):
    df = spark.range(3000).selectExpr(
        "nullif(id, 5) * 97 - 100000 AS p", "nullif(least(id % 5, 2), 0) AS g"
    )
    blockwise_df = with_row_number(df, group, ["p"], "n", get_block_id("p"))
    assert values(blockwise_df) == values(with_row_number(df, group, ["p"], "n"))
    blockwise_df = compute_ordered_fingerprints(
        df, group, "p", ["p"], get_block_id("p")
    )
    assert values(blockwise_df) == values(
        compute_ordered_fingerprints(df, group, "p", ["p"])
    )


def test_row_numbers_are_stable_after_executor_loss(spark, many_partitions):
    numbered_df = with_row_number(
        spark.range(3000).selectExpr("id", "id % 3 AS g"), ["g"], [desc("id")], "n"
    )
    expected = [(n, n % 3, (2999 - n) // 3 + 1) for n in range(3000)]
    assert values(numbered_df) == expected
    # Simulate executor loss by unregistering its shuffle output, as Spark does. Nothing may be cached either.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert values(numbered_df) == expected


def test_baselines_match_sequential_replay(spark, many_partitions):
    rng = random.Random(2)
    runs, expected = [], []
    for series in ("long", "other"):
        run_time = datetime(2020, 1, 1)
        typical_count = 10_000
        baseline = None
        for _ in range(1500):
            run_time += timedelta(minutes=rng.choice([1, 5, 200, 2000, 9000]))
            typical_count = max(100, typical_count + rng.randint(-130, 150))
            count = rng.choices(
                [typical_count, typical_count * 9 // 10, 0, None], [85, 9, 3, 3]
            )[0]
            is_valid = bool(count) and (
                baseline is None or 100 * count >= 98 * baseline
            )
            runs.append((series, run_time, count))
            expected.append((series, run_time, count, baseline, is_valid))
            baseline = count if is_valid else baseline
    runs_df = spark.createDataFrame(runs, "series string, time timestamp_ntz, n long")
    assert values(validate_run_counts(runs_df, ["series"], "time", "n", 2)) == expected


def test_pruned_fuzzy_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIDE_PART_ROWS", 10)
    rng = random.Random(4)
    names, candidates = (
        {"".join(rng.choices("ABCÉ X😀", k=rng.randint(1, 9))) for _ in range(n)}
        for n in (150, 100)
    )
    best_matches = {
        name: max(
            (SequenceMatcher(None, c, name, False).ratio(), c) for c in candidates
        )
        for name in names
    }
    matches_df = similarity.find_best_fuzzy_matches(
        spark.createDataFrame([(name,) for name in names], "name string"),
        spark.createDataFrame(
            [(candidate,) for candidate in candidates], "candidate string"
        ),
        0.55,
    )
    assert values(matches_df) == sorted(
        (name, candidate, score)
        for name, (score, candidate) in best_matches.items()
        if score >= 0.55
    )


@pytest.mark.parametrize(
    "other, same",
    [
        ([("a", None), ("a", "bc"), ("a", "bc")], True),
        ([("a", None), ("a", None), ("a", "bc")], False),
        ([("a", None), ("a", "bc"), ("ab", "c")], False),
        ([(None, "a"), ("a", "bc"), ("a", "bc")], False),
        ([("a", ""), ("a", "bc"), ("a", "bc")], False),
    ],
)
def test_has_same_rows_uses_multiset_equality(spark, other, same):
    df = spark.createDataFrame(
        [("a", "bc"), ("a", None), ("a", "bc")], "x string, y string"
    )
    assert has_same_rows(df, spark.createDataFrame(other, df.schema)) is same


def test_diff_columns_ignores_values_swapped_between_rows(spark):
    old_df = spark.createDataFrame(
        [("g", "a", "1"), ("g", "b", "2")], "g string, x string, y string"
    )
    new_df = spark.createDataFrame([("g", "a", "2"), ("g", "b", "1")], old_df.schema)
    assert values(diff_columns(union_versions(old_df, new_df), ["g"], ["x", "y"])) == [
        ("g", "x", 0, 0),
        ("g", "y", 0, 0),
    ]


def test_reconciliation_pairs_rows_by_sorted_position(spark, many_partitions):
    schema = "period string, name string, units long"
    old_rows = [
        ("same", "a", 1),
        ("short", "a", 1),
        ("edited", None, 1),
        ("edited", "b", 2),
        ("edited", "c", 3),
        ("rest", "a", 9),
    ]
    new_rows = [
        ("same", "a", 1),
        ("edited", "b", 2),
        ("edited", "c", 3),
        ("edited", "d", 3),
        ("rest", "b", 4),
    ]
    versions_df = union_versions(
        spark.createDataFrame(old_rows, schema), spark.createDataFrame(new_rows, schema)
    )
    reconciliation_df = reconcile(
        versions_df, "period", ["name", "units"], "units", ["same", "short", "edited"]
    )
    assert values(
        reconciliation_df, "period", "old_total", "new_total", "cell_diffs"
    ) == [
        ("edited", 6, 8, 5),
        ("rest", 9, 4, None),
        ("same", 1, 1, 0),
        ("short", 1, 0, -1),
    ]
