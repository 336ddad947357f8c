"""Data freshness checks based on file modification times rather than upstream exit codes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tradeloom.catalog import job
from tradeloom.execution import materialize
from tradeloom.functions.dates import hours_between, timestamp_ntz_literal
from tradeloom.functions.text import first_match, or_else
from tradeloom.parameters import DEFAULT_AS_OF, DEFAULT_NOW
from tradeloom.plans.files.listing import read_dataset
from tradeloom.sinks.guards import describe_key_violations, evaluate_checks
from tradeloom.sources.inputs import read_input
from tradeloom.sources.schemas import TIME

RED_THRESHOLD_HOURS = 36
YELLOW_THRESHOLD_HOURS = 20

# Maximum age in hours of each sell-in build input, and the table that the build produces.
MAX_INPUT_AGE_HOURS = {"erp": 3, "orders": 8, "ledger": 30}
BUILT_TABLE = "primary"
SLOT_HOURS = (9, 10, 11, 12)


@job
def dataset_freshness(
    spark: SparkSession, inputs: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Report the age of the latest file per dataset and folder, with a red/yellow/green status."""
    return summarize_folder_freshness(read_input(spark, inputs, "stored_files"), now)


@job
def build_gate(
    spark: SparkSession,
    inputs: str,
    *,
    now: datetime = DEFAULT_NOW,
    force: bool = False,
    final: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Determine per business unit whether the sell-in build should run, must wait for fresh inputs, or is done.

    With ``force`` it runs regardless of freshness. The day's ``final`` slot has no later retry, so
    a unit with stale inputs fails. Failures are logged, or raised if ``strict``.
    """
    unit_states = (
        read_dataset(spark, inputs, "upstream")
        .groupBy("folder")
        .agg(_aggregate_freshness_state(now).alias("state"))
    )
    decisions = unit_states.select(
        "folder",
        "state.*",
        _evaluate_run_readiness(col("state"), force, final).alias("verdict"),
    )
    return _with_failure_reporting(decisions, strict) if final else decisions


@job
def build_gate_schedule(
    spark: SparkSession,
    inputs: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    slot_hours: Sequence[int] = SLOT_HOURS,
    strict: bool = False,
) -> DataFrame:
    """Replay a day's build schedule per business unit; the first slot is forced and the last is final.

    Each slot considers only files modified at or before its scheduled time, and a slot that runs counts
    as a completed build for later slots. Failures are logged, or raised if ``strict``.
    """
    slots = [datetime.combine(as_of, time(hour)) for hour in sorted(set(slot_hours))]
    slot_states = {
        f"slot_{slot.hour}": _aggregate_freshness_state(
            slot, col("modified_at") <= timestamp_ntz_literal(slot)
        )
        for slot in slots
    }
    unit_states = read_dataset(spark, inputs, "upstream").groupBy("folder")
    unit_states = unit_states.agg(
        *(state.alias(name) for name, state in slot_states.items()),
        lit(None).cast(TIME).alias("ran_at"),
    )
    for name, slot in zip(slot_states, slots):
        state = col(name).withField("built_at", greatest(f"{name}.built_at", "ran_at"))
        decision = _evaluate_run_readiness(
            state, force=slot == slots[0], final=slot == slots[-1]
        )
        evaluated_state = state.withField("verdict", decision).withField(
            "slot_at", timestamp_ntz_literal(slot)
        )
        last_run_at = when(decision == "run", timestamp_ntz_literal(slot)).otherwise(
            col("ran_at")
        )
        unit_states = unit_states.withColumns(
            {name: evaluated_state, "ran_at": last_run_at}
        )
    decisions = unit_states.select("folder", inline(array(*slot_states)))
    columns = (
        "folder",
        "slot_at",
        "stale_inputs",
        "newest_input_at",
        "built_at",
        "verdict",
    )
    return _with_failure_reporting(decisions.select(*columns), strict)


def summarize_folder_freshness(files: DataFrame, now: datetime) -> DataFrame:
    age = col("age_hours")
    return (
        files.groupBy("dataset", "folder")
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("newest_at"),
            min_by(
                "file_name",
                struct(timestamp_ntz_literal(now) - col("modified_at"), "file_name"),
            ).alias("newest_file"),
        )
        .withColumn("age_hours", hours_between("newest_at", timestamp_ntz_literal(now)))
        .withColumn(
            "light",
            first_match(
                [
                    (age > RED_THRESHOLD_HOURS, "red"),
                    (age > YELLOW_THRESHOLD_HOURS, "yellow"),
                ],
                "green",
            ),
        )
    )


def _aggregate_freshness_state(
    now: datetime, file_filter: Column | bool = True
) -> Column:
    """Aggregate a business unit's files into a struct of ``stale_inputs``, ``newest_input_at`` and ``built_at``."""

    def get_last_modified(table: str) -> Column:
        return F.max(
            when(
                (col("file_name") == f"{table}.parquet") & file_filter,
                col("modified_at"),
            )
        )

    stale_inputs = (
        when(
            or_else(
                get_last_modified(table)
                < timestamp_ntz_literal(now - timedelta(hours=max_age_hours)),
                True,
            ),
            table,
        )
        for table, max_age_hours in MAX_INPUT_AGE_HOURS.items()
    )
    return struct(
        concat_ws(",", *stale_inputs).alias("stale_inputs"),
        greatest(*map(get_last_modified, MAX_INPUT_AGE_HOURS)).alias("newest_input_at"),
        get_last_modified(BUILT_TABLE).alias("built_at"),
    )


def _evaluate_run_readiness(state: Column, force: bool, final: bool) -> Column:
    if force:
        return lit("run")
    is_up_to_date = state["built_at"] >= state["newest_input_at"]
    return first_match(
        [
            (state["stale_inputs"] != "", "fail" if final else "wait"),
            (is_up_to_date, "done"),
        ],
        "run",
    )


def _with_failure_reporting(decisions: DataFrame, strict: bool) -> DataFrame:
    decisions = materialize(decisions, "verdicts")
    failed_units = decisions.filter("verdict = 'fail'").select("folder", "stale_inputs")
    evaluate_checks(
        "the build cannot run today",
        describe_key_violations(failed_units, "is still stale"),
        strict,
    )
    return decisions
