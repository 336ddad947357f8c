"""Ingest video marketplace files that are refetched under the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lag, lit, struct

from tradeloom.catalog import job
from tradeloom.errors import InputError
from tradeloom.execution import materialize, scratch_scope
from tradeloom.functions.dates import timestamp_ntz_literal
from tradeloom.functions.periods import month_label
from tradeloom.functions.text import first_match
from tradeloom.operators.compare import compute_ordered_fingerprints
from tradeloom.operators.joins import semi_join, lookup
from tradeloom.operators.ordering import get_block_id
from tradeloom.operators.shaping import union_by_name
from tradeloom.plans.shops.exports import SHOP_FILE_KEY
from tradeloom.sinks.journals import Journal
from tradeloom.sinks.merges import merge_batch, upsert_by_key
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input
from tradeloom.sources.schemas import LONG, TIME, VIDEO_ORDER_COLUMNS, build_schema

FETCH_KEY = (*SHOP_FILE_KEY, "fetched_at")

_FETCH_LOG_SCHEMA = build_schema(
    *FETCH_KEY,
    "action",
    "row_count",
    "rows_replaced",
    "fingerprint",
    fetched_at=TIME,
    row_count=LONG,
    rows_replaced=LONG,
)


@job
def corrected_file_landing(
    spark: SparkSession, inputs: str, output: str | None = None, *, runs: int = 2
) -> DataFrame:
    """Ingest refetched files, skipping identical copies and replacing the rows of corrected files.

    Fetches are ingested in ``runs`` equal time windows, each committed separately. This limits the
    work lost on failure and does not affect the result. Returns every fetch ingested so far, with
    its ``action`` and the number of its rows still in ``video_orders``.
    """
    if runs < 1:
        raise InputError("at least one run is needed")
    folder = OutputFolder(spark, output)
    raw_df = read_input(spark, inputs, "video_orders")
    start_time, end_time = raw_df.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    for remaining_runs in reversed(range(runs if start_time else 0)):
        with scratch_scope():
            ingest_fetches(
                folder,
                raw_df.filter(
                    col("fetched_at")
                    <= timestamp_ntz_literal(
                        end_time - (end_time - start_time) * remaining_runs / runs
                    )
                ),
            )
    stored_counts_df = (
        _get_landing_table(folder)
        .read(raw_df.schema)
        .groupBy(*FETCH_KEY)
        .agg(count("*").alias("rows_stored"))
    )
    return lookup(
        _get_fetch_log(folder).read(_FETCH_LOG_SCHEMA).drop("fingerprint"),
        stored_counts_df,
        FETCH_KEY,
    ).fillna(0, ["rows_stored"])


def ingest_fetches(folder: OutputFolder, raw_df: DataFrame) -> None:
    """Ingest fetches newer than their file's watermark (its last logged fetch).

    Rows are written before the fetch log is updated, so if a run fails in between, a rerun replays the batch.
    """
    fetch_log = _get_fetch_log(folder)
    latest_fetch = F.max(struct("fetched_at", "row_count", "fingerprint")).alias("last")
    watermarks_df = materialize(
        fetch_log.read(_FETCH_LOG_SCHEMA).groupBy(*SHOP_FILE_KEY).agg(latest_fetch),
        "known-files",
    )
    new_df = (
        lookup(raw_df, watermarks_df, SHOP_FILE_KEY)
        .filter("last IS NULL OR fetched_at > last.fetched_at")
        .drop("last")
    )
    fingerprints_df = compute_ordered_fingerprints(
        new_df, FETCH_KEY, "row_id", VIDEO_ORDER_COLUMNS, get_block_id("row_id")
    )
    fetches_df = union_by_name(
        watermarks_df.select(*SHOP_FILE_KEY, "last.*"),
        fingerprints_df.withColumn("is_new", lit(True)),
    )
    classified_df = materialize(_classify_fetches(fetches_df), "fetches")
    latest_changes_df = (
        classified_df.filter("action != 'unchanged'")
        .groupBy(*SHOP_FILE_KEY)
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    # A fetch with a null shop or file name matches no rows in the join, so it must not delete any either.
    latest_changes_df = materialize(latest_changes_df.dropna(), "current-fetches")
    batch_df = semi_join(raw_df, latest_changes_df, FETCH_KEY)
    merge_batch(
        _get_landing_table(folder),
        batch_df,
        upsert_by_key(SHOP_FILE_KEY, latest_changes_df),
        moving_keys=SHOP_FILE_KEY,
        listed=latest_changes_df,
    )
    fetch_log.append(classified_df)


def _classify_fetches(fetches_df: DataFrame) -> DataFrame:
    """Classify each new fetch by comparing it with the previous one. The window has one row per fetch of a file."""
    previous_fetch = lag(struct("row_count", "fingerprint")).over(
        Window.partitionBy(*SHOP_FILE_KEY).orderBy("fetched_at")
    )
    is_unchanged = expr(
        "before.row_count = row_count AND before.fingerprint = fingerprint"
    )
    return (
        fetches_df.withColumn("before", previous_fetch)
        .filter("is_new")
        .withColumn(
            "action",
            first_match(
                [(isnull("before"), "new"), (is_unchanged, "unchanged")], "replaced"
            ),
        )
        .withColumn(
            "rows_replaced", expr("if(action = 'replaced', before.row_count, 0)")
        )
        .select(*_FETCH_LOG_SCHEMA.names)
    )


def _get_landing_table(folder: OutputFolder) -> Table:
    return Table(
        folder,
        "video_orders",
        sliced_by={"fetched": month_label("fetched_at")},
        keeps_backups=False,
    )


def _get_fetch_log(folder: OutputFolder) -> Journal:
    return Journal(folder, "video_order_fetches")
