"""Detect inactive senders, since a collector reports success even when it finds no email."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnull, lead, lower, to_date

from tradeloom.catalog import job
from tradeloom.errors import InputError
from tradeloom.functions.dates import hours_between, timestamp_ntz_literal
from tradeloom.parameters import DEFAULT_NOW
from tradeloom.sources.inputs import read_input


@job
def silence_watchdog(
    spark: SparkSession,
    inputs: str,
    *,
    now: datetime = DEFAULT_NOW,
    max_idle_days: int = 3,
) -> DataFrame:
    """Find gaps longer than ``max_idle_days`` in each sender's emails, including ongoing gaps."""
    return find_inactivity_gaps(
        read_input(spark, inputs, "report_mails"), now, max_idle_days
    )


def find_inactivity_gaps(
    emails: DataFrame, now: datetime, max_idle_days: int
) -> DataFrame:
    """Return each sender's periods of inactivity longer than ``max_idle_days``.

    Such gaps always exceed one day, so emails are pre-aggregated to one row per sender and day.
    """
    if max_idle_days < 1:
        raise InputError("a silence lasts more than one day at least")
    daily_activity = (
        emails.filter(col("received_at") <= timestamp_ntz_literal(now))
        .groupBy(lower("sender").alias("sender"), to_date("received_at").alias("day"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("silent_from"),
        )
        .withColumn(
            "silent_until",
            lead("first_at").over(Window.partitionBy("sender").orderBy("day")),
        )
    )
    idle_days = (
        hours_between(
            "silent_from", coalesce("silent_until", timestamp_ntz_literal(now))
        )
        / 24
    )
    return daily_activity.filter(idle_days > max_idle_days).select(
        "sender",
        "silent_from",
        "silent_until",
        floor(idle_days).cast("int").alias("idle_days"),
        isnull("silent_until").alias("ongoing"),
    )
