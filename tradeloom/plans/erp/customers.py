"""Worklist and alerts for customers with no matching location in the customer master."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    equal_null,
    isnull,
    lit,
)

from tradeloom.catalog import job
from tradeloom.execution import materialize
from tradeloom.functions.text import first_match, or_else
from tradeloom.operators.compare import compute_fingerprints
from tradeloom.operators.ordering import with_row_number
from tradeloom.parameters import DEFAULT_AS_OF
from tradeloom.plans.erp.quarter_report import report_from_inputs
from tradeloom.sinks.listings import write_csv_report
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.schemas import DATE, build_schema

ADDRESS_KEY = ("customer_name", "address")
ALERT_STATE_SCHEMA = build_schema(
    "report_quarter", "alerted_list", "alerted_on", alerted_on=DATE
)


@job
def unmatched_customers_worklist(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """List each quarter's addresses with no location in the customer master, by descending quantity."""
    sort_order = [desc("quantity"), *map(asc_nulls_last, ADDRESS_KEY)]
    addresses = find_unmatched_addresses(report_from_inputs(spark, inputs))
    worklist = with_row_number(addresses, ["report_quarter"], sort_order, "work_rank")
    write_csv_report(
        OutputFolder(spark, output),
        "unmatched_customers",
        worklist,
        ["report_quarter", "work_rank"],
    )
    return worklist


@job
def unmatched_customers_alerts(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Determine per quarter whether to alert the master data owner about unmatched customers.

    The report runs many times a day, so alerts are deduplicated. ``alert`` is ``changed`` if the list
    differs from the last one sent, ``reminder`` once a day while it is unchanged, ``cleared`` once when
    it becomes empty, and ``quiet`` otherwise. The last alert is persisted in ``customer_alert_state``.
    """
    state_table = Table(
        OutputFolder(spark, output), "customer_alert_state", keeps_backups=False
    )
    addresses = find_unmatched_addresses(report_from_inputs(spark, inputs))
    alerts = materialize(
        evaluate_address_alerts(addresses, state_table.read(ALERT_STATE_SCHEMA), as_of),
        "alerts",
    )
    unresolved = alerts.filter("addresses > 0").selectExpr(
        "report_quarter", "fingerprint AS alerted_list"
    )
    state_table.stage(unresolved.withColumn("alerted_on", lit(as_of))).publish()
    return alerts.drop("fingerprint")


def find_unmatched_addresses(reports: DataFrame) -> DataFrame:
    return (
        reports.filter("customer_state IS NULL OR customer_city IS NULL")
        .groupBy("report_quarter", *ADDRESS_KEY)
        .agg(
            count("*").alias("row_count"),
            or_else(F.sum("quantity"), 0.0).alias("quantity"),
            F.min("created_on").alias("first_order"),
            F.max("created_on").alias("last_order"),
        )
    )


def evaluate_address_alerts(
    addresses: DataFrame, alert_state: DataFrame, as_of: date
) -> DataFrame:
    """Return the alert status of each quarter that has unmatched addresses or had them at the last alert."""
    alert = first_match(
        [
            (isnull("fingerprint"), "cleared"),
            (~equal_null("fingerprint", "alerted_list"), "changed"),
            (col("alerted_on") < as_of, "reminder"),
        ],
        "quiet",
    )
    fingerprints = compute_fingerprints(
        addresses, ["report_quarter"], ADDRESS_KEY
    ).join(alert_state, "report_quarter", "full")
    return fingerprints.select(
        "report_quarter",
        or_else("row_count", 0).alias("addresses"),
        alert.alias("alert"),
        "fingerprint",
    )
