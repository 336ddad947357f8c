"""Helpers for parsing distributor sheets. Each upload is an edition: ``previous`` or ``current``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tradeloom.functions.dates import ISO_DATE_OR_TIME, parse_date
from tradeloom.functions.numbers import half_even
from tradeloom.functions.text import or_else, trim

SHEET_KEY = ("source_file", "sheet_name")

# Data quality thresholds for an upload: row count relative to the data it replaces,
# share of rows with a date, and share of rows matched to a brand.
MIN_VOLUME_PERCENT = 90
MIN_DATED_PERCENT = 95
MIN_BRAND_PERCENT = 80


def edition(df: DataFrame, name: str) -> DataFrame:
    return df.filter(col("edition") == name).drop("edition")


def select_edition_versions(df: DataFrame) -> DataFrame:
    """Return the rows of both editions, with ``is_new`` set to true for the current one."""
    return df.filter("edition IN ('previous', 'current')").withColumn(
        "is_new", expr("edition = 'current'")
    )


def sale_day() -> Column:
    return parse_date(trim("sale_date"), ISO_DATE_OR_TIME)


def units() -> Column:
    """Return ``total`` rounded to whole units, or 0 if it is not numeric."""
    return or_else(half_even(trim("total")), 0)
