"""Manually maintained master tables. Keys are not unique, so each lookup defines how to deduplicate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tradeloom.errors import InputError
from tradeloom.functions.text import empty_to_null, upper_trim
from tradeloom.operators.choosing import keep_first_per_key
from tradeloom.operators.joins import lookup
from tradeloom.sources.dialects import Dialect
from tradeloom.sources.raw_files import PRODUCT_HEADER_KEYWORDS
from tradeloom.sources.schemas import PRODUCT_COLUMNS
from tradeloom.sources.text_files import read_csv_headers, read_csv_by_header

# Placeholder shown in reports when a master lookup returns no value.
UNKNOWN = "-"

PRODUCT_MASTER_DIALECT = Dialect(";", "windows-1252")


def sheet(workbook: DataFrame, name: str) -> DataFrame:
    return workbook.filter(col("sheet") == name)


def build_product_lookup(product_master: DataFrame, *columns: str) -> DataFrame:
    """Return the first master row per ``item_key``, the trimmed and upper-cased item name.

    Selects the key and the given ``columns``, which default to all six product columns.
    """
    columns = columns or PRODUCT_COLUMNS
    keyed_products = product_master.filter("item_name IS NOT NULL").withColumn(
        "item_key", upper_trim("item_name")
    )
    return keep_first_per_key(keyed_products, ["item_key"]).select("item_key", *columns)


def with_product_attributes(
    df: DataFrame, product_master: DataFrame, *columns: str
) -> DataFrame:
    """Join product columns on ``item_name``, ignoring case and surrounding whitespace. Null names never match."""
    return lookup(
        df,
        build_product_lookup(product_master, *columns),
        {"item_key": upper_trim("item_name")},
    )


def load_product_master(
    spark: SparkSession, path: str, dialect: Dialect = PRODUCT_MASTER_DIALECT
) -> DataFrame:
    """Read the product master CSV export into a lookup table with one row per ``item_name``.

    Columns are resolved by header keywords, and ``row_id`` comes from the ``No`` column. Names are
    trimmed and upper-cased, and the entire first row for each name is kept. Empty values become null.
    Raises ``InputError`` if the file is unreadable or has no name column, e.g. due to a wrong delimiter.
    """
    if (
        unreadable_file := read_csv_headers(spark, [path], dialect=dialect)
        .filter("reason IS NOT NULL")
        .first()
    ):
        raise InputError(
            f"{unreadable_file.file_path} cannot be read: {unreadable_file.reason}"
        )
    columns = ["no", "item_name", *PRODUCT_COLUMNS]
    products = read_csv_by_header(
        spark, [path], columns, PRODUCT_HEADER_KEYWORDS, ["item_name"], dialect
    ).select(
        upper_trim("item_name").alias("item_name"),
        col("no").try_cast("bigint").alias("row_id"),
        *(empty_to_null(name).alias(name) for name in PRODUCT_COLUMNS),
        struct("file_path", "split_start", "place").alias("place"),
    )
    return keep_first_per_key(
        products.filter("item_name != ''"), ["item_name"], "place"
    ).drop("place")
