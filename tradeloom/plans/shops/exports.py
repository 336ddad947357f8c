"""Keys and parsing helpers for shop order exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tradeloom.functions.dates import ISO_MINUTE, parse_date
from tradeloom.functions.names import is_lock_file
from tradeloom.functions.numbers import dotted_thousands
from tradeloom.functions.text import or_else

SHOP_FILE_KEY = ("shop", "file_name")
SHOP_ORDER_KEY = ("shop", "order_number")
# Orders are re-exported as their status changes; the export that sorts last by these columns is current.
EXPORT_VERSION_COLUMNS = ("exported_ts", "file_name")


def typed_cell(name: str) -> Column:
    """Parse a column as a date, an integer (default 0) or a string, based on its name suffix."""
    if name.endswith("_at"):
        return parse_date(name, ISO_MINUTE).alias(name)
    if name.endswith(("_amt", "_qty")):
        return dotted_thousands(name).alias(name)
    return or_else(name).alias(name)


def filter_order_lines(exports_df: DataFrame) -> DataFrame:
    """Filter out lock file rows, repeated headers and rows with a null order number."""
    return exports_df.filter(
        ~is_lock_file("file_name") & (col("order_number") != "order_number")
    )
