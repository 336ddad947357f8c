"""Column expressions for parsing the text fields of warehouse order reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length

from tradeloom.functions.dates import DAY_FIRST_DATE_OR_TIME, parse_date, parse_time
from tradeloom.functions.text import (
    ColumnOrName,
    contains_any,
    first_match,
    or_else,
    trim,
    upper_trim,
)

# Valid sales channels in an order report.
MARKETPLACES = (
    "MPL_KedaiMall",
    "MPL_KedaiStar",
    "MPL_KlipShop",
    "MPL_Pasarix",
    "MPL_Gayanu",
    "END_Nexus",
    "WEB_Manual",
    "WEB_Official",
)

# Marketplace substring that identifies transfers between the company's own warehouses.
INTERNAL_MARKER = "INT"

# Statuses of orders that have left the warehouse.
SHIPPED_STATUSES = ("DELIVERED", "DISPATCHED")


def report_time(column: ColumnOrName) -> Column:
    return parse_time(column, DAY_FIRST_DATE_OR_TIME)


def order_day() -> Column:
    return parse_date("order_date", DAY_FIRST_DATE_OR_TIME)


def normalize_marketplace() -> Column:
    """Trim and upper-case the marketplace for use as a grouping key, replacing null with an empty string."""
    return or_else(upper_trim("marketplace"))


def is_known_marketplace() -> Column:
    return trim("marketplace").isin(*MARKETPLACES)


def classify_marketplace() -> Column:
    """Classify the marketplace as ``valid``, ``invalid``, ``internal`` or ``blank``. The last two are not sales."""
    return first_match(
        [
            (is_known_marketplace(), "valid"),
            (
                contains_any("marketplace", [INTERNAL_MARKER], ignore_case=True),
                "internal",
            ),
            (length(trim("marketplace")) > 0, "invalid"),
        ],
        "blank",
    )


def is_shipped() -> Column:
    """Check whether an order has shipped. Expects the typed order table, where statuses are already upper-cased."""
    return trim("order_status").isin(*SHIPPED_STATUSES)
