"""National distribution: three quarters of distributor sales by region, store group and product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    equal_null,
    isnotnull,
    max_by,
    upper,
)

from tradeloom.catalog import job
from tradeloom.execution import run_concurrently, materialize
from tradeloom.functions.periods import quarter_label
from tradeloom.functions.text import (
    ColumnOrName,
    classify,
    alphanumeric_key,
    one_line,
    or_else,
    replace_each,
    trim,
)
from tradeloom.operators.choosing import collect_examples
from tradeloom.operators.compare import union_versions, reconcile
from tradeloom.operators.joins import lookup
from tradeloom.operators.ordering import with_row_number
from tradeloom.operators.shaping import filter_without_pushdown
from tradeloom.parameters import DEFAULT_AS_OF, read_quarters
from tradeloom.plans.distributors.sheets import (
    MIN_BRAND_PERCENT,
    MIN_VOLUME_PERCENT,
    edition,
    sale_day,
    units,
)
from tradeloom.plans.masters import build_product_lookup
from tradeloom.sinks.guards import evaluate_checks, check_min_percent
from tradeloom.sinks.listings import write_csv_report
from tradeloom.sinks.outputs import OutputFolder, Table, format_quarter_partitions
from tradeloom.sources.inputs import read_input
from tradeloom.sources.schemas import PRODUCT_COLUMNS

WORKBOOK_SUFFIX = " Sell Through.xlsx"
# Area names start with a numeric prefix; these prefixes identify the eastern region.
EASTERN_AREAS = ("6.", "7.", "8.")
BACKUPS_PER_QUARTER = 3
MAX_AREA_EXAMPLES = 3

_OUTLET_COLUMNS = (
    "customer_name",
    "store_type",
    "item_name",
    "salesman",
    "supervisor",
    "city",
)


@job
def distribution_quarters(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Publish the previous, current and next quarter partitions of ``distribution``, retaining older ones.

    A quarter is skipped if too few rows match a brand, a date falls outside it, or its row count drops
    by more than 10%. Published data is read back and reconciled cell by cell, and items missing from
    the product master are listed in ``missing_items``. The rows of all three quarters are returned.
    """
    folder = OutputFolder(spark, output)
    quarters = open_quarters(as_of)
    product_master = read_input(spark, inputs, "product_master")
    sales = materialize(
        build_distribution_rows(
            read_input(spark, inputs, "distributor_rows"), product_master, quarters
        )
    )
    failures, _ = run_concurrently(
        spark,
        lambda: _publish_valid_quarters(folder, sales, quarters),
        lambda: _publish_worklist(folder, sales, product_master),
    )
    evaluate_checks("distribution", failures, strict)
    return sales


@job
def missing_items_worklist(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """List sold items with no brand match, suggesting a master item that differs only in punctuation."""
    product_master = read_input(spark, inputs, "product_master")
    sales = build_distribution_rows(
        read_input(spark, inputs, "distributor_rows"),
        product_master,
        open_quarters(as_of),
    )
    return _publish_worklist(OutputFolder(spark, output), sales, product_master)


def open_quarters(as_of: date) -> list[str]:
    return read_quarters("previous..next", as_of)


def build_distribution_rows(
    uploads: DataFrame, product_master: DataFrame, quarters: list[str]
) -> DataFrame:
    """Return the current edition's rows in ``quarters``, upper-cased and enriched with product attributes."""
    with_date = edition(uploads, "current").withColumn("sale_date", sale_day())
    with_quarter = with_date.withColumn("sale_quarter", quarter_label("sale_date"))
    sales = filter_without_pushdown(
        with_quarter, col("sale_quarter").isin(quarters)
    ).select(
        "row_id",
        "sale_quarter",
        _normalize_label(replace_each("source_file", [(WORKBOOK_SUFFIX, "")])).alias(
            "area"
        ),
        "sale_date",
        *(
            _normalize_label(name).alias(name)
            for name in ("distributor", *_OUTLET_COLUMNS)
        ),
        units().alias("quantity"),
    )
    return lookup(
        sales, build_product_lookup(product_master), {"item_key": "item_name"}
    ).select(
        "row_id",
        "sale_quarter",
        "area",
        "distributor",
        "sale_date",
        *_OUTLET_COLUMNS,
        "quantity",
        classify("area", {"EAST": EASTERN_AREAS}, "WEST").alias("region_name"),
        classify("store_type", {"MT": ["MT"]}, "GT").alias("store_group"),
        *PRODUCT_COLUMNS,
    )


def validate_quarters(
    sales: DataFrame, previous_sales: DataFrame
) -> dict[str, list[str]]:
    """Return the validation failures for each quarter present in the current or previous build."""
    is_new = col("is_new")
    metrics = (
        union_versions(previous_sales, sales)
        .groupBy("sale_quarter")
        .agg(
            count_if(is_new).alias("rows"),
            count_if(~is_new).alias("rows_before"),
            count_if(is_new & isnotnull("brand")).alias("branded"),
            count_if(
                is_new & ~equal_null(quarter_label("sale_date"), "sale_quarter")
            ).alias("outside"),
        )
    )
    return {
        quarter.sale_quarter: [
            *check_min_percent(
                quarter.branded, quarter.rows, MIN_BRAND_PERCENT, "rows with a brand"
            ),
            *check_min_percent(
                quarter.rows - quarter.outside,
                quarter.rows,
                100,
                "rows dated in the quarter",
            ),
            *check_min_percent(
                quarter.rows, quarter.rows_before, MIN_VOLUME_PERCENT, "rows kept"
            ),
        ]
        for quarter in metrics.collect()
    }


def validate_published_quarters(
    expected: DataFrame, published: DataFrame, quarters: list[str]
) -> list[str]:
    value_columns = [name for name in expected.columns if name != "sale_quarter"]
    reconciliation = reconcile(
        union_versions(published, expected),
        "sale_quarter",
        value_columns,
        "quantity",
        quarters,
    )
    return [
        f"{period.sale_quarter} has {period.old_rows} rows and {period.old_total} units instead of "
        f"{period.new_rows} and {period.new_total}, with {period.cell_diffs} unequal cells"
        for period in reconciliation.filter("cell_diffs != 0").collect()
    ]


def missing_items(sales: DataFrame, product_master: DataFrame) -> DataFrame:
    """Return items with no brand match, ranked by quantity so the highest-impact master data gaps come first."""
    area_totals = (
        sales.filter("brand IS NULL")
        .groupBy("item_name", "area")
        .agg(
            count("*").alias("row_count"),
            F.sum("quantity").alias("quantity"),
            F.max("sale_date").alias("last_day"),
        )
    )
    item_totals = area_totals.groupBy("item_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("quantity").alias("quantity"),
        F.max("last_day").alias("last_day"),
    )
    areas = collect_examples(
        area_totals,
        ["item_name"],
        "area",
        order="area",
        count=MAX_AREA_EXAMPLES,
        separator=", ",
        name="areas",
    )
    suggestions = (
        build_product_lookup(product_master, "row_id", "product_name")
        .groupBy(alphanumeric_key("item_key").alias("bare_name"))
        .agg(
            max_by("item_key", "row_id").alias("looks_like"),
            trim(max_by("product_name", "row_id")).alias("product_name"),
        )
    )
    enriched = lookup(
        lookup(item_totals, areas, ["item_name"]),
        suggestions,
        {"bare_name": alphanumeric_key("item_name")},
    )
    worklist = enriched.select(
        "item_name",
        "row_count",
        "quantity",
        "areas",
        "last_day",
        "looks_like",
        "product_name",
    )
    return with_row_number(
        worklist.fillna(""), [], [desc("quantity"), "item_name"], "work_rank"
    )


def _publish_valid_quarters(
    folder: OutputFolder, sales: DataFrame, quarters: list[str]
) -> list[str]:
    """Publish each quarter that passes validation and return the pre- and post-publish check failures."""
    table = Table(folder, "distribution", sliced_by={"quarter": "sale_quarter"})
    partitions = format_quarter_partitions(quarters)
    staged, failures = run_concurrently(
        folder.spark,
        lambda: table.stage(sales, also_empty=partitions),
        lambda: validate_quarters(sales, table.read(sales.schema, partitions)),
    )
    valid_quarters = [quarter for quarter in quarters if not failures.get(quarter)]
    published = table.read(
        sales.schema, staged.publish_slices(format_quarter_partitions(valid_quarters))
    )
    expired = [
        path
        for partition in partitions
        for path in table.expired_backups(BACKUPS_PER_QUARTER, partition)
    ]
    folder.report(
        "distribution_quarters",
        published=valid_quarters,
        problems=failures,
        expired_backups=expired,
    )
    failure_messages = [
        f"{quarter} is not published: {failure}"
        for quarter in quarters
        for failure in failures.get(quarter, [])
    ]
    return failure_messages + validate_published_quarters(
        sales, published, valid_quarters
    )


def _publish_worklist(
    folder: OutputFolder, sales: DataFrame, product_master: DataFrame
) -> DataFrame:
    worklist = missing_items(sales, product_master)
    write_csv_report(folder, "missing_items", worklist, ["work_rank"])
    return worklist


def _normalize_label(text: ColumnOrName) -> Column:
    return or_else(upper(one_line(text)))
