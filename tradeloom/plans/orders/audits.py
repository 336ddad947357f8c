"""Detect duplicate keys and join fan-out before they inflate totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    upper,
    xxhash64,
)

from tradeloom.catalog import job
from tradeloom.functions.text import trim
from tradeloom.operators.joins import salted_semi_join
from tradeloom.operators.shaping import union_by_name
from tradeloom.plans.masters import sheet
from tradeloom.plans.orders.cells import order_day
from tradeloom.sources.inputs import read_input

ORDER_LINE_KEY = ("order_number", "item_upc")


@job
def key_uniqueness_check(spark: SparkSession, inputs: str) -> DataFrame:
    """Find duplicate order lines within or across files and flag those with conflicting values."""
    return find_duplicate_lines(read_input(spark, inputs, "order_reports"))


@job
def lookup_fanout_audit(spark: SparkSession, inputs: str) -> DataFrame:
    """Report duplicate master keys and the number of extra fact rows each would produce in a lookup join."""
    reports = read_input(spark, inputs, "order_reports")
    postcodes = sheet(read_input(spark, inputs, "master_sheets"), "postcode")
    erp_lines = read_input(spark, inputs, "erp_lines")
    erp_orders = read_input(spark, inputs, "erp_orders")
    item_key = upper("item_name")
    order_key = col("order_ref")
    return compute_join_fan_out(
        build_lookup_keys(
            "product",
            reports,
            item_key,
            read_input(spark, inputs, "product_master"),
            item_key,
        ),
        build_lookup_keys(
            "postcode", reports, trim("shipping_postcode"), postcodes, trim("postcode")
        ),
        build_lookup_keys("order", erp_lines, order_key, erp_orders, order_key),
    )


def find_duplicate_lines(reports: DataFrame) -> DataFrame:
    """Return one row per duplicated (order number, item) key, treating nulls as equal.

    Most keys are unique, so the first pass shuffles only key hashes. Rows with duplicate hashes
    are then compared on the exact key.
    """
    key_hash = xxhash64(*ORDER_LINE_KEY)
    duplicate_hashes = (
        reports.groupBy(key_hash.alias("key_hash")).count().filter("count > 1")
    )
    line_variants = (
        salted_semi_join(reports, duplicate_hashes, {"key_hash": key_hash}, "row_id")
        .groupBy(
            *ORDER_LINE_KEY,
            "file_name",
            struct("ordered_quantity", "unit_price").alias("figures"),
        )
        .agg(
            count("*").alias("rows"),
            F.min("row_id").alias("row_id"),
            count_if(order_day().isNull()).alias("undated"),
        )
    )
    return (
        line_variants.groupBy(*ORDER_LINE_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - 1).alias("extra_rows"),
            count_distinct("file_name").alias("file_count"),
            F.min("row_id").alias("first_row_id"),
            F.sum("undated").alias("undated_rows"),
            (F.min("figures") != F.max("figures")).alias("conflicting"),
        )
        .filter("row_count > 1")
    )


def build_lookup_keys(
    lookup_name: str,
    facts: DataFrame,
    fact_key: Column,
    master: DataFrame,
    master_key: Column,
) -> DataFrame:
    """Union the join keys from the fact and master sides of a lookup, flagged by ``in_master``."""
    join_keys = union_by_name(
        facts.select(fact_key.alias("lookup_key"), lit(False).alias("in_master")),
        master.select(master_key.alias("lookup_key"), lit(True).alias("in_master")),
    )
    return join_keys.withColumn("lookup_name", lit(lookup_name))


def compute_join_fan_out(*lookups: DataFrame) -> DataFrame:
    """Compute fan-out by counting fact and master rows per key in one aggregation, without running the join."""
    return (
        union_by_name(*lookups)
        .groupBy("lookup_name", "lookup_key")
        .agg(
            expr("count_if(in_master) AS master_rows"),
            expr("count_if(NOT in_master) AS fact_rows"),
        )
        .filter("master_rows > 1")
        .withColumn("extra_rows", expr("fact_rows * (master_rows - 1)"))
    )
