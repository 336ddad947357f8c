"""Product master maintenance: match suggestions for unknown items, and alerts when that set changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    when,
)

from tradeloom.catalog import job
from tradeloom.execution import materialize
from tradeloom.functions.text import alphanumeric_key, or_else, upper_trim
from tradeloom.operators.digests import ordered_digests
from tradeloom.operators.joins import anti_join, lookup
from tradeloom.operators.ordering import get_block_id, with_row_number
from tradeloom.operators.similarity import find_best_fuzzy_matches
from tradeloom.plans.distributors.sheets import (
    SHEET_KEY,
    select_edition_versions,
    edition,
)
from tradeloom.sinks.listings import write_csv_report
from tradeloom.sinks.outputs import OutputFolder, Table
from tradeloom.sources.inputs import read_input

MIN_SIMILARITY = 0.55
EMPTY_SET_DIGEST = "none"


@job
def closest_product_hint(spark: SparkSession, inputs: str) -> DataFrame:
    """Suggest the most similar product name for each item with no exact or normalized match."""
    return suggest_product_matches(
        read_input(spark, inputs, "distributor_rows"),
        read_input(spark, inputs, "product_master"),
    )


@job
def worklist_change_digest(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Detect changes between uploads in each sheet's set of items missing from the product master.

    The current digests are stored in ``worklist_state``. To deduplicate alerts, ``worklist_alerts``
    lists only those whose digest was not stored by the previous run.
    """
    folder = OutputFolder(spark, output)
    uploads = read_input(spark, inputs, "distributor_rows")
    product_master = read_input(spark, inputs, "product_master")
    digests = materialize(hash_missing_items(uploads, product_master), "digests")
    current_digests = digests.select(*SHEET_KEY, "current_digest")
    state_table = Table(folder, "worklist_state", keeps_backups=False)
    new_alerts = anti_join(
        digests.filter("alert"),
        state_table.read(current_digests.schema),
        current_digests.columns,
    )
    write_csv_report(folder, "worklist_alerts", new_alerts)
    state_table.stage(current_digests).publish()
    return digests


def suggest_product_matches(uploads: DataFrame, product_master: DataFrame) -> DataFrame:
    raw_names = edition(uploads, "current").select("item_name").distinct()
    names = (
        raw_names.select(upper_trim("item_name").alias("name"))
        .filter("name != ''")
        .distinct()
    )
    master_keys = product_master.select(
        alphanumeric_key("item_name").alias("bare_name")
    )
    unmatched = materialize(
        anti_join(names, master_keys, {"bare_name": alphanumeric_key("name")}),
        "unexplained",
    )
    products = product_master.select(upper_trim("product_name").alias("candidate"))
    candidates = products.filter("candidate != ''").distinct()
    return lookup(
        unmatched,
        find_best_fuzzy_matches(unmatched, candidates, MIN_SIMILARITY),
        ["name"],
    ).select(
        col("name").alias("item_name"),
        or_else("candidate").alias("closest_product"),
        "similarity",
    )


def hash_missing_items(uploads: DataFrame, product_master: DataFrame) -> DataFrame:
    """Compute the SHA-256 digest of the sorted, newline-joined missing item names per sheet and edition."""
    version_key = [*SHEET_KEY, "is_new"]
    editions = select_edition_versions(uploads)
    names = editions.select(*version_key, upper_trim("item_name").alias("name")).filter(
        "name != ''"
    )
    missing = anti_join(
        names, product_master.select(upper_trim("item_name").alias("name")), ["name"]
    ).distinct()
    joined_names = array_join(sort_array(collect_list("name")), "\n")
    blocks = with_row_number(missing, version_key, ["name"], "place").groupBy(
        *version_key, get_block_id("place").alias("block")
    )
    block_texts = blocks.agg(joined_names.alias("text"), count("*").alias("count"))
    digests = ordered_digests(
        block_texts, version_key, order="block", algorithm="sha256", separator="\n"
    )
    all_sheets = (
        editions.select(*SHEET_KEY)
        .distinct()
        .unionByName(digests, allowMissingColumns=True)
    )
    edition_filters = {"previous": ~col("is_new"), "current": col("is_new")}
    return (
        all_sheets.groupBy(*SHEET_KEY)
        .agg(
            *(
                or_else(F.max(when(condition, col("count"))), 0).alias(f"{name}_items")
                for name, condition in edition_filters.items()
            ),
            *(
                or_else(F.max(when(condition, col("digest"))), EMPTY_SET_DIGEST).alias(
                    f"{name}_digest"
                )
                for name, condition in edition_filters.items()
            ),
        )
        .withColumn(
            "alert", expr("previous_digest != current_digest AND current_items > 0")
        )
    )
