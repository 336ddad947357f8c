"""Tests for ingesting corrected files, covering scan counts and edge-case rows."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from tests.support import (
    list_published_folders,
    list_part_files,
    read_published_column,
    values,
)
from tradeloom.plans.shops.corrections import corrected_file_landing, ingest_fetches
from tradeloom.sinks.outputs import OutputFolder
from tradeloom.sources.inputs import read_input


def make_fetched_rows(month, day, *notes, **overrides):
    return [
        {"fetched_at": datetime(2026, month, day), "buyer_note": note, **overrides}
        for note in notes
    ]


def test_rows_are_scanned_once_to_compare_and_once_to_write(spark, inputs, output):
    read_count = spark.sparkContext.accumulator(0)

    @udf
    def count_reads(value):
        read_count.add(1)
        return value

    orders_df = read_input(
        spark,
        inputs(video_orders=make_fetched_rows(9, 1, "a", "b", "c")),
        "video_orders",
    )
    ingest_fetches(
        OutputFolder(spark, str(output)),
        orders_df.withColumn("buyer_note", count_reads("buyer_note")),
    )
    assert read_published_column(output / "video_orders", "buyer_note") == [
        "a",
        "b",
        "c",
    ]
    assert read_count.value == 2 * 3


def test_correction_moves_file_to_new_partition_without_temp_copy_of_rows(
    spark, inputs, output, written_columns
):
    folder = inputs(
        video_orders=make_fetched_rows(7, 1, "kept", file_name="july.csv")
        + make_fetched_rows(8, 1, "a", "b")
    )
    corrected_file_landing(spark, folder, str(output), runs=1)
    july_files = list_part_files(output / "video_orders/fetched=2026-07")
    inputs.add(
        folder,
        video_orders=make_fetched_rows(9, 1, "kept", file_name="july.csv")
        + make_fetched_rows(9, 1, "c"),
    )
    corrected_file_landing(spark, folder, str(output), runs=1)
    assert read_published_column(output / "video_orders", "buyer_note") == ["c", "kept"]
    assert list_published_folders(output / "video_orders") == [
        "fetched=2026-07",
        "fetched=2026-09",
    ]
    assert list_part_files(output / "video_orders/fetched=2026-07") == july_files
    assert "fingerprint" in written_columns and "buyer_note" not in written_columns


def test_handles_null_keys_duplicate_ids_and_empty_values(spark, inputs, output):
    rows = (
        make_fetched_rows(9, 1, "a", "a", row_id=7)
        + make_fetched_rows(9, 2, "a", "a")
        + make_fetched_rows(9, 8, None)
        + make_fetched_rows(9, 9, "", row_id=None)
    )
    rows += make_fetched_rows(9, 7, "no shop", shop=None) + make_fetched_rows(
        9, 7, "no time", fetched_at=None
    )
    result_df = corrected_file_landing(spark, inputs(video_orders=rows), str(output))
    assert values(
        result_df,
        F.day("fetched_at"),
        "action",
        "row_count",
        "rows_replaced",
        "rows_stored",
    ) == [
        (1, "new", 2, 0, 0),
        (2, "unchanged", 2, 0, 0),
        (7, "new", 1, 0, 0),
        (8, "replaced", 1, 2, 0),
        (9, "replaced", 1, 1, 1),
    ]
    assert read_published_column(output / "video_orders", "buyer_note") == [""]
