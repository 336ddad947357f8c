"""Tests for reading raw files and tables with schema drift."""

import csv
import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.types import DateType

from tests.support import (
    list_published_folders,
    list_part_files,
    physical_plan,
    read_published_csv,
    read_input_rows,
    values,
    write,
    write_part,
)
from tradeloom.errors import InputError
from tradeloom.plans.landing import land_arrivals, land_inputs
from tradeloom.plans.masters import load_product_master
from tradeloom.plans.orders.ingest import order_report_ingest, build_orders_from_inputs
from tradeloom.sources.dialects import Dialect
from tradeloom.sources.drifted import read_with_schema_drift
from tradeloom.sources.inputs import read_input, find_unreadable_files
from tradeloom.sources.lines import filter_feed_lines
from tradeloom.sources.schemas import INPUT_SCHEMAS, ORDER_REPORT_COLUMNS
from tradeloom.streaming.upserts import stream_newest_window_upsert


def test_orders_from_csv_files_match_landed_table(spark, small, tmp_path):
    records_by_file = {}
    for row in read_input_rows(small, "order_reports"):
        records_by_file.setdefault(row["file_name"], []).append(
            [row[name] for name in ORDER_REPORT_COLUMNS]
        )
    assert any(
        "\n" in (cell or "")
        for records in records_by_file.values()
        for record in records
        for cell in record
    )
    for name, records in records_by_file.items():
        with write(tmp_path, f"order_reports/{name}", "").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows([ORDER_REPORT_COLUMNS, *records])
    write(tmp_path, "order_reports/narrow.csv", "a,b\nMPL_Pasarix,01/01/2026\n")
    write_part(tmp_path, "product_master", read_input_rows(small, "product_master"))

    csv_orders_df = order_report_ingest(spark, str(tmp_path))
    assert values(csv_orders_df.drop("row_id")) == values(
        build_orders_from_inputs(spark, small).drop("row_id")
    )
    assert values(find_unreadable_files(spark, str(tmp_path), "order_reports")) == [
        ("narrow.csv", "header has under 16 cells")
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    first_path = write(
        tmp_path,
        "shop_orders/Kedai Mall/a+b 100%.csv",
        "\N{BYTE ORDER MARK}Order Number,SKU,sku\r\nA1,x,ignored\r\n",
    )
    os.utime(
        first_path, (0, datetime(2026, 9, 6, 0, 30, tzinfo=timezone.utc).timestamp())
    )
    write(
        tmp_path,
        "shop_orders/Star/b.csv",
        '\nextra, sku ,order-number,buyer_note\n1,y,B1,"two\nlines"\n2,z\n',
    )
    # Synthetic bytes that are deliberately invalid UTF-8.
    write(tmp_path, "shop_orders/Star/damaged.csv", b"order_number\n\xff\xfe\n")

    orders_df = read_input(spark, str(tmp_path), "shop_orders")
    assert orders_df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in INPUT_SCHEMAS["shop_orders"]
    ]
    assert [
        row[1:]
        for row in values(
            orders_df,
            "row_id",
            "shop",
            "file_name",
            "order_number",
            "sku",
            "buyer_note",
        )
    ] == [
        ("Kedai Mall", "a+b 100%.csv", "A1", "x", None),
        ("Star", "b.csv", "B1", "y", "two\nlines"),
        ("Star", "b.csv", None, "z", None),
    ]
    assert values(orders_df.filter("sku = 'x'"), "exported_ts") == [
        datetime(2026, 9, 6, 0, 30)
    ]
    assert values(find_unreadable_files(spark, str(tmp_path), "shop_orders")) == [
        ("Star", "damaged.csv", "not UTF-8 text")
    ]


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "100",
        }
    )
    lines = ["" if n % 97 == 0 else f"line {n}" for n in range(3000)]
    for account in ("RA1", "RA2"):
        write(tmp_path, f"raw/export_lines/daily/{account}/a.csv", "\r\n".join(lines))
    write(tmp_path, "raw/master_sheets/city.csv", "City,Standard City\nbdg,Bandung\n")
    write(tmp_path, "raw/stored_files/inbox/unit1/a.zip", "content")

    assert land_inputs(spark, str(tmp_path / "raw"), str(tmp_path / "landed")) == [
        "master_sheets",
        "export_lines",
        "stored_files",
    ]
    landed_dir = str(tmp_path / "landed")
    sorted_rows = values(
        read_input(spark, landed_dir, "export_lines"),
        "line_id",
        "feed",
        "account",
        "line_text",
    )
    assert [row[1:] for row in sorted_rows] == [
        ("daily", account, line) for account in ("RA1", "RA2") for line in lines
    ]
    assert "PartitionFilters: [isnotnull(feed" in physical_plan(
        filter_feed_lines(read_input(spark, landed_dir, "export_lines"), "pivot")
    )
    assert values(
        read_input(spark, landed_dir, "master_sheets"), "sheet", "standard_city"
    ) == [("city", "Bandung")]
    assert values(
        read_input(spark, landed_dir, "stored_files"),
        "dataset",
        "size_bytes",
        "payload",
    ) == [("inbox", 7, b"content")]


def test_stream_reads_landed_table_partitioned_by_feed(spark, tmp_path):
    write(
        tmp_path,
        "raw/export_lines/daily/RA1/DAILY_SELLING_OUT_20260910_RA1.csv",
        "DATE|QTY\n2026-09-10|1\n",
    )
    write(
        tmp_path,
        "raw/export_lines/pivot/RA1/DAILY_SELLING_OUT_20260911_RA1.csv",
        "DATE|QTY\n2026-09-10|2\n",
    )
    land_inputs(spark, str(tmp_path / "raw"), str(tmp_path / "landed"))
    assert values(
        stream_newest_window_upsert(spark, str(tmp_path / "landed")), "line_text"
    ) == ["2026-09-10|1"]
    with pytest.raises(InputError, match="export_lines.parquet"):
        stream_newest_window_upsert(spark, str(tmp_path / "raw"))


def test_incremental_landing_is_idempotent_and_feeds_stream(spark, tmp_path, output):
    def land_and_stream(name, line):
        write(
            tmp_path,
            f"raw/export_lines/daily/RA 1/DAILY_SELLING_OUT_{name}.csv",
            f"DATE|QTY\n{line}\n",
        )
        land_arrivals(spark, raw_dir, landed_dir)
        return values(
            stream_newest_window_upsert(spark, landed_dir, str(output)),
            "account",
            "line_text",
        )

    raw_dir = str(tmp_path / "raw")
    landed_dir = str(tmp_path / "landed")
    assert land_and_stream("20260911_a", "2026-09-11|1") == [("RA 1", "2026-09-11|1")]
    assert land_and_stream("20260910_[1] 5%{a,b}*", "2026-09-10|2") == [
        ("RA 1", "2026-09-10|2"),
        ("RA 1", "2026-09-11|1"),
    ]
    files_before = list_part_files(tmp_path / "landed/export_lines.parquet")
    land_arrivals(spark, raw_dir, landed_dir)
    assert list_part_files(tmp_path / "landed/export_lines.parquet") == files_before
    sorted_rows = values(
        read_input(spark, landed_dir, "export_lines"), "line_id", "line_text"
    )
    assert [text for _, text in sorted_rows] == [
        "DATE|QTY",
        "2026-09-11|1",
        "DATE|QTY",
        "2026-09-10|2",
    ]

    land_inputs(spark, raw_dir, str(tmp_path / "whole"))
    with pytest.raises(InputError, match="landed whole"):
        land_arrivals(spark, raw_dir, str(tmp_path / "whole"))


def test_missing_input_raises_unless_optional(spark, tmp_path):
    with pytest.raises(InputError, match="ledger_rows"):
        read_input(spark, str(tmp_path), "ledger_rows")
    assert read_input(spark, str(tmp_path), "ledger_rows", optional=True).count() == 0


def test_schema_drift_union_is_independent_of_path_order(spark, tmp_path):
    queries = {
        "a": "SELECT 1 AS id, DATE '2026-01-01' AS sent, NULL AS note, 1 AS units, 7 AS code",
        "b": "SELECT 'x' AS note, TIMESTAMP_NTZ '2026-02-01 23:00:00' AS sent, 2L AS ID, 1.5D AS units, 'A' AS code",
        "c": "SELECT 3 AS id, true AS `new.flag`",
    }
    for name, query in queries.items():
        spark.sql(query).write.parquet(str(tmp_path / name))
    for order in ("abc", "cba"):
        union_df = read_with_schema_drift(
            spark, [str(tmp_path / name) for name in order], {"sent": DateType()}
        )
        assert union_df.columns == ["id", "sent", "note", "units", "code", "new.flag"]
        assert values(union_df) == [
            (1, date(2026, 1, 1), None, 1.0, "7", None),
            (2, date(2026, 2, 1), "x", 1.5, "A", None),
            (3, None, None, None, None, True),
        ]


def test_corrected_file_replaces_its_rows_and_unchanged_file_is_skipped(
    spark, tmp_path
):
    def land_orders(mtime, *order_numbers):
        path = write(
            tmp_path,
            "raw/shop_orders/Mall/a.csv",
            "\n".join(["order_number", *order_numbers]),
        )
        os.utime(path, (mtime, mtime))
        land_arrivals(spark, str(tmp_path / "raw"), str(tmp_path / "landed"))
        return values(
            read_input(spark, str(tmp_path / "landed"), "shop_orders"), "order_number"
        )

    write(tmp_path, "raw/shop_orders/Mall/b.csv", "order_number\nother")
    for name in "cd":
        # Synthetic bytes that are deliberately invalid UTF-8.
        write(tmp_path, f"raw/shop_orders/Mall/{name}.csv", b"\xff")
    assert land_orders(1, "1", "2") == land_orders(2, "1", "2") == ["1", "2", "other"]
    assert len(list_published_folders(tmp_path / "landed/shop_orders.parquet")) == 1
    assert land_orders(3, "3") == ["3", "other"]
    assert sorted(
        row["file_path"][-5:]
        for row in read_published_csv(tmp_path / "landed/left_out_files")
    ) == ["c.csv", "d.csv"]


def test_product_master_requires_correct_delimiter_and_encoding(spark, tmp_path):
    lines = [
        "NO;ItemName;type of item;BRAND",
        '7;" é;a ";;NA',
        "3;É;GIMMICK;None",
        '1;"É;A";x;x',
        "2; ;x;x",
    ]
    path = str(write(tmp_path, "master.csv", "\r\n".join(lines).encode("cp1252")))
    master_df = load_product_master(spark, path)
    assert values(master_df, "item_name", "row_id", "brand", "item_type") == [
        ("É", 3, "None", "GIMMICK"),
        ("É;A", 7, "NA", None),
    ]
    with pytest.raises(InputError, match="item_name"):
        load_product_master(spark, path, Dialect(",", "cp1252"))
    with pytest.raises(InputError, match="not UTF-8"):
        load_product_master(spark, path, Dialect(";"))
