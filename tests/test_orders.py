"""Tests for the warehouse order report and shop export jobs."""

import csv
import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    list_published_folders,
    list_part_files,
    read_published_column,
    read_published_csv,
    read_published_text,
    make_text_file_rows,
    values,
    write,
)
from tradeloom.errors import CheckFailed, InputError
from tradeloom.plans.orders.filing import order_report_naming, quarter_scope_scan
from tradeloom.plans.orders.geography import order_geography, unmatched_cities_worklist
from tradeloom.plans.orders.ingest import ORDER_SCHEMA, order_report_ingest
from tradeloom.plans.orders.marketplace import marketplace_month_orders
from tradeloom.plans.orders.raw_records import multiline_csv_records, order_csv_ingest
from tradeloom.plans.orders.totals import (
    approx_delivery_lead_times,
    reporting_period_totals,
)
from tradeloom.plans.shops.build import shop_orders_build, video_shop_orders_build
from tradeloom.plans.shops.checks import superseded_shop_exports
from tradeloom.sources.schemas import ORDER_REPORT_COLUMNS


def order(day="05/08/2026", **overrides):
    return {
        "marketplace": "MPL_Pasarix",
        "order_date": day,
        "order_status": "delivered",
        "ordered_quantity": "2",
        **overrides,
    }


def test_ingest_quarantines_entire_rejected_file_and_is_idempotent(
    spark, inputs, output
):
    rejected_rows = [
        order(file_name="bad.csv"),
        order(file_name="bad.csv", marketplace="mpl_pasarix"),
    ]
    input_dir = inputs(
        order_reports=[
            order(),
            order(marketplace="INT_Move"),
            order(marketplace=" "),
            *rejected_rows,
        ]
    )
    for _ in range(2):
        assert values(order_report_ingest(spark, input_dir, str(output)), "row_id") == [
            1
        ]
    assert read_published_column(output / "orders", "row_id") == [1]
    assert (
        read_published_column(output / "order_quarantine", "reason")
        == ["1 row(s) name an unknown marketplace, first 'mpl_pasarix'"] * 2
    )
    assert all(
        path.name.endswith(".zstd.parquet")
        for path in list_part_files(output / "orders")
    )

    assert (
        order_report_ingest(
            spark, inputs(order_reports=rejected_rows), str(output)
        ).count()
        == 0
    )
    assert read_published_column(output / "orders", "row_id") == [1]


def test_monthly_orders_read_only_requested_partition(spark, inputs, output):
    input_dir = inputs(
        order_reports=[order(), order(dispatch_date="01/09/2026"), order("02/09/2026")]
    )
    order_report_ingest(spark, input_dir, str(output))
    september_df = marketplace_month_orders(
        spark, input_dir, str(output), months="current"
    )
    assert values(september_df, "row_id") == [2, 3]
    assert not any(
        "month=2026-08" in path or "order_reports" in path
        for path in september_df.inputFiles()
    )
    assert values(
        marketplace_month_orders(spark, input_dir, months="2026-09"), "row_id"
    ) == [2, 3]


def test_rejects_order_table_missing_sent_on_column(spark, inputs, output):
    spark.createDataFrame([], ORDER_SCHEMA).drop("sent_on").write.parquet(
        str(output / "orders/month=2026-09")
    )
    with pytest.raises(InputError, match="lacks the column.*sent_on"):
        marketplace_month_orders(spark, inputs(), str(output))


def test_quarter_scan_reads_only_files_in_quarter_and_ten_day_lookback(
    spark, inputs, output
):
    dates = {
        "a": "20/12/2025",
        "b": "21/12/2025",
        "d": "31/03/2026",
        "c": "25/03/2026",
        "e": "01/04/2026",
        "f": "",
    }
    input_dir = inputs(
        order_reports=[order(day, file_name=name) for name, day in dates.items()]
    )
    assert (
        dict(
            values(order_report_naming(spark, input_dir), "file_name", "standard_name")
        )["f"]
        is None
    )
    quarter_df = quarter_scope_scan(spark, input_dir, str(output), quarter="2026Q1")
    assert values(quarter_df, "standard_name", "order_date") == [
        ("Orders 25 12 Dec (3) - Order Report", "21/12/2025"),
        ("Orders 26 03 Mar (3) - Order Report", "25/03/2026"),
        ("Orders 26 03 Mar (3) - Order Report_1", "31/03/2026"),
    ]
    assert len(quarter_df.inputFiles()) == 3
    assert (
        quarter_scope_scan(
            spark, inputs(), str(output), quarter="2026Q2", refile=False
        ).count()
        == 3
    )


def test_geography_publishes_unmatched_cities_worklist(spark, inputs, output):
    lines = make_text_file_rows(
        "order_city",
        "order_number.csv",
        "CITY,Order Number",
        " Bdg ,A1",
        "Nowhere,A2",
        "N/A,A3",
    )
    cities = [
        {"sheet": "city", "city": city, "standard_city": "Bandung"}
        for city in ("Bdg", None)
    ]
    geography_df = order_geography(
        spark, inputs(export_lines=lines, master_sheets=cities), str(output)
    )
    assert values(geography_df, "order_number", "standard_city") == [
        ("A1", "Bandung"),
        ("A2", "-"),
        ("A3", "Bandung"),
    ]
    assert (
        read_published_text(output / "unmatched_cities")
        == "province,city,row_count,work_rank\n,Nowhere,1,1\n"
    )

    unmatched_cities_worklist(
        spark, inputs(export_lines=lines[:2], master_sheets=cities), str(output)
    )
    assert (
        read_published_text(output / "unmatched_cities")
        == "province,city,row_count,work_rank\n"
    )


def test_geography_raises_on_missing_files_or_master_columns(spark, inputs, tmp_path):
    with pytest.raises(InputError, match="no order_city file"):
        order_geography(
            spark,
            inputs(
                export_lines=make_text_file_rows("order_city", "scratch.csv", "City")
            ),
        )
    inputs.add(
        str(tmp_path),
        export_lines=make_text_file_rows("order_city", "order_number.csv", "City"),
    )
    spark.sql("SELECT 1L AS row_id, 'city' AS sheet, 'a' AS city").write.parquet(
        str(tmp_path / "master_sheets.parquet")
    )
    with pytest.raises(InputError, match="province, .*standard_city"):
        order_geography(spark, str(tmp_path))


def test_unclosed_quote_ends_at_file_boundary(spark, inputs, output):
    header = ",".join(ORDER_REPORT_COLUMNS)
    lines = [
        *make_text_file_rows("order_csv", "a.csv", header, 'm,,"cut', "", "off"),
        *make_text_file_rows("order_csv", "b.csv", "", header, "m,,whole"),
        *make_text_file_rows("order_csv", "narrow.csv", "a,b", "m,,lost"),
    ]
    records_df = multiline_csv_records(spark, inputs(export_lines=lines), str(output))
    assert values(records_df, "order_number", "line_count", "item_name") == [
        ("cut  off", 3, None),
        ("whole", 1, None),
    ]
    assert [
        row["file_name"] for row in read_published_csv(output / "narrow_order_files")
    ] == ["narrow.csv"]


def test_raw_csv_ingest_matches_parsed_report_ingest(spark, inputs, tmp_path):
    rows = [
        order(customer_name='Ana "Kak"\n\nDewi, S.E.', unit_price="9.9"),
        order(marketplace="INT"),
        order("x"),
    ]
    with (tmp_path / "report.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, ORDER_REPORT_COLUMNS)
        writer.writeheader()
        writer.writerows(rows)
    raw_lines = (tmp_path / "report.csv").read_text().splitlines()
    lines = [
        *make_text_file_rows("order_csv", "r.csv", *raw_lines, account="W1"),
        *make_text_file_rows("order_csv", "r.csv", *raw_lines, "Unknown"),
    ]
    input_dir = inputs(
        export_lines=lines,
        order_reports=[{**row, "file_name": "W1/r.csv"} for row in rows],
    )
    csv_orders = values(order_csv_ingest(spark, input_dir).drop("row_id"))
    assert len(csv_orders) == 2 and csv_orders == values(
        order_report_ingest(spark, input_dir).drop("row_id")
    )


def test_reporting_periods_use_as_of_date_across_year_boundary(spark, inputs):
    input_dir = inputs(order_reports=[order("31/12/2026"), order("01/01/2027")])
    totals_df = reporting_period_totals(
        spark, input_dir, as_of=date(2027, 1, 2), since=date(2026, 12, 15)
    )
    assert values(
        totals_df, "period_kind", "period_start", "is_partial", "quantity"
    ) == [
        ("month_to_date", date(2026, 12, 1), False, 2),
        ("previous_month", date(2026, 11, 1), False, 0),
        ("ten_day", date(2026, 12, 21), False, 2),
        ("trailing", date(2026, 11, 17), False, 2),
    ]


def test_approx_lead_time_quantiles_are_within_rank_tolerance(spark, inputs):
    rng = random.Random(6)
    start = datetime(2026, 9, 1)
    seconds_by_marketplace = {
        "A": [int(rng.expovariate(1e-5)) - 9000 for _ in range(30_000)],
        "": [7200],
    }
    rows = [
        order(
            "01/09/2026",
            marketplace=marketplace.lower() or None,
            delivery_date=f"{start + timedelta(seconds=lead_time):%d/%m/%Y %H:%M:%S}",
        )
        for marketplace, lead_times in seconds_by_marketplace.items()
        for lead_time in lead_times
    ]
    input_dir = inputs(order_reports=[order(marketplace="undelivered"), *rows[::2]])
    inputs.add(input_dir, order_reports=rows[1::2])
    estimates = values(approx_delivery_lead_times(spark, input_dir))
    assert [row[:3] for row in estimates] == [
        ("", date(2026, 9, 1), 1),
        ("A", date(2026, 9, 1), 30_000),
    ]
    for marketplace, _, count, *quantiles in estimates:
        hours = sorted(
            max(lead_time, 0) / 3600
            for lead_time in seconds_by_marketplace[marketplace]
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(hours, estimate) + 1, bisect_right(hours, estimate) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_more_than_five_unreadable_shop_files_block_publishing(spark, tmp_path, output):
    shop_dir = tmp_path / "shop_orders/KedaiMall"
    shop_dir.mkdir(parents=True)
    for name in ("may.csv", "may-Desk 7.csv", "~$may.csv"):
        (shop_dir / name).write_text(
            "order_number,ordered_qty\nA1,12.000\norder_number,ordered_qty\n"
        )
    # These bytes are deliberately invalid UTF-8.
    for index in range(5):
        (shop_dir / f"damaged{index}.csv").write_bytes(b"\xff\xfe")
    orders_df = shop_orders_build(spark, str(tmp_path), str(output), strict=True)
    assert values(orders_df, "order_number", "ordered_qty", "warehouse_name") == [
        ("A1", 12000, "")
    ]
    reasons = sorted(
        row["reason"] for row in read_published_csv(output / "skipped_shop_files")
    )
    assert reasons == ["conflict copy", "lock file", *["not UTF-8 text"] * 5]

    (shop_dir / "damaged5.csv").write_bytes(b"\xff\xfe")
    (shop_dir / "june.csv").write_text("order_number\nA2\n")
    with pytest.raises(CheckFailed, match="6 files are unreadable"):
        shop_orders_build(spark, str(tmp_path), str(output), strict=True)
    assert read_published_column(output / "shop_orders", "order_number") == ["A1"]


def test_refetch_upserts_recent_orders_without_rewriting_older_partitions(
    spark, inputs, output
):
    def make_export_row(order_number, created_date, status, export_day):
        return {
            "order_number": order_number,
            "created_at": f"{created_date} 10:00",
            "order_status": status,
            "exported_ts": datetime(2026, 9, export_day),
        }

    input_dir = inputs(
        shop_orders=[
            make_export_row("old", "2026-07-31", "Completed", 1),
            make_export_row("new", "2026-08-20", "Shipping", 1),
        ]
    )
    video_shop_orders_build(spark, input_dir, str(output))
    july_files = list_part_files(output / "video_shop_orders/month=2026-07")
    inputs.add(
        input_dir,
        shop_orders=[
            make_export_row("new", "2026-08-20", "Completed", 24),
            make_export_row("newer", "2026-09-23", "Shipping", 24),
        ],
    )
    orders_df = video_shop_orders_build(spark, input_dir, str(output))
    assert values(orders_df, "order_number", "order_status") == [
        ("new", "Completed"),
        ("newer", "Shipping"),
        ("old", "Completed"),
    ]
    assert list_part_files(output / "video_shop_orders/month=2026-07") == july_files
    assert list_published_folders(output / "video_shop_orders") == [
        "month=2026-07",
        "month=2026-08",
        "month=2026-09",
    ]


def test_longer_export_supersedes_only_same_shop_and_month(spark, inputs):
    expected = [
        ("KedaiMall", "Order.all.20260801_20260831.csv", "current"),
        ("KedaiMall", "Order.all.20260901_20260923.csv", "superseded"),
        ("KedaiMall", "Order.all.20260901_20260924_part_1.csv", "current"),
        ("KedaiMall", "Order.all.20260901_20260924_part_2.csv", "current"),
        ("KedaiMall", "Order.all.20260901_20260931.csv", "unnamed"),
        ("KedaiStar", "Order.all.20260901_20260923.csv", "current"),
    ]
    input_dir = inputs(
        shop_orders=[{"shop": shop, "file_name": name} for shop, name, _ in expected]
    )
    assert (
        values(
            superseded_shop_exports(spark, input_dir), "shop", "file_name", "verdict"
        )
        == expected
    )


def test_ingest_rebuilds_only_selected_months(spark, inputs, output):
    order_report_ingest(
        spark,
        inputs(order_reports=[order(f"05/{month:02d}/2026") for month in (7, 8, 9)]),
        str(output),
    )
    july_files = list_part_files(output / "orders/month=2026-07")
    corrected_dir = inputs(
        order_reports=[
            order(f"05/{month:02d}/2026", ordered_quantity="9") for month in (7, 9)
        ]
    )
    order_report_ingest(spark, corrected_dir, str(output), months="prev,current")
    assert read_published_column(output / "orders", "ordered_quantity") == [2, 9]
    assert list_part_files(output / "orders/month=2026-07") == july_files


def test_deduplicates_order_across_month_partitions(spark, inputs, output):
    def make_export_row(export_day, created_at):
        return {
            "order_number": "A",
            "created_at": created_at,
            "exported_ts": datetime(2026, 9, export_day),
        }

    input_dir = inputs(
        shop_orders=[make_export_row(1, "-"), make_export_row(2, "2026-02-01 10:00")]
    )
    video_shop_orders_build(spark, input_dir, str(output))
    original_files = list_part_files(output / "video_shop_orders")
    assert values(
        video_shop_orders_build(spark, input_dir, str(output)), "created_at"
    ) == [date(2026, 2, 1)]
    assert list_part_files(output / "video_shop_orders") == original_files
    inputs.add(input_dir, shop_orders=[make_export_row(3, "2026-01-31 10:00")])
    assert values(
        video_shop_orders_build(spark, input_dir, str(output)), "created_at"
    ) == [date(2026, 1, 31)]


def test_quarantines_unreadable_raw_reports(spark, output, tmp_path):
    report = (
        ",".join(ORDER_REPORT_COLUMNS) + "\nMPL_Pasarix,05/08/2026,A1,1,Crème; 50€\n"
    )
    write(tmp_path, "order_reports/sound.csv", report)
    write(tmp_path, "order_reports/western.csv", report.encode("cp1252"))
    write(tmp_path, "order_reports/narrow.csv", "a,b\n1,2\n")
    write(tmp_path, "order_reports/book.xlsx", "any content")
    write(
        tmp_path,
        "product_master/_dialect.json",
        '{"delimiter": ";", "encoding": "windows-1252"}',
    )
    write(
        tmp_path,
        "product_master/a.csv",
        'No;Item Name;Brand\r\n1;"crème; 50€";Œil, Inc\r\n'.encode("cp1252"),
    )
    assert values(order_report_ingest(spark, str(tmp_path), str(output)), "brand") == [
        "Œil, Inc"
    ]
    assert read_published_column(output / "order_quarantine", "file_name") == [
        "book.xlsx",
        "narrow.csv",
        "western.csv",
    ]


def test_csv_ingest_reports_rejected_files(spark, inputs, output):
    lines = make_text_file_rows("order_csv", "narrow.csv", "a,b", "1,2")
    lines += make_text_file_rows(
        "order_csv", "other.csv", ",".join(ORDER_REPORT_COLUMNS), "Elsewhere"
    )
    assert order_csv_ingest(spark, inputs(export_lines=lines), str(output)).isEmpty()
    rejected_files = read_published_csv(output / "rejected_order_files")
    assert sorted(row["file_name"] for row in rejected_files) == [
        "RA1/narrow.csv",
        "RA1/other.csv",
    ]
