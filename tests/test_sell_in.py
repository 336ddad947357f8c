"""Tests for the sell-in pipeline: selective partition overwrites and resuming after failure."""

import logging
import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    list_backups,
    list_published_folders,
    read_latest_report,
    list_part_files,
    read_published_column,
    read_published_csv,
    published_tables,
    read_input_rows,
    make_text_file_rows,
    values,
    drop_column_from_last_file,
)
from tradeloom.errors import CheckFailed
from tradeloom.plans.orders.recent import orders_sold_in
from tradeloom.plans.sell_in import daily_run
from tradeloom.plans.sell_in.base import sell_in_base
from tradeloom.plans.sell_in.comparison import sell_in_vs_production
from tradeloom.plans.sell_in.daily_run import (
    daily_sell_in_run,
    promote,
    validate_drafts,
)
from tradeloom.plans.sell_in.deliveries import deliveries_net_returns
from tradeloom.plans.sell_in.monthly import monthly_sell_in
from tradeloom.plans.sell_in.primary import combined_channel_sales, primary_sales_stack
from tradeloom.sinks.outputs import OutputFolder, Table

NOW = datetime(2026, 9, 25, 12)
CHANNELS = [{"sheet": "channel", "sales_type": "PASARIX", "channel_group": "ONLINE"}]


def make_stock_issue(day, quantity, sales_type="Event"):
    return {
        "sheet": "stock_issue",
        "sent_on": day,
        "quantity": str(quantity),
        "sales_type": sales_type,
        "item_name": "soap",
    }


@pytest.fixture
def day_of_sales(inputs):
    return inputs(
        ledger_rows=[make_stock_issue("2026-09-01", 5)],
        order_reports=[
            {
                "marketplace": "MPL_Pasarix",
                "delivery_date": "02/09/2026",
                "order_status": "delivered",
                "ordered_quantity": "2",
            }
        ],
        master_sheets=CHANNELS,
        export_lines=make_text_file_rows(
            "order_city", "order_number.csv", "Order Number", "A1"
        ),
    )


TOTALS = [
    ("combined", "2026-09", 3, 9),
    ("geography", "none", 1, 0),
    ("orders", "2026-09", 1, 2),
    ("primary", "2026-09", 2, 7),
]


def test_closed_year_deliveries_are_not_overwritten(spark, inputs, output):
    def run_job(*days, quantity):
        rows = [
            {
                "sheet": "delivery",
                "created_on": day,
                "do_number": day,
                "item_name": "a",
                "sales_type": "x",
                "quantity": quantity,
            }
            for day in days
        ]
        return values(
            deliveries_net_returns(spark, inputs(ledger_rows=rows), str(output)),
            "created_on",
            "quantity",
        )

    assert run_job("2025-12-31", "2026-01-01", "?", quantity="1") == [
        (None, 1),
        (date(2025, 12, 31), 1),
        (date(2026, 1, 1), 1),
    ]
    assert run_job("2025-12-31", "2026-01-01", quantity="1,200") == [
        (date(2025, 12, 31), 1),
        (date(2026, 1, 1), 1200),
    ]


def test_duplicate_master_keys_cause_join_fanout_and_log_warning(spark, inputs, caplog):
    products = [{"item_name": name} for name in ("Soap", "Soap", "SOAP")]
    assert (
        sell_in_base(
            spark,
            inputs(
                ledger_rows=[make_stock_issue("2026-09-01", 1)], product_master=products
            ),
        ).count()
        == 2
    )
    assert "1 repeated key(s) in the product master" in caplog.text


def test_overwrites_entire_selected_month_and_preserves_others(
    spark, inputs, output, caplog
):
    initial_dir = inputs(
        ledger_rows=[
            make_stock_issue("2026-08-31", 1),
            make_stock_issue("2026-09-01", 2),
        ],
        master_sheets=CHANNELS,
    )
    updated_dir = inputs(
        ledger_rows=[
            make_stock_issue("2026-08-31", 9),
            make_stock_issue("2026-09-10", 3, "Pasarix"),
            make_stock_issue("2026-09-21", 4, "Pasarix"),
        ],
        master_sheets=CHANNELS,
    )
    with caplog.at_level(logging.INFO, "tradeloom"):
        monthly_sell_in(spark, initial_dir, str(output), dry_run=True)
    assert (
        '{"2026-08 Offline": 1, "2026-09 Offline": 1}' in caplog.text
        and not output.exists()
    )

    monthly_sell_in(spark, initial_dir, str(output), months="prev,current")
    august_dir = output / "monthly_sell_in/month=2026-08"
    september_dir = output / "monthly_sell_in/month=2026-09"
    august_files = list_part_files(august_dir)
    rebuilt_df = monthly_sell_in(
        spark, updated_dir, str(output), months="2026-09", split_days=[10, 20]
    )
    assert values(rebuilt_df, "slice_name", "quantity") == [
        ("Online (1)", 3),
        ("Online (3)", 4),
    ]
    assert list_published_folders(september_dir) == [
        "slice=Offline",
        "slice=Online (1)",
        "slice=Online (2)",
        "slice=Online (3)",
    ]
    assert (
        read_published_csv(september_dir / "slice=Offline") == []
        and list_part_files(august_dir) == august_files
    )
    assert [
        row["quantity"]
        for row in read_published_csv(list_backups(output / "monthly_sell_in"))
    ] == ["2"]


def test_unions_history_with_schema_drift_and_rebuilds_only_selected_months(
    spark, inputs, output
):
    def write_partition(month, slice_name, content):
        partition_dir = output / f"monthly_sell_in/month={month}/slice={slice_name}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "sales.csv").write_text(content)

    write_partition(
        "2025-01",
        "Offline",
        "Quantity,Sent On,Retired Column,City\n12.0,2025-01-05,x,NA\n",
    )
    write_partition("2025-01", "Online (1)", "quantity,sent_on\n")
    write_partition("2025-01", "Online (2)", "")
    write_partition(
        "2026-09", "Offline", "sales_month,brand,quantity\n2026-09-01,ZELVANI,\n"
    )
    primary_df = primary_sales_stack(spark, inputs(), str(output))
    assert values(primary_df, "sales_month", "city", "brand", "quantity") == [
        (date(2025, 1, 1), "NA", "", 12),
        (date(2026, 9, 1), "", "ZELVANI", 0),
    ]

    history_files = list_part_files(output / "primary/month=2025-01")
    write_partition("2025-01", "Offline", "quantity,sent_on\n99,2025-01-05\n")
    write_partition("2026-09", "Offline", "sales_month,quantity\n2026-09-01,7\n")
    assert values(primary_sales_stack(spark, inputs(), str(output)), "quantity") == [
        7,
        12,
    ]
    assert list_part_files(output / "primary/month=2025-01") == history_files


def test_daily_run_resumes_from_failed_step(
    spark, inputs, day_of_sales, output, monkeypatch
):
    def simulate_failure(*_):
        raise ConnectionError

    def promote_until_primary(draft, *args):
        return (
            simulate_failure()
            if draft.table.name == "primary"
            else promote(draft, *args)
        )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily_run, "combined_rows", simulate_failure)
        daily_sell_in_run(spark, day_of_sales, str(output))
    assert published_tables(output) == []

    for completed_step in (
        "orders_sold_in",
        "geography_from_inputs",
        "offline_sales_of",
        "primary_rows",
    ):
        monkeypatch.setattr(daily_run, completed_step, simulate_failure)
    assert (
        values(daily_sell_in_run(spark, day_of_sales, str(output), dry_run=True))
        == TOTALS
    )
    assert published_tables(output) == []
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily_run, "promote", promote_until_primary)
        daily_sell_in_run(spark, day_of_sales, str(output))
    for _ in range(2):
        assert (
            values(daily_sell_in_run(spark, day_of_sales, str(output), strict=True))
            == TOTALS
        )

    assert combined_channel_sales(spark, inputs(), str(output)).count() == 3
    assert read_latest_report(output, "combined_channel_sales") == {"rows_written": 3}


def test_daily_run_does_not_rewrite_unselected_months(spark, inputs, output):
    def make_sales_inputs(units, *days):
        base_order = {
            "marketplace": "MPL_Pasarix",
            "order_status": "delivered",
            "ordered_quantity": str(units),
        }
        cities = make_text_file_rows(
            "order_city", "order_number.csv", "Order Number", "A1"
        )
        reports = [{**base_order, "delivery_date": day} for day in days]
        return inputs(
            order_reports=reports, master_sheets=CHANNELS, export_lines=cities
        )

    daily_sell_in_run(
        spark,
        make_sales_inputs(1, "01/07/2026", "01/08/2026", "01/09/2026"),
        str(output),
    )
    july_files = {
        name: list_part_files(output / name / "month=2026-07")
        for name in ("orders", "primary", "combined")
    }
    corrected_dir = make_sales_inputs(10, "01/07/2026", "01/09/2026")
    for _ in range(2):
        totals_df = daily_sell_in_run(
            spark, corrected_dir, str(output), months="prev,current", strict=True
        )
    assert values(
        totals_df.filter("table_name = 'combined'"), "sales_month", "quantity"
    ) == [
        ("2026-07", 2),
        ("2026-09", 20),
    ]
    assert all(
        files and list_part_files(output / name / "month=2026-07") == files
        for name, files in july_files.items()
    )

    comparison_df = sell_in_vs_production(spark, corrected_dir, str(output))
    assert values(
        comparison_df, "sales_month", "draft_quantity", "production_quantity", "verdict"
    ) == [
        (date(2026, 7, 1), 10, 1, "DIFF"),
        (date(2026, 9, 1), 10, 10, "MATCH"),
    ]
    assert (
        sell_in_vs_production(
            spark, corrected_dir, str(output), months="current", strict=True
        ).count()
        == 1
    )


def test_dropped_column_blocks_promotion_of_all_tables(spark, day_of_sales, output):
    spark.sql("SELECT 'A1' AS order_number, 'x' AS courier").write.parquet(
        str(output / "geography")
    )
    with pytest.raises(CheckFailed, match="geography: column courier would be dropped"):
        daily_sell_in_run(spark, day_of_sales, str(output), strict=True)
    assert published_tables(output) == []


def test_validation_reports_missing_drafts_and_unexpected_columns(spark, output):
    table = Table(OutputFolder(spark, str(output)), "orders")
    table.replace(spark.range(1))
    extra_column_draft = table.stage(
        spark.range(1).selectExpr("id", "1 AS delivered_on")
    )
    assert validate_drafts([extra_column_draft], ["delivered_on"]) == []
    assert validate_drafts([extra_column_draft, table.draft()], []) == [
        "orders: column delivered_on would be added",
        "orders: there is no draft",
    ]


def test_production_is_backed_up_at_most_once_in_twenty_hours(spark, output):
    table = Table(OutputFolder(spark, str(output)), "orders")
    for hour in (0, 1, 2, 20, 21, 22):
        promote(table.stage(spark.range(hour, hour + 1)), NOW + timedelta(hours=hour))
    assert read_published_column(list_backups(output / "orders"), "id") == [0, 20]
    assert read_published_column(output / "orders", "id") == [22]


def test_changed_inputs_trigger_rebuild_and_invalid_orders_leave_production_unchanged(
    spark, inputs, day_of_sales, output
):
    daily_sell_in_run(spark, day_of_sales, str(output), dry_run=True)
    inputs.add(
        day_of_sales,
        order_reports=[{"marketplace": "WEB_Manual", "ordered_quantity": "4"}],
    )
    totals = values(daily_sell_in_run(spark, day_of_sales, str(output), strict=True))
    assert ("orders", "none", 1, 4) in totals

    with pytest.raises(CheckFailed, match="orders: no row remains"):
        daily_sell_in_run(
            spark,
            inputs(export_lines=read_input_rows(day_of_sales, "export_lines")),
            str(output),
            strict=True,
        )
    with pytest.raises(CheckFailed, match="ordered_quantity"):
        daily_sell_in_run(
            spark,
            drop_column_from_last_file(inputs(), "order_reports", "ordered_quantity"),
            str(output),
            strict=True,
        )
    drop_column_from_last_file(day_of_sales, "order_reports", "ordered_quantity")
    assert values(daily_sell_in_run(spark, day_of_sales, str(output))) == totals


def test_recent_orders_scan_skips_older_files(spark, inputs, output):
    def make_report_row(file_name, day, marketplace="WEB_Manual"):
        return {
            "file_name": file_name,
            "marketplace": marketplace,
            "delivery_date": day,
        }

    def get_september_file_names():
        return values(
            orders_sold_in(
                spark, input_dir, OutputFolder(spark, str(output)), [date(2026, 9, 1)]
            ),
            "file_name",
        )

    input_dir = inputs(
        order_reports=[make_report_row("split", "01/08/2026", "Elsewhere")]
    )
    inputs.add(input_dir, order_reports=[make_report_row("july", "01/07/2026")])
    inputs.add(
        input_dir,
        order_reports=[
            make_report_row("split", "01/09/2026"),
            make_report_row("sound", "02/09/2026"),
        ],
    )
    august_file, july_file, _ = list_part_files(
        Path(input_dir) / "order_reports.parquet"
    )
    for mtime, path in enumerate([july_file, august_file], 1):
        os.utime(path, (mtime, mtime))
    assert get_september_file_names() == ["SOUND"]

    # Deliberately corrupt this file so that any attempt to read it fails.
    july_file.write_text("no Parquet")
    os.utime(july_file, (1, 1))
    inputs.add(input_dir, order_reports=[make_report_row("late", "03/09/2026")])
    assert get_september_file_names() == ["LATE", "SOUND"]


def test_monthly_sell_in_reads_only_required_delivery_partitions(
    spark, inputs, output, tmp_path
):
    def make_delivery_row(day, quantity):
        fields = {
            "sales_type": "x",
            "customer_name": "a",
            "item_name": "a",
            "quantity": quantity,
        }
        return {
            "sheet": "delivery",
            "created_on": day,
            "sent_on": day,
            "do_number": day,
            **fields,
        }

    frozen_dir = str(tmp_path / "2024")
    spark.sql(
        "SELECT DATE '2024-05-01' AS sent_on, 'A' AS customer_name, 7 AS quantity"
    ).write.parquet(frozen_dir)
    initial_dir = inputs(
        ledger_rows=[
            make_delivery_row("2025-12-31", "1"),
            make_delivery_row("2026-09-01", "2"),
        ]
    )
    deliveries_net_returns(spark, initial_dir, str(output), frozen=[frozen_dir])
    updated_dir = inputs(
        ledger_rows=[
            make_delivery_row("2025-12-31", "100"),
            make_delivery_row("2026-09-01", "200"),
        ]
    )
    deliveries_net_returns(spark, updated_dir, str(output))
    # Deliberately corrupt this partition so that any attempt to read it fails.
    for path in list_part_files(output / "deliveries/origin=rebuilt/year=2026"):
        path.write_text("no Parquet")
    assert values(
        monthly_sell_in(spark, updated_dir, str(output), months="2024-05,2025-12"),
        "quantity",
    ) == [1, 7]
