"""Tests for the jobs that process ERP exports."""

import json
import re
from datetime import datetime

import pytest

from tests.support import (
    list_backups,
    list_published_folders,
    read_latest_report,
    list_part_files,
    physical_plan,
    read_published_column,
    read_published_csv,
    published_tables,
    read_published_text,
    make_text_file_rows,
    values,
)
from tradeloom.errors import InputError
from tradeloom.plans.erp import quarter_report
from tradeloom.plans.erp.api import canonical_csv_export, erp_api_export
from tradeloom.plans.erp.customers import (
    unmatched_customers_alerts,
    unmatched_customers_worklist,
)
from tradeloom.plans.erp.flat_export import erp_flat_report, erp_staging_clean
from tradeloom.plans.erp.pivot import erp_pivot_export, erp_pivot_unnest
from tradeloom.plans.erp.quarter_report import (
    REPORT_SCHEMA,
    erp_master_backfill,
    erp_quarter_report,
)

AUGUST = datetime(2026, 8, 3)


def line(ordered_at=AUGUST, **overrides):
    return {
        "ordered_at": ordered_at,
        "level1": "Offline GT",
        "order_status": "Sales Done",
        "item_name": "[8] Soap",
        **overrides,
    }


def make_pivot_file(quarter, day):
    labels = [
        day,
        "Offline GT",
        "Shop",
        "State",
        "City",
        "Toko A",
        "Group",
        "Seller",
        "SO1",
        "Sales Done",
        "[8] Soap",
    ]
    outline = [
        " " * 5 * depth + f"{label}|5|1|4|0|4" for depth, label in enumerate(labels, 1)
    ]
    return make_text_file_rows(
        "pivot", f"Sales {quarter}.txt", "|Total", "|All", "|Qty", *outline
    )


SENT_ORDER = [{"order_ref": "SO1", "effective_at": AUGUST, "address": "Jl. A\n1"}]


def test_api_export_partitions_by_quarter_and_quarantines_malformed_lines(
    spark, inputs, output
):
    records = [
        json.dumps({"name": name, "date_order": timestamp})
        for name, timestamp in [
            ("a", "2026-06-30 16:59:59"),
            ("b", "2026-06-30 17:00:00"),
        ]
    ]
    # The last line is intentionally truncated.
    folder = inputs(
        export_lines=make_text_file_rows(
            "erp_api", "page.jsonl", *records, '{"name": "c'
        )
    )
    assert values(
        erp_api_export(spark, folder, str(output), quarters="2026Q1..previous"),
        "order_ref",
    ) == ["a"]
    assert values(
        erp_api_export(spark, folder, str(output), quarters="current"), "order_ref"
    ) == ["b"]
    assert list_published_folders(output / "erp_api_orders") == [
        "quarter=2026Q1",
        "quarter=2026Q2",
        "quarter=2026Q3",
    ]
    assert read_published_column(output / "erp_api_quarantine", "line_text") == [
        '{"name": "c'
    ]


def test_csv_export_contains_exactly_the_canonical_records(spark, rough, output):
    records = values(canonical_csv_export(spark, rough, str(output)), "csv_record")
    header = "order_ref,customer_name,address,total,sent_on,cash_before_delivery\n"
    parts = [
        path.read_bytes().decode()
        for path in list_part_files(output / "erp_orders_csv")
    ]
    csv_body = "\n" + "".join(part.removeprefix(header) for part in parts)
    assert all(part.startswith(header) for part in parts)
    assert all(f"\n{record}\n" in csv_body for record in records)
    assert len(csv_body) == 1 + sum(len(record) + 1 for record in records)


def test_pivot_export_has_columns_per_team_and_can_be_unnested(spark, inputs, output):
    lines = [
        line(datetime(2026, 9, 1), team="B", qty_ordered=10.0),
        line(team="A", qty_ordered=2.5),
        line(team="B", qty_ordered=100.0, customer_name="Toko"),
    ]
    erp_pivot_export(spark, inputs(erp_lines=lines), str(output))
    outline = read_published_text(output / "erp_pivot/quarter=2026Q3").splitlines()
    assert outline[1] == "|All teams|||||A|||||B||||"
    assert outline[3] == "Total|112.5|0|0|0|0|2.5|0|0|0|0|110|0|0|0|0"
    assert outline[4].startswith("     03 Aug 2026|102.5|")
    assert outline[-1] == " " * 55 + "[8] Soap|10|0|0|0|0|0|0|0|0|0|10|0|0|0|0"

    unnested_df = erp_pivot_unnest(
        spark, inputs(export_lines=make_text_file_rows("pivot", "2026Q3.txt", *outline))
    )
    assert values(unnested_df, "customer_name", "qty_ordered") == [
        ("None", 2.5),
        ("None", 10.0),
        ("Toko", 100.0),
    ]


def test_empty_quarter_report_overwrites_and_backs_up_previous_version(
    spark, inputs, output
):
    folder = inputs(
        export_lines=make_pivot_file("2026Q2", "01 Jun 2026")
        + make_pivot_file("2026Q3", "01 Jul 2026"),
        erp_orders=SENT_ORDER,
    )
    report_df = erp_quarter_report(spark, folder, str(output), quarters="previous")
    assert values(report_df, "customer_key") == ["TOKO A-JL. A 1"]
    assert (
        erp_quarter_report(spark, inputs(), str(output), quarters="2026Q2").count() == 0
    )
    assert list_published_folders(output / "erp_quarter_reports") == ["quarter=2026Q2"]
    assert (
        spark.read.parquet(
            str(*list_part_files(output / "erp_quarter_reports"))
        ).columns
        == REPORT_SCHEMA.names
    )
    assert read_published_column(
        list_backups(output / "erp_quarter_reports"), "quantity"
    ) == [4.0]


def test_invoice_dates_are_not_broadcast_above_threshold(spark, inputs, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    items = ["[8] Soap", *(f"[8] Lotion {n}" for n in range(99))]
    invoices = [
        {
            "sheet": "invoice",
            "so_number": f"SO{n}",
            "item_name": item,
            "created_on": "2026-08-03",
        }
        for n in range(200)
        for item in items
    ]
    folder = inputs(
        export_lines=make_pivot_file("2026Q3", "01 Jul 2026"),
        erp_orders=SENT_ORDER,
        ledger_rows=invoices,
    )
    report_df = quarter_report.report_from_inputs(spark, folder)
    assert re.findall(r"(\w+Join) .*line_key", physical_plan(report_df)) == [
        "SortMergeJoin"
    ]
    assert values(report_df, "invoice_on") == [AUGUST.date()]


def test_interrupted_backfill_resumes_from_incomplete_quarters(
    spark, inputs, output, monkeypatch
):
    folder = inputs(
        export_lines=make_pivot_file("2026Q1", "01 Mar 2026")
        + make_pivot_file("2026Q3", "01 Jul 2026"),
        erp_orders=SENT_ORDER,
    )
    original_build = quarter_report.report_from_inputs
    batches = []

    def fail_on_second_call(session, location, quarters):
        batches.append(quarters)
        if len(batches) == 2:
            raise ConnectionError
        return original_build(session, location, quarters)

    monkeypatch.setattr(quarter_report, "report_from_inputs", fail_on_second_call)
    with pytest.raises(ConnectionError):
        erp_master_backfill(spark, folder, str(output), quarters_per_step=2)
    for _ in range(2):
        master_df = erp_master_backfill(spark, folder, str(output), quarters_per_step=2)
        assert values(master_df, "report_quarter", "customer_name") == [
            ("2026Q1", "TOKO A"),
            ("2026Q3", "TOKO A"),
        ]
    assert batches == [["2026Q1", "2026Q2"], ["2026Q3"], ["2026Q3"]]
    assert read_published_column(
        list_backups(output / "erp_master"), "report_quarter"
    ) == ["2026Q1", "2026Q3"]


def test_unmatched_customers_alert_on_change_then_daily_then_once_when_cleared(
    spark, inputs, output
):
    folder = inputs(
        export_lines=make_pivot_file("2026Q3", "01 Jul 2026"), erp_orders=SENT_ORDER
    )

    def run_alerts(day):
        return values(
            unmatched_customers_alerts(
                spark, folder, str(output), as_of=AUGUST.date().replace(day=day)
            ),
            "alert",
        )

    assert [run_alerts(1), run_alerts(1), run_alerts(2)] == [
        ["changed"],
        ["quiet"],
        ["reminder"],
    ]
    customer = {
        "customer_name": "toko  a",
        "address": "Jl. A\xa01",
        "customer_state": "S",
        "customer_city": "C",
    }
    inputs.add(folder, customer_master=[customer])
    assert [run_alerts(2), run_alerts(3)] == [["cleared"], []]


def test_flat_report_runs_without_invoices_or_master_data(
    spark, inputs, tmp_path, output
):
    inputs.add(
        str(tmp_path),
        erp_lines=[
            line(order_ref=ref, customer_name="A")
            for ref in ("SO1", "SO1", "SO1", "SO2")
        ],
        erp_orders=SENT_ORDER,
    )
    report_df = erp_flat_report(spark, str(tmp_path), str(output))
    assert values(report_df, "customer_matched", "invoice_on") == [("No", None)] * 4
    assert len(read_published_csv(output / "erp_flat_report_csv")) == 4
    assert sorted(
        row["address"]
        for row in read_published_csv(output / "erp_flat_unmatched_customers")
    ) == ["", "Jl. A 1"]
    assert read_latest_report(output, "erp_flat_report") == {
        "rows": 4,
        "share_with_order": 0.75,
    }


def test_staging_overwrites_only_quarters_in_current_run(spark, inputs, output):
    erp_staging_clean(
        spark,
        inputs(
            erp_lines=[line(datetime(2026, 5, 1), level2="may"), line(level2="old")]
        ),
        str(output),
    )
    erp_staging_clean(
        spark, inputs(erp_lines=[line(level2=" new\xa0\tshop")]), str(output)
    )
    assert [row["level2"] for row in read_published_csv(output / "erp_staging")] == [
        "MAY",
        "NEW SHOP",
    ]


def test_local_quarter_filter_is_pushed_down_to_scan(spark, inputs, output):
    boundary_timestamps = [
        datetime(2026, 6, 30, 16, 59, 59),
        datetime(2026, 6, 30, 17),
        datetime(2026, 9, 30, 17),
    ]
    folder = inputs(
        erp_lines=[
            line(timestamp, qty_ordered=2.0**i)
            for i, timestamp in enumerate(boundary_timestamps)
        ]
    )
    assert "GreaterThanOrEqual(ordered_at" in physical_plan(
        erp_staging_clean(spark, folder, quarters="2026Q3")
    )
    totals_df = erp_pivot_export(spark, folder, str(output), quarters="2026Q3")
    assert values(totals_df.filter("depth = 0"), "local_quarter", "qty_ordered") == [
        ("2026Q3", 2.0)
    ]
    assert erp_pivot_export(spark, folder, str(output), quarters="2026Q1").isEmpty()
    assert list_published_folders(output / "erp_pivot_totals") == [
        "quarter=2026Q1",
        "quarter=2026Q3",
    ]


def test_backfill_detects_changed_inputs_and_preserves_frozen_year(
    spark, inputs, output, tmp_path
):
    folder = inputs(export_lines=make_pivot_file("2026Q3", "01 Jul 2026"))
    frozen_path = str(tmp_path / "2024")
    with pytest.raises(InputError, match="frozen report"):
        erp_master_backfill(spark, folder, str(output), frozen=[frozen_path])
    assert "erp_master" not in published_tables(output)

    spark.sql(
        "SELECT 7 AS quantity, '2024Q4' AS report_quarter, 'x' AS retired_column"
    ).write.parquet(frozen_path)
    assert values(
        erp_master_backfill(spark, folder, str(output), frozen=[frozen_path]),
        "quantity",
    ) == [7.0]
    inputs.add(folder, erp_orders=SENT_ORDER)
    master_df = erp_master_backfill(spark, folder, str(output))
    assert values(master_df, "report_quarter", "quantity") == [
        ("2024Q4", 7.0),
        ("2026Q3", 4.0),
    ]


def test_pivot_fails_before_publishing_when_teams_exceed_max_values(
    spark, inputs, output, configure
):
    configure({"spark.sql.pivotMaxValues": "1"})
    with pytest.raises(InputError, match="teams"):
        erp_pivot_export(
            spark, inputs(erp_lines=[line(team="A"), line(team="B")]), str(output)
        )
    assert published_tables(output) == []


def test_unmatched_customers_are_ranked_by_quantity_with_null_addresses_last(
    spark, inputs
):
    order_headers = [
        {**SENT_ORDER[0], "address": address}
        for address in (None, "B", "Known", "C", "C")
    ]
    known_customers = [
        {
            "customer_name": "toko a",
            "address": "known",
            "customer_state": "S",
            "customer_city": "C",
        }
    ]
    folder = inputs(
        export_lines=make_pivot_file("2026Q3", "01 Jul 2026"),
        erp_orders=order_headers,
        customer_master=known_customers,
    )
    worklist_df = unmatched_customers_worklist(spark, folder)
    assert values(worklist_df, "work_rank", "address", "quantity") == [
        (1, "C", 8.0),
        (2, "B", 4.0),
        (3, None, 4.0),
    ]
