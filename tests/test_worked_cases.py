"""Edge-case tests for the reports and data checks, with hand-computed expected results."""

import hashlib
from datetime import date, datetime, timedelta

import pytest

from tests.support import make_text_file_rows, values
from tradeloom.catalog import all_jobs

NOW = datetime(2026, 9, 25, 12)
SECOND = timedelta(seconds=1)


@pytest.fixture
def run(spark, inputs):
    """Return a function that runs a job on the given rows and collects the named result columns."""
    return lambda job, columns, **tables: values(
        all_jobs()[job](spark, inputs(**tables)), *columns.split()
    )


def rows(columns: str, *cells, **defaults) -> list[dict]:
    names = columns.split()
    return [
        {**defaults, **dict(zip(names, row_values if len(names) > 1 else [row_values]))}
        for row_values in cells
    ]


def test_column_diff_ignores_values_swapped_between_rows(run):
    swapped = [
        ("previous", "x", "1"),
        ("previous", "y", "2"),
        ("current", "x", "2"),
        ("current", "y", "1"),
    ]
    edited = [
        ("previous", None, "1"),
        ("previous", None, "1"),
        ("current", "", "1"),
        ("current", None, "1"),
    ]
    uploads = rows("edition city total", *swapped) + rows(
        "edition city total", *edited, sheet_name="B"
    )
    uploads += rows("edition", "previous", "current", sheet_name="same")
    result = run(
        "edition_column_culprits",
        "differs sheet_name column_name lost_cells gained_cells",
        distributor_rows=uploads,
    )
    assert len(result) == 18 and [row for row in result if row[0]] == [
        (True, "B", "city", 1, 1)
    ]


def test_quarter_reconciliation_compares_cells_only_when_row_counts_match(run):
    uploads = rows(
        "edition sale_date city total",
        ("previous", "2026-06-30", "a", "2.5"),
        ("current", "2026-06-30 23:59:59", "a", "2"),
        ("previous", "2026-07-01", None, "1"),
        ("current", "2026-07-01", "b", "3.5"),
        ("current", "2026-12-31", "c", "x"),
        ("current", "2026-03-31", "c", "5"),
    )
    columns = "period_name source_quantity published_quantity cell_diffs reconciled"
    assert run("quarter_cell_reconciliation", columns, distributor_rows=uploads) == [
        ("2026Q2", 2, 2, 0, True),
        ("2026Q3", 4, 1, 2, False),
        ("2026Q4", 0, 0, -1, False),
        ("outside", 5, 0, None, None),
        ("undated", 0, 0, None, None),
    ]


def test_coverage_check_counts_all_lost_months_but_lists_only_six(run):
    uploads = rows(
        "sale_date", *(f"2026-0{month}-01" for month in range(1, 9)), edition="previous"
    )
    uploads += rows("sale_date", " 2026-01-31 ", "02/02/2026") + rows(
        "sale_date", "2026-09-01", sheet_name="new"
    )
    assert run(
        "lost_coverage_guard",
        "current_rows lost_months lost_examples may_publish",
        distributor_rows=uploads,
    ) == [
        (1, 0, "", True),
        (2, 7, "2026-02,2026-03,2026-04,2026-05,2026-06,2026-07", False),
    ]


def test_missing_items_break_ties_by_name_and_suggest_last_master_match(run):
    uploads = rows(
        "item_name total",
        ("so.ap", "2"),
        ("new", "1"),
        ("new", "1"),
        ("soap", "9"),
        sale_date="2026-08-01",
    )
    master = rows(
        "item_name product_name", ("soap", "First"), ("So-ap", " Last "), brand="Z"
    )
    columns = "work_rank item_name quantity looks_like product_name"
    assert run(
        "missing_items_worklist",
        columns,
        distributor_rows=uploads,
        product_master=master,
    ) == [
        (1, "NEW", 2, "", ""),
        (2, "SO.AP", 2, "SO-AP", "Last"),
    ]


def test_running_gap_accumulates_by_month_in_local_time(run):
    local_midnight = datetime(2026, 7, 31, 17)
    sales = [
        (local_midnight - SECOND, "Sales Done ", 10.0),
        (local_midnight, "Sales Done", 1.0),
        (local_midnight, "Sales Order", 50.0),
    ]
    tables = {
        "erp_lines": rows("ordered_at order_status qty_delivered", *sales),
        "distributor_rows": rows(
            "sale_date total",
            ("2026-08-05", "4.5"),
            ("2026-10-01", "8"),
            ("soon", "99"),
        ),
    }
    assert run(
        "sell_in_vs_sell_through", "sales_month product_name running_gap", **tables
    ) == [
        (date(2026, month, 1), "-", gap)
        for month, gap in [(7, 10.0), (8, 7.0), (10, -1.0)]
    ]


def test_backup_exactly_three_days_old_is_retained(run):
    names = [
        f"a-b-202609{timestamp}.parquet"
        for timestamp in ("25-0000", "24-0000", "23-0000", "22-1200", "22-1159")
    ]
    files = rows(
        "file_name",
        *names,
        "old-20200101-0000.parquet",
        "a-b-20260931-0000.parquet",
        dataset="backup",
    )
    result = run(
        "backup_retention_plan",
        "file_id newest_rank keep_by_count keep_by_age",
        stored_files=files,
    )
    assert [row[1:] for row in result[2:]] == [
        (3, True, True),
        (4, False, True),
        (5, False, False),
        (1, True, True),
        (None, True, True),
    ]


@pytest.mark.parametrize(
    "job, measure, columns, figures",
    [
        (
            "volume_baseline_check",
            "row_total",
            "baseline clean",
            [0, 100, 98, 96, 96, 97],
        ),
        (
            "file_size_check",
            "size_bytes",
            "accepted_bytes accepted",
            [0, 100, 80, 63, 63, 64],
        ),
    ],
)
def test_drop_equal_to_tolerance_passes_and_baseline_excludes_failed_runs(
    run, job, measure, columns, figures
):
    runs = [
        (f"a-2026090{day}-0000.parquet", value) for day, value in enumerate(figures, 1)
    ]
    result = run(
        job,
        f"file_id {columns}",
        stored_files=rows(f"file_name {measure}", *runs, dataset="backup"),
    )
    assert [baseline for _, baseline, _ in result] == [
        None,
        None,
        100,
        *[figures[2]] * 3,
    ]
    assert [passed for *_, passed in result] == [False, True, True, False, False, True]


def test_duplicate_files_reference_earliest_in_folder_with_name_tiebreak(run):
    files = [
        ("u", "c", NOW, b"x"),
        ("u", "b", NOW, b"x"),
        ("u", "a", NOW + SECOND, b"x"),
        ("v", "d", NOW, b"x"),
    ]
    files = rows(
        "folder file_name modified_at payload",
        *files,
        ("u", "e", NOW, None),
        dataset="inbox",
    )
    result = run(
        "file_content_manifest", "file_name copy_of sha256", stored_files=files
    )
    assert [row[:2] for row in result] == [
        ("a", "b"),
        ("b", None),
        ("c", "b"),
        ("d", None),
    ]
    assert {digest for *_, digest in result} == {hashlib.sha256(b"x").hexdigest()}


def test_dash_in_file_name_does_not_imply_conflict_copy(run):
    names = [
        "a.csv",
        "a.xlsx",
        "a-PC.csv",
        "a-PC.xlsx",
        "b-1.csv",
        "b-1.xlsx",
        "c.csv",
        "~$a.csv",
    ]
    files = rows("file_name", *names, dataset="order_books") + rows(
        "file_name", "c.xlsx", dataset="monthly"
    )
    assert dict(
        run("input_file_selection", "file_name verdict", stored_files=files)
    ) == {
        "a.csv": "read",
        "a-PC.csv": "conflict_copy",
        "b-1.csv": "read",
        "c.csv": "orphan",
        "~$a.csv": "lock",
    }


def test_lock_file_only_warns_but_unexpected_file_fails_folder_check(run):
    valid_files = [
        ("~$2026 01 Jan.xlsx", None),
        ("2026 Report.xlsx", 0),
        ("2026 01 Jan.xlsx", 5),
        ("notes.txt", 1),
    ]
    invalid_files = [
        ("2026 01 Jan.XLSX", 5),
        ("2026 02 Feb.xlsx", None),
        ("2026 03 Mar.xlsx", 0),
    ]
    files = rows("file_name row_total", *valid_files, dataset="monthly")
    files += rows(
        "file_name row_total", *invalid_files, dataset="monthly", folder="other"
    )
    assert [
        row[1:]
        for row in run(
            "stray_file_check", "file_id finding folder_ok", stored_files=files
        )
    ] == [
        *((finding, True) for finding in ("lock", "yearly", "monthly")),
        *((finding, False) for finding in ("stray", "unreadable", "empty")),
    ]


def test_sender_inactivity_of_exactly_72_hours_is_not_reported(run):
    three_days = timedelta(hours=72)
    last_seen = NOW - three_days - SECOND
    emails = [
        ("A", last_seen),
        ("a", last_seen - three_days),
        ("a", NOW + SECOND),
        ("b", NOW - three_days),
        ("b", NOW - 3 * three_days),
    ]
    assert run(
        "silence_watchdog",
        "sender silent_until idle_days ongoing",
        report_mails=rows("sender received_at", *emails),
    ) == [
        ("a", None, 3, True),
        ("b", NOW - three_days, 6, False),
    ]


def test_uniqueness_check_is_null_safe_for_keys_and_values(run):
    lines = [
        (None, "a", "1", "01/01/2026"),
        (None, "b", None, "-"),
        ("A", "a", "1", None),
        ("A", "a", "1", None),
    ]
    reports = rows(
        "order_number file_name ordered_quantity order_date",
        *lines,
        ("a", "a", "1", None),
    )
    columns = "order_number extra_rows file_count undated_rows conflicting"
    assert run("key_uniqueness_check", columns, order_reports=reports) == [
        (None, 1, 2, 1, True),
        ("A", 1, 1, 2, False),
    ]


def test_fanout_audit_normalizes_join_keys_per_lookup(run):
    tables = {
        "order_reports": rows(
            "item_name shipping_postcode", ("soap", " 1"), ("SOAP", "2"), ("soap ", "2")
        ),
        "product_master": rows("item_name", "Soap", "Soap", "SOAP", " soap"),
        "master_sheets": rows(
            "sheet postcode", ("postcode", "1"), ("postcode", "1 "), ("city", "1")
        ),
        "erp_orders": rows("order_ref", None, None, "a", "A"),
    }
    assert run(
        "lookup_fanout_audit",
        "lookup_name lookup_key master_rows fact_rows extra_rows",
        **tables,
    ) == [
        ("order", None, 2, 0, 0),
        ("postcode", "1", 2, 1, 1),
        ("product", "SOAP", 3, 2, 4),
    ]


def test_main_month_tie_resolves_to_earlier_month(run):
    reports = rows(
        "order_date", "01/09/2026", "31/08/2026 23:59:59", " 01/09/2026"
    ) + rows("file_name", "undated.csv")
    assert run(
        "file_main_month",
        "main_month main_rows other_rows undated_rows",
        order_reports=reports,
    ) == [
        (None, 0, 0, 1),
        (date(2026, 8, 1), 1, 1, 1),
    ]


def test_quarter_scope_lookback_is_limited_to_ten_days(run):
    delivery_fields = {
        "marketplace": "WEB_Manual",
        "order_status": "delivered",
        "delivery_date": "01/07/2026",
    }
    reports = rows(
        "file_name order_date ordered_quantity",
        ("a", "20/06/2026", "3"),
        ("b", "21/06/2026", "4"),
        **delivery_fields,
    )
    assert run(
        "quarter_scope_shortfall",
        "quantity missed_rows missed_quantity",
        order_reports=reports,
    ) == [(7, 1, 3)]


def test_header_drift_verdict_precedence(run):
    headers = [
        "city, PROVINCE ,Order Number,Dispatch Date",
        "City,x",
        "Order Number,Province,City,order-number",
    ]
    headers.append('Order Number,Province,City,"a,b"')
    lines = [
        line
        for n, header in enumerate(headers)
        for line in make_text_file_rows("order_city", f"{n}.csv", "", header)
    ]
    result = run(
        "csv_header_drift",
        "file_name verdict missing_columns added_columns",
        export_lines=lines,
    )
    assert [row[1:] for row in result] == [
        ("ok", "", ""),
        ("missing", "Order Number|Province", "x"),
        ("collision", "", "order-number"),
        ("added", "", "a,b"),
    ]


def test_validation_lists_first_ten_distinct_invalid_values_in_file_order(run):
    reports = rows(
        "marketplace", "Print", " ", None, " WEB_Manual", "z ", *"zyxwvutsrqp"
    )
    columns = "internal_rows blank_rows valid_rows invalid_rows bad_values accepted"
    assert run("order_report_validation", columns, order_reports=reports) == [
        (1, 2, 1, 12, "|".join("zyxwvutsrq"), False)
    ]


def test_order_with_two_locations_is_counted_once(run):
    common_fields = {
        "marketplace": "WEB_Manual",
        "delivery_date": "01/07/2026",
        "ordered_quantity": "2",
        "unit_price": "5",
    }
    lines = [
        ("A", "delivered"),
        ("A", "dispatched "),
        ("B", "delivered"),
        ("A", "cancelled"),
    ]
    tables = {
        "order_reports": rows("order_number order_status", *lines, **common_fields),
        "export_lines": make_text_file_rows(
            "order_city",
            "order_number.csv",
            "Order Number,Province,City",
            "A,p,x",
            "A,p,y",
        ),
        "master_sheets": rows(
            "city standard_city province",
            ("x", "AA", "WEST"),
            ("y", "ZZ", "EAST"),
            sheet="city",
        ),
    }
    assert run(
        "online_sales_by_geography",
        "standard_city row_count order_count revenue",
        **tables,
    ) == [
        ("-", 1, 1, 10),
        ("ZZ", 2, 1, 20),
    ]


def test_full_month_check_skips_first_line_and_warns_on_out_of_window_date(run):
    daily_lines = [f"2026-02-{day:02}|x" for day in range(1, 29)]
    lines = make_text_file_rows(
        "daily",
        "DAILY_SELLING_OUT_FULL_MONTH_202602_a",
        "DATE",
        *daily_lines,
        daily_lines[0],
    )
    lines += make_text_file_rows(
        "daily", "DAILY_SELLING_OUT_FULL_MONTH_202602_b", *daily_lines
    )
    lines += make_text_file_rows(
        "daily", "DAILY_SELLING_OUT_20260228_c", "DATE", *daily_lines[13:]
    )
    assert run(
        "full_month_check", "verdict foreign_days missing_examples", export_lines=lines
    ) == [
        ("ok", 0, ""),
        ("reject", 0, "2026-02-01"),
        ("warn", 1, ""),
    ]


def test_gap_across_month_boundary_is_split_into_five_day_requests(run):
    all_dates = [date(2026, 1, 1) + timedelta(days=n) for n in range(267)]
    timestamps = [
        f"{day} 10:00"
        for day in all_dates
        if not date(2026, 2, 26) <= day <= date(2026, 3, 3)
    ]
    orders = rows("created_at", *timestamps, "2026-02-27") + rows(
        "created_at", "2026-03-01 10:00", file_name="~$a.csv"
    )
    assert run(
        "day_coverage_gaps", "request_start request_days gap_end", shop_orders=orders
    ) == [
        (date(2026, 2, 26), 5, date(2026, 3, 3)),
        (date(2026, 3, 3), 1, date(2026, 3, 3)),
    ]


def test_order_reconciliation_uses_latest_file_from_each_source(run):
    shop_lines = [
        ("A", "a.csv", "9"),
        ("A", "b.csv", "1.000"),
        ("B", "a.csv", "1"),
        ("C", "a.csv", "x"),
        ("D", "$.csv", "1"),
    ]
    warehouse_lines = [
        ("A", NOW, "1000.9"),
        ("A", NOW - SECOND, "5"),
        ("B", NOW, "1"),
        ("B", NOW, "1"),
        ("D", NOW, "1"),
    ]
    reports = rows(
        "order_number landed_at ordered_quantity",
        *warehouse_lines,
        marketplace="MPL_KedaiMall ",
    )
    tables = {
        "shop_orders": rows("order_number file_name ordered_qty", *shop_lines),
        "order_reports": [
            {**row, "file_name": str(row["landed_at"])} for row in reports
        ],
    }
    assert run(
        "shop_vs_warehouse_orders",
        "order_number shop_units warehouse_units verdict",
        **tables,
    ) == [
        ("A", 1000, 1000, "match"),
        ("B", 1, 2, "diff"),
        ("C", 0, None, "shop_only"),
        ("D", None, 1, "warehouse_only"),
    ]


def test_build_gate_schedule_checks_upstream_freshness_per_slot(run, caplog):
    common_files = [
        ("erp.parquet", NOW - timedelta(hours=3)),
        ("ledger.parquet", NOW - timedelta(hours=30)),
    ]
    files = rows(
        "file_name modified_at",
        *common_files,
        ("orders.parquet", NOW - timedelta(hours=1)),
        dataset="upstream",
    )
    files += rows(
        "file_name modified_at",
        *common_files,
        ("orders.parquet", NOW + SECOND),
        dataset="upstream",
        folder="unit2",
    )
    result = run("build_gate_schedule", "folder slot_at verdict", stored_files=files)
    assert [verdict for *_, verdict in result] == [
        "run",
        "wait",
        "run",
        "done",
        "run",
        "wait",
        "wait",
        "fail",
    ]
    assert "(unit2, orders) is still stale" in caplog.text


def test_build_gate_fails_on_final_attempt_unless_forced(spark, inputs):
    input_dir = inputs(
        stored_files=rows("file_name", "erp.parquet", dataset="upstream")
    )
    gate_job = all_jobs()["build_gate"]
    assert [
        values(gate_job(spark, input_dir, force=force, final=True), "verdict")
        for force in (True, False)
    ] == [["run"], ["fail"]]


def test_fetch_replaces_file_even_when_content_reverts(spark, inputs, output):
    def make_fetch(day, *notes):
        return rows("buyer_note", *notes, fetched_at=datetime(2026, 9, day))

    input_dir = inputs(
        video_orders=make_fetch(2, "a", None)
        + make_fetch(3, None, "a")
        + make_fetch(8, "a", None)
        + make_fetch(9, "a", None)
    )
    for late_rows in ([], make_fetch(1, "older")):
        inputs.add(input_dir, video_orders=late_rows)
        result_df = all_jobs()["corrected_file_landing"](spark, input_dir, str(output))
        assert [
            row[1:]
            for row in values(
                result_df, "fetched_at", "action", "rows_replaced", "rows_stored"
            )
        ] == [
            ("new", 0, 0),
            ("replaced", 2, 0),
            ("replaced", 2, 2),
            ("unchanged", 0, 0),
        ]


def test_workbook_row_count_is_compared_with_latest_run_only(run):
    names = [f"2026 0{month} Abc.xlsx" for month in range(1, 7)]
    files = rows(
        "file_name row_total",
        *zip(names, [98, 97, 0, None, 5]),
        ("copy.xlsx", 0),
        dataset="monthly",
    )
    run_counts = rows(
        "file_name", *names[:4], names[5], folder="unit1", noted_at=NOW, row_total=100
    )
    run_counts += rows(
        "file_name", names[4], folder="unit1", noted_at=NOW - SECOND, row_total=100
    )
    result = run(
        "workbook_volume_check",
        "file_name finding",
        stored_files=files,
        run_counts=run_counts,
    )
    assert [finding for _, finding in result] == [
        "kept",
        "lost_rows",
        "empty",
        "unreadable",
        "new",
        "gone",
    ]


def test_truncated_fetch_retains_orders_and_flags_file_for_refetch(run):
    columns = "order_number order_status"
    common_fields = {"created_time": "01/09/2026 10:00:00\t"}
    lines = rows(
        columns,
        ("A", "To ship"),
        ("B", "To ship"),
        (" ", "To ship"),
        fetched_at=NOW - SECOND,
        **common_fields,
    )
    lines += rows(columns, ("A\t", "Shipped"), fetched_at=NOW, **common_fields)
    for name in ("2026-09-01 (1).csv", "2026-08-31.csv"):
        lines += rows(
            columns, ("A", "Copy"), fetched_at=NOW, file_name=name, **common_fields
        )
    assert run("video_order_lines", columns, video_orders=lines) == [
        ("A", "Shipped"),
        ("B", "To ship"),
    ]
    result = run("video_export_check", "file_name verdict", video_orders=lines)
    assert [verdict for _, verdict in result] == ["wrong_day", "unnamed", "shrunk"]
