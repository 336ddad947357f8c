"""Tests for the jobs that process retail chain files."""

from datetime import date

import pytest

from tests.support import (
    list_part_files,
    read_published_column,
    read_published_csv,
    read_published_text,
    make_text_file_rows,
    values,
    write,
)
from tradeloom.errors import CheckFailed, InputError
from tradeloom.plans.retail.daily_run import daily_sell_out_run
from tradeloom.plans.retail.daily_windows import HEADER, month_to_date_merge
from tradeloom.plans.retail.market_share import market_share_extract, market_share_merge
from tradeloom.plans.retail.sell_out import (
    sell_out_control_totals,
    sell_out_file_read,
    store_sell_out_combine,
)


def sell_out(*days, account="RA1"):
    return make_text_file_rows(
        "sell_out_pipe",
        "a.csv",
        *(f"{day}|DC|Perfume|Z|P|Rp 900|1,5" for day in days),
        account=account,
    )


def make_branch_file(report, metric, start, end, *lines):
    file_name = f"by_branch_{report}_{metric}_2026-{start}_sd_2026-{end}.csv"
    return make_text_file_rows(
        "branch",
        file_name,
        "A preamble",
        "kode_branch|branch_name|tgl|plu|descp|x",
        *lines,
    )


def shares(month, *lines):
    return make_text_file_rows(
        "share_banner",
        f"{month}.csv",
        f"month_id is 15 {month} 2026",
        "cat_nm is Soap",
        "Brand",
        *lines,
    )


def daily(period, *lines):
    return make_text_file_rows(
        "daily", f"DAILY_SELLING_OUT_{period}_RA1.zip", HEADER, *lines
    )


def test_reports_invalid_sell_out_files_and_loads_valid_files(spark, inputs, output):
    invalid_lines = make_text_file_rows(
        "sell_out_comma", "b.csv", "Date,Branch", "2026-01-01,DC"
    )
    invalid_lines += make_text_file_rows("sell_out_pipe", "c.csv", "a|b")
    valid_df = sell_out_file_read(
        spark, inputs(export_lines=sell_out("2026-01-01") + invalid_lines), str(output)
    )
    assert values(valid_df, "file_name") == ["a.csv"]
    reasons = {
        row["file_name"]: row["reason"]
        for row in read_published_csv(output / "rejected_sell_out_files")
    }
    assert (
        reasons["b.csv"].startswith("the header lacks")
        and reasons["c.csv"] == "the first line has too few fields"
    )


def test_combined_sell_out_raises_on_missing_chain_or_month(spark, inputs, output):
    def run_job(lines, **options):
        return store_sell_out_combine(
            spark, inputs(export_lines=lines), str(output), strict=True, **options
        )

    all_lines = sell_out("2026-01-01", "2026-02-01") + sell_out(
        "2026-01-05", account="RA2"
    )
    assert (
        values(run_job(all_lines, dry_run=True), "value_idr", "value_qty")
        == [(900.0, 1.5)] * 3
        and not output.exists()
    )
    with pytest.raises(InputError, match=r"\(RA3\) has no sell-out file"):
        run_job(all_lines, chains=["RA1", "RA3"])
    run_job(all_lines)
    assert sorted(
        tuple(row.values())
        for row in read_published_csv(output / "store_sell_out_accounts")
    ) == [
        ("RA1", "2", "2026-01-01", "2026-02-01"),
        ("RA2", "1", "2026-01-05", "2026-01-05"),
    ]
    with pytest.raises(InputError, match=r"\(RA2\) has no sell-out file"):
        run_job(all_lines[:2])
    with pytest.raises(CheckFailed, match=r"\(RA1, 2026-01\) would be lost"):
        run_job(all_lines[1:])
    assert read_published_column(output / "store_sell_out", "account") == [
        "RA1",
        "RA1",
        "RA2",
    ]


def test_reports_market_share_files_with_invalid_month_or_header(spark, inputs, output):
    lines = shares("Agustus", "A|1|2|3")
    lines += make_text_file_rows(
        "share_named", "S_Actual_Aug-2026_SOAP_BRANCH.csv", "NO|BRAND", "1|A"
    )
    assert (
        market_share_extract(spark, inputs(export_lines=lines), str(output)).count()
        == 0
    )
    reasons = sorted(
        row["reason"] for row in read_published_csv(output / "skipped_share_files")
    )
    assert reasons == [
        "no readable month and category",
        "the header has under 8 fields",
    ]


def test_market_share_merge_overwrites_only_months_with_new_data(spark, inputs, output):
    def run_job(lines):
        return values(
            market_share_merge(
                spark, inputs(export_lines=lines), str(output), strict=True
            ),
            "market_share",
            "origin",
        )

    history_lines = make_text_file_rows(
        "share_history",
        "h.csv",
        "Date",
        "2026-07-01|SOAP|A|0.7|1",
        "2026-08-01|OTHER|A|0.8|1",
    )
    assert (
        run_job(history_lines) == [(0.7, "history"), (0.8, "history")]
        and not (output / "market_share").exists()
    )
    with pytest.raises(CheckFailed, match="has no date"):
        run_job(
            history_lines
            + make_text_file_rows("share_history", "h.csv", "soon|SOAP|A|1|1")
            + shares("August", "a|1|2|1")
        )

    new_lines = shares("August", "a|1|2|12.34565", "b|2|2|12.34575")
    expected = [(0.123456, "fresh"), (0.123458, "fresh"), (0.7, "history")]
    assert run_job(history_lines + new_lines) == expected
    july_files = list_part_files(output / "market_share/chain=RA1/month=2026-07")
    assert (
        run_job(new_lines) == expected
        and list_part_files(output / "market_share/chain=RA1/month=2026-07")
        == july_files
    )
    with pytest.raises(CheckFailed, match="is repeated"):
        run_job(shares("August", "a|1|2|0.5", "A|1|2|0.5"))
    assert read_published_column(output / "market_share", "market_share") == [
        0.123456,
        0.123458,
        0.7,
    ]


def test_merges_daily_windows_until_superseded_by_complete_monthly_file(
    spark, inputs, output, caplog
):
    january_dir, february_dir = (
        output / f"daily_sell_out/chain=RA1/month=2026-{month}"
        for month in ("01", "02")
    )
    full_month_lines = [f"2026-02-{day:02d}|final" for day in range(1, 29)]
    input_dir = inputs(
        export_lines=daily("20260203", "2026-02-03|50", "2026-01-01|1")
        + daily("20260204", "2026-02-03|51", "2026-02-01|1", "END OF REPORT")
        + daily("FULL_MONTH_202602", *full_month_lines[1:])
    )
    month_to_date_merge(spark, input_dir, str(output))
    assert (
        read_published_text(february_dir) == f"{HEADER}\n2026-02-01|1\n2026-02-03|51\n"
    )
    warnings = sorted(
        row["warning"] for row in read_published_csv(output / "daily_sell_out_warnings")
    )
    assert warnings == [
        "left out: 1 day(s) missing, 0 foreign",
        "published without 2026-02-02",
    ]
    assert "published without 2026-02-02" in caplog.text

    january_files, (old_february_file,) = list_part_files(january_dir), list_part_files(
        february_dir
    )
    inputs.add(
        input_dir, export_lines=daily("FULL_MONTH_202602_again", *full_month_lines)
    )
    month_to_date_merge(spark, input_dir, str(output))
    assert read_published_text(february_dir).splitlines() == [HEADER, *full_month_lines]
    assert old_february_file.read_text().endswith("2026-02-03|51\n")
    assert list_part_files(january_dir) == january_files


def make_value_and_qty_files(report, end, value="9", product="ZELVANI EDP"):
    line_prefix = f"1|A|02-{('jul', 'aug', 'sep')[int(end[:2]) - 7]}-26|1|{product}|"
    start = f"{end[:2]}-01"
    return make_branch_file(
        report, "Value", start, end, line_prefix + value
    ) + make_branch_file(report, "Qty", start, end, line_prefix + "1")


def test_control_totals_reconcile_with_input_row_count(spark, inputs):
    lines = sell_out("2026-01-01", "2026-01-02", "soon", "MONTH")
    lines += make_text_file_rows(
        "sell_out_comma", "b.csv", "Date,Branch", "2026-01-01,DC", "", "2026-01-02,DC"
    )
    lines += make_text_file_rows("sell_out_pipe", "c.csv", "a|b")
    totals_df = sell_out_control_totals(spark, inputs(export_lines=lines)).filter(
        "account IS NULL"
    )
    assert values(totals_df, "outcome", "row_count", "value_idr") == [
        ("no_sale_date", 1, 900.0),
        ("rejected_file", 3, None),
        ("reported", 2, 1800.0),
    ]


def test_market_share_extract_reports_workbook_as_skipped(spark, output, tmp_path):
    write(tmp_path, "export_lines/share_named/RA1/shares.xlsx", "any content")
    assert market_share_extract(spark, str(tmp_path), str(output)).isEmpty()
    assert [
        row["file_name"] for row in read_published_csv(output / "skipped_share_files")
    ] == ["shares.xlsx"]


def test_sell_out_pipeline_preserves_earlier_months_and_raises_on_data_loss(
    spark, inputs, output
):
    def run_job(lines, **options):
        totals_df = daily_sell_out_run(
            spark, inputs(export_lines=lines), str(output), **options
        )
        return values(totals_df, "feed", "first_day", "brand", "row_count", "value_idr")

    august_lines = make_value_and_qty_files(
        "Selling_Out", "08-31", "20000000", 'ZELVANI "A", EDP'
    )
    assert run_job(august_lines) == [("branch", date(2026, 8, 2), "ZELVANI", 1, 2e7)]
    assert read_published_text(output / "monthly_sell_out").splitlines() == [
        "Date,Branch,Product,Value IDR,Value Qty",
        '2026-08-02,A,"ZELVANI ""A"", EDP",20000000,1',
    ]
    original_files = sorted(output.rglob("*"))
    daily_lines = daily(
        "20260903", *["2026-09-03|DC|Soap||P|1,5|1"] * 2, "2026-09-02||Soap||P|1|1"
    )
    assert run_job(daily_lines, dry_run=True)[1:] == [
        ("daily", date(2026, 9, 3), None, 2, 3.0)
    ]
    assert sorted(output.rglob("*")) == original_files
    with pytest.raises(CheckFailed, match="RA1, 2026-08"):
        run_job(make_value_and_qty_files("Selling_Out", "08-31", "1"), strict=True)
    assert read_published_column(output / "combined_sell_out", "value_idr") == [2e7]
