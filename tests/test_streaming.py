"""Tests that streaming output is independent of batch boundaries, arrival order, restarts and replays."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_equals_sql,
    list_part_files,
    read_published_column,
    read_input_rows,
    make_text_file_rows,
    values,
)
from tradeloom.catalog import all_jobs
from tradeloom.sql_specs import spec
from tradeloom.streaming import runner
from tradeloom.streaming.appends import stream_duplicate_deliveries, stream_order_ingest
from tradeloom.streaming.totals import (
    stream_late_horizon,
    stream_rolling_windows,
    stream_ten_day_totals,
)
from tradeloom.streaming.upserts import (
    stream_newest_window_upsert,
    stream_shop_order_upsert,
)

MERGING_STREAMS = {
    "stream_daily_totals": "order_reports",
    "stream_rolling_windows": "order_reports",
    "stream_late_horizon": "order_reports",
    "stream_ten_day_totals": "erp_lines",
    "stream_newest_window_upsert": "export_lines",
    "stream_shop_order_upsert": "shop_orders",
}


def make_shuffled_batches(input_dir, table):
    rows = read_input_rows(input_dir, table)
    random.Random(8).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize("name", MERGING_STREAMS)
def test_batch_replay_after_failure_does_not_double_count(
    spark, small, inputs, output, monkeypatch, name
):
    job = all_jobs()[name]
    table = MERGING_STREAMS[name]
    first_batch, second_batch, third_batch = make_shuffled_batches(small, table)
    input_dir = inputs(**{table: first_batch})
    original_merge_batch = runner.merge_batch

    def merge_then_fail(*args):
        original_merge_batch(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runner, "merge_batch", merge_then_fail)
        job(spark, input_dir, str(output))
    inputs.add(input_dir, **{table: second_batch})
    inputs.add(input_dir, **{table: third_batch})
    assert_equals_sql(
        job(spark, input_dir, str(output), files_per_batch=1), small, spec(name)
    )


def test_orders_are_appended_once_and_idle_run_writes_nothing(
    spark, small, inputs, output
):
    input_dir = inputs(product_master=read_input_rows(small, "product_master"))
    for batch in make_shuffled_batches(small, "order_reports"):
        inputs.add(input_dir, order_reports=batch)
        stream_order_ingest(spark, input_dir, str(output))
    files_before = list_part_files(output / "streamed_orders")
    assert_equals_sql(
        stream_order_ingest(spark, input_dir, str(output)),
        small,
        spec("stream_order_ingest"),
    )
    assert list_part_files(output / "streamed_orders") == files_before


@pytest.mark.parametrize("remember_for", [None, "1 hour"])
def test_messages_are_deduplicated_across_restarts(
    spark, rough, inputs, output, remember_for
):
    emails = read_input_rows(rough, "report_mails")
    input_dir = inputs()
    for batch in (*make_shuffled_batches(rough, "report_mails")[:2], emails):
        inputs.add(input_dir, report_mails=batch)
        deduped_df = stream_duplicate_deliveries(
            spark, input_dir, str(output), remember_for=remember_for
        )
    assert values(deduped_df, "message_key") == sorted(
        {row["message_key"] for row in emails} - {None}
    )
    assert set(values(deduped_df)) <= {
        tuple(row[name] for name in deduped_df.columns) for row in emails
    }
    null_key_ids = sorted(
        {row["mail_id"] for row in emails if row["message_key"] is None}
    )
    assert (
        null_key_ids
        and read_published_column(output / "unique_mails/has_key=false", "mail_id")
        == null_key_ids
    )


def test_late_and_undated_rows_go_to_side_output(spark, inputs, output):
    arrivals = [
        ("20/09/2026", datetime(2026, 9, 22, 23, 59, 59)),
        ("11/09/2026", datetime(2026, 9, 23)),
        ("-", datetime(2026, 9, 1)),
    ]
    input_dir = inputs(
        order_reports=[
            {"order_date": day, "landed_at": landed_at, "ordered_quantity": "2"}
            for day, landed_at in arrivals
        ]
    )
    assert values(
        stream_late_horizon(spark, input_dir, str(output)),
        "on_time_quantity",
        "late_quantity",
    ) == [(2, 2)]
    assert read_published_column(output / "diverted_orders/arrival=late", "row_id") == [
        2
    ]
    assert read_published_column(
        output / "diverted_orders/arrival=undated", "row_id"
    ) == [3]


def test_batch_rewrites_only_affected_period_partitions(spark, inputs, output):
    input_dir = inputs(
        erp_lines=[
            {"ordered_at": datetime(2026, 2, day), "team": "A"} for day in (1, 28)
        ]
    )
    stream_ten_day_totals(spark, input_dir, str(output))
    first_period_files = list_part_files(
        output / "ten_day_trade_totals/period=2026-02-01"
    )
    inputs.add(input_dir, erp_lines=[{"ordered_at": datetime(2026, 2, 20, 17)}])
    assert values(
        stream_ten_day_totals(spark, input_dir, str(output)), "period_no", "team"
    ) == [
        (1, "A"),
        (3, "A"),
        (3, "None"),
    ]
    assert (
        list_part_files(output / "ten_day_trade_totals/period=2026-02-01")
        == first_period_files
    )


def test_batch_rewrites_only_affected_date_partitions(spark, inputs, output):
    def make_window_rows(end_day, *lines):
        return make_text_file_rows(
            "daily", f"DAILY_SELLING_OUT_202609{end_day}_RA1.zip", *lines
        )

    input_dir = inputs(
        export_lines=make_window_rows(
            "10", "2026-09-01|a", "2026-09-02|a", "2026-09-02|b", "2026-09-03|a"
        )
    )
    stream_newest_window_upsert(spark, input_dir, str(output))
    first_day_files = list_part_files(output / "newest_window_lines/day=2026-09-01")
    inputs.add(
        input_dir,
        export_lines=make_window_rows("11", "2026-09-02|newer")
        + make_window_rows("09", "2026-09-03|older"),
    )
    assert values(
        stream_newest_window_upsert(spark, input_dir, str(output)), "line_text"
    ) == [
        "2026-09-01|a",
        "2026-09-02|newer",
        "2026-09-03|a",
    ]
    assert (
        list_part_files(output / "newest_window_lines/day=2026-09-01")
        == first_day_files
    )


def test_state_store_partition_count_matches_shuffle_partitions(
    spark, inputs, output, configure
):
    configure({"spark.sql.shuffle.partitions": "12"})
    stream_ten_day_totals(
        spark, inputs(erp_lines=[{"ordered_at": datetime(2026, 2, 1)}]), str(output)
    )
    assert len(list(output.glob("_progress/*/state/0/[0-9]*"))) == 12


def test_upsert_rewrites_only_affected_partitions_when_keys_share_prefix(
    spark, inputs, output
):
    def make_export_row(number, day):
        return {
            "order_number": f"INV/SHOP/{number:05}",
            "exported_ts": datetime(2026, 9, day),
        }

    input_dir = inputs(
        shop_orders=[make_export_row(number, 1 + number // 10) for number in range(100)]
    )
    stream_shop_order_upsert(spark, input_dir, str(output))
    files_before = set(list_part_files(output / "current_shop_orders"))
    inputs.add(input_dir, shop_orders=[make_export_row(95, 20)])
    assert stream_shop_order_upsert(spark, input_dir, str(output)).count() == 100
    rewritten_partitions = {
        path.parent.name
        for path in set(list_part_files(output / "current_shop_orders")) - files_before
    }
    assert rewritten_partitions == {"exported=2026-09-10", "exported=2026-09-20"}


def test_batch_refreshes_rolling_windows_across_month_boundary(spark, inputs, output):
    def make_order_rows(*days):
        return [
            {"item_upc": "1", "order_date": day, "ordered_quantity": "1"}
            for day in days
        ]

    input_dir = inputs(
        order_reports=make_order_rows("05/10/2025", "30/11/2025", "01/01/2026")
    )
    stream_rolling_windows(spark, input_dir, str(output))
    november_files = list_part_files(output / "rolling_item_totals/month=2025-11")
    inputs.add(input_dir, order_reports=make_order_rows("31/12/2025"))
    assert_equals_sql(
        stream_rolling_windows(spark, input_dir, str(output)),
        input_dir,
        spec("stream_rolling_windows"),
    )
    assert (
        november_files
        and list_part_files(output / "rolling_item_totals/month=2025-11")
        == november_files
    )
