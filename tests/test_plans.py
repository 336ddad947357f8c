"""Physical plan tests for the highest-volume jobs: scans, shuffles and Python execution."""

import re

import pytest

from tests.support import physical_plan
from tradeloom.plans.distributors.editions import edition_row_diff
from tradeloom.plans.erp.pivot import erp_pivot_unnest
from tradeloom.plans.files.freshness import build_gate, dataset_freshness
from tradeloom.plans.mail.links import extract_mail_links
from tradeloom.plans.mail.silence import silence_watchdog
from tradeloom.plans.orders.audits import key_uniqueness_check, lookup_fanout_audit
from tradeloom.plans.orders.ingest import order_report_validation
from tradeloom.plans.orders.marketplace import marketplace_month_orders
from tradeloom.plans.orders.totals import (
    online_sales_by_geography,
    reporting_period_totals,
)
from tradeloom.plans.retail.daily_windows import full_month_check
from tradeloom.plans.sell_in.base import sell_in_base
from tradeloom.plans.shops.checks import day_coverage_gaps, shop_vs_warehouse_orders
from tradeloom.sources.inputs import read_input


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def shuffle_keys(df) -> set[str]:
    exchanges = " ".join(re.findall(r"hashpartitioning\(.*", physical_plan(df)))
    return set(re.findall(r"(\w+)#\d+", exchanges))


@pytest.mark.parametrize(
    "job",
    [
        sell_in_base,
        online_sales_by_geography,
        reporting_period_totals,
        key_uniqueness_check,
        shop_vs_warehouse_orders,
    ],
)
def test_uses_equi_joins_without_forced_broadcast(spark, small, many_partitions, job):
    plan = physical_plan(job(spark, small))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python|InArrow", plan)


@pytest.mark.parametrize(
    "job, columns",
    [
        (order_report_validation, {"row_id", "file_name", "marketplace"}),
        (reporting_period_totals, {"order_date", "ordered_quantity"}),
        (day_coverage_gaps, {"shop", "file_name", "created_at"}),
        (
            dataset_freshness,
            {"dataset", "folder", "file_name", "size_bytes", "modified_at"},
        ),
        (silence_watchdog, {"received_at", "sender"}),
    ],
)
def test_prunes_unused_columns(spark, small, job, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(job(spark, small)))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    "job, pushed",
    [
        (erp_pivot_unnest, "feed,pivot"),
        (full_month_check, "feed,daily"),
        (build_gate, "dataset,upstream"),
    ],
)
def test_pushes_down_predicate_to_every_scan(spark, small, job, pushed):
    scans = re.findall(r"PushedFilters: .*", physical_plan(job(spark, small)))
    assert scans and all(f"EqualTo({pushed})" in scan for scan in scans)


def test_broadcasts_master_tables_without_shuffling_order_lines(spark, small):
    plan = physical_plan(marketplace_month_orders(spark, small))
    plan_above_order_scan = plan[: plan.index("FileScan")]
    assert (
        plan_above_order_scan.count("BroadcastHashJoin") >= 4
        and "Exchange" not in plan_above_order_scan
    )


def test_shipped_orders_scan_product_master_once(spark, small):
    assert (
        physical_plan(marketplace_month_orders(spark, small)).count(
            "product_master.parquet"
        )
        == 1
    )


@pytest.mark.parametrize("job", [edition_row_diff, lookup_fanout_audit])
def test_comparison_uses_single_shuffle_and_no_join(spark, small, job):
    plan = physical_plan(job(spark, small))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_mail_bodies_are_not_shuffled(spark, small):
    assert shuffle_keys(
        extract_mail_links(read_input(spark, small, "report_mails"))
    ) == {"mail_id", "offset", "url"}
