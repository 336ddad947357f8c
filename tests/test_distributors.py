"""Tests for the jobs that process distributor sheets."""

import hashlib
import random
import re
from collections import defaultdict
from datetime import date
from difflib import SequenceMatcher

import pytest

from tests.support import (
    list_backups,
    list_published_folders,
    read_latest_report,
    list_part_files,
    read_published_column,
    read_published_csv,
    read_input_rows,
    values,
    drop_column_from_last_file,
    write,
)
from tradeloom.errors import CheckFailed
from tradeloom.plans.distributors.categories import learned_item_category
from tradeloom.plans.distributors.editions import draft_vs_production_metrics
from tradeloom.plans.distributors.quarters import (
    distribution_quarters,
    validate_published_quarters,
)
from tradeloom.plans.distributors.reach import approx_outlet_reach
from tradeloom.plans.distributors.sell_through import (
    guarded_promotion,
    sell_through_compile,
)
from tradeloom.plans.distributors.unknown_items import (
    closest_product_hint,
    worklist_change_digest,
)
from tradeloom.sources.schemas import DISTRIBUTOR_COLUMNS

PRODUCTS = [{"item_name": "Soap", "brand": "ZELVANI"}]


def sales(count, **cells):
    return [
        {"sale_date": "2026-08-01", "item_name": "soap", "total": str(n), **cells}
        for n in range(count)
    ]


def normalize_text(text):
    return (text or "").strip().upper()


def test_sell_through_is_published_only_when_valid_and_changed(spark, inputs, output):
    def run_job(rows):
        assert sell_through_compile(
            spark, inputs(distributor_rows=rows), str(output)
        ).count() == len(rows)
        published = read_published_column(output / "sell_through", "total")
        return read_latest_report(output, "sell_through_compile")["outcome"], len(
            published
        )

    initial_rows = [{**row, "row_id": n} for n, row in enumerate(sales(20))]
    assert run_job(initial_rows) == ("published", 20)
    assert run_job(initial_rows[::-1]) == ("unchanged", 20)
    assert run_job(sales(20)) == ("unchanged", 20)
    assert run_job(sales(17)) == ("refused", 20)
    assert run_job(sales(18) + sales(2, sale_date="soon")) == ("refused", 20)
    assert run_job(sales(18)) == ("published", 18)
    assert (
        len(read_published_column(list_backups(output / "sell_through"), "total")) == 20
    )


def test_sell_through_rejects_schema_mismatch(spark, inputs, output):
    spark.range(1).write.parquet(str(output / "sell_through"))
    with pytest.raises(CheckFailed, match="column id would be dropped"):
        sell_through_compile(
            spark, inputs(distributor_rows=sales(1)), str(output), strict=True
        )


def test_only_promoted_sheets_are_rewritten(spark, inputs, output):
    previous_rows = [
        row for name in "ABCD" for row in sales(10, edition="previous", sheet_name=name)
    ]
    guarded_promotion(spark, inputs(distributor_rows=previous_rows), str(output))
    files_before = set(list_part_files(output / "distributor_sheets"))

    folder = inputs(
        distributor_rows=sales(9)
        + sales(10, sheet_name="B")
        + sales(8, sheet_name="C")
        + sales(1, sheet_name="É/")
    )
    assert values(
        guarded_promotion(spark, folder, str(output)),
        "sheet_name",
        "verdict",
        "final_rows",
    ) == [
        ("A", "promoted", 9),
        ("B", "unchanged", 10),
        ("C", "too_few_rows", 10),
        ("D", "missing", 10),
        ("É/", "promoted", 1),
    ]
    sheets = read_published_column(output / "distributor_sheets", "sheet_name")
    assert "".join(sheets) == "A" * 9 + "B" * 10 + "C" * 10 + "D" * 10 + "É/"
    assert len(files_before & set(list_part_files(output / "distributor_sheets"))) == 3
    assert (
        read_published_column(list_backups(output / "distributor_sheets"), "sheet_name")
        == ["A"] * 10
    )
    assert "promoted" not in values(
        guarded_promotion(spark, folder, str(output)), "verdict"
    )


def test_promotion_is_blocked_when_production_schema_differs(spark, inputs, output):
    spark.sql("SELECT 'f' AS source_file, 'old' AS sheet_name").write.parquet(
        str(output / "distributor_sheets/sheet=f+old")
    )
    verdicts_df = guarded_promotion(
        spark, inputs(distributor_rows=sales(1)), str(output)
    )
    assert values(verdicts_df, "verdict") == ["blocked", "missing"]
    assert list_published_folders(output / "distributor_sheets") == ["sheet=f+old"]


def test_validates_quarters_independently_and_preserves_older_partitions(
    spark, inputs, output
):
    def run_job(rows, as_of):
        distribution_quarters(
            spark,
            inputs(distributor_rows=rows, product_master=PRODUCTS),
            str(output),
            as_of=as_of,
        )
        return read_latest_report(output, "distribution_quarters")

    first_report = run_job(
        sales(2, sale_date="2026-02-01") + sales(10, sale_date="2026-05-01"),
        date(2026, 6, 1),
    )
    assert first_report["published"] == ["2026Q1", "2026Q2", "2026Q3"]
    assert list_published_folders(output / "distribution") == [
        "quarter=2026Q1",
        "quarter=2026Q2",
        "quarter=2026Q3",
    ]

    second_report = run_job(
        sales(8, sale_date="2026-05-01")
        + sales(3)
        + sales(1, item_name="so-ap")
        + sales(1, sale_date="2026-10-01"),
        date(2026, 9, 1),
    )
    assert second_report["published"] == ["2026Q4"]
    assert second_report["problems"]["2026Q2"] == ["rows kept: 8 of 10 is under 90%"]
    assert second_report["problems"]["2026Q3"] == [
        "rows with a brand: 3 of 4 is under 80%"
    ]
    assert read_published_column(output / "distribution", "sale_quarter") == [
        "2026Q1"
    ] * 2 + ["2026Q2"] * 10 + ["2026Q4"]
    worklist = read_published_csv(output / "missing_items")
    assert [(row["item_name"], row["looks_like"]) for row in worklist] == [
        ("SO-AP", "SOAP")
    ]


def test_strict_mode_still_publishes_valid_quarters(spark, inputs, output):
    rows = sales(1, sale_date="2026-05-01", item_name="unknown") + sales(1)
    folder = inputs(distributor_rows=rows, product_master=PRODUCTS)
    with pytest.raises(CheckFailed, match="2026Q2 is not published"):
        distribution_quarters(spark, folder, str(output), strict=True)
    assert read_published_column(output / "distribution", "sale_quarter") == ["2026Q3"]


def test_post_write_validation_detects_changed_value(spark):
    df = spark.createDataFrame(
        [("2026Q3", "a", 1)], "sale_quarter string, city string, quantity long"
    )
    assert validate_published_quarters(df, df, ["2026Q3"]) == []
    assert (
        "with 1 unequal cells"
        in validate_published_quarters(df, df.replace("a", "b"), ["2026Q3"])[0]
    )


def test_draft_mismatch_fails_in_strict_mode(spark, inputs):
    folder = inputs(distributor_rows=sales(3) + sales(3, edition="previous"))
    assert values(
        draft_vs_production_metrics(spark, folder, strict=True), "verdict"
    ) == ["MATCH"]
    inputs.add(folder, distributor_rows=sales(1))
    with pytest.raises(CheckFailed, match="2026-08"):
        draft_vs_production_metrics(spark, folder, strict=True)


def test_missing_items_change_alerts_once(spark, inputs, output):
    folder = inputs(distributor_rows=sales(1, item_name="new"), product_master=PRODUCTS)
    for expected_alerts in (1, 0):
        assert values(worklist_change_digest(spark, folder, str(output)), "alert") == [
            True
        ]
        assert len(read_published_csv(output / "worklist_alerts")) == expected_alerts
    assert read_published_column(output / "worklist_state", "current_digest") == [
        hashlib.sha256(b"NEW").hexdigest()
    ]


def test_product_hints_match_brute_force_search(spark, rough):
    def to_match_key(text):
        return re.sub("[^A-Z0-9]", "", text.upper())

    master_rows = read_input_rows(rough, "product_master")
    known_keys = {
        to_match_key(row["item_name"])
        for row in master_rows
        if row["item_name"] is not None
    }
    candidates = {normalize_text(row["product_name"]) for row in master_rows} - {""}
    sold_items = {
        normalize_text(row["item_name"])
        for row in read_input_rows(rough, "distributor_rows")
        if row["edition"] == "current"
    }
    expected = []
    for item in sorted(
        name for name in sold_items if name and to_match_key(name) not in known_keys
    ):
        score, best_match = max(
            (SequenceMatcher(None, candidate, item, False).ratio(), candidate)
            for candidate in candidates
        )
        expected.append(
            (item, best_match, score) if score >= 0.55 else (item, "", None)
        )
    assert values(closest_product_hint(spark, rough)) == expected


def test_outlet_estimates_are_within_tolerance_and_ignore_duplicates(spark, inputs):
    rng = random.Random(7)
    rows = [
        {
            "item_name": f" i{int(rng.paretovariate(0.7)) % 60}",
            "customer_name": f"c{rng.randrange(15_000)}",
            "sheet_name": rng.choice("AB"),
            "sale_date": rng.choice(["2026-02-01", "2026-08-01"]),
        }
        for _ in range(40_000)
    ]
    outlets = defaultdict(list)
    for row in rows:
        for item in (normalize_text(row["item_name"]), None):
            for period in (
                "2026Q1" if row["sale_date"] < "2026-04" else "2026Q3",
                "all",
            ):
                outlets[item, period].append((row["sheet_name"], row["customer_name"]))

    folder = inputs(
        distributor_rows=rows
        + sales(1, customer_name=" ")
        + sales(1, customer_name="c", sale_date=None)
    )
    estimates = values(approx_outlet_reach(spark, folder))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(occurrences) for key, occurrences in outlets.items()
    }
    errors = [
        (abs(row[3] - len(set(outlets[row[:2]]))), len(set(outlets[row[:2]])))
        for row in estimates
    ]
    assert all(error <= max(0.15 * exact_count, 3) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.95 * len(errors)

    inputs.add(folder, distributor_rows=rows[::-3])
    assert [row[3] for row in values(approx_outlet_reach(spark, folder))] == [
        row[3] for row in estimates
    ]


def test_category_model_is_accurate_on_held_out_names_without_label_leakage(
    spark, rough, inputs, output
):
    def is_held_out(name):
        return hashlib.sha256(name.encode()).hexdigest()[0] in "012"

    predictions = learned_item_category(spark, rough, str(output)).collect()
    tables = ("product_master", "distributor_rows", "order_reports")
    assert sorted(row.item_name for row in predictions) == sorted(
        {
            normalize_text(row["item_name"])
            for name in tables
            for row in read_input_rows(rough, name)
        }
        - {""}
    )
    test_rows = [row for row in predictions if row.name_role == "test"]
    assert test_rows == [
        row for row in predictions if row.known_category and is_held_out(row.item_name)
    ]
    accuracy = sum(
        row.predicted_category == row.known_category for row in test_rows
    ) / len(test_rows)
    assert accuracy >= 0.8 and read_latest_report(output, "learned_item_category")[
        "test_accuracy"
    ] == pytest.approx(accuracy)
    assert {row.predicted_category for row in predictions} <= {
        row.known_category for row in predictions if row.name_role == "train"
    }
    assert all(0 <= row.confidence <= 1 for row in predictions)

    relabelled_rows = [
        (
            {**row, "category": "OTHER"}
            if is_held_out(normalize_text(row["item_name"]))
            else row
        )
        for row in read_input_rows(rough, "product_master")
    ]
    rerun_df = learned_item_category(spark, inputs(product_master=relabelled_rows))
    assert set(values(rerun_df, "item_name", "predicted_category", "confidence")) <= {
        (row[0], *row[3:]) for row in predictions
    }


@pytest.mark.parametrize("form", ["landed", "one landed file", "raw"])
def test_upload_with_missing_column_leaves_published_tables_unchanged(
    spark, inputs, output, tmp_path, form
):
    valid_folder = inputs(distributor_rows=sales(3))
    invalid_folder = inputs(distributor_rows=sales(4))
    if form == "one landed file":
        inputs.add(invalid_folder, distributor_rows=sales(1))
    drop_column_from_last_file(invalid_folder, "distributor_rows", "total")
    if form == "raw":
        header = ",".join(DISTRIBUTOR_COLUMNS[:-1])
        invalid_folder = str(tmp_path / "raw")
        write(
            tmp_path,
            "raw/distributor_rows/current/North.xlsx/A.csv",
            header + "\n,2026-08-01" * 4,
        )

    for job, table in [
        (sell_through_compile, "sell_through"),
        (guarded_promotion, "distributor_sheets"),
    ]:
        job(spark, valid_folder, str(output), strict=True)
        files_before = list_part_files(output / table)
        with pytest.raises(CheckFailed, match=r"lacks the column\(s\) total"):
            job(spark, invalid_folder, str(output), strict=True)
        assert list_part_files(output / table) == files_before
