"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.support import read_published_column
from tradeloom.catalog import all_jobs
from tradeloom.cli import EXIT_BAD_INPUT, EXIT_CHECK_FAILED, build_parser, main


def test_every_job_has_command_and_description():
    assert all(job.__doc__ for job in all_jobs().values())
    assert set(all_jobs()) <= set(build_parser().format_help().split())


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [name for name in all_jobs() if f"`{name}`" not in jobs_doc] == []


def test_option_types_match_job_parameters():
    command = "monthly_sell_in --inputs a --output b --as-of 2026-09-25 --split-days 10 20 --dry-run"
    options = build_parser().parse_args(command.split())
    assert (options.as_of.day, options.split_days, options.dry_run, options.months) == (
        25,
        [10, 20],
        True,
        "all",
    )


def test_now_option_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["build_gate", "--inputs", "a"])
    assert "--now" in capsys.readouterr().err


def test_report_is_printed_and_saved(spark, inputs, output, capsys):
    folder = inputs(stored_files=[{"dataset": "inbox", "file_name": "a.zip"}])
    command = [
        "dataset_freshness",
        "--inputs",
        folder,
        "--now",
        "2026-09-27T08:00",
        "--result-to",
        str(output),
    ]
    assert main(command, spark) == 0
    assert "a.zip" in capsys.readouterr().out and read_published_column(
        output, "age_hours"
    ) == [48.0]


def test_exit_codes(spark, inputs, tmp_path):
    command = [
        "draft_vs_production_metrics",
        "--inputs",
        inputs(distributor_rows=[{"total": "1"}]),
    ]
    assert main(command, spark) == EXIT_CHECK_FAILED
    assert main([*command, "--no-strict"], spark) == 0
    assert (
        main(["edition_row_diff", "--inputs", str(tmp_path)], spark) == EXIT_BAD_INPUT
    )
