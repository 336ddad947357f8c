"""Tests for the jobs that read the object store listing. All archives, including the corrupt ones, are synthetic."""

import gzip
import io
import re
import zipfile
import zlib
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    read_published_csv,
    read_published_text,
    read_input_rows,
    values,
)
from tradeloom.errors import CheckFailed
from tradeloom.plans.files.inbox import (
    archive_unpack,
    bad_file_budget,
    window_archive_publish,
)
from tradeloom.plans.files.post_run import post_run_check
from tradeloom.plans.files.workbooks import pending_conversions
from tradeloom.sources import archives

WINDOW_PAYLOAD = b"DATE|SITE\r\n2026-09-01|a\r\n\r\n2026-09-03|\xc3\xa9\r\nEND"


def make_zip(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, content in enumerate(members):
            archive.writestr(f"member{9 - index}", content)
    return buffer.getvalue()


def make_inbox_file(label, payload, folder="unit1"):
    return {
        "dataset": "inbox",
        "folder": folder,
        "file_name": f"DAILY_STOCK_BRANCH_20260903_{label}.zip",
        "payload": payload,
    }


def read_payload_lines(payload):
    """Decompress the whole payload in memory and return its lines, or None if it is unreadable."""
    try:
        if payload[:2] == b"PK":
            archive = zipfile.ZipFile(io.BytesIO(payload))
            payload = archive.read(archive.infolist()[0])
        lines = re.split(
            r"\r?\n",
            (
                gzip.decompress(payload) if payload[:2] == b"\x1f\x8b" else payload
            ).decode(),
        )
    except (
        TypeError,
        IndexError,
        EOFError,
        OSError,
        ValueError,
        zipfile.BadZipFile,
        zlib.error,
    ):
        return None
    return lines[:-1] if lines[-1] == "" else lines


@pytest.fixture
def inbox(inputs, small, monkeypatch):
    """Add edge-case archives to the sample listing and set a chunk size far smaller than the files."""
    monkeypatch.setattr(archives, "CHUNK_BYTES", 64)
    payloads = [
        WINDOW_PAYLOAD,
        make_zip(WINDOW_PAYLOAD, b"second"),
        gzip.compress(WINDOW_PAYLOAD),
        make_zip(gzip.compress(WINDOW_PAYLOAD)),
        b"\r\n" * 200 + WINDOW_PAYLOAD,
        b"",
        b"\n",
        b"a\r",
        b"a\r\r\nb\x0cc\n\n",
        b"header only",
        make_zip(b""),
        None,
        make_zip(),
        make_zip(WINDOW_PAYLOAD)[:-9],
        gzip.compress(WINDOW_PAYLOAD * 50)[:-3],
        WINDOW_PAYLOAD * 50 + b"\xff",
        b"PK plain",
    ]
    edge_case_files = [
        {**make_inbox_file(index, payload, f"unit{index % 2}"), "file_id": -index}
        for index, payload in enumerate(payloads)
    ]
    listing = read_input_rows(small, "stored_files") + edge_case_files
    lines_by_id = {
        row["file_id"]: read_payload_lines(row["payload"])
        for row in listing
        if row["dataset"] == "inbox"
    }
    return inputs(stored_files=listing), listing, lines_by_id


def test_archive_unpack_matches_in_memory_decompression(spark, inbox, output):
    input_dir, _, lines_by_id = inbox
    expected = [
        (file_id, line_number, line)
        for file_id, lines in lines_by_id.items()
        for line_number, line in enumerate(lines or [], 1)
    ]
    assert values(archive_unpack(spark, input_dir, str(output))) == sorted(expected)
    unreadable_rows = read_published_csv(output / "unreadable_archives")
    assert {int(row["file_id"]) for row in unreadable_rows if row["error"]} == {
        file_id for file_id, lines in lines_by_id.items() if lines is None
    }


def test_bad_file_budget_matches_python_reference(spark, inbox):
    input_dir, listing, lines_by_id = inbox
    expected = []
    for unit in sorted(
        {row["folder"] for row in listing if row["file_id"] in lines_by_id}
    ):
        lines_by_name = {
            row["file_name"]: lines_by_id[row["file_id"]]
            for row in listing
            if row["file_id"] in lines_by_id and row["folder"] == unit
        }
        bad_files = sorted(
            name for name, lines in lines_by_name.items() if lines is None
        )
        line_count = sum(
            bool(line) for lines in lines_by_name.values() for line in lines or []
        )
        expected.append(
            (
                unit,
                len(lines_by_name),
                len(bad_files),
                "|".join(bad_files[:10]),
                len(bad_files) > 5,
                0 if len(bad_files) > 5 else line_count,
            )
        )
    assert values(bad_file_budget(spark, input_dir)) == expected


def test_window_verdicts_match_python_reference(spark, inbox):
    def parse_dates(lines):
        for line in lines:
            if (
                re.fullmatch(r"\d{4}-\d\d-\d\d", field := line.split("|")[0])
                and field[5:] != "02-30"
            ):
                yield date.fromisoformat(field)

    input_dir, listing, lines_by_id = inbox
    published = {
        (row["folder"], row["file_name"])
        for row in listing
        if row["dataset"] == "published"
    }
    expected = []
    for row in listing:
        name_match = re.fullmatch(
            r"DAILY_(STORE_PERFORMANCE|STOCK_BRANCH)_(\d{8})_.*\.(zip|csv)",
            row["file_name"],
        )
        if not name_match or row["file_id"] not in lines_by_id:
            continue
        window_end, lines = (
            datetime.strptime(name_match[2], "%Y%m%d").date(),
            lines_by_id[row["file_id"]],
        )
        if (row["folder"], row["file_name"][:-3] + "csv") in published:
            outcome = ("already_published", None, None, None)
        elif lines is None:
            outcome = ("unreadable", None, None, None)
        else:
            data_lines = [line for line in lines if line][1:]
            date_range = (
                min(parse_dates(data_lines), default=None),
                max(parse_dates(data_lines), default=None),
            )
            matches_window = date_range == (
                window_end
                - timedelta(days=2 if name_match[1] == "STOCK_BRANCH" else 6),
                window_end,
            )
            outcome = (
                "publish" if matches_window else "wrong_dates",
                len(data_lines),
                *date_range,
            )
        expected.append(
            (row["file_id"], row["folder"], row["file_name"], window_end, *outcome)
        )
    assert values(window_archive_publish(spark, input_dir)) == sorted(expected)


def test_published_window_is_never_overwritten(spark, inputs, output):
    for content in (WINDOW_PAYLOAD, WINDOW_PAYLOAD + b" corrected"):
        files = [
            make_inbox_file("a", make_zip(gzip.compress(content))),
            make_inbox_file("b", b"DATE\n2026-09-03"),
            make_inbox_file("c", None),
        ]
        window_archive_publish(spark, inputs(stored_files=files), str(output))
    assert {
        path.name: path.read_bytes() for path in (output / "windows/unit1").iterdir()
    } == {"DAILY_STOCK_BRANCH_20260903_a.csv": WINDOW_PAYLOAD}
    assert sorted(
        row["verdict"] for row in read_published_csv(output / "refused_windows")
    ) == ["unreadable", "wrong_dates"]


def test_aborted_folder_keeps_existing_partition(spark, inputs, output):
    def write_listing(content, bad_counts):
        return inputs(
            stored_files=[
                make_inbox_file(n, None if n else content, unit)
                for unit, bad_count in bad_counts.items()
                for n in range(bad_count + 1)
            ]
        )

    bad_file_budget(
        spark, write_listing(b"old", {"a": 0, "b": 0}), str(output), strict=True
    )
    with pytest.raises(CheckFailed, match=r"\(b\) has too many"):
        bad_file_budget(
            spark, write_listing(b"new", {"a": 5, "b": 6}), str(output), strict=True
        )
    assert [
        read_published_text(output / f"inbox_lines/unit={unit}") for unit in "ab"
    ] == ["new\n", "old\n"]


def test_conversions_can_be_limited_to_missing_outputs(spark, inputs):
    modified_hours = {"a.xlsx": 2, "a.csv": 1, "b.xlsx": 1}
    input_dir = inputs(
        stored_files=[
            {
                "dataset": "order_books",
                "file_name": name,
                "modified_at": datetime(2026, 9, 1, hour),
            }
            for name, hour in modified_hours.items()
        ]
    )
    assert values(pending_conversions(spark, input_dir), "verdict") == [
        "create",
        "update",
    ]
    assert values(
        pending_conversions(spark, input_dir, only_missing=True), "verdict"
    ) == ["create", "skip"]


def test_post_run_check_fails_on_stale_files_missing_files_or_row_loss(spark, inputs):
    def make_stored_file(dataset, name, row_count=100):
        return {"dataset": dataset, "file_name": name, "row_total": row_count}

    valid_files = [
        make_stored_file("monthly", "2026 08 Aug.xlsx"),
        make_stored_file("monthly", "2026 09 Sep.xlsx"),
        make_stored_file("monthly", "~$2026 09 Sep.xlsx"),
        make_stored_file("upstream", "primary.parquet"),
        make_stored_file("backup", "primary-20260924-0800.parquet"),
    ]
    assert set(
        values(
            post_run_check(spark, inputs(stored_files=valid_files), strict=True),
            "severity",
        )
    ) == {"ok", "warn"}
    with pytest.raises(CheckFailed, match="primary.parquet, stale"):
        post_run_check(
            spark, inputs(stored_files=valid_files), run_hours=3, strict=True
        )
    invalid_input_dir = inputs(
        stored_files=[
            *valid_files[1:],
            make_stored_file("backup", "primary-20260925-0800.parquet", 97),
        ]
    )
    assert values(
        post_run_check(spark, invalid_input_dir).filter("severity = 'fail'"),
        "subject",
        "finding",
    ) == [
        ("2026 08 Aug.xlsx", "missing"),
        ("primary", "lost_rows"),
    ]


def test_unpacked_bytes_rejects_lines_over_size_limit(monkeypatch):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 4)
    monkeypatch.setattr(archives, "MAX_LINE_BYTES", 10)
    assert b"".join(archives.unpacked_bytes(b"nine byte\n" * 3)) == b"nine byte\n" * 3
    with pytest.raises(ValueError, match="a line is longer"):
        list(archives.unpacked_bytes(b"x" * 100))
