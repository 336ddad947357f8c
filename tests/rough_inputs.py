"""Generate a fuzzed copy of the sample tables. All corruption is synthetic and exists only for testing."""

import random
import zlib
from pathlib import Path

from tests.support import read_input_rows, write_part
from tradeloom.sources.schemas import INPUT_SCHEMAS

PARTS_PER_TABLE = 3
# Space ids far enough apart that a file's lines span many blocks in the ordered scans.
ID_STEP = 997

_SOURCE_METADATA_COLUMNS = {
    "file_name",
    "landed_at",
    "shop",
    "exported_ts",
    "fetched_at",
    "sheet",
    "edition",
    "source_file",
    "sheet_name",
    "feed",
    "account",
    "dataset",
    "folder",
    "size_bytes",
    "modified_at",
    "received_at",
    "sender",
    "body_html",
    "noted_at",
}
_EDGE_CASE_TEXTS = (
    "",
    " ",
    "\xa0",
    "-",
    "None",
    "NA",
    "null",
    "0",
    "-0",
    "-2.5",
    "2.50",
    "1e3",
    "+1",
    ".5",
    "5.",
    "1,5",
    "1234567890123456",
    "31/02/2026",
    "1/2/2026",
    "01/02/2026 24:00:00",
    "06/09/2026 00:30:00",
    "2026-02-30",
    "2026-9-1",
    "2026-09-06 00:30:00",
    "2026-09-01T08:00:00",
    "2025-12-31",
    "01 sep 2026",
    "46000",
    '"',
    'a "b", c',
    "a\r\nb",
    "a\rb",
    "#a",
    "a\\b",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH DIGIT ONE}",
)
_PADDING = (" ", "\t", "\xa0", "\n", "\N{IDEOGRAPHIC SPACE}")
# Accounts and business units become folder names in the outputs.
_EDGE_CASE_NAME_TEMPLATES = (
    "{}",
    "{}/..",
    "_{}",
    "a={}%41",
    "{} ",
    "*{}?[",
    "é{}\n",
    "{}" + "x" * 300,
    ".{}",
)


def write_fuzzed_copy(source: Path, target: Path, seed: int) -> None:
    for name, schema in INPUT_SCHEMAS.items():
        rng = random.Random(f"{seed} {name}")
        id_column = schema.names[0]
        rows = []
        for row in read_input_rows(source, name):
            # Seed by row id so that duplicate email rows remain identical after fuzzing.
            rows += _make_row_variants(
                name, row, id_column, random.Random(f"{seed} {name} {row[id_column]}")
            )
        rng.shuffle(rows)
        for part in range(PARTS_PER_TABLE):
            write_part(target, name, rows[part::PARTS_PER_TABLE])


def _make_row_variants(
    table: str, row: dict, id_column: str, rng: random.Random
) -> list[dict]:
    """Return zero, one or two copies of the row, each fuzzed independently."""
    num_copies = rng.choices([0, 1, 2], [1, 96, 0 if table == "stored_files" else 3])[0]
    return [
        {
            **_fuzz_row(table, row, id_column, rng),
            id_column: row[id_column] * ID_STEP + n,
        }
        for n in range(num_copies)
    ]


def _fuzz_row(table: str, row: dict, id_column: str, rng: random.Random) -> dict:
    row = dict(row)
    for column in row.keys() & {"account", "folder"}:
        row[column] = _EDGE_CASE_NAME_TEMPLATES[
            zlib.crc32(row[column].encode()) % len(_EDGE_CASE_NAME_TEMPLATES)
        ].format(row[column])
    if table == "export_lines":
        if rng.random() < (0.005 if row["feed"] in ("branch", "daily") else 0.04):
            row["line_text"] = _fuzz_line(row["line_text"], rng)
        return row
    if table == "stored_files" and rng.random() < 0.05:
        name = row["file_name"]
        insert_at = rng.randrange(len(name))
        row["file_name"] = (
            f"{name[:insert_at]}{rng.choice('-$_ 9')}{row['file_id']}{name[insert_at:]}"
        )
    for column, value in row.items():
        is_protected = (
            column == id_column
            or column in _SOURCE_METADATA_COLUMNS
            or (table, column) == ("erp_orders", "created_at")
        )
        if not is_protected and rng.random() < (
            0.001 if column == "marketplace" else 0.03
        ):
            row[column] = _fuzz_cell(value, rng) if isinstance(value, str) else None
    return row


def _fuzz_cell(text: str, rng: random.Random) -> str | None:
    padding = rng.choice(_PADDING)
    return rng.choice(
        [
            None,
            rng.choice(_EDGE_CASE_TEXTS),
            padding + text,
            text + padding,
            text.lower(),
            text.upper(),
        ]
    )


def _fuzz_line(line: str, rng: random.Random) -> str:
    separator = "|" if "|" in line else ","
    fields = line.split(separator)
    index = rng.randrange(len(fields))
    fields[index] = (
        (_fuzz_cell(fields[index], rng) or "").replace("\n", "").replace("\r", "")
    )
    if line.startswith("{"):
        return rng.choice(
            [
                "",
                "[1]",
                "null",
                line[:-1],
                f"{line} x",
                f" {line} ",
                f"{line},{line}",
                "{}",
            ]
        )
    return rng.choice(
        [
            "",
            line[: rng.randrange(len(line) + 1)],
            " " * 5 + line,
            *[separator.join(fields)] * 4,
        ]
    )
