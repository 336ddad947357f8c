"""DuckDB SQL reference implementations that the tests compare each job's output against.

Each query lives in ``sql/<job>.sql`` next to the job's code and is written for clarity on small
tables, not for scale. Queries support two macros: ``<<job>>`` expands to another job's query, and
``<<rule: x>>`` applies one of the parsing rules below to ``x``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_IS_NUMERIC_SQL = r"regexp_full_match($x, '-?\d{1,15}(\.\d+)?')"


def _build_timestamp_rule(*formats: str) -> str:
    """Build SQL that parses a timestamp with the first format that round-trips the input, ignoring case."""
    when_clauses = (
        f"WHEN lower(strftime(try_strptime($x, '{fmt}'), '{fmt}')) = lower($x) "
        f"AND year(try_strptime($x, '{fmt}')) BETWEEN 1 AND 9999 THEN try_strptime($x, '{fmt}')"
        for fmt in formats
    )
    return f"CASE {' '.join(when_clauses)} END"


PARSING_RULES = {
    "trim": f"regexp_replace($x, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "key": "upper(<<trim: $x>>)",
    "squeeze": f"trim(regexp_replace($x, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ')",
    "one_line": r"<<trim: regexp_replace($x, '[\r\n]+', ' ', 'g')>>",
    "bare": "regexp_replace(upper($x), '[^A-Z0-9]', '', 'g')",
    "numeral": f"CASE WHEN {_IS_NUMERIC_SQL} THEN TRY_CAST($x AS DOUBLE) END",
    "exact": f"CASE WHEN {_IS_NUMERIC_SQL} THEN TRY_CAST($x AS DECIMAL(28, 12)) END",
    "half_even": "CAST(round_even(<<numeral: $x>>, 0) AS BIGINT)",
    "truncated": "CAST(coalesce(trunc(<<numeral: $x>>), 0) AS BIGINT)",
    "thousands": "<<truncated: replace($x, '.', '')>>",
    "loose_amount": "coalesce(<<numeral: regexp_replace(replace($x, ',', '.'), '[^0-9.-]', '', 'g')>>, 0)",
    "units": "coalesce(<<half_even: <<trim: $x>> >>, 0)",
    "iso_date": f"CAST({_build_timestamp_rule('%Y-%m-%d')} AS DATE)",
    "iso_time": _build_timestamp_rule("%Y-%m-%d %H:%M:%S"),
    "iso_minute": _build_timestamp_rule("%Y-%m-%d %H:%M"),
    "iso_day": f"CAST({_build_timestamp_rule('%Y-%m-%d', '%Y-%m-%d %H:%M:%S')} AS DATE)",
    "sale_day": "<<iso_day: <<trim: $x>> >>",
    "day_first": f"CAST({_build_timestamp_rule('%d/%m/%Y')} AS DATE)",
    "report_time": _build_timestamp_rule("%d/%m/%Y", "%d/%m/%Y %H:%M:%S"),
    "report_day": "CAST(<<report_time: $x>> AS DATE)",
    "wordy_date": f"CAST({_build_timestamp_rule('%d %b %Y')} AS DATE)",
    "long_date": f"CAST({_build_timestamp_rule('%d %B %Y')} AS DATE)",
    "compact_date": f"CAST({_build_timestamp_rule('%Y%m%d')} AS DATE)",
    "backup_time": _build_timestamp_rule("%Y%m%d-%H%M"),
    "month": "CAST(date_trunc('month', $x) AS DATE)",
    "quarter": "strftime($x, '%Y') || 'Q' || quarter($x)",
    "period_start": "<<month: $x>> + CAST(10 * least((day($x) - 1) // 10, 2) AS INTEGER)",
    "period_end": "CASE WHEN day($x) BETWEEN 1 AND 20 THEN <<period_start: $x>> + 9 ELSE last_day($x) END",
    "csv_cells": (
        """list_transform(regexp_extract_all(',' || $x, ',("(?:[^"]|"")*"?)?[^,]*'), lambda cell: """
        """CASE WHEN cell[2] = '"' THEN replace(regexp_extract(cell, '^,"((?:[^"]|"")*)', 1), '""', '"') """
        """|| regexp_replace(cell, '^,"(?:[^"]|"")*"?', '') ELSE cell[2:] END)"""
    ),
}

_INNERMOST_MACRO_PATTERN = re.compile(r"<<(\w+)(?::((?:(?!<<).)*?))?>>", re.DOTALL)


@cache
def _find_spec_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


@cache
def spec(job: str) -> str:
    """Return the job's reference SQL as a self-contained query over views named after the input tables."""
    return expand_macros(_find_spec_files()[job].read_text(encoding="utf-8"))


def expand_macros(sql: str) -> str:
    """Expand all job and rule macros in ``sql``, innermost first."""
    while _INNERMOST_MACRO_PATTERN.search(sql):
        sql = _INNERMOST_MACRO_PATTERN.sub(_resolve_macro, sql)
    return sql


def load_all_specs() -> dict[str, str]:
    return {job: spec(job) for job in _find_spec_files()}


def _resolve_macro(mention: re.Match) -> str:
    name, argument = mention.groups()
    return f"({spec(name) if argument is None else PARSING_RULES[name].replace('$x', argument.strip())})"
