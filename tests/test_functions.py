"""Tests for the column functions, using hand-picked cases and Python's parsers as a reference."""

import csv
import math
import random
import struct
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array, col, concat, get, lit

from tradeloom.errors import InputError
from tradeloom.functions import dates, delimited, links, names, numbers, periods, text
from tradeloom.functions.api_records import (
    parse_json_objects,
    member_number,
    member_text,
)
from tradeloom.parameters import read_months, read_quarters, ten_day_periods


@pytest.fixture
def apply(spark):
    def evaluate(function, input_values, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in input_values], f"x {data_type}"
        )
        return [row[0] for row in df.select(function("x")).collect()]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(function, cases, data_type="string"):
        assert dict(zip(cases, apply(function, cases, data_type))) == cases

    return assert_cases


def test_trim_strips_only_unicode_whitespace(check):
    cases = {
        "a": "a",
        " a b ": "a b",
        "\xa0a\t\n": "a",
        "a\N{IDEOGRAPHIC SPACE}": "a",
        "é ": "é",
        "~": "~",
        "": "",
    }
    cases |= {
        " ": "",
        None: None,
        "\x1fa\N{ZERO WIDTH SPACE}": "\x1fa\N{ZERO WIDTH SPACE}",
    }
    check(text.trim, cases)
    check(lambda name: text.trim(col(name)), cases)


def test_normalizes_line_breaks_and_repeated_whitespace(check):
    check(text.squeeze, {" a\xa0\xa0b\r\n c ": "a b c", "\t": "", None: None})
    check(text.join_lines, {"a\r\nb\n\nc\rd ": "a b  c\rd ", None: None})
    check(text.one_line, {"\na\r\n\r\nb  c\r": "a b  c", " a ": "a", None: None})


def test_negated_predicates_keep_nulls(check):
    check(
        lambda x: ~text.contains_any(x, ["plu k"], ignore_case=True),
        {"a PLU K": False, "plu": True, None: True},
    )
    check(
        lambda x: text.is_none_of(x, ["ONLINE"]),
        {"ONLINE": False, "online": True, None: True},
    )


def test_text_helpers(check):
    check(
        lambda x: text.substring_after(x, "_"),
        {"MPL_a_b": "a_b", "MPL": "", None: None},
    )
    check(
        lambda x: text.concat_null_as_empty(x, lit("b"), separator="-"),
        {"a": "a-b", None: "-b"},
    )
    check(
        lambda x: text.map_codes(x, {"done": "Sales Done"}),
        {"done": "Sales Done", "other": "other", None: None},
    )
    check(text.tokens_to_null, {"N/A": None, "": None, " N/A": " N/A", "none": "none"})
    check(
        lambda x: text.classify(x, {"A": ["EXT"], "B": ["MOIST"]}),
        {"MOIST EXTRA": "A", "MOIST": "B", "x": None},
    )


def test_numeric_parsing_rules(check):
    invalid_numerals = [
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        ".5",
        "5.",
        "1e3",
        "NaN",
        "1234567890123456",
        None,
    ]
    check(
        numbers.numeral, {"-1.50": -1.5, "007": 7.0, **dict.fromkeys(invalid_numerals)}
    )
    check(
        numbers.half_even,
        {
            "2.5": 2,
            "3.5": 4,
            "-2.5": -2,
            "2.5000000000000000001": 3,
            "12": 12,
            "1,5": None,
        },
    )
    check(
        numbers.truncated,
        {
            "2.99999999999999999": 2,
            "-2.7": -2,
            "-0.5": 0,
            **dict.fromkeys(invalid_numerals, 0),
        },
    )
    check(
        numbers.dotted_thousands,
        {"12.000": 12000, "12.5": 125, "-1.000": -1000, "1,5": 0, None: 0},
    )
    check(
        numbers.loose_amount,
        {
            "1.234": 1.234,
            "1,5": 1.5,
            "Rp 900": 900.0,
            "1.234.567": 0.0,
            "1-2": 0.0,
            None: 0.0,
        },
    )


def test_plain_decimal_returns_shortest_round_trip_string(apply):
    rng = random.Random(3)
    amounts = [
        0.0,
        5.0,
        -0.25,
        1e7 + 0.5,
        1e-7,
        0.1 + 0.2,
        1e15,
        2e23,
        -1.5e300,
        123456789.125,
    ]
    amounts += [round(rng.uniform(-1e12, 1e12), rng.randrange(4)) for _ in range(300)]
    assert apply(numbers.plain_decimal, amounts, "double") == [
        np.format_float_positional(x, trim="-") for x in amounts
    ]

    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(300))
    doubles = [x for x in random_doubles if math.isfinite(x) and abs(x) > 1e-300]
    formatted = apply(numbers.plain_decimal, doubles, "double")
    assert [float(value) for value in formatted] == doubles
    assert [len(value) for value in formatted] == [
        len(np.format_float_positional(x, trim="-")) for x in doubles
    ]


@pytest.mark.parametrize(
    "pattern, good, bad",
    [
        (
            dates.ISO_DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2026-02-29", "2026-9-01", "2026-09-01 ", "0000-01-01"],
        ),
        (
            dates.ISO_DATE_OR_TIME,
            {"2026-09-06 00:30:00": date(2026, 9, 6), "2026-09-06": date(2026, 9, 6)},
            [
                "2026-09-06 24:00:00",
                "2026-09-06T01:00:00",
                "2026-09-06 01:00",
                "2026-09-06\n",
            ],
        ),
        (
            dates.DAY_FIRST,
            {"03/04/2026": date(2026, 4, 3)},
            ["31/04/2026", "3/4/2026", "00/01/2026", "01/13/2026"],
        ),
        (
            dates.DAY_MONTH_NAME_DATE,
            {"05 sEP 2026": date(2026, 9, 5)},
            ["05 Agu 2026", "05 Sept 2026", "5 Sep 2026"],
        ),
        (
            "dd MMMM yyyy",
            {"01 MAY 2026": date(2026, 5, 1), "15 September 2026": date(2026, 9, 15)},
            ["01 Sep 2026"],
        ),
        ("yyyyMM", {"202612": date(2026, 12, 1)}, ["202613", "202600"]),
    ],
)
def test_parse_date_requires_exact_format_and_valid_date(check, pattern, good, bad):
    check(
        lambda x: dates.parse_date(x, pattern),
        {**good, **dict.fromkeys([*bad, "", None])},
    )


def test_parses_localized_month_names_and_excel_serial_dates(check):
    month_names = [dates.ENGLISH_MONTHS, dates.INDONESIAN_MONTHS]
    cases = {
        "01-AGU-26": date(2026, 8, 1),
        "01-aug-99": date(2099, 8, 1),
        "31-nop-26": None,
        "01-xyz-26": None,
    }
    check(lambda x: dates.parse_date(x, "dd-MMM-yy", months=month_names), cases)
    check(
        dates.parse_day_number,
        {"46023": date(2026, 1, 1), "4602": None, "46023.5": None},
    )


def test_timestamps_are_unaffected_by_session_timezone_dst_gap(check):
    cases = {
        "06/09/2026 00:30:15": datetime(2026, 9, 6, 0, 30, 15),
        "06/09/2026": datetime(2026, 9, 6),
        "-": None,
    }
    check(lambda x: dates.parse_time(x, dates.DAY_FIRST_DATE_OR_TIME), cases)
    check(
        lambda x: dates.hours_between(
            x, dates.timestamp_ntz_literal(datetime(2026, 9, 7))
        ),
        {datetime(2026, 9, 5): 48.0},
        "timestamp_ntz",
    )


def test_ten_day_periods_cover_leap_year(apply):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(366)]
    bounds = apply(
        lambda x: array(periods.ten_day_start(x), periods.ten_day_end(x)), days, "date"
    )
    assert all(start <= day <= end for day, (start, end) in zip(days, bounds))
    assert sorted(set(map(tuple, bounds))) == ten_day_periods(date(2024, 12, 31), 36)


def test_local_quarter_starts_at_1700_utc(check):
    cases = {
        datetime(2026, 6, 30, 17): "2026Q3",
        datetime(2026, 6, 30, 16, 59, 59): "2026Q2",
        None: None,
    }
    check(lambda x: periods.quarter_label(periods.local_day(x)), cases, "timestamp_ntz")


def test_parses_month_and_quarter_arguments():
    as_of = date(2026, 1, 15)
    assert read_months("current, prev,2026-01", as_of) == [
        date(2025, 12, 1),
        date(2026, 1, 1),
    ]
    assert read_quarters("2025Q3..next", as_of) == [
        "2025Q3",
        "2025Q4",
        "2026Q1",
        "2026Q2",
    ]
    assert read_months("all", as_of) is None and read_quarters("all", as_of) is None
    for parse, token in [
        (read_months, "2026-13"),
        (read_quarters, "2026Q5"),
        (read_quarters, "next..previous"),
    ]:
        with pytest.raises(InputError):
            parse(token, as_of)


def test_csv_cells_matches_csv_module(apply):
    rng = random.Random(5)
    lines = ["".join(rng.choices('ab ,""', k=rng.randrange(1, 14))) for _ in range(600)]
    lines.append('x,"' + 'long ""text"", ' * 5000 + '",y')
    assert apply(delimited.csv_cells, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_sanitizes_file_names(check):
    cases = {
        "a/b\\c: d?.txt. ": "c_ d_.txt",
        "re\tport<1>.csv": "report_1_.csv",
        "...": "download",
        None: "download",
    }
    check(names.safe_file_name, {**cases, "x" * 200: "x" * 180})


def test_folder_labels_are_path_safe_and_unique(apply):
    raw_names = [
        "RA 1",
        "",
        ".",
        "..",
        "../x",
        "a/b",
        "a_b",
        "a=b",
        "é",
        "è",
        "a*",
        "x" * 400,
        "x" * 401,
        None,
    ]
    labels = apply(names.folder_label, raw_names)
    assert labels[0] == "RA 1" and len(set(labels)) == len(raw_names)
    assert all(
        label.isascii() and 0 < len(label) <= 200 and not set(label) & set("/=*")
        for label in labels
    )
    assert not {".", ".."} & set(labels)


def test_json_parsing_accepts_only_single_well_formed_object(check):
    invalid_records = [
        "",
        "null",
        "[{}]",
        "{} x",
        "{},{}",
        "{}]",
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        '{"b":[1,}',
    ]
    check(
        lambda x: get(parse_json_objects(x, ["a"]), 0).isNotNull(),
        {" {} ": True, **dict.fromkeys(invalid_records, False)},
    )


def test_parses_api_members_as_text_and_numbers(check):
    def parse_member(column):
        return get(
            parse_json_objects(concat(lit('{"a":'), column, lit("}")), ["a"]), 0
        )["a"]

    text_cases = {
        '[7, "a\\"b"]': 'a"b',
        "[7]": None,
        "[7, false]": None,
        "false": None,
        '"false"': "false",
        "0": "0",
        "null": None,
    }
    check(lambda x: member_text(parse_member(x)), text_cases)
    check(
        lambda x: member_number(parse_member(x)),
        {"0": 0.0, "1.5": 1.5, "1e3": 1000.0, '"5"': None, "false": None, "true": None},
    )


def test_html_entities_are_decoded_once(check):
    cases = {
        "a&amp;b": "a&b",
        "&amp;amp;": "&amp;",
        "&#38;&#x26;&eacute;": "&&é",
        "&#128512;": "\N{GRINNING FACE}",
    }
    check(
        links.decode_entities,
        {
            **cases,
            **{
                value: value for value in ["?a&copy=1", "&nothing;", "&#0;", "a;b&", ""]
            },
        },
    )


def test_unwrap_redirect_decodes_target_url_once(check):
    unchanged_urls = [
        "https://eu.safelinks.example/?url=&data=1",
        "https://files.example/?url=https%3A%2F%2Fa.example",
    ]
    cases = {
        "https://EU.Safelinks.example/?data=1&url=https%3A%2F%2Fa.example%2Fr%3Fk%3Da%252Fb+c%": (
            "https://a.example/r?k=a%2Fb+c%"
        ),
        **{url: url for url in unchanged_urls},
    }
    check(links.unwrap_redirect, cases)


def test_detects_noise_urls(check):
    noise_urls = [
        "https://www.Social.example/x",
        "http://u@cdn.example:80",
        "https://a.example/Opt-Out",
        "https://a.example/t.PNG?v=2",
    ]
    content_urls = [
        "https://antisocial.example/",
        "https://a.example/r.csv?icon=a.png",
        "https://a.js",
        "https://a.example/cdn.example/",
    ]
    check(
        links.is_noise_url,
        {**dict.fromkeys(noise_urls, True), **dict.fromkeys(content_urls, False)},
    )
