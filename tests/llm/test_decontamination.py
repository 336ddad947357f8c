"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql,
    documents,
    frame,
    random_words,
    text_of,
    with_conflicting_columns,
)
from tests.support import physical_plan, values
from tradeloom.llm.decontamination import decontaminate, find_contamination
from tradeloom.llm.jobs import benchmark_contamination
from tradeloom.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tradeloom.llm.suffix_automaton import SuffixAutomaton

BENCHMARK_ITEM = random_words(1, 30)
SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


def find_window_matches(items, words, window):
    for item_id, item_words in items:
        n = min(window, len(item_words))
        ngrams = (
            [item_words[start : start + n] for start in range(len(item_words) - n + 1)]
            if item_words
            else []
        )
        yield from (
            (stop, n, item_id)
            for stop in range(n, len(words) + 1)
            if words[stop - n : stop] in ngrams
        )


def benchmark(spark, rows):
    return frame(spark, rows, "item_id long, text string")


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(SEQUENCES, max_size=5), SEQUENCES, st.integers(1, 5))
def test_suffix_automaton_finds_all_matching_windows(sequences, words, window):
    items = list(enumerate(sequences))
    matches = SuffixAutomaton(items, window).windows_in(words)
    assert {
        (stop, size, item_id)
        for stop, size, _, item_ids in matches
        for item_id in item_ids
    } == set(find_window_matches(items, words, window))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_contamination_matches_brute_force_with_and_without_sharding(
    spark, shard_bytes
):
    rng = random.Random(2)
    items = [
        (item_id, text_of(random_words(item_id, rng.randrange(2, 12), 4)))
        for item_id in range(14)
    ]
    items += [(20, None), (21, "?!"), (22, "ONE"), (22, "ONE"), (None, "naïve Ünï")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "-".join(random_words(seed, rng.randrange(60), 6)).upper()
            for seed in range(50, 90)
        ),
    ]

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    expected = []
    for doc_id, text in enumerate(texts):
        matches = list(
            find_window_matches(
                [(i, tokenize(item_text)) for i, item_text in items], tokenize(text), 4
            )
        )
        hits = {
            position
            for stop, size, _ in matches
            for position in range(stop - size, stop)
        }
        expected.append(
            (
                doc_id,
                len(tokenize(text)),
                len(hits),
                sorted({str(i) for *_, i in matches if i is not None}),
            )
        )
    result_df = find_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        window=4,
        shard_bytes=shard_bytes,
    )
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_default_thresholds_are_13_words_and_5_percent(spark):
    texts = [
        (BENCHMARK_ITEM[:12],),
        (random_words(2, 247), BENCHMARK_ITEM[5:18]),
        (random_words(2, 248), BENCHMARK_ITEM[5:18]),
        (random_words(3, 200_000), BENCHMARK_ITEM),
    ]
    docs = documents(spark, [text_of(*parts) for parts in texts])
    result_df = find_contamination(
        docs, benchmark(spark, [(1, text_of(BENCHMARK_ITEM))])
    )
    assert "Exchange" not in physical_plan(result_df)
    assert values(result_df, "doc_id", "n_hit", "longest_match", "contaminated") == [
        (0, 0, 0, False),
        (1, 13, 13, True),
        (2, 13, 13, False),
        (3, 30, 30, False),
    ]


def test_drops_contaminated_rows_and_removes_spans_from_remaining_rows(spark):
    prefix = f"Some Text:\n{text_of(random_words(2, 700))}, "
    suffix = "And\tthe rest."
    rows = [
        (1, f"{prefix}{text_of(BENCHMARK_ITEM).upper()}! {suffix}"),
        (2, text_of(BENCHMARK_ITEM)),
        (None, None),
        (3, ""),
        (3, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_df = decontaminate(docs, benchmark(spark, [(1, text_of(BENCHMARK_ITEM))]))
    assert clean_df.columns == docs.columns and set(
        values(clean_df, "spans", "clean_text")
    ) == {("extra", "extra")}
    assert values(clean_df, "doc_id", "text") == [
        (None, None),
        (1, prefix + suffix),
        (3, ""),
        (3, ""),
    ]


def test_sharded_matches_unsharded_with_duplicates_edge_cases_and_conflicting_columns(
    spark, many_partitions
):
    items = [(item_id, text_of(random_words(item_id, 20))) for item_id in range(8)]
    leaked_text = text_of(
        *(
            random_words(item_id, 20) + random_words(100 + item_id, 5)
            for item_id in range(8)
        )
    )
    rows = [
        *[(1, leaked_text)] * 2,
        (None, leaked_text),
        (2, None),
        (3, ""),
        (4, text_of(random_words(9, 50))),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    unsharded_df, sharded_df = (
        find_contamination(docs, benchmark(spark, items), shard_bytes=size)
        for size in (1 << 20, 400)
    )
    assert sorted(sharded_df.columns) == sorted(unsharded_df.columns)
    columns = (
        "doc_id",
        "digest",
        "n_hit",
        "longest_match",
        "spans",
        "item_ids",
        "clean_text",
    )
    assert values(sharded_df, *columns) == values(unsharded_df, *columns)
    assert values(sharded_df, "n_hit") == [0, 0, 0, 160, 160, 160]


def test_empty_inputs(spark):
    docs = with_conflicting_columns(documents(spark, ["some text"]))
    assert values(
        find_contamination(docs, benchmark(spark, [])), "n_words", "contaminated"
    ) == [(2, False)]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )


def test_job_matches_reference_sql(spark, small):
    assert_matches_sql(
        benchmark_contamination(spark, small), small, BENCHMARK_CONTAMINATION_SQL
    )
