"""Test that relative Lempel-Ziv deduplication removes exactly the windows seen earlier in the corpus."""

import random

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    random_words,
    text_of,
    with_conflicting_columns,
    words_of,
)
from tests.support import values
from tradeloom.llm.jobs import repeated_passage_removal
from tradeloom.llm.statements import REPEATED_PASSAGE_REMOVAL_SQL
from tradeloom.llm.substring_dedup import (
    find_duplicate_spans,
    factorize,
    remove_duplicate_spans,
)


def expected_removed_words(texts, window):
    seen, removed = set(), set()
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update((doc_id, pos) for pos in range(start, start + window))
            seen.add(ngram)
    return removed


def test_factorize_extends_seed_match_and_returns_boundary_crossing_windows():
    factors, crossing_windows = factorize(
        b"x a b c d y".split(),
        b"a b c d e".split(),
        [(0, 4, 1, 0), (1, 5, 2, 1), (2, 6, 3, 2)],
        3,
    )
    assert set(factors) == {(1, 5, 0)} and crossing_windows == [0, 3]


def test_spans_match_brute_force_and_reference_earlier_occurrences(
    spark, many_partitions
):
    rng = random.Random(3)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(random_words(seed, rng.randrange(120), 3))
        for seed in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, "a " * 100, "a b " * 50, *[texts[5]] * 30]
    spans = find_duplicate_spans(
        documents(spark, texts), window=8, anchor=3, block_words=16
    ).collect()
    assert {
        (span.doc_id, pos) for span in spans for pos in range(span.start, span.stop)
    } == expected_removed_words(texts, 8)
    for doc_id, start, stop, source_id, source_start in spans:
        assert (source_id, source_start) < (doc_id, start)
        assert (
            words_of(texts[doc_id])[start:stop]
            == words_of(texts[source_id])[source_start:][: stop - start]
        )


def test_edge_case_rows_and_20_word_threshold(spark):
    long_doc = random_words(1, 100_000, 10**9)
    passage = random_words(2, 20)
    rows = [
        (1, text_of(long_doc, passage)),
        (2, f"Kept\tas is:  {text_of(passage)}\nand so on"),
        (3, text_of(passage[1:])),
        (4, text_of(long_doc[50_000:], ["new"])),
        *[(5, text_of(random_words(5, 25)))] * 2,
        (6, None),
        (7, ""),
        (None, text_of(passage)),
    ]
    deduped_df = remove_duplicate_spans(
        with_conflicting_columns(documents(spark, rows))
    )
    assert values(
        deduped_df, "doc_id", "n_words", "n_removed", "kept_text", "start"
    ) == [
        (1, 100_020, 0, rows[0][1], "extra"),
        (2, 26, 20, "Kept\tas is:  and so on", "extra"),
        (3, 19, 0, rows[2][1], "extra"),
        (4, 50_001, 50_000, "new", "extra"),
        (5, 25, 0, rows[4][1], "extra"),
        (6, 0, 0, None, "extra"),
        (7, 0, 0, "", "extra"),
    ]


def test_empty_input(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, samples):
    sf_dir = str(samples / "sf0.01")
    assert_matches_sql(
        repeated_passage_removal(spark, sf_dir), sf_dir, REPEATED_PASSAGE_REMOVAL_SQL
    )
