"""Test the filtered Jaccard join's pairs and connected components against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    text_of,
    words_of,
)
from tests.support import values
from tradeloom.llm.jaccard_join import (
    JaccardJoin,
    hamming_lower_bound,
    drop_near_duplicates,
)
from tradeloom.llm.jobs import near_duplicate_groups
from tradeloom.llm.statements import NEAR_DUPLICATE_GROUPS_SQL


def shingles(text, length):
    words = words_of(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(1, len(words) - length + 1) if words else 0)
    )


def make_near_duplicate_texts():
    """Generate texts by making small edits to earlier ones, so many pairs fall near the similarity threshold."""
    rng = random.Random(4)
    texts = [random_words(seed, rng.randrange(8, 90), 40) for seed in range(10)]
    for _ in range(220):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = random_words(
                rng.random(), rng.randrange(3), 40
            )
        texts.append(words)
    rng.shuffle(texts)
    return [
        *map(text_of, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "one\ttwo",
    ]


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30)), st.integers(0, 5))
def test_suffix_filter_never_overestimates_hamming_distance(left, right, depth):
    assert hamming_lower_bound(
        np.array(sorted(left)), np.array(sorted(right)), depth
    ) <= len(left ^ right)


@pytest.mark.parametrize(("length", "percent"), [(5, 80), (2, 55)])
def test_pairs_and_components_match_brute_force(spark, length, percent):
    texts = make_near_duplicate_texts()
    sets = [shingles(text, length) for text in texts]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    expected_pairs = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(set(canonical_ids)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    components = list(canonical_ids)
    for a, b in expected_pairs:
        low, high = sorted((components[a], components[b]))
        components = [
            low if component == high else component for component in components
        ]

    join = JaccardJoin(
        documents(spark, texts), length, percent, shard_bytes=4_000, block_rows=5
    )
    assert values(join.pairs()) == sorted(
        (a, b, similarity) for (a, b), similarity in expected_pairs.items()
    )
    assert values(join.components()) == list(
        zip(range(len(texts)), map(len, sets), canonical_ids, components)
    )


def test_link_counts_include_exact_duplicates(spark):
    words = random_words(1, 16)
    # The texts have 12, 10 and 8 shingles: the middle one matches the other two, which do not match each other.
    texts = [
        *[text_of(words)] * 3,
        *[text_of(words[:14])] * 2,
        text_of(words[:12]),
        "other",
        None,
        None,
        "",
    ]
    counts_df = JaccardJoin(documents(spark, texts)).link_counts()
    assert values(counts_df, "doc_id", "n_links") == list(
        enumerate([4, 4, 4, 5, 5, 2, 0, 0, 0, 0])
    )


def test_keeps_one_document_per_duplicate_group(spark, many_partitions):
    short_doc = random_words(1, 14)
    long_doc = random_words(2, 60_000)
    rows = [
        (1, text_of(short_doc)),
        (2, text_of(short_doc[:12])),
        (3, text_of(short_doc[3:])),
        (4, None),
        (5, None),
        (6, ""),
    ]
    rows += [
        (7, text_of(long_doc)),
        (8, text_of(long_doc[5_000:])),
        (9, "twice"),
        (9, "twice"),
        (None, "no id"),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and values(deduped_df, "doc_id") == [
        1,
        3,
        4,
        5,
        6,
        7,
        9,
    ]


def test_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().collect() == join.pairs().collect() == []


def test_job_matches_reference_sql(spark, samples):
    sf_dir = str(samples / "sf0.01")
    corpora.assert_matches_sql(
        near_duplicate_groups(spark, sf_dir), sf_dir, NEAR_DUPLICATE_GROUPS_SQL
    )
