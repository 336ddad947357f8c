"""Tests for word splitting, hashing, prefix sums and connected components."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.llm.corpora import documents, frame, with_conflicting_columns
from tests.support import values
from tradeloom.llm.components import connected_components
from tradeloom.llm.tables import deduplicate_by_id, with_prefix_sums
from tradeloom.llm.texts import Texts, merged, slices

FRAGMENTS = st.lists(
    st.sampled_from([b" ", b"\n", b"a", b"b", b"\0", b"\xc3\xa9", b"longword" * 4])
).map(b"".join)


@settings(deadline=None, database=None)
@given(st.lists(FRAGMENTS, max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Texts.of(texts).words()
    expected_words = [word for text in texts for word in text.split()]
    assert words.counts().tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected_words, words.hashes())))
        == len(set(expected_words))
        == len(set(words.hashes()))
    )


def test_slices_preserve_text_boundaries():
    texts = [b"ab", b"", b"c" * 50, b"d", b"e", b""]
    parts = list(slices(pa.array([b"skipped", *texts])[1:], 4))
    assert (
        [part.data for _, part in parts]
        == [b"".join(texts[rows]) for rows, _ in parts]
        == [b"ab", b"c" * 50, b"de"]
    )


def test_merges_overlapping_and_adjacent_spans():
    assert merged([(5, 7), (0, 2), (2, 3), (1, 2), (6, 9)]) == [(0, 3), (5, 9)]


def test_deduplicate_keeps_one_row_per_id(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d"), (3, None)]
        )
    )
    deduped_df = deduplicate_by_id(docs)
    assert deduped_df.columns == docs.columns and values(
        deduped_df, "doc_id", "text"
    ) == [(1, "b"), (2, "c"), (3, None)]


def test_prefix_sums_accumulate_across_partitions(spark, many_partitions):
    df = spark.range(300).selectExpr("id", "nullif(least(id % 5, 2), 0) AS g")
    sums_df = with_prefix_sums(df, ["g"], [desc("id")], total=col("id")).withColumn(
        "task", spark_partition_id()
    )
    rows = sums_df.collect()
    assert all(
        row.total
        == sum(other.id for other in rows if other.g == row.g and other.id > row.id)
        for row in rows
    )
    assert len(rows) == 300 and len({row.task for row in rows if row.g == 2}) > 1


def test_connected_components_on_shuffled_path_with_incremental_update(spark):
    path = random.Random(1).sample(range(100, 140), 40)
    schema = "left_id long, right_id long"
    components_df = connected_components(
        frame(spark, [*zip(path, path[1:]), (7, 5), (5, 5)], schema)
    )
    assert dict(components_df.collect()) == {
        7: 5,
        **dict.fromkeys(range(101, 140), 100),
    }
    assert set(
        values(
            connected_components(frame(spark, [(120, 7)], schema), components_df),
            "component",
        )
    ) == {5}
