"""Tests that the token store returns exactly the token ids produced by the tokenizer."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TOKENIZERS,
    documents,
    random_words,
    text_of,
    with_conflicting_columns,
)
from tests.support import read_input_rows, values
from tradeloom.errors import InputError
from tradeloom.llm.jobs import TOKENIZER_NAME, stored_token_digests
from tradeloom.llm.texts import Texts
from tradeloom.llm.token_store import StorageLayout, TokenStore, write_token_store
from tradeloom.llm.tokenizing import Encoder

TOKENIZER_FILE = str(TOKENIZERS / TOKENIZER_NAME)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
TEXT_FRAGMENTS = [*" \n\t\r.,!'sAb1é× \u0085 日", "'ll", "  ", "word", "<|endoftext|>"]


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_full_texts(name):
    encoder = Encoder((TOKENIZERS / name).read_text())
    reference = Tokenizer.from_file(str(TOKENIZERS / name))

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(Texts.of(text.encode() for text in texts))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_round_trip_32_bit_ids_and_detect_corruption(plane_bits):
    layout = StorageLayout(plane_bits=plane_bits)
    ids = np.array([0, 1, 255, 256, 50_256, 2**31, 2**32 - 1], "<u4")
    planes = layout.compress(ids)
    chunk = {
        "shard": 0,
        "offset": 0,
        "n_ids": 7,
        "planes": b"".join(planes),
        "plane_bytes": list(map(len, planes)),
    }
    assert len(planes) == 32 // plane_bits
    assert layout.decompress({**chunk, "crc32": zlib.crc32(ids)}) == ids.tobytes()
    with pytest.raises(ValueError, match="damaged"):
        layout.decompress({**chunk, "crc32": 0})


@pytest.mark.parametrize("layout", [StorageLayout(50, 1), StorageLayout(64, 8)])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, many_partitions, output, layout
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (7, "a"),
        (7, "a"),
        (7, "b"),
        (9, text_of(random_words(1, 3_000))),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_store(docs_df, str(output), TOKENIZER_FILE, layout=layout)
    store = TokenStore(spark, str(output))
    stored_rows = store.documents().orderBy("start").collect()
    expected = [[*reference_token_ids(text), 0] for _, text in rows]
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        list(map(len, expected))
    ).tolist()

    index = store.index().orderBy("start").collect()
    assert all(a.start + a.n_ids == b.start for a, b in zip(index, index[1:]))
    assert all(
        a.n_ids == layout.chunk_ids
        for a, b in zip(index, index[1:])
        if a.shard == b.shard
    )
    range_bytes = b"".join(ids for _, ids in values(store.read_range(5, 333)))
    assert np.frombuffer(range_bytes, "<u4").tolist() == sum(expected, [])[5:333]


def test_empty_table_produces_empty_store(spark, output):
    store = write_token_store(documents(spark, []), str(output), TOKENIZER_FILE)
    assert store.documents().count() == store.read_range(0, 10).count() == 0


def test_incomplete_store_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError):
        TokenStore(spark, str(tmp_path))


def test_sample_corpus_round_trips(spark, small):
    expected, start = [], 0
    for row in sorted(
        read_input_rows(small, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*reference_token_ids(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(stored_token_digests(spark, small)) == expected
