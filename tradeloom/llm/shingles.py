"""Represent documents as sets of word shingles, ordered by ascending corpus frequency.

Frequencies are counted over all documents, which are hash-partitioned into shards of bounded size.
Each shard counts its shingles locally and sends the packed counts to their hash buckets. Each bucket
sums the counts and responds with the shingles that occur more than once. A shingle therefore costs
one entry per shard, however frequent it is. Shingles are keyed by a bucket id and 32 more hash bits.
A key collision overestimates a shingle's frequency, which affects the ordering but never the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, xxhash64

from tradeloom.llm.texts import changes, ngram_hashes, slices, text_bytes

_MESSAGE_SCHEMA = "receiver int, sender int, keys binary, counts binary"
_KEY_BITS = np.uint64(32)
# A token packs a shingle's frequency class, floor(3 * log2(count)), above 56 bits of its hash.
_HASH_BITS = np.uint64(56)


def frequency_ordered_shingle_sets(
    docs: DataFrame, shingle_size: int, min_shared_percent: int, shard_bytes: int
) -> DataFrame:
    """Return each document's ``doc_id``, ``size`` (distinct shingle count), ``digest`` (set hash) and ``tokens``.

    ``tokens`` are the shingles shared with another document, encoded as integers that sort by frequency.
    ``tokens`` and ``digest`` are null if no shingles, or under ``min_shared_percent`` of the set, are shared.
    """
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    total_bytes = texts.agg(F.sum(length("text") + 64)).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    key_space = np.uint64(n_shards) << _KEY_BITS

    def count_shard_shingles(key, shard):
        hashes = (
            np.concatenate(list(_shingle_sets(shard["text"], shingle_size))) % key_space
        )
        hashes.sort()
        starts = changes(hashes)
        return _pack_messages(
            key[0],
            hashes[starts] >> _KEY_BITS,
            hashes[starts],
            np.diff(starts, append=len(hashes)),
        )

    def order_shard_shingles(shard, responses):
        return _build_ordered_sets(
            shard, responses, shingle_size, min_shared_percent, key_space
        )

    shards = texts.withColumn(
        "shard", pmod(xxhash64("doc_id"), n_shards).cast("int")
    ).groupBy("shard")
    requests = shards.applyInArrow(count_shard_shingles, _MESSAGE_SCHEMA)
    responses = (
        requests.groupBy("receiver")
        .applyInArrow(_count_shared_shingles, _MESSAGE_SCHEMA)
        .groupBy("receiver")
    )
    return shards.cogroup(responses).applyInArrow(
        order_shard_shingles,
        "doc_id long, size long, digest binary, tokens array<long>",
    )


def _shingle_sets(column: pa.ChunkedArray, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. A text under ``shingle_size`` words is a single shingle."""
    for batch in column.chunks:
        for _, texts in slices(batch):
            words = texts.lower().words()
            hashes = words.hashes()
            ngrams = ngram_hashes(hashes, shingle_size)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start < shingle_size:
                    yield ngram_hashes(hashes[start:end], max(1, end - start))
                else:
                    shingles = np.sort(ngrams[start : end - shingle_size + 1])
                    yield shingles[changes(shingles)]


def _count_shared_shingles(key, asked):
    senders, keys, counts = _unpack_messages(asked)
    codes, _ = pd.factorize(keys)
    totals = np.bincount(codes, counts)[codes]
    shared = totals > 1
    return _pack_messages(
        key[0],
        senders[shared],
        keys[shared],
        np.minimum(totals[shared], np.iinfo(np.uint32).max),
    )


def _build_ordered_sets(
    shard: pa.Table,
    responses: pa.Table,
    shingle_size: int,
    min_percent: int,
    key_space: np.uint64,
) -> pa.Table:
    buckets, keys, counts = _unpack_messages(responses)
    shared_keys = pd.Index(buckets.astype(np.uint64) << _KEY_BITS | keys)
    freq_classes = (3 * np.log2(counts)).astype(np.uint64) << _HASH_BITS
    sizes, digests, tokens = [], [], []
    for shingles in _shingle_sets(shard["text"], shingle_size):
        indices = shared_keys.get_indexer(shingles % key_space)
        shared = np.flatnonzero(indices >= 0)
        is_candidate = 100 * len(shared) >= min_percent * len(shingles) > 0
        doc_tokens = freq_classes[indices[shared]] | shingles[shared] >> (
            np.uint64(64) - _HASH_BITS
        )
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles) if is_candidate else None)
        tokens.append(np.sort(doc_tokens).view(np.int64) if is_candidate else None)
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "size": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(tokens, pa.list_(pa.int64())),
        }
    )


def _pack_messages(
    sender: pa.Scalar, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack each run of consecutive entries with the same receiver into one message."""
    starts = changes(receivers)
    offsets = pa.py_buffer(4 * np.append(starts, len(keys)).astype(np.int32))

    def pack_uint32(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, offsets, pa.py_buffer(values.astype("<u4"))],
        )

    routing_columns = {
        "receiver": receivers[starts].astype(np.int32),
        "sender": pa.repeat(sender, len(starts)),
    }
    return pa.table(
        {**routing_columns, "keys": pack_uint32(keys), "counts": pack_uint32(counts)}
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of senders, keys and counts."""
    keys = messages["keys"].to_pylist()
    counts = messages["counts"].to_pylist()
    senders = np.repeat(
        messages["sender"].to_numpy(),
        np.array([len(packed) // 4 for packed in keys], int),
    )
    return (
        senders,
        np.frombuffer(b"".join(keys), "<u4"),
        np.frombuffer(b"".join(counts), "<u4"),
    )
