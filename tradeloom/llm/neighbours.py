"""Approximate maximum inner product search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a signature of 32 random-projection sign bits and stores all signatures
in one sorted array, so a prefix maps to a contiguous range. A query descends every tree to its
longest matching prefix. It then ascends all trees in lockstep, one bit at a time, and scores new
candidates exactly. The search stops once a vector as good as the current k-th best would have been
found with the target probability, so recall holds on easy and hard data alike; only the cost differs.

The index is partitioned into shards and the queries into blocks, both of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tradeloom.execution import materialize
from tradeloom.llm.tables import deduplicate_by_id

HASH_BITS = 32

_QUERY_BATCH_SIZE = 64
# Bit masks that select the bits after a prefix, indexed by prefix length.
_SUFFIX_MASKS = ((1 << (HASH_BITS - np.arange(HASH_BITS + 1))) - 1).astype(np.uint32)


@dataclass(frozen=True)
class LSHForest:
    """A sharded LSH index. Row ``slot`` of a shard holds one vector and entry ``slot`` of each tree's sorted array."""

    rows: DataFrame
    trees: int
    seed: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the (``vec_id``, ``embedding``) rows that are valid for search.

    Drops rows with a null id, and vectors that are null, empty or all zero or have a null or
    non-finite component. The remaining rows are deduplicated (``deduplicate_by_id``).
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid = vectors.filter(is_finite & exists("embedding", lambda value: value != 0))
    return deduplicate_by_id(
        valid.select(col("vec_id").cast("long"), "embedding"), "vec_id"
    )


def build_forest(
    vectors: DataFrame, trees: int = 48, shard_rows: int = 16_384, seed: int = 0
) -> LSHForest:
    """Index the vectors that pass ``filter_valid_vectors``.

    No training is needed, and vectors of different dimensions are indexed separately.
    """

    def index_shard(shard):
        shard = shard.sort_by("vec_id")
        signatures = _hash_signatures(
            _to_matrix(shard["embedding"], np.float64), trees, seed
        )
        slots = np.argsort(signatures, axis=0, kind="stable").astype(np.int32)
        arrays = {
            "strings": np.take_along_axis(signatures, slots, axis=0).view(np.int32),
            "members": slots,
        }
        columns = {
            name: shard[name] for name in ("dimensions", "shard", "vec_id", "embedding")
        }
        list_columns = {name: _to_list_array(values) for name, values in arrays.items()}
        return pa.table(
            {**columns, "slot": np.arange(len(shard), dtype=np.int32), **list_columns}
        )

    sharded, _ = _partition_vectors(filter_valid_vectors(vectors), shard_rows, "shard")
    embedding_type = sharded.schema["embedding"].dataType.simpleString()
    schema = f"dimensions int, shard long, vec_id long, embedding {embedding_type}, slot int, "
    rows = sharded.groupBy("dimensions", "shard").applyInArrow(
        index_shard, schema + "strings array<int>, members array<int>"
    )
    return LSHForest(materialize(rows, "forest"), trees, seed)


def search_forest(
    forest: LSHForest,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    exclude_self: bool = True,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` neighbours of each query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries are filtered with ``filter_valid_vectors``. The score is the inner product in double
    precision. Each of the true top ``k`` is found with probability at least ``recall``; a query with
    fewer candidates returns them all. Ties go to the smaller id. Candidates must have the query's
    dimension, and ``exclude_self`` skips the vector with the query's id. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    trees, seed = forest.trees, forest.seed

    def search_shard(shard, block):
        return _Shard(shard, trees, seed).search(block, k, recall, exclude_self)

    blocks, block_counts = _partition_vectors(
        filter_valid_vectors(queries), block_rows, "block"
    )
    shard_counts = forest.rows.groupBy("dimensions").agg(
        (F.max("shard") + 1).alias("parts")
    )
    keys = ("dimensions", "shard", "block")
    shards = (
        forest.rows.join(block_counts, "dimensions")
        .withColumn("block", _explode_partition_ids())
        .groupBy(*keys)
    )
    blocks = blocks.join(
        materialize(shard_counts, "shard-counts"), "dimensions"
    ).withColumn("shard", _explode_partition_ids())
    hits = shards.cogroup(blocks.groupBy(*keys)).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _Shard:
    """In-memory vectors and trees of a single shard."""

    def __init__(self, rows: pa.Table, trees: int, seed: int):
        rows = rows.sort_by("slot")
        self._trees, self._seed = trees, seed
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"], np.float64)
        self._strings = np.ascontiguousarray(_to_matrix(rows["strings"], np.uint32).T)
        self._members = _to_matrix(rows["members"], np.intp).T.ravel()
        norms = np.linalg.norm(self._vectors, axis=1)
        self._shortest = norms.min(initial=np.inf)
        self._longest = norms.max(initial=0)

    def search(
        self, block: pa.Table, k: int, recall: float, exclude_self: bool
    ) -> pa.Table:
        query_ids = [np.empty(0, np.int64)]
        slots = [np.empty(0, np.intp)]
        scores = [np.empty(0)]
        for start in range(0, len(block) if len(self._ids) else 0, _QUERY_BATCH_SIZE):
            batch = block.slice(start, _QUERY_BATCH_SIZE)
            vectors = _to_matrix(batch["embedding"], np.float64)
            for query_id, vector, ranges in zip(
                batch["vec_id"].to_numpy(), vectors, self._descend(vectors)
            ):
                visited = (
                    self._ids == query_id
                    if exclude_self
                    else np.zeros(len(self._ids), bool)
                )
                top_slots, top_scores = self._best(
                    vector, *self._ascend(vector, ranges, visited, k, recall), k
                )
                query_ids.append(np.full(len(top_slots), query_id))
                slots.append(top_slots)
                scores.append(top_scores)
        query_ids, slots, scores = map(np.concatenate, (query_ids, slots, scores))
        return pa.table(
            {"query_id": query_ids, "vec_id": self._ids[slots], "score": scores}
        )

    def _descend(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index range of matching signatures for each query, prefix length and tree."""
        ranges = np.empty((len(vectors), HASH_BITS + 1, 2, self._trees), np.intp)
        for tree, signatures in enumerate(
            _hash_signatures(vectors, self._trees, self._seed).T
        ):
            ranges[:, :, 0, tree] = self._strings[tree].searchsorted(
                signatures[:, None] & ~_SUFFIX_MASKS, "left"
            )
            ranges[:, :, 1, tree] = self._strings[tree].searchsorted(
                signatures[:, None] | _SUFFIX_MASKS, "right"
            )
        return ranges + np.arange(self._trees) * len(self._ids)

    def _ascend(
        self,
        query: np.ndarray,
        ranges: np.ndarray,
        visited: np.ndarray,
        k: int,
        recall: float,
    ):
        """Collect candidate slots and scores, ascending from the longest prefix that matches at least ``k`` entries."""
        sizes = (ranges[:, 1] - ranges[:, 0]).sum(axis=1)
        max_depth = max(0, np.count_nonzero(sizes >= k) - 1)
        prev = ranges[max_depth, [0, 0]]
        slots = np.empty(0, np.intp)
        scores = np.empty(0)
        for depth in range(max_depth, -1, -1):
            (low, high), is_new = ranges[depth], np.zeros(len(visited), bool)
            is_new[
                self._members[
                    _concat_ranges(
                        np.concatenate([low, prev[1]]), np.concatenate([prev[0], high])
                    )
                ]
            ] = True
            new = np.flatnonzero(is_new > visited)
            prev = ranges[depth]
            visited |= is_new
            slots = np.concatenate([slots, new])
            scores = np.concatenate([scores, self._vectors.take(new, 0) @ query])
            if (
                len(scores) >= k
                and self._chance_to_meet(query, np.partition(scores, -k)[-k], depth)
                >= recall
            ):
                break
        return slots, scores

    def _chance_to_meet(self, query: np.ndarray, score: float, depth: int) -> float:
        """Return a lower bound on the collision probability of a vector with this score.

        A collision means sharing a ``depth``-bit prefix with the query in at least one tree.
        """
        cosine = (
            score
            / np.sqrt(query @ query)
            / (self._longest if score > 0 else self._shortest)
        )
        bit_match_prob = 1 - np.arccos(min(1.0, max(-1.0, cosine))) / np.pi
        return 1 - (1 - bit_match_prob**depth) ** self._trees

    def _best(self, query: np.ndarray, slots: np.ndarray, scores: np.ndarray, k: int):
        """Return the top ``k`` slots and scores.

        The leading candidates are rescored with a fixed summation order so that identical vectors tie exactly.
        """
        if len(slots) > k:
            tolerance = 1e-12 * self._longest * np.sqrt(query @ query)
            slots = slots[scores >= np.partition(scores, -k)[-k] - tolerance]
        scores = np.cumsum(self._vectors[slots] * query, axis=1)[:, -1]
        order = np.lexsort((slots, -scores))[:k]
        return slots[order], scores[order]


def _partition_vectors(
    vectors: DataFrame, target_rows: int, partition_col: str
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition the vectors of each dimension into groups of about ``target_rows``.

    Returns the vectors with ``partition_col`` added, and the partition count (``parts``) per dimension.
    """
    vectors = vectors.withColumn("dimensions", size("embedding"))
    counts = materialize(
        vectors.groupBy("dimensions").agg(
            ceil(count("*") / target_rows).alias("parts")
        ),
        "parts",
    )
    partitioned = vectors.join(counts, "dimensions").withColumn(
        partition_col, pmod(xxhash64("vec_id"), "parts")
    )
    return partitioned.drop("parts"), counts


def _explode_partition_ids() -> Column:
    return explode(sequence(lit(0), col("parts") - 1))


def _hash_signatures(vectors: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Pack the signs of ``HASH_BITS`` random projections per vector and tree, most significant bit first."""
    planes = np.random.default_rng(seed).standard_normal(
        (trees, vectors.shape[1], HASH_BITS)
    )
    signatures = [
        np.packbits(vectors @ tree_planes > 0, axis=1).view(">u4")
        for tree_planes in planes
    ]
    return np.concatenate(signatures, axis=1).astype(np.uint32)


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integers of several half-open ranges into one array."""
    sizes = stops - starts
    return np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _to_matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy().astype(dtype)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
