"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Implements PPJoin+ (Xiao, Wang, Lin and Yu, 2008) on Spark. With tokens sorted by ascending frequency,
two similar sets must share a prefix token. Prefixes are joined on that token with the length and
positional filters applied, matches are grouped into one row per pair, and each pair that also passes
the suffix filter is verified once. Identical sets are deduplicated to one representative.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from tradeloom.execution import materialize
from tradeloom.llm.components import connected_components, with_component
from tradeloom.llm.shingles import frequency_ordered_shingle_sets
from tradeloom.llm.tables import materialize_and_release_shuffle, deduplicate_by_id

SUFFIX_FILTER_DEPTH = 2

_PAIR_COLUMNS = ["left_id", "right_id"]
# ``rest`` is the number of tokens remaining in the set, including the current one.
_POSTING_COLUMNS = ("id", "size", "rest")


class JaccardJoin:
    """Matches documents whose ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` is one
    shingle; null or blank text has none and matches nothing; long texts are not truncated. Rows with
    a null id are dropped, the rest are deduplicated by id (``deduplicate_by_id``), other
    columns are ignored, and empty input produces empty results.

    ``shard_bytes`` of text are shingled at a time, and a token's postings are split into blocks of
    about ``block_rows``. Neither setting affects the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        min_percent: int = 80,
        shard_bytes: int = 8 << 20,
        block_rows: int = 2_000,
    ):
        if not 0 < min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")
        self._percent = min_percent
        self._block_rows = block_rows
        docs = deduplicate_by_id(docs.select("doc_id", "text"))
        self._sets = materialize_and_release_shuffle(
            frequency_ordered_shingle_sets(
                docs, shingle_words, min_percent, shard_bytes
            ),
            "shingle-sets",
        )
        matchable = self._sets.filter(isnotnull("digest"))
        self._classes = materialize(
            matchable.groupBy("digest").agg(F.min("doc_id").alias("id")), "equal-sets"
        )
        representatives = matchable.selectExpr("doc_id AS id", "size", "tokens").join(
            self._classes, "id", "left_semi"
        )
        self._representatives = materialize(representatives, "representatives")
        self._postings = materialize_and_release_shuffle(
            self._shared_prefix_tokens(), "postings"
        )

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``representative_id``, the smallest id with the same set."""
        matchable = self._sets.join(self._classes, "digest").select(
            "doc_id", "size", "id"
        )
        singletons = self._sets.filter(isnull("digest")).selectExpr(
            "doc_id", "size", "doc_id AS id"
        )
        return matchable.union(singletons).toDF(
            "doc_id", "n_shingles", "representative_id"
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives (``left_id`` < ``right_id``) with their ``similarity``."""
        matches = self._matches(
            _assign_block(self._postings), _replicate_to_blocks(self._postings)
        )
        verified = self._verified(self._candidates(matches))
        ordered_ids = (
            "least(left_id, right_id) AS left_id",
            "greatest(left_id, right_id) AS right_id",
        )
        return verified.selectExpr(
            *ordered_ids, "overlap / (left_size + right_size - overlap) AS similarity"
        )

    def link_counts(self) -> DataFrame:
        """Return ``membership`` with ``n_links``, the number of other matching documents, including duplicates.

        Duplicates are counted without enumerating pairs: a match between representatives covers all their members.
        """
        members = materialize(self.membership(), "members")
        sizes = materialize(
            members.groupBy(col("representative_id").alias("other_id")).count(),
            "class-sizes",
        )
        edges = self.pairs().selectExpr(
            "stack(2, left_id, right_id, right_id, left_id)"
        )
        duplicates = sizes.selectExpr(
            "other_id AS representative_id", "count - 1 AS count"
        )
        linked = (
            edges.toDF("representative_id", "other_id")
            .join(sizes, "other_id")
            .select(*duplicates.columns)
            .union(duplicates)
        )
        counts = materialize(
            linked.groupBy("representative_id").agg(F.sum("count").alias("n_links")),
            "link-counts",
        )
        return members.join(counts, "representative_id").select(
            *members.columns, "n_links"
        )

    def components(self) -> DataFrame:
        """Return ``membership`` with ``component_id``, the smallest id in the document's connected component.

        A large near-duplicate cluster has quadratically many edges, few of which are needed. Each set
        is therefore first compared with the leader (most typical set) of each of its prefix tokens, which
        connects most of a cluster. The full join then runs only between sets in different components.
        """
        leader_pairs = materialize(self._leader_pairs(), "leader-pairs")
        components = connected_components(self._verified(leader_pairs))
        postings = materialize(
            with_component(
                self._postings.drop("leader"), components, "id", "component"
            ),
            "postings",
        )
        counts = postings.groupBy("token", "component").count()
        largest = F.max(F.struct("count", "component"))["component"].alias("largest")
        shared_tokens = (
            counts.groupBy("token")
            .agg(largest, count("*").alias("components"))
            .filter("components > 1")
        )
        postings = postings.join(materialize(shared_tokens, "mixed-tokens"), "token")
        # Only sets outside a token's largest component are replicated to all of that token's blocks.
        salted = _assign_block(postings)
        outside_largest = _replicate_to_blocks(postings.filter("component != largest"))
        in_largest = salted.filter("component = largest")
        matches = self._matches(outside_largest, salted, apart=True).union(
            self._matches(in_largest, outside_largest)
        )
        components = connected_components(
            self._verified(
                self._candidates(matches).join(leader_pairs, _PAIR_COLUMNS, "left_anti")
            ),
            components,
        )
        return with_component(
            self.membership(), components, "representative_id", "component_id"
        )

    def _shared_prefix_tokens(self) -> DataFrame:
        """Return postings for tokens that occur in multiple prefixes, with each token's block count and leader."""
        prefix = expr(
            f"slice(tokens, 1, size(tokens) - int(({self._percent} * size + 99) DIV 100) + 1)"
        )
        postings = self._representatives.select(
            "id",
            "size",
            size("tokens").alias("shared"),
            posexplode(prefix).alias("position", "token"),
        ).selectExpr("token", "id", "size", "shared - position AS rest")
        # The leader is the set with the fewest rarer tokens, as it is closest to what the token's sets share.
        leader = F.min(F.struct(expr("size - rest AS rarer"), *_POSTING_COLUMNS)).alias(
            "leader"
        )
        token_stats = (
            postings.groupBy("token")
            .agg(count("*").alias("count"), leader)
            .filter("count > 1")
        )
        token_stats = token_stats.select(
            "token", "leader", ceil(col("count") / self._block_rows).alias("blocks")
        )
        return postings.join(materialize(token_stats, "prefix-tokens"), "token")

    def _leader_pairs(self) -> DataFrame:
        fields = ("size", "id", "rest")
        posting = F.struct(*fields)
        leader = F.struct(*(f"leader.{name}" for name in fields))
        sides = {"left": least(posting, leader), "right": greatest(posting, leader)}
        columns = (
            struct[name].alias(f"{side}_{name}")
            for side, struct in sides.items()
            for name in _POSTING_COLUMNS
        )
        pairs = (
            self._postings.filter("id != leader.id")
            .select(*columns)
            .filter(self._passes_length_and_position())
        )
        full_suffixes = {
            "common": lit(0),
            "left_suffix": col("left_size"),
            "right_suffix": col("right_size"),
        }
        return (
            pairs.drop("left_rest", "right_rest").distinct().withColumns(full_suffixes)
        )

    def _matches(
        self, smaller: DataFrame, larger: DataFrame, apart: bool = False
    ) -> DataFrame:
        """Join postings on prefix token, pairing each set in ``smaller`` with sets at least as large in ``larger``.

        The smaller set must match on a larger fraction of its tokens, so a shorter prefix is sufficient.
        If ``apart`` is true, pairs within the same component are excluded.
        """
        columns = (*_POSTING_COLUMNS, "component") if apart else _POSTING_COLUMNS

        def prefix_columns(postings: DataFrame, prefix: str) -> DataFrame:
            return postings.selectExpr(
                "token", "block", *(f"{name} AS {prefix}_{name}" for name in columns)
            )

        left = prefix_columns(
            smaller.filter(col("rest") >= self._needed_overlap(2 * col("size"))), "left"
        )
        right = prefix_columns(larger, "right")
        in_order = expr(
            "left_size < right_size OR left_size = right_size AND left_id < right_id"
        )
        matches = left.join(right, ["token", "block"]).filter(
            in_order & self._passes_length_and_position()
        )
        if apart:
            matches = matches.filter("left_component != right_component")
        return matches.select(
            *(
                f"{prefix}_{name}"
                for prefix in ("left", "right")
                for name in _POSTING_COLUMNS
            )
        )

    def _candidates(self, matches: DataFrame) -> DataFrame:
        """Return one row per candidate pair, with its ``common`` prefix token count and remaining suffix lengths."""
        pairs = matches.groupBy(*_PAIR_COLUMNS, "left_size", "right_size").agg(
            count("*").alias("common"),
            (F.min("left_rest") - 1).alias("left_suffix"),
            (F.min("right_rest") - 1).alias("right_suffix"),
        )
        return pairs.filter(
            col("common") + least("left_suffix", "right_suffix")
            >= self._needed_overlap()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        suffixes = []
        for side in ("left", "right"):
            tokens = self._representatives.selectExpr(
                f"id AS {side}_id", f"tokens AS {side}_tokens"
            )
            candidates = candidates.join(tokens, f"{side}_id")
            length = least(col(f"{side}_suffix").cast("int"), size(f"{side}_tokens"))
            suffixes.append(
                F.slice(f"{side}_tokens", size(f"{side}_tokens") - length + 1, length)
            )
        overlap_udf = arrow_udf(_suffix_overlaps, "long").asNondeterministic()
        overlap = col("common") + overlap_udf(
            *suffixes, self._needed_overlap() - col("common")
        )
        pair_overlaps = candidates.select(
            *_PAIR_COLUMNS, "left_size", "right_size", overlap.alias("overlap")
        )
        return pair_overlaps.filter(col("overlap") >= self._needed_overlap())

    def _needed_overlap(self, total_size: Column | None = None) -> Column:
        """Return the minimum overlap for two sets whose sizes sum to ``total_size`` to meet the threshold."""
        total_size = (
            expr("left_size + right_size") if total_size is None else total_size
        )
        return call_function(
            "div",
            self._percent * total_size + 99 + self._percent,
            lit(100 + self._percent),
        )

    def _passes_length_and_position(self) -> Column:
        passes_length_filter = 100 * col("left_size") >= self._percent * col(
            "right_size"
        )
        return passes_length_filter & (
            least("left_rest", "right_rest") >= self._needed_overlap()
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each ``JaccardJoin`` component, preserving the input columns."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        JaccardJoin(docs, **options)
        .components()
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        materialize_and_release_shuffle(duplicates, "near-duplicates"),
        "doc_id",
        "left_anti",
    )


def hamming_lower_bound(
    left: np.ndarray, right: np.ndarray, depth: int = SUFFIX_FILTER_DEPTH
) -> int:
    """Return a lower bound on the Hamming distance between two sorted sets, for the suffix filter.

    Both sets are split at a pivot token; the distance on each side is at least the difference in length.
    """
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    middle = len(right) // 2
    position = int(left.searchsorted(right[middle]))
    found = int(position < len(left) and left[position] == right[middle])
    bound_below = hamming_lower_bound(left[:position], right[:middle], depth - 1)
    return (
        bound_below
        + 1
        - found
        + hamming_lower_bound(left[position + found :], right[middle + 1 :], depth - 1)
    )


def _assign_block(postings: DataFrame) -> DataFrame:
    return postings.withColumn("block", pmod(xxhash64("id"), "blocks"))


def _replicate_to_blocks(postings: DataFrame) -> DataFrame:
    return postings.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))


def _suffix_overlaps(lefts: pa.Array, rights: pa.Array, needed: pa.Array) -> pa.Array:
    """Count the tokens shared by each pair of suffixes, returning 0 for pairs pruned by the suffix filter."""
    overlaps = np.zeros(len(needed), np.int64)
    sides = (
        np.split(side.flatten().to_numpy(), np.cumsum(side.value_lengths()))
        for side in (lefts, rights)
    )
    for row, (min_overlap, left, right) in enumerate(zip(needed.to_numpy(), *sides)):
        if (
            len(right)
            and hamming_lower_bound(left, right)
            <= len(left) + len(right) - 2 * min_overlap
        ):
            overlaps[row] = np.count_nonzero(
                right.take(right.searchsorted(left), mode="clip") == left
            )
    return pa.array(overlaps)
