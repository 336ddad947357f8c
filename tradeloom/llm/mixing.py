"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
)

from tradeloom.execution import materialize
from tradeloom.llm.tables import deduplicate_by_id, with_prefix_sums, uniform
from tradeloom.operators.joins import lookup

# Adds a ``weight`` column to a DataFrame that has one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

# Sum as decimals so that results do not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(38, 6)"
_RANK_COLUMNS = ("ranking", "doc_id")


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""
    by_name = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(try_element_at(by_name, "source"), lit(default))
    )


def round_robin_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources in code-point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_prefix_sums(
            sources, [], [asc_nulls_last("source")], place=lit(1)
        )
        weight_index = (col("place") % len(weights)).cast("int")
        return indexed.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        ).drop("place")

    return assign_weights


def word_count() -> Column:
    return regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))


class SourceMix:
    """Computes how many copies of each document to sample so that every source meets its target size.

    A budget of ``total_share`` times the corpus size is split among the sources by ``weights``. Each
    target is capped at ``max_copies`` times its source's size, and the excess is redistributed by weight.

    Every document first gets ``floor(target / source_size)`` copies. One extra copy is sampled with
    a probability proportional to ``priority``, capped at 1. Documents are ranked by the ratio of
    their random odds to their inclusion odds, so those with probability 1 come first. The sample is
    the prefix of that ranking closest to the remaining target size, so a source misses its target
    by at most half a document. ``size`` defaults to the word count and ``priority`` to the size.
    With a ``size`` of 1, the sample has a fixed number of documents.

    Random draws depend only on ``seed`` and the id, and ties go to the smaller id. Rows with a null
    id are dropped and the rest are deduplicated (``deduplicate_by_id``). Null is treated as a regular
    source. A null or blank text has size 0 and never gets the extra copy; a source with only such
    texts has target 0. Long texts are not truncated, and empty input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        total_share: float = 1.5,
        max_copies: int = 2,
        size: Column | None = None,
        priority: Column | None = None,
        seed: int = 0,
    ):
        self._seed = seed
        self._has_priority = priority is not None
        self._sized_rows = deduplicate_by_id(docs).select(
            "doc_id",
            "source",
            coalesce(word_count() if size is None else size, lit(0))
            .cast("long")
            .alias("size"),
            lit(priority).cast("double").alias("priority"),
            struct("*").alias("row"),
        )
        self._sizes = materialize(self._sized_rows.drop("row"), "sizes")
        sources = materialize(
            _compute_targets(self._sizes, weights, total_share, max_copies), "targets"
        )
        sources = materialize(
            _join_on_source(sources, self._inclusion_levels(sources)), "targets"
        )
        self._sources = materialize(
            _join_on_source(sources, self._last_drawn(sources)), "targets"
        )

    def plan(self) -> DataFrame:
        """Return the sampling plan, with one row per document.

        Each row has ``source``, ``size``, ``source_size``, ``target``, ``copies`` and the ``inclusion`` probability.
        """
        planned = self._with_copies(self._sizes)
        return planned.select(
            "doc_id", "source", "size", "source_size", "target", "copies", "inclusion"
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as planned. Per-source parameters are joined without a shuffle."""
        return self._with_copies(self._sized_rows).select(
            inline(array_repeat("row", "copies"))
        )

    def _priority(self) -> Column:
        return greatest("priority" if self._has_priority else "size", lit(0.0))

    def _inclusion_levels(self, sources: DataFrame) -> DataFrame:
        """Compute the per-source ``level`` that scales priorities to probabilities with expected size ``wanted``."""
        demands = self._sizes.groupBy("source", self._priority().alias("priority")).agg(
            F.sum("size").alias("cap")
        )
        demands = _join_on_source(demands, sources).withColumn(
            "weight", expr("priority * cap")
        )
        return _water_filling_level(demands, ["source"], col("wanted"))

    def _ranked(self, doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
        inclusion = least(coalesce(col("level") * self._priority(), lit(0.0)), lit(1.0))
        draw = uniform(self._seed, "doc_id")
        ranking = try_divide(draw / (1 - draw) * (1 - col("inclusion")), "inclusion")
        return (
            _join_on_source(doc_sizes, sources)
            .withColumn("inclusion", inclusion)
            .withColumn("ranking", ranking)
        )

    def _last_drawn(self, sources: DataFrame) -> DataFrame:
        ranked = (
            self._ranked(self._sizes, sources)
            .filter("inclusion > 0")
            .select("source", "wanted", "size", *_RANK_COLUMNS)
        )
        ranked = with_prefix_sums(
            ranked, ["source"], _RANK_COLUMNS, size_before=col("size")
        )
        sampled = ranked.filter("size_before + size / 2 <= wanted")
        return sampled.groupBy("source").agg(
            F.max(struct(*_RANK_COLUMNS)).alias("last_drawn")
        )

    def _with_copies(self, doc_sizes: DataFrame) -> DataFrame:
        is_sampled = coalesce(
            (col("inclusion") > 0) & (struct(*_RANK_COLUMNS) <= col("last_drawn")),
            lit(False),
        )
        copies = (col("whole_copies") + is_sampled.cast("int")).cast("int")
        return self._ranked(doc_sizes, self._sources).withColumn("copies", copies)


def _join_on_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup(df, sources, ["source"], null_matches=True)


def _compute_targets(
    doc_sizes: DataFrame, weights: Weights, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target, and split the target into ``whole_copies`` and a ``wanted`` remainder."""
    sources = materialize(
        weights(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))),
        "sources",
    )
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * max_copies
    level = (
        _water_filling_level(sources.withColumn("cap", cap), [], lit(total)).first()[
            "level"
        ]
        or 0.0
    )
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return (
        sources.select(
            "source",
            "source_size",
            least(cap.cast("double"), level * col("weight")).alias("target"),
        )
        .withColumn("whole_copies", whole_copies)
        .withColumn("wanted", expr("target - whole_copies * source_size"))
    )


def _water_filling_level(
    demands: DataFrame, group_cols: Sequence[str], total: Column
) -> DataFrame:
    """Compute the per-group ``level`` at which ``least(cap, level * weight)`` sums to ``total``.

    Demands saturate in order of ``cap / weight``. Each row gives a candidate level by assuming that all
    earlier rows are saturated. The true level is the largest candidate, so no iteration is needed.
    """
    demands = demands.filter("weight > 0").select(
        *group_cols, total.alias("total"), "cap", "weight"
    )
    weight = col("weight").cast(_DECIMAL_TYPE)
    order_by = [expr("cap / weight"), "cap"]
    sums = with_prefix_sums(
        demands,
        group_cols,
        order_by,
        full=col("cap").cast(_DECIMAL_TYPE),
        weight_before=weight,
    )
    sums = materialize(
        sums.withColumn("_group", struct(lit(0).alias("all"), *group_cols)), "claims"
    )
    sums = lookup(
        sums, sums.groupBy("_group").agg(F.sum(weight).alias("all_weight")), ["_group"]
    )
    level = try_divide(
        col("total") - col("full").cast("double"),
        expr("double(all_weight - weight_before)"),
    )
    return sums.groupBy(*group_cols).agg(F.max(level).alias("level"))
