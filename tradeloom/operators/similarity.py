"""Fuzzy matching of names to candidates using the Ratcliff-Obershelp similarity ratio.

The number of characters two strings share gives an upper bound on their ratio. With each string's
characters sorted by ascending frequency, any pair that can reach a given ratio shares a character in
its prefixes. A prefix-filter join finds all such pairs, and only those are scored in Python.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    struct,
)

from tradeloom.execution import materialize, register_module_by_value
from tradeloom.operators.joins import lookup, match, join_many_to_many

register_module_by_value(__name__)

# The cheap first pass only considers pairs whose similarity upper bound reaches this threshold.
HIGH_SIMILARITY_THRESHOLD = 0.8
_FLOAT_TOLERANCE = 1e-9


def find_best_fuzzy_matches(
    names: DataFrame, candidates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``candidate`` and its ``similarity`` per distinct ``name``, if at least ``min_similarity``.

    Ties go to the candidate that sorts last. The first pass scores each name against the close candidate
    with the highest upper bound. That score is the lower bound for the second pass, pruning most pairs.
    """
    texts = names.selectExpr("name AS text", "true AS is_name").union(
        candidates.selectExpr("candidate", "false")
    )
    texts = materialize(_with_character_tokens(texts), "letters")
    name_tokens = texts.filter("is_name").selectExpr(
        "text AS name", "letters AS name_letters"
    )
    candidate_tokens = texts.filter("NOT is_name").selectExpr(
        "text AS candidate", "letters AS candidate_letters"
    )

    close_pairs = _generate_candidate_pairs(
        name_tokens.withColumn("floor", lit(HIGH_SIMILARITY_THRESHOLD)),
        candidate_tokens,
        HIGH_SIMILARITY_THRESHOLD,
    )
    initial_matches = close_pairs.groupBy("name").agg(
        F.max(struct("ceiling", "candidate"))["candidate"].alias("candidate")
    )
    lower_bounds = materialize(
        initial_matches.select("name", _similarity_ratio().alias("floor")), "floors"
    )
    name_tokens = lookup(name_tokens, lower_bounds, ["name"]).withColumn(
        "floor", greatest("floor", lit(min_similarity))
    )
    scored_pairs = _generate_candidate_pairs(
        name_tokens, candidate_tokens, min_similarity
    ).withColumn("similarity", _similarity_ratio())
    best_matches = scored_pairs.groupBy("name").agg(
        F.max(struct("similarity", "candidate")).alias("best")
    )
    return best_matches.select("name", "best.candidate", "best.similarity").filter(
        col("similarity") >= min_similarity
    )


def _with_character_tokens(texts: DataFrame) -> DataFrame:
    """Add ``letters``: one integer token per (character, occurrence number), sorted by ascending frequency."""
    characters = texts.select(
        "*", explode(regexp_extract_all("text", lit("(?s)."), 0)).alias("character")
    )
    character_counts = characters.groupBy(*characters.columns).count()
    occurrences = character_counts.withColumn(
        "repeat", explode(sequence(lit(1), "count"))
    )
    tokens = occurrences.select(
        *texts.columns, (shiftleft("repeat", 21) + F.ascii("character")).alias("letter")
    )
    tokens_with_counts = match(
        tokens,
        materialize(tokens.groupBy("letter").count(), "letter-counts"),
        ["letter"],
    )
    sorted_tokens = sort_array(collect_list(struct("count", "letter")))["letter"]
    return tokens_with_counts.groupBy(*texts.columns).agg(
        sorted_tokens.alias("letters")
    )


def _generate_candidate_pairs(
    name_tokens: DataFrame, candidate_tokens: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the distinct pairs whose similarity upper bound (``ceiling``) is at least the name's ``floor``."""

    def explode_prefix_tokens(
        texts: DataFrame, side: str, lower_bound: Column
    ) -> DataFrame:
        size = F.size(f"{side}_letters")
        tokens = texts.select(
            "*", posexplode(f"{side}_letters").alias("position", "letter")
        )
        tokens = tokens.withColumn(f"{side}_rest", size - col("position")).drop(
            "position"
        )
        return tokens.filter(
            col(f"{side}_rest")
            >= size * lower_bound / (2 - lower_bound) - _FLOAT_TOLERANCE
        )

    def upper_bound(overlap: Column) -> Column:
        return 2 * overlap / (F.size("name_letters") + F.size("candidate_letters"))

    name_prefixes = explode_prefix_tokens(name_tokens, "name", col("floor"))
    candidate_prefixes = explode_prefix_tokens(
        candidate_tokens, "candidate", lit(min_similarity)
    )
    pairs = join_many_to_many(name_prefixes, candidate_prefixes, ["letter"])
    shared_tokens = array_intersect("name_letters", "candidate_letters")
    lower_bound = col("floor") - _FLOAT_TOLERANCE
    pairs = pairs.filter(
        upper_bound(least("name_rest", "candidate_rest")) >= lower_bound
    )
    pairs = pairs.filter(
        (get(shared_tokens, 0) == col("letter"))
        & (upper_bound(F.size(shared_tokens)) >= lower_bound)
    )
    return pairs.select(
        "name", "candidate", upper_bound(F.size(shared_tokens)).alias("ceiling")
    )


def _similarity_ratio() -> Column:
    return arrow_udf(_compute_similarity_ratios, "double")("candidate", "name")


def _compute_similarity_ratios(candidates: pa.Array, names: pa.Array) -> pa.Array:
    pairs = zip(candidates.to_pylist(), names.to_pylist())
    return pa.array(
        [
            SequenceMatcher(None, candidate, name, False).ratio()
            for candidate, name in pairs
        ],
        pa.float64(),
    )
