"""Format conversations as training windows within a token budget, using only DataFrame functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tradeloom.execution import materialize
from tradeloom.llm.tables import with_prefix_sums
from tradeloom.operators.joins import anti_join, semi_join
from tradeloom.operators.shaping import union_by_name

# Extra tokens per turn: one for each of the three markers and one for the role.
TURN_OVERHEAD = 4


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as ``opening``, role, ``separator``, text, ``closing``.

    Markers and ``reserved`` strings inside a role or text are escaped with a backslash after their
    first character. Already escaped occurrences get one more backslash, so escaping is reversible.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_characters("*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_characters("+") + r"\\", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted window into an array of unescaped (``role``, ``text``) structs."""
        segments = split(formatted, re.escape(self.opening))

        def parse_turn(segment: Column) -> Column:
            body = substring_index(segment, self.closing, 1)
            role, text = (
                self.unescape(substring_index(body, self.separator, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        return transform(F.slice(segments, 2, size(segments)), parse_turn)

    def _first_characters(self, quantifier: str) -> str:
        markers = (self.opening, self.separator, self.closing, *self.reserved)
        return (
            "("
            + "|".join(
                rf"{re.escape(c[0])}(?=\\{quantifier}+{re.escape(c[1:])})"
                for c in markers
            )
            + ")"
        )


def estimated_tokens(text: Column | str = "text") -> Column:
    """Estimate the token count without a tokenizer: one per four letters, three digits or other visible character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history_tokens: int = 256,
    history_turns: int = 2,
    template: Template = Template(),
    tokens: Column | None = None,
    learn_closing: bool = False,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    Each turn is assigned to exactly one window using prefix sums of ``tokens`` (by default
    ``estimated_tokens``), reserving about ``history_tokens`` for context in later windows. Every window
    repeats the conversation's opening system turn, followed by as many of the preceding
    ``history_turns`` turns as fit in the ``budget``. Returns one row per window:

    - ``conv_id``, and ``first_turn``: the zero-based position of the first turn assigned to the window
    - ``text``, ``n_tokens``, and ``n_repeated``: the number of leading turns included only as context
    - ``loss_spans``: (zero-based ``start``, ``length``) in code points of each assistant text, including
      the closing marker if ``learn_closing``. Repeated turns are excluded from the loss.

    Text is never truncated: a turn that exceeds the budget gets its own window, with ``n_tokens``
    over budget. Null roles and texts become empty strings. Every row is a turn, including duplicates,
    ordered by ``turn`` (nulls last), role and text. Rows with a null ``conv_id`` are dropped, other
    columns are ignored, and empty input produces no windows. A task only holds a sorted range of
    a conversation, regardless of the conversation's length.
    """
    tokens = estimated_tokens() if tokens is None else tokens
    turns = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        (coalesce(tokens, lit(0)).cast("long") + TURN_OVERHEAD).alias("tokens"),
    )
    turns = materialize(turns.withColumn("row", monotonically_increasing_id()), "turns")
    offsets = materialize(_turn_offsets(turns), "places")
    window_turns = _members(
        _windows(offsets, budget, history_tokens), offsets, history_turns
    )
    return _render_windows(
        window_turns.join(turns.drop("conv_id"), "row"), template, learn_closing
    )


def loss_texts(template: Template = Template()) -> Column:
    """Extract the unescaped text of each of a window's loss spans."""
    span_texts = transform(
        "loss_spans", lambda span: substring("text", span["start"] + 1, span["length"])
    )
    return transform(span_texts, template.unescape)


def _turn_offsets(turns: DataFrame) -> DataFrame:
    """Compute each turn's position (``place``) and token offset (``start``). Only tied rows are sorted by text."""
    keys = ("conv_id", "turn", "role")
    ties = materialize(turns.groupBy(*keys).count().filter("count > 1"), "ties")
    sortable = union_by_name(
        semi_join(turns, ties, keys, null_matches=True),
        anti_join(turns.drop("text"), ties, keys, null_matches=True),
    )
    order = [asc_nulls_last("turn"), "role", "text", "row"]
    offsets = with_prefix_sums(
        sortable, ["conv_id"], order, place=lit(1), start=col("tokens")
    )
    return offsets.selectExpr(
        "conv_id", "row", "tokens", "place", "start", "role = 'system' AS is_system"
    )


def _windows(offsets: DataFrame, budget: int, history_tokens: int) -> DataFrame:
    """Compute each window's assigned turn range and the ``earliest`` token offset that fits with the system turn."""
    system_turns = offsets.filter("place = 0 AND is_system").selectExpr(
        "conv_id", "tokens AS system_tokens"
    )
    system_tokens = coalesce("system_tokens", lit(0))
    capacity = greatest(budget - system_tokens, lit(1))
    overlap = least(lit(history_tokens), floor(capacity / 2))
    stride = capacity - overlap
    start = col("start") - system_tokens
    end = col("start") + col("tokens") - system_tokens
    # Frame k spans ``capacity`` tokens from k * stride. Assign each turn to the first frame that contains its end.
    frame = greatest(floor((end - 1 - overlap) / stride), lit(0))
    starts_before_frame = (frame > 0) & (start < frame * stride)
    return (
        offsets.join(system_turns, "conv_id", "left")
        .groupBy(
            "conv_id",
            "system_tokens",
            frame.alias("frame"),
            starts_before_frame.alias("alone"),
        )
        .agg(
            F.min("place").alias("first_turn"),
            F.max("place").alias("last_turn"),
            F.max(col("start") + col("tokens") - capacity).alias("earliest"),
        )
    )


def _members(windows: DataFrame, offsets: DataFrame, history_turns: int) -> DataFrame:
    """Explode windows into one row per turn: ``conv_id``, ``first_turn``, ``row``, ``place`` and ``repeated``."""
    recent = sequence(greatest(col("first_turn") - history_turns, lit(0)), "last_turn")
    positions = when(isnull("system_tokens"), recent).otherwise(
        array_union(array(lit(0).cast("long")), recent)
    )
    return (
        windows.select(
            "conv_id", "first_turn", "earliest", explode(positions).alias("place")
        )
        .join(offsets, ["conv_id", "place"])
        .filter("place >= first_turn OR start >= earliest OR place = 0 AND is_system")
        .selectExpr(
            "conv_id", "first_turn", "row", "place", "place < first_turn AS repeated"
        )
    )


def _render_windows(
    turns: DataFrame, template: Template, learn_closing: bool
) -> DataFrame:
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    turns = turns.withColumns({"head": header, "text": template.escape(col("text"))})
    formatted = concat("head", "text", lit(template.closing))
    preceding = (
        Window.partitionBy("conv_id", "first_turn")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = coalesce(F.sum(F.length(formatted)).over(preceding), lit(0)) + F.length(
        "head"
    )
    length = F.length("text") + len(template.closing) * learn_closing
    span = struct(start.cast("int").alias("start"), length.alias("length"))
    loss_span = when(expr("role = 'assistant' AND NOT repeated"), span)
    turns = turns.withColumn(
        "part", struct("place", formatted.alias("formatted"), loss_span.alias("loss"))
    )
    windows = turns.groupBy("conv_id", "first_turn").agg(
        sort_array(collect_list("part")).alias("parts"),
        F.sum("tokens").alias("n_tokens"),
        count_if("repeated").cast("int").alias("n_repeated"),
    )
    text = array_join("parts.formatted", "").alias("text")
    spans = array_compact("parts.loss").alias("loss_spans")
    return windows.select(
        "conv_id", "first_turn", text, "n_tokens", "n_repeated", spans
    )
