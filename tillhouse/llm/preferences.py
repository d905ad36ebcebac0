"""Format chosen and rejected conversations for preference training, using only built-in Spark functions.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns of each form its
completion, with a loss mask marking the text to train on. Tables with one row per turn are shuffled once to collect
the turns; pairs that already hold arrays of turns are formatted without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sequences import apply_chunked_window, running_sum
from tillhouse.session import materialize

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"
MIN_TURN_NUMBER = -(1 << 63)

_TURN_ORDER_COLUMNS = ["number", "role", "text_hash"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline.

    The loss mask covers the text and closing marker of ``trained_role`` turns. Markers inside a role or text are
    escaped by inserting a space after their first character, so that content cannot inject a turn.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        return array_join(
            transform(turns, lambda turn: concat(*self._pieces(turn), lit("\n"))), ""
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of the rendered turns as end-exclusive spans of code points."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            header, body = self._pieces(turn)
            start = acc["length"] + length(header)
            end = start + length(body)
            extended_spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return struct((end + 1).alias("length"), spans.alias("spans"))

        initial = struct(lit(0), array()).cast(
            "struct<length: int, spans: array<struct<start: int, end: int>>>"
        )
        return aggregate(turns, initial, accumulate_spans)["spans"]

    def _pieces(self, turn: Column) -> tuple[Column, Column]:
        role, text = turn["role"], turn["text"]
        for marker in filter(None, (self.opening, self.closing)):
            role, text = (
                replace(x, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
                for x in (role, text)
            )
        return concat(lit(self.opening), role, lit("\n")), concat(
            text, lit(self.closing)
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair conversations from two turn tables by ID with ``collect_turns``, then format them with ``format_pairs``."""
    pairs = collect_turns({"chosen": chosen, "rejected": rejected}, turns_per_row)
    return format_pairs(pairs, template, in_parts=True)


def collect_turns(
    tables: Mapping[str, DataFrame], turns_per_row: int = 1024
) -> DataFrame:
    """Group named turn tables (conv_id, turn, role, text) by conversation ID, with one array column per table.

    Returns ``conv_id``, ``part``, ``is_cut``, and an array of (role, text) named after each table. Each ID has one row
    with part 0, unless it has more than ``turns_per_row`` turns, in which case it is split into parts of up to that
    many turns per table. This bounds row and task size for very long conversations.

    Turns are ordered by turn number (nulls first), then by role and text hash. Duplicate rows are removed. A null role
    becomes ``unknown``, null text becomes empty, and a null ID is treated as a regular key. A table that lacks the ID
    contributes an empty array, and empty input returns an empty result.
    """

    def collect_parts(turns: DataFrame, part: Column, is_cut: bool) -> DataFrame:
        turn = struct(*_TURN_ORDER_COLUMNS, "text")
        sorted_turns = (
            sort_array(collect_set(when(col("side") == side, turn))) for side in tables
        )
        turn_arrays = (
            transform(arr, lambda x: x.dropFields("number", "text_hash"))
            for arr in sorted_turns
        )
        parts = turns.groupBy("pair", part.alias("part")).agg(
            *(arr.alias(side) for arr, side in zip(turn_arrays, tables))
        )
        return parts.select(
            "pair.conv_id", "part", lit(is_cut).alias("is_cut"), *tables
        )

    turns = reduce(
        DataFrame.union, (_select_turns(table, side) for side, table in tables.items())
    )
    oversized_pairs = materialize(
        turns.groupBy("pair").count().filter(col("count") > turns_per_row)
    )
    unsplit_pairs = collect_parts(
        turns.join(oversized_pairs, "pair", "left_anti"),
        lit(0).cast("long"),
        is_cut=False,
    )
    if oversized_pairs.isEmpty():
        return unsplit_pairs
    distinct_turns = (
        turns.join(oversized_pairs, "pair", "left_semi")
        .distinct()
        .withColumn("conversation", struct("pair", "side"))
    )
    numbered_turns = apply_chunked_window(
        materialize(distinct_turns),
        "conversation",
        _TURN_ORDER_COLUMNS,
        place=running_sum(lit(1)),
    )
    return unsplit_pairs.union(
        materialize(
            collect_parts(
                numbered_turns, floor((col("place") - 1) / turns_per_row), is_cut=True
            )
        )
    )


def format_pairs(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate(), in_parts: bool = False
) -> DataFrame:
    """Format rows (conv_id, chosen, rejected), where each conversation is an array of (role, text).

    Returns ``conv_id``, ``part``, ``n_parts``, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``, ``chosen_mask``,
    ``rejected_mask`` and ``is_trainable``, which is true when the row holds the full context for its completions and
    both loss masks are non-empty. Two turns match if their role and text are equal.

    With ``in_parts``, the input is the output of ``collect_turns``: a pair's text continues across its ``n_parts``
    rows, and once the conversations diverge no later part has a prompt, even if its turns match again. Parts after the
    first lack the preceding turns, so they are never trainable on their own.

    Identical conversations are rendered entirely as the prompt. A null array is treated as empty, giving no prompt; a
    null role becomes ``unknown`` and null text becomes empty. Text is never truncated, duplicate rows are preserved,
    and empty input returns an empty result.
    """
    turn_arrays = (
        transform(
            side,
            lambda turn: struct(*_normalize_role_and_text(turn["role"], turn["text"])),
        )
        for side in SIDES
    )
    part_columns = (
        (col("part"), col("is_cut")) if in_parts else (lit(0).cast("long"), lit(False))
    )
    parts = pairs.select(
        struct("conv_id"),
        *part_columns,
        *(coalesce(turns, array()) for turns in turn_arrays),
    )
    turn_matches = array_append(
        zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    parts = parts.toDF("pair", "part", "is_cut", *SIDES)
    parts = parts.withColumn(
        "common", array_position(turn_matches, False).cast("int") - 1
    )
    unsplit_pairs = parts.filter(~col("is_cut")).withColumn(
        "n_parts", lit(1).cast("long")
    )
    parts = unsplit_pairs.unionByName(
        _clear_common_after_divergence(parts.filter("is_cut"))
    )

    completions = {side: F.slice(side, col("common") + 1, size(side)) for side in SIDES}
    formatted = parts.select(
        "pair.conv_id",
        "part",
        "n_parts",
        col("common").alias("prompt_turns"),
        template.render(F.slice("chosen", 1, col("common"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )
    has_spans = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    return formatted.withColumn("is_trainable", (col("part") == 0) & has_spans)


def _select_turns(conversations: DataFrame, side: str) -> DataFrame:
    turn_number = coalesce(col("turn").cast("long"), lit(MIN_TURN_NUMBER))
    role, text = _normalize_role_and_text(col("role"), col("text"))
    columns = (struct("conv_id"), lit(side), turn_number, role, xxhash64(text), text)
    return conversations.select(*columns).toDF(
        "pair", "side", *_TURN_ORDER_COLUMNS, "text"
    )


def _normalize_role_and_text(role: Column, text: Column) -> tuple[Column, Column]:
    role = coalesce(role.cast("string"), lit(UNKNOWN_ROLE))
    text = coalesce(text.cast("string"), lit(""))
    return role.alias("role"), text.alias("text")


def _clear_common_after_divergence(parts: DataFrame) -> DataFrame:
    """Add ``n_parts``, and set ``common`` to 0 for all parts after the one where a pair's sides first diverge."""
    divergent_part = when(col("common") < greatest(*map(size, SIDES)), col("part"))
    divergence_points = parts.groupBy("pair").agg(
        F.min(divergent_part).alias("fork"), (F.max("part") + 1).alias("n_parts")
    )
    prefix_length = when(col("part") > col("fork"), 0).otherwise(col("common"))
    return (
        skew_aware_join(parts, divergence_points, "pair", "left")
        .withColumn("common", prefix_length)
        .drop("fork")
    )
