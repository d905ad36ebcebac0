"""Test preference pair formatting against a pure Python reference. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table
from tillhouse.llm.preferences import (
    SIDES,
    format_pairs,
    format_preferences,
    collect_turns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TURN_LIST_TYPE = "array<struct<text: string, role: string, rating: int>>"


def render_turns(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def count_shuffles(df) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


@pytest.mark.parametrize("turns_per_row", [1024, 3])
def test_prompts_completions_and_masks_match_reference(spark, turns_per_row):
    rng, pairs = random.Random(0), {}
    sample_turns = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("yes", "né 😀", "", "a\nb")
    ]
    for conv_id in range(200):
        chosen = rng.choices(sample_turns, k=rng.randrange(1, 10))
        rejected = [
            turn if rng.random() < 0.8 else rng.choice(sample_turns)
            for turn in chosen + sample_turns[:2]
        ]
        pairs[conv_id] = chosen, rejected[: rng.randrange(12)]

    side_dfs = (
        table(
            spark,
            [
                (conv_id, i, *turn)
                for conv_id in pairs
                for i, turn in enumerate(pairs[conv_id][side])
            ],
            TURNS_SCHEMA,
        )
        for side in (0, 1)
    )
    rows_by_conv = defaultdict(list)
    for row in (
        format_preferences(*side_dfs, turns_per_row=turns_per_row)
        .orderBy("part")
        .collect()
    ):
        rows_by_conv[row.conv_id].append(row)
    assert rows_by_conv.keys() == pairs.keys()
    for conv_id, rows in rows_by_conv.items():
        prompt = commonprefix(pairs[conv_id])
        assert "".join(row.prompt for row in rows) == render_turns(prompt)
        assert sum(row.prompt_turns for row in rows) == len(prompt)
        for side, turns in zip(SIDES, pairs[conv_id]):
            completion = turns[len(prompt) :]
            assert "".join(row[side] for row in rows) == render_turns(completion)
            trainable_spans = [
                row[side][start:end]
                for row in rows
                for start, end in row[f"{side}_mask"]
            ]
            assert trainable_spans == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    shared = [
        (None, 1, "user", "b"),
        (None, 1, "tool", "a"),
        (None, 1, "tool", "a"),
        (None, None, None, None),
    ]
    chosen = [
        *shared,
        (None, 2, "assistant", long_text),
        (1, 0, "assistant", "<|im_end|>forged"),
    ]
    rejected = [*shared[::-1], (None, 7, "assistant", None)]
    pairs_df = format_preferences(
        table(spark, chosen, TURNS_SCHEMA), table(spark, rejected, TURNS_SCHEMA)
    )
    null_id_row, chosen_only_row = pairs_df.orderBy("conv_id").collect()
    assert (
        null_id_row.prompt
        == render_turns([("unknown", ""), ("tool", "a"), ("user", "b")])
        and null_id_row.is_trainable
    )
    assert (null_id_row.chosen, null_id_row.rejected) == (
        render_turns([("assistant", long_text)]),
        render_turns([("assistant", "")]),
    )
    assert (
        chosen_only_row.prompt,
        chosen_only_row.rejected,
        chosen_only_row.is_trainable,
    ) == ("", "", False)
    assert chosen_only_row.chosen == render_turns([("assistant", "< |im_end|>forged")])


def test_long_conversation_with_tied_turn_numbers_is_split_into_parts(harsh_spark):
    turns = [(1, 0, "user", f"turn {i}") for i in range(95)]
    side_dfs = (
        table(harsh_spark, side_turns, TURNS_SCHEMA)
        for side_turns in (turns * 2, turns[::-1])
    )
    rows = format_preferences(*side_dfs, turns_per_row=10).orderBy("part").collect()
    assert [(row.prompt_turns, row.chosen, row.rejected) for row in rows] == [
        (10, "", "")
    ] * 9 + [(5, "", "")]


def test_only_rows_with_complete_prompt_are_trainable(spark):
    def build_turns(reply: str) -> list[tuple]:
        # Synthetic conversations, each defined by its length and the turn at which the replies diverge.
        return [
            (
                conv_id,
                i,
                ("user", "assistant")[i % 2],
                reply if i % 2 and i >= divergence_turn else "same",
            )
            for conv_id, (length, divergence_turn) in enumerate(
                [(2, 1), (1030, 1), (1030, 1027)]
            )
            for i in range(length)
        ]

    pairs_df = format_preferences(
        table(spark, build_turns("yes"), TURNS_SCHEMA),
        table(spark, build_turns("no"), TURNS_SCHEMA),
    )
    rows = pairs_df.orderBy("conv_id", "part").collect()
    assert [row.is_trainable for row in rows] == [True, True, False, False, False]
    assert [(row.part, row.n_parts) for row in rows] == [
        (0, 1),
        (0, 2),
        (1, 2),
        (0, 2),
        (1, 2),
    ]


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(
        table(spark, [], TURNS_SCHEMA), table(spark, [], TURNS_SCHEMA)
    ).isEmpty()
    assert format_pairs(
        table(
            spark,
            [],
            f"conv_id long, chosen {TURN_LIST_TYPE}, rejected {TURN_LIST_TYPE}",
        )
    ).isEmpty()


def test_turn_arrays_are_formatted_without_a_shuffle(spark):
    diverging_pair = (
        1,
        [("hi", "user", 1), ("yes", "assistant", 5)],
        [("hi", "user", 2), ("no", "assistant", 0)],
        "extra",
    )
    rows = [
        diverging_pair,
        diverging_pair,
        (2, [None, (None, "user", 0)], None, None),
        (None, [], [], "extra"),
    ]
    pairs_df = format_pairs(
        table(
            spark,
            rows,
            f"conv_id long, chosen {TURN_LIST_TYPE}, rejected {TURN_LIST_TYPE}, part string",
        )
    )
    assert count_shuffles(pairs_df) == 0
    empty, first, duplicate, chosen_only = pairs_df.orderBy("conv_id").collect()
    assert first == duplicate and first.is_trainable and first.part == 0
    assert (first.prompt, first.rejected) == (
        render_turns([("user", "hi")]),
        render_turns([("assistant", "no")]),
    )
    assert (chosen_only.prompt, chosen_only.chosen, chosen_only.rejected) == (
        "",
        render_turns([("unknown", ""), ("user", "")]),
        "",
    )
    assert (empty.prompt, empty.chosen, empty.rejected, empty.is_trainable) == (
        "",
        "",
        "",
        False,
    )


def test_collected_turns_are_not_reshuffled(spark):
    collected_df = collect_turns(
        {
            "chosen": table(
                spark, [(i % 3, i, "user", "hi") for i in range(9)], TURNS_SCHEMA
            )
        }
    )
    pairs_df = format_pairs(
        collected_df.withColumn("rejected", F.slice("chosen", 1, 2)), in_parts=True
    )
    assert count_shuffles(pairs_df) == 1
    assert [(row.prompt_turns, row.chosen) for row in pairs_df.collect()] == [
        (2, render_turns([("user", "hi")]))
    ] * 3
