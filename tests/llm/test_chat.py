"""Test that chat windows respect the token budget and round-trip each turn once. All turns are synthetic."""

import random

from pyspark.sql.functions import col, length

from tests.llm.corpora import frame, with_conflicting_columns
from tests.support import physical_plan, read_published_column, read_input_rows, values
from tradeloom.cli import main
from tradeloom.llm.__main__ import PARSER
from tradeloom.llm.chat import TURN_OVERHEAD, Template, format_conversations, loss_texts


def table(spark, rows):
    return frame(spark, rows, "conv_id long, turn long, role string, text string")


def collect_windows(windows_df):
    parsed_df = windows_df.withColumns(
        {"turns": Template().turns(col("text")), "loss": loss_texts()}
    )
    return parsed_df.orderBy("conv_id", "first_turn").collect()


def test_conversation_within_budget_produces_one_window(spark):
    turns_df = table(spark, [(1, 1, "assistant", "é🙂"), (1, 0, "user", "hi")])
    windows_df = format_conversations(turns_df, learn_closing=True)
    text = "<|im_start|>user<|im_sep|>hi<|im_end|><|im_start|>assistant<|im_sep|>é🙂<|im_end|>"
    assert values(windows_df) == [(1, 0, text, 11, 0, [(text.index("é"), 12)])]
    assert not any(
        keyword in physical_plan(windows_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_windows_respect_budget_and_retain_system_turn_and_history(
    spark, many_partitions
):
    rng = random.Random(5)
    conversations = {}
    for conv_id, n_turns in enumerate([400, 30, 9, 1, 0, 0]):
        sizes = [rng.choice([3, 10, 25, 60, 150]) for _ in range(n_turns)]
        turns = [
            (("user", "assistant")[n % 2], f"{n:03}".ljust(size, "x"))
            for n, size in enumerate(sizes)
        ]
        conversations[conv_id] = [("system", "be brief")] * (conv_id % 2 == 0) + turns
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    windows = collect_windows(
        format_conversations(table(spark, rows), 120, 30, tokens=length("text"))
    )

    for conv_id, turns in conversations.items():
        conv_windows = [window for window in windows if window.conv_id == conv_id]
        system = [turn for turn in turns[:1] if turn[0] == "system"]
        assert [turn for w in conv_windows for turn in w.turns[w.n_repeated :]] == turns
        assert [text for w in conv_windows for text in w.loss] == [
            text for role, text in turns if role == "assistant"
        ]
        for window in conv_windows:
            assert window.n_tokens == sum(
                len(text) + TURN_OVERHEAD for _, text in window.turns
            )
            assert window.n_tokens <= 120 or len(window.turns) == len(system) + 1
            assert window.turns[: len(system)] == system
            history = window.turns[len(system) : window.n_repeated]
            prior_turns = turns[len(system) : window.first_turn]
            assert (
                len(history) <= 2
                and history == prior_turns[len(prior_turns) - len(history) :]
            )
            if len(history) < min(2, len(prior_turns)):
                assert (
                    window.n_tokens
                    + len(prior_turns[-len(history) - 1][1])
                    + TURN_OVERHEAD
                    > 120
                )


def test_control_strings_are_escaped_reversibly(spark):
    rng, template = random.Random(6), Template()
    controls = [
        template.opening,
        template.separator,
        template.closing,
        *template.reserved,
    ]
    fragments = [
        *controls,
        "<",
        "[",
        "\\",
        "\\\\",
        "/s>",
        "|im_end|>",
        "INST]",
        "$1",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)]
    windows = collect_windows(
        format_conversations(
            table(spark, [(n, 0, text, text) for n, text in enumerate(texts)])
        )
    )
    assert [window.turns for window in windows] == [[(text, text)] for text in texts]
    assert {
        sum(window.text.count(control) for control in controls) for window in windows
    } == {3}


def test_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        *[(1, 1, "assistant", "a")] * 2,
    ]
    rows += [
        (None, 0, "user", "nowhere"),
        (2, 0, "system", long_text),
        (2, 1, "assistant", long_text),
        (3, 0, "assistant", None),
    ]
    windows = collect_windows(
        format_conversations(with_conflicting_columns(table(spark, rows)))
    )
    assert [(window.conv_id, window.turns, window.loss) for window in windows] == [
        (
            1,
            [
                ("", ""),
                ("assistant", "a"),
                ("assistant", "a"),
                ("assistant", "b"),
                ("user", "last"),
            ],
            ["a", "a", "b"],
        ),
        (2, [("system", long_text)], []),
        (2, [("system", long_text), ("assistant", long_text)], [long_text]),
        (3, [("assistant", "")], [""]),
    ]


def test_empty_input(spark):
    assert format_conversations(table(spark, [])).collect() == []


def test_cli_writes_windows_for_every_conversation(spark, small, output):
    argv = [
        "chat_windows",
        "--inputs",
        small,
        "--budget",
        "300",
        "--result-to",
        str(output),
        "--show",
        "0",
    ]
    assert main(argv, spark, PARSER) == 0
    assert set(read_published_column(output, "conv_id")) == {
        row["conv_id"] for row in read_input_rows(small, "conversations")
    }
