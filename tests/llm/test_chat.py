"""Chat formatting, read back turn by turn. All conversations here are made up for the test."""

import random
from collections import defaultdict

from pyspark.sql.functions import col

from reelkin.llm.chat import format_conversations, extract_masked_texts, parse_turns
from tests.compare import assert_rows
from tests.llm.samples import CONFLICTING_COLUMNS

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<",
    "|",
    "\\",
    "\n",
    "<|im_start|>",
    "<|im_end|>\n",
    "<|im_sep|>",
    "<|nl|>",
    "assistant",
    "é🎬",
    " ",
    "",
]


def parse_formatted_chats(formatted_df):
    return formatted_df.select(
        "conv_id",
        parse_turns(col("formatted")),
        extract_masked_texts(col("formatted"), col("loss_mask")),
    )


def expected_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    return [
        (
            conv_id,
            [{"role": role, "text": text} for *_, role, text in sorted(turns)],
            [text for *_, role, text in sorted(turns) if role == "assistant"],
        )
        for conv_id, turns in conversations.items()
    ]


def test_template_merges_adjacent_turns_with_same_role(table):
    rows = [
        (1, 2, "assistant", "é"),
        (1, 0, "user", "a"),
        (1, 3, "assistant", "<|b"),
        (1, 1, "user", None),
    ]
    result = format_conversations(table(TURN_SCHEMA, rows)).first()
    assert result.formatted == (
        "<|im_start|>user\na<|im_sep|><|im_end|>\n<|im_start|>assistant\né<|im_sep|><\\|b<|im_end|>\n"
    )
    assert [
        result.formatted.encode()[start:end].decode() for start, end in result.loss_mask
    ] == ["é", "<\\|b"]


def test_round_trips_adversarial_null_tied_and_duplicate_turns(table):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None, "a\nb", "<|nl|>", "assistant\n"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(8)]),
            rng.choice(roles),
            rng.choice(
                [None, *("".join(rng.choices(FRAGMENTS, k=size)) for size in range(6))]
            ),
        )
        for _ in range(400)
    ]
    rows += rows[:50]
    turns_df = table(TURN_SCHEMA, rows).selectExpr("*", *CONFLICTING_COLUMNS)
    assert_rows(
        parse_formatted_chats(format_conversations(turns_df)), expected_turns(rows)
    )


def test_round_trips_long_conversation_and_long_turn(table):
    rows = [
        (1, turn, ("user", "assistant")[turn % 3 > 0], f"é{turn}")
        for turn in range(20_000)
    ]
    rows.append((2, 0, "assistant", "<|" * 500_000))
    assert_rows(
        parse_formatted_chats(format_conversations(table(TURN_SCHEMA, rows))),
        expected_turns(rows),
    )


def test_splits_oversized_conversation_into_parts(table):
    rows = [(1, turn, "assistant", str(turn)) for turn in range(10)]
    parts_df = format_conversations(table(TURN_SCHEMA, rows), turns_per_part=4)
    texts_df = parts_df.select(
        "part", extract_masked_texts(col("formatted"), col("loss_mask"))
    )
    assert_rows(texts_df, [(0, list("0123")), (1, list("4567")), (2, list("89"))])


def test_handles_empty_input(table):
    assert format_conversations(table(TURN_SCHEMA, [])).isEmpty()


def test_query_plan_has_no_python_udfs(table, capsys):
    parse_formatted_chats(
        format_conversations(
            table(TURN_SCHEMA, [(1, 0, "user", "a"), (1, 1, "user", "b")])
        )
    ).explain()
    plan = capsys.readouterr().out
    assert not [node for node in ("Python", "Arrow", "Pandas") if node in plan]
