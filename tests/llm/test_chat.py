"""Chat formatting on a literal case, and read back exactly. All turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.chat import ChatTemplate, format_conversations, parse_turns
from tallyhouse.llm.queries import conversation_digests
from tests.support import final_plan, make_dataframe, collect_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "[INST]",
    "[/INST]",
    "[SEP]",
    "</s>",
    "\\",
    "[",
    "<",
    "/s>",
    "INST]",
    "\n",
    "$1",
    "😀",
]


def test_turns_are_ordered_merged_and_masked(spark):
    rows = [
        (1, 2, "assistant", "b\\"),
        (1, 0, "user", "say </s>"),
        (1, 1, "assistant", "😀a"),
        (1, 3, "user", None),
    ]
    _, part, n_blocks, text, spans = format_conversations(
        make_dataframe(spark, rows, TURN_SCHEMA)
    ).first()
    assert text == (
        r"[INST]user[/INST]say <\/s></s>"
        r"[INST]assistant[/INST]😀a[SEP]b\\</s>"
        r"[INST]user[/INST]</s>"
    )
    assert (part, n_blocks) == (0, 3)
    assert [text[start : start + length] for start, length in spans] == ["😀a", r"b\\"]


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(12)
    roles = ["user", "assistant", "assistant", "system", None, "[/INST]\\"]
    rows = [
        (rng.randrange(60), rng.choice([*range(8), None]), rng.choice(roles), text)
        for text in ["".join(rng.choices(FRAGMENTS, k=n % 7)) for n in range(600)]
        + [None] * 20
    ]
    rows += [
        *rows[:20],
        (None, 0, "assistant", "no id"),
        (70, 0, "assistant", "long " * 100_000),
    ]
    rows += [(71, turn, roles[turn % 3], f"turn {turn}") for turn in range(2500)]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected[conv_id] = (len(turns), digests[0], len(assistant_text), digests[1])

    conflicting_columns = dict.fromkeys(
        ["part", "blocks", "formatted", "turns"], F.lit(7)
    )
    turns_df = make_dataframe(spark, rows, TURN_SCHEMA).withColumns(conflicting_columns)
    digests = conversation_digests(turns_df)
    assert {row[0]: row[1:5] for row in collect_rows(digests)} == expected
    assert format_conversations(turns_df).where("conv_id = 71").count() == 3
    assert not any(
        keyword in final_plan(digests) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_long_conversations_are_hashed_without_oversized_rows(spark, monkeypatch):
    # The turns are synthetic. The guard simulates a row that exceeds a task's memory.
    def guarded_sha2(text, bits, sha2=F.sha2):
        too_long = F.octet_length(text) > 1_000_000
        return F.when(too_long, F.raise_error("row too long")).otherwise(
            sha2(text, bits)
        )

    roles = ["user", "assistant"]
    rows = [
        (conv_id, turn, roles[turn % 2], f"{turn} {FRAGMENTS[turn % 12]} {'é' * 150}")
        for conv_id, n_turns in ((1, 5000), (None, 4000), (2, 3))
        for turn in range(n_turns)
    ]
    turns_df = make_dataframe(spark, rows, TURN_SCHEMA)
    expected = set()
    parts = format_conversations(turns_df).collect()
    for conv_id in (1, None, 2):
        turns = [row[2:] for row in rows if row[0] == conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        n_chars = sum(len(part.formatted) for part in parts if part.conv_id == conv_id)
        expected.add(
            (
                conv_id,
                len(turns),
                digests[0],
                len(assistant_text),
                digests[1],
                n_chars,
                len(turns),
            )
        )

    monkeypatch.setattr(F, "sha2", guarded_sha2)
    actual = collect_rows(conversation_digests(turns_df))
    assert len(actual) == 3 and set(actual) == expected


def test_custom_template_round_trips(spark):
    template = ChatTemplate("<|start|>", "<|text|>", "<|more|>", "<|end|>")
    turns_df = make_dataframe(spark, [(1, 0, "user", "<|end|> [INST]")], TURN_SCHEMA)
    parsed_df = format_conversations(turns_df, template).select(
        parse_turns(F.col("formatted"), template)
    )
    assert parsed_df.first()[0] == [("user", "<|end|> [INST]")]


@pytest.mark.parametrize("end_block", ["#", "a\\b", "<[>", "[INST]x", "[SEP]"])
def test_rejects_ambiguous_templates(end_block):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(end_block=end_block)


def test_empty_input(spark):
    assert conversation_digests(make_dataframe(spark, [], TURN_SCHEMA)).collect() == []
