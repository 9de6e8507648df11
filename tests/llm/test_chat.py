"""Tests for chat formatting. All conversations are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from loanlens.llm.chat import INSTRUCTION_TEMPLATE, TurnFormat, format_chats
from loanlens.llm.chat_audit import conversation_digests
from loanlens.llm.jobs import formatted_conversations
from loanlens.llm.statements import CONVERSATION_DIGESTS_SQL
from loanlens.sources.inputs import read_table
from tests.llm.corpus import generate_text, with_extra_columns
from tests.support import assert_matches_sql, assert_rows, get_physical_plan, sample_dir

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def test_segment_loss_mask_follows_template(table):
    turns_df = table(
        [(1, 1, "assistant", "no</s>"), (1, 0, "user", "[INST]\\")], SCHEMA
    )
    [row] = format_chats(turns_df).collect()
    assert [
        text for text, _ in row.segments
    ] == r"<s> [INST] [\INST]\\ [/INST] [REPLY] no<\/s> </s>".split()
    assert [text for text, has_loss in row.segments if has_loss] == [r"no<\/s>"]
    roles = {
        **INSTRUCTION_TEMPLATE.roles,
        "assistant": TurnFormat("<bot>", "<end>", True, True),
    }
    [row] = format_chats(turns_df, replace(INSTRUCTION_TEMPLATE, roles=roles)).collect()
    assert [text for text, has_loss in row.segments if has_loss] == ["no</s>", "<end>"]


@pytest.mark.parametrize("turns_per_part", [1, 3, 256])
def test_turn_order_is_validated_across_parts(table, turns_per_part):
    valid = ["u", "s", "ua", "suaua", "ua" * 20]
    invalid = ["a", "uu", "sa", "uas", "uauua", "uat", "ua" * 20 + "a"]
    turns = [
        (n, turn, ROLES[role], "x")
        for n, order in enumerate(valid + invalid)
        for turn, role in enumerate(order)
    ]
    parts = format_chats(table(turns, SCHEMA), turns_per_part=turns_per_part).collect()
    assert {(row.conv_id, row.is_valid) for row in parts} == {
        (n, n < len(valid)) for n in range(len(valid + invalid))
    }
    assert all((row.segments[0].text == "<s>") == (row.part == 0) for row in parts)
    assert max(len(row.segments) for row in parts) <= 5 * turns_per_part + 1


def test_arbitrary_turns_round_trip(table):
    rng = random.Random(0)
    fragments = [
        *INSTRUCTION_TEMPLATE.markers,
        *"\\[]</s>\n\r$😀 ",
        "\\1",
        "INST",
        "[\\",
    ]
    roles = [*ROLES.values(), "assistant", None, "", "[SAYS]\\"]
    texts = ("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(900))
    turns = [
        (i % 30 or None, i - 300, rng.choice(roles), text)
        for i, text in enumerate(texts)
    ]
    turns += [
        turns[1],
        (2, None, "assistant", None),
        (2, None, "user", "last"),
        (3, 3, "assistant", generate_text(1, 50_000)),
    ]
    expected = []
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for key, n, role, text in turns
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        assistant_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(assistant_text), digests[1])
        )
    input_df = with_extra_columns(
        table(turns, SCHEMA), "part turns segments is_valid"
    ).repartition(3)
    assert_rows(
        conversation_digests(input_df).drop("formatted_chars", "is_valid"), expected
    )


def test_empty_input_returns_no_rows(table):
    assert conversation_digests(table([], SCHEMA)).collect() == []


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="within another"):
        replace(INSTRUCTION_TEMPLATE, begin="INST")


def test_sample_conversations_are_valid_and_use_no_python_udfs(spark):
    formatted_df = formatted_conversations(spark, sample_dir("sf0.001"))
    assert "Python" not in get_physical_plan(formatted_df)
    assert {row.is_valid for row in formatted_df.collect()} == {True}


def test_sample_conversation_digests_match_reference_sql(spark):
    digests_df = conversation_digests(
        read_table(spark, sample_dir("sf0.01"), "conversations")
    )
    assert_matches_sql(
        digests_df.drop("formatted_chars", "is_valid"),
        CONVERSATION_DIGESTS_SQL,
        sample_dir("sf0.01"),
    )
