import hashlib
import random
from dataclasses import replace

import pytest

from clickstar.llm.chat import format_turns, digest_conversations, validate
from clickstar.llm.chat_templates import INSTRUCT, Role
from tests.llm.samples import collect_by_id, with_conflicting_columns
from tests.support import assert_rows, frame

# All chat turns in this file are synthetic.
TURN_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def segments(formatted):
    rows = formatted.orderBy("conv_id", "position").collect()
    return [tuple(segment) for row in rows for segment in row.segments]


def test_loss_covers_only_assistant_text_and_control_tokens_are_escaped(spark):
    turns = frame(
        spark,
        TURN_COLUMNS,
        [(1, 7, "assistant", "a\\b"), (1, -2, "user", "</s>[INST] hi")],
    )
    assert segments(format_turns(turns)) == [
        ("<s>", False),
        ("[INST]", False),
        ("<\\/s>[\\INST] hi", False),
        ("[/INST]", False),
        ("[REPLY]", False),
        ("a\\\\b", True),
        ("</s>", False),
    ]


def test_custom_template_can_include_end_of_turn_token_in_loss(spark):
    roles = {
        "bot": Role("<bot>", "<end>", then=("bot",), loss=True, loss_on_close=True)
    }
    template = replace(INSTRUCT, roles=roles, first=("bot",), last=("bot",), escape="^")
    formatted = format_turns(
        frame(spark, TURN_COLUMNS, [(1, 0, "bot", "<end>^")]), template
    )
    assert [text for text, loss in segments(formatted) if loss] == ["<^end>^^", "<end>"]


@pytest.mark.parametrize("stretch_turns", [1, 3, 128])
def test_validate_finds_first_out_of_order_turn(spark, stretch_turns):
    cases = {
        "sua": (None, True),
        "uattaua": (None, True),
        "ua" * 150: (None, True),
        "uau": (None, False),
        "aua": (0, False),
        "uauua": (3, False),
        "uasua": (2, False),
        "uxa": (1, False),
    }
    rows = [
        (conv_id, turn, ROLES[r], "")
        for conv_id, roles in enumerate(cases)
        for turn, r in enumerate(roles)
    ]
    result = validate(
        format_turns(frame(spark, TURN_COLUMNS, rows), stretch_turns=stretch_turns)
    )
    assert_rows(
        result,
        [(conv_id, len(roles), *cases[roles]) for conv_id, roles in enumerate(cases)],
    )


def test_arbitrary_turns_round_trip(any_spark):
    rng = random.Random(0)
    fragments = [*INSTRUCT.controls, "\\", "[", "<", "/s>", "INST]", "\n", "é😀", " "]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(6)))] * 5]
        )

    roles = [*ROLES.values(), None, "[SAYS]"]
    turns = [None, *range(-9, 9)]
    rows = [
        (
            rng.choice([None, 1, 1, 2, 3]),
            rng.choice(turns),
            rng.choice(roles),
            random_text(),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (4, 0, "assistant", "long \\" * 500_000)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(conv_turns), transcript_hash, len(loss_text), loss_hash)
        )
    formatted = format_turns(
        with_conflicting_columns(frame(any_spark, TURN_COLUMNS, rows)), stretch_turns=4
    )
    assert_rows(
        digest_conversations(formatted).drop("formatted_chars", "in_order"), expected
    )


def test_digests_are_independent_of_partitioning(spark):
    rows = [
        (conv_id, turn, ROLES["ua"[turn % 2]], f"{conv_id} {turn}")
        for conv_id in range(12)
        for turn in range(conv_id)
    ]
    formatted = format_turns(frame(spark, TURN_COLUMNS, rows), stretch_turns=8)
    last_positions = collect_by_id(formatted.filter("is_last"), "position", "conv_id")
    assert last_positions == {conv_id: conv_id - 1 for conv_id in range(1, 12)}
    digests = sorted(digest_conversations(formatted).collect())
    assert [row.n_turns for row in digests] == list(range(1, 12))
    assert (
        sorted(digest_conversations(formatted.repartition(3, "position")).collect())
        == digests
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_by_id(
            digest_conversations(format_turns(frame(spark, TURN_COLUMNS, []))),
            "n_turns",
            "conv_id",
        )
        == {}
    )


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"first": ("critic",)}, "lacks the roles"),
        ({"begin": "[INST]"}, "of its own"),
        ({"begin": "INST"}, "can overlap"),
        ({"begin": "]]x["}, "can overlap"),
        ({"escape": "/"}, "none of them the escape"),
    ],
)
def test_rejects_ambiguous_template(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(INSTRUCT, **change)


@pytest.mark.parametrize(
    "text", ["hello", "<s>[INST]a", "[INST]a[/INST]b", "[INST]a</s>"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        list(INSTRUCT.parse(text))
