"""Round-trip tests for conversation formatting and parsing. All chat turns are synthetic."""

import random

import pytest

from lullwatch.llm.chat import ChatTemplate, format_conversations, parse_conversations
from tests.builders import make_df
from tests.compare import collect_sorted
from tests.llm.corpus import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SHARED_END_TOKEN_TEMPLATE = ChatTemplate(
    {"user": ("<|user|>", "<|end|>"), "assistant": ("<|bot|>", "<|end|>")}
)


def run_format_conversations(spark, rows, *args, **kwargs):
    return format_conversations(
        with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows)), *args, **kwargs
    )


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 2, "assistant", "é</s>"),
        (1, 0, "system", r"a\b [x] <y>"),
        (1, 1, "user", r"[\INST]"),
    ]
    rows.append((1, 3, "tool", "1"))
    text = r"[SYS]a\b [x] <y>[/SYS][INST][\\INST][/INST]<s>é<\/s></s>[ROLE]tool[SAYS]1[/ROLE]"
    assert collect_sorted(run_format_conversations(spark, rows)) == [
        (1, 0, text, [(text.index("é"), 6)], 2)
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), SHARED_END_TOKEN_TEMPLATE],
    ids=["default", "shared closer"],
)
def test_round_trip_preserves_adversarial_turns_and_loss_text(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.markers,
        *(marker[1:] for marker in template.markers),
        *"<[\\\\\n😀 ",
        "$0",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            n // 5,
            n,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(1_000)
    ]
    rows.append((200, 0, "assistant", "long </s> " * 100_000))
    for row in parse_conversations(
        run_format_conversations(spark, rows, template), template
    ).collect():
        expected_turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row.conv_id
        ]
        assert row.turns == expected_turns
        assert row.loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_handles_nulls_ties_duplicates_and_multipart_conversations(spark):
    rows = [
        *((1, 0, "user", text) for text in "baa"),
        (1, 2, "assistant", None),
        (1, None, None, "x"),
    ]
    assert collect_sorted(
        run_format_conversations(
            spark, [*rows, (None, 0, "user", "")], part_turns=2
        ).drop("n_escaped")
    ) == [
        (None, 0, "[INST][/INST]", []),
        (1, None, "[ROLE][SAYS]x[/ROLE]", []),
        (1, 0, "[INST]a[/INST][INST]a[/INST][INST]b[/INST]", []),
        (1, 1, "<s></s>", [(3, 0)]),
    ]


def test_parser_returns_null_for_malformed_turns(spark):
    texts = ["", "x<s>a</s>", "<s>a</s>x", "<s>a[/INST]", "<s>a</s></s>", "<s>a"]
    df = make_df(spark, "n long, text string", enumerate(texts))
    parsed = [
        turns
        for _, turns in collect_sorted(df.select("n", ChatTemplate().parse(df.text)))
    ]
    assert parsed == [[], [None, ("assistant", "a")], [None], [None], [None], [None]]


@pytest.mark.parametrize(
    "markers",
    [("User:", "</u>"), ("<<u>>", "</u>"), ("[ROLE]", "</u>"), ("<u>", "<u>")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate({"user": markers})


def test_empty_input(spark):
    assert (
        collect_sorted(parse_conversations(run_format_conversations(spark, []))) == []
    )
