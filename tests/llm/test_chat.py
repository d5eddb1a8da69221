"""Test chat training examples and their loss masks. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from seatcast.llm.chat import ChatTemplate, audit_examples, expand_replies
from tests.support import get_physical_plan, collect_sorted_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<t>", "<:>", "</t>")
DIALOGUE = [
    (1, 2, "user", "c"),
    (1, 0, "user", "a"),
    (1, 1, "bot", "b🗳"),
    (1, 3, "bot", "</t>"),
]


def test_examples_include_prior_turns_and_train_only_on_reply(frame):
    turns_df = frame(TURNS_SCHEMA, [*DIALOGUE, (1, 4, "user", "e")])
    examples_df = expand_replies(turns_df, SHORT_TEMPLATE, trained_role="bot")
    first_example = "<t>user<:>a</t><t>bot<:>b🗳</t>"
    assert collect_sorted_tuples(examples_df) == [
        (1, 2, first_example, 24, 2),
        (1, 4, first_example + r"<t>user<:>c</t><t>bot<:><\/t></t>", 54, 5),
    ]


def test_train_on_closing_includes_closing_marker_in_loss_span(frame):
    examples_df = expand_replies(
        frame(TURNS_SCHEMA, DIALOGUE), trained_role="bot", train_on_closing=True
    )
    loss_text = F.substr("text", F.col("loss_start") + 1, "loss_length")
    assert collect_sorted_tuples(examples_df.select(loss_text)) == [
        ("</t></turn>",),
        ("b🗳</turn>",),
    ]


@pytest.mark.parametrize(
    "template", [SHORT_TEMPLATE, ChatTemplate("<|a.|>", "<|(|>", "<|$1|>")]
)
def test_random_conversations_round_trip(frame, template):
    rng = random.Random(0)
    markers = [template.opening, template.divider, template.closing]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        "\\",
        "<\\",
        "\n",
        "é🗳",
        "$0",
    ]

    def random_text() -> str | None:
        return rng.choice([None, "".join(rng.choices(fragments, k=rng.randint(0, 8)))])

    rows = [
        (rng.randrange(150), rng.choice([None, *range(5)]), role, random_text())
        for role in (
            rng.choice(["assistant", "assistant", "user", random_text()])
            for _ in range(900)
        )
    ]
    rows += [
        *rows[:50],
        (-1, 0, "user", "never answered"),
        (-2, 0, "assistant", "long " * 50_000),
    ]

    expected = []
    for conv_id in sorted({row[0] for row in rows}):
        sortable_turns = [
            (t is None, t, role or "", text or "")
            for c, t, role, text in rows
            if c == conv_id
        ]
        turns = [turn[2:] for turn in sorted(sortable_turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))

    turns = frame(TURNS_SCHEMA, [*rows, (None, 0, "assistant", "stray")]).withColumn(
        "whole", F.lit(1)
    )
    audit_df = audit_examples(
        expand_replies(turns, template, keep_unanswered=True), template
    )
    assert collect_sorted_tuples(audit_df.drop("formatted_chars")) == expected
    plan = get_physical_plan(audit_df)
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert not re.findall("Python|Arrow|Pandas", plan)


def test_empty_input_produces_no_examples(frame):
    assert not audit_examples(expand_replies(frame(TURNS_SCHEMA, []))).collect()


@pytest.mark.parametrize("markers", [("<a>", "<a>", "<b>"), ("###", "<a>", "<b>")])
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="three different markers"):
        ChatTemplate(*markers)
