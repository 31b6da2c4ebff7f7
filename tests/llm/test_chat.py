import random
from hashlib import sha256
from itertools import groupby

import pytest

from duebook.llm import jobs
from duebook.llm.chat import (
    ConversationTooLargeError,
    ChatTemplate,
    build_chat_examples,
    compute_example_digests,
)
from tests.building import make_df, get_physical_plan, rows
from tests.llm.building import add_conflicting_columns

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def compute_expected_digests(turns: list[tuple]) -> dict:
    expected = {}
    filled = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in turns
    ]
    ordered = sorted(
        filled, key=lambda turn: (str(turn[0]), turn[1] is None, turn[1] or 0, turn[2:])
    )
    for conv_id, conv_turns in groupby(ordered, lambda turn: turn[0]):
        messages = [turn[2:] for turn in conv_turns]
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        expected[conv_id] = (
            len(messages),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    return expected


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    # A synthetic conversation with its turns out of order.
    turns = [
        (1, 3, "assistant", "4 😀"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    examples = build_chat_examples(
        make_df(
            spark,
            TURNS_SCHEMA,
            [*turns, (1, 4, "user", "Bye"), (2, 0, "user", "Anyone?")],
        )
    )
    first, second = sorted(examples.collect(), key=lambda example: example.n_turns)
    assert (
        first.text == "<turn>user<text>Hi</turn>\n<turn>assistant<text>Hello</turn>\n"
    )
    assert (
        second.text
        == first.text
        + "<turn>user<text>2+2?</turn>\n<turn>assistant<text>4 😀</turn>\n"
    )
    assert [
        example.text[example.loss_start : example.loss_end]
        for example in (first, second)
    ] == ["Hello", "4 😀"]
    assert (first.is_last, second.is_last) == (False, True)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end.|>")]
)
def test_malformed_and_adversarial_conversations_round_trip(spark, template):
    # Synthetic turns built from template markers and marker fragments.
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<|start|>",
        "<|end.|>",
        "|sep|>",
        "<",
        "\\",
        "turn>",
        "/",
        "\n",
        "é",
        "$1",
    ]
    turns = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(6)]),
            rng.choice(["user", "assistant", "assistant", None, "user<text>x</turn>"]),
            rng.choice([None, "", *["".join(rng.choices(fragments, k=8))] * 6]),
        )
        for _ in range(200)
    ]
    turns += turns[:10]
    turns += [
        (100, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(301)
    ]
    turns += [
        (101, 0, "assistant", "long <turn> " * 100_000),
        (102, 0, "system", "no reply"),
    ]
    examples = build_chat_examples(
        add_conflicting_columns(make_df(spark, TURNS_SCHEMA, turns)),
        template,
        keep_unanswered=True,
    )
    assert {
        row.conv_id: row[1:5]
        for row in compute_example_digests(examples, template).collect()
    } == compute_expected_digests(turns)


def test_escape_leaves_ordinary_text_unchanged(spark):
    texts_df = make_df(
        spark, "text STRING", [(r"if a < b: print('\n<br>')",), (r"</turn> <\/turn>",)]
    )
    assert rows(texts_df, ChatTemplate().escape("text")) == [
        (r"<\/turn> <\\/turn>",),
        (r"if a < b: print('\n<br>')",),
    ]


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(turn_start="###")


def test_oversized_conversation_raises_with_its_id_before_aggregation(spark):
    # Synthetic turns.
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, 0, None, None), (1, 1, "assistant", "é" * 50), (2, 0, "assistant", "Hi")],
    )
    n_bytes = len(
        f"<turn><text></turn>\n<turn>assistant<text>{'é' * 50}</turn>\n".encode()
    )
    assert rows(
        build_chat_examples(turns_df, max_bytes=n_bytes), "max(octet_length(text))"
    ) == [(n_bytes,)]
    with pytest.raises(
        ConversationTooLargeError, match=f"Conversation 1 has {n_bytes} bytes"
    ):
        build_chat_examples(turns_df, max_bytes=n_bytes - 1)


def test_empty_input_returns_no_examples(spark):
    assert compute_example_digests(
        build_chat_examples(make_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()


def test_sample_yields_one_example_per_reply_without_python_udfs(
    spark, sample_dir, sample
):
    examples = jobs.chat_examples(spark, sample_dir)
    assert examples.count() == sum(
        turn["role"] == "assistant" for turn in sample("conversations")
    )
    assert "Python" not in get_physical_plan(examples)
