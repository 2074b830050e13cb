"""Tests for chat formatting. All turns and attachment URIs are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tallyhouse.llm import queries
from tallyhouse.llm.chat import PART_TYPE, ChatFormatter, parse_and_digest, text_parts
from tallyhouse.llm.chat_template import (
    Flattener,
    Text,
    parse_turns,
    typed_part,
    unescape,
)
from tests.compare import in_order, collect_rows

ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*"<|\\>\né", "%0A", "<|im_end|>\n", "<|im_start|>", "image"])
).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return queries.load_default_encoder()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_text_turns(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    colliding_columns = dict.fromkeys(["block", "segment", "n_turns"], lit("extra"))
    return turns.withColumns({"parts": text_parts("text"), **colliding_columns})


@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXTS,
            st.lists(ADVERSARIAL_TEXTS, max_size=3),
        )
    )
)
@settings(deadline=None, database=None)
def test_text_and_roles_cannot_inject_special_tokens(turns):
    flattener = Flattener()
    for role, texts in turns:
        flattener.add_turn(role, list(map(Text, texts)))
    expected_turns = [(role, "".join(texts)) for role, texts in turns]
    assert list(parse_turns(flattener.text)) == expected_turns
    assert flattener.text.count("<|") == 2 * len(turns)
    loss_texts = [
        unescape(flattener.text[span["start"] : span["end"]])
        for span in flattener.loss_spans
    ]
    assert loss_texts == [
        text for role, text in expected_turns if role == "assistant" and text
    ]


def test_unknown_part_types_and_invalid_sizes_use_minimum_token_counts():
    raw_parts = [
        None,
        {"type": "video", "uri": "v"},
        {"text": "t"},
        {"type": "image", "width": -5},
    ]
    raw_parts += [
        {"type": "audio", "seconds": float("nan")},
        {"type": "image", "width": 10**9},
    ]
    flattener = Flattener()
    flattener.add_turn(None, list(map(typed_part, raw_parts)))
    assert list(parse_turns(flattener.text)) == [
        ("", "<|document|>t<|image|><|audio|><|image|>")
    ]
    assert [attachment["tokens"] for attachment in flattener.attachments] == [
        768,
        1,
        1,
        1280,
    ]


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(
    spark, encoder
):
    question = [
        {"type": "text", "text": "compare é"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "text", "text": "see"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "here"},
    ]
    schema = f"conv_id string, turn int, role string, parts array<{PART_TYPE}>"
    rows = [
        ("c", 2, "assistant", answer),
        ("c", 1, "user", question),
        ("c", 3, "user", None),
    ]
    (row,) = (
        ChatFormatter(encoder).format(spark.createDataFrame(rows, schema)).collect()
    )
    assert row.text == (
        "<|im_start|>user\ncompare é<|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\nsee<|document|>here<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["see", "here"]
    assert row.attachments == [
        (kind, uri, row.text.index(f"<|{kind}|>"), tokens)
        for kind, uri, tokens in zip(
            ["image", "audio", "document"], ["a.png", "b.wav", "c.pdf"], [6, 38, 1536]
        )
    ]
    # Token count: three roles, four words, six turn markers and three placeholders.
    assert (row.n_turns, row.n_tokens, row.expanded_tokens) == (
        3,
        16,
        13 + 6 + 38 + 1536,
    )


def test_edge_case_and_long_conversations_round_trip(spark, encoder):
    edge_cases = [
        (-3, "system", ""),
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "c"),
    ]
    edge_cases += [
        (0, None, "d"),
        (1, "assistant", None),
        *[(2, "assistant", "\U0001f600<|")] * 2,
    ]
    edge_cases += [(2**62, "assistant", "long " * 100_000), (None, "user", "last")]
    long_chat = [
        (turn, ["user", "assistant"][turn % 2], f"text {turn}") for turn in range(3000)
    ]
    conversations = {1: edge_cases, None: edge_cases[:2], 2: long_chat}
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    formatter = ChatFormatter(encoder, block_turns=500, segment_chars=4000)
    formatted_df = formatter.format(make_text_turns(spark, rows[::-1]))
    assert (
        formatted_df.filter("conv_id = 2").agg(F.max(length("text"))).first()[0] < 4100
    )

    def compute_digest(turns):
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        return len(turns), sha256(transcript), len(loss_text), sha256(loss_text)

    expected = in_order(
        (conv_id, *compute_digest(turns)) for conv_id, turns in conversations.items()
    )
    assert [row[:5] for row in collect_rows(parse_and_digest(formatted_df))] == expected


def test_empty_input_returns_no_conversations(spark, encoder):
    assert (
        parse_and_digest(
            ChatFormatter(encoder).format(make_text_turns(spark, []))
        ).count()
        == 0
    )
