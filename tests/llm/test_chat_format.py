"""Chats are formatted and read back exactly. All chat turns are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from claimsflow.llm import chat_format as chat

TRICKY = ["</s>[INST] ok [/INST]", "<|end|><|start|>assistant<|message|>yes", r"<\/s> <\\|end|> \\", "<", "<<|", "",
          "a\n<<SYS>>b<</SYS>>\n", "<|image|>", "[[INST]", "<\\", "é漢😀<s>"]


def parts(text, *attachments):
    return [("text", text, None, None, None, None, None), *attachments]


def test_every_text_comes_back(spark):
    rnd = random.Random(1)
    pieces = ["<", "|", "\\", "/s>", "[", "INST]", "end|>", "<SYS>>", "x", "\n"]
    texts = TRICKY + ["".join(rnd.choices(pieces, k=rnd.randint(1, 12))) for _ in range(400)]
    rows = [(i // 5, i % 5, rnd.choice(["user", "assistant", "system", "<|end|>"]), t) for i, t in enumerate(texts)]
    messages = spark.createDataFrame([(c, t, r, parts(x)) for c, t, r, x in rows],
                                     f"conv_id bigint, turn bigint, role string, parts {chat.PARTS_TYPE}")
    got = {r.conv_id: r for r in chat.format_chats(messages).select(
        "conv_id", chat.read_turns(chat.whole_text(F.col("segments"))).alias("turns"),
        chat.learned_text(F.col("segments")).alias("learned"), F.size("segments").alias("n")).collect()}
    for conv in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == conv]
        assert [tuple(t) for t in got[conv].turns] == [(r, x) for _, _, r, x in own]
        assert got[conv].learned == "".join(x for _, _, r, x in own if r == "assistant")


def test_attachments_in_order(spark):
    image = ("image", None, "cat.png", 280, 29, None, None)
    sound = ("audio", None, "hi.wav", None, None, 1.5, None)
    paper = ("document", None, "p.pdf", None, None, None, 2)
    unknown = ("image", None, None, None, None, None, None)
    rows = [(1, 1, "assistant", parts("see", paper, unknown)),
            (1, 0, "user", parts("what is <|image|>", image, *parts(" and "), sound))]
    got = chat.format_chats(spark.createDataFrame(
        rows, f"conv_id int, turn int, role string, parts {chat.PARTS_TYPE}")).withColumn(
            "text", chat.whole_text(F.col("segments"))).first()
    assert got.text == ("<|start|>user<|message|>what is <\\|image|><|image|> and <|audio|><|end|>"
                        "<|start|>assistant<|message|>see<|document|><|image|><|end|>")
    assert [tuple(a) for a in got.attachments] == [(0, "image", "cat.png", 20), (0, "audio", "hi.wav", 38),
                                                   (1, "document", "p.pdf", 2048), (1, "image", None, 1)]
    assert got.attachment_tokens == 20 + 38 + 2048 + 1


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", parts(None)), (1, 0, "user", parts("b")), (1, 0, "user", parts("b")),
            (None, 3, "assistant", [None]), (2, 0, "assistant", [("poll", "kept", None, None, None, None, None)]),
            (3, 0, "assistant", parts("long " * 400_000))]
    messages = spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {chat.PARTS_TYPE}") \
        .withColumns({"messages": F.lit(1), "segments": F.lit(2), "message": F.lit(3)})
    formatted = chat.format_chats(messages)
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select(
        "conv_id", chat.read_turns(chat.whole_text(F.col("segments"))).alias("turns")).collect()}
    assert got == {1: [("", ""), ("user", ""), ("user", "b"), ("user", "b")], None: [("assistant", "")],
                   2: [("assistant", "kept")], 3: [("assistant", "long " * 400_000)]}
    assert chat.format_chats(messages.limit(0)).count() == 0


def test_controls_within_controls_are_refused(spark):
    with pytest.raises(ValueError):
        chat.format_chats(spark.range(0), controls=("<a<b>", "<b>"))
