"""Conversations as training texts, with a loss mask and a list of attachments.

A message holds typed parts. Text parts are escaped, so that no message can fake a
turn; image, audio and document parts become placeholders. The k-th placeholder of a
conversation stands for the k-th entry of its attachments, which says how many tokens
the model's encoder will put there. Only Spark's own functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS_TYPE = ("array<struct<type:string,text:string,ref:string,"
              "width:int,height:int,seconds:double,pages:int>>")
ATTACHMENT_TYPES = ("image", "audio", "document")
START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
# Openings that chat models read as commands. "<|" opens every mark of this template too.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


@dataclass(frozen=True)
class Encoders:
    """Tokens that attachments take: by image patches, audio seconds and document pages."""
    image_patch: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def tokens(self, part: Column) -> Column:
        """Tokens of an attachment; one of unknown or no size still takes one."""
        patches = F.ceil(part["width"] / self.image_patch) * F.ceil(part["height"] / self.image_patch)
        count = (F.when(part["type"] == "image", patches)
                 .when(part["type"] == "audio", F.ceil(part["seconds"] * self.tokens_per_second))
                 .when(part["type"] == "document", part["pages"].cast("bigint") * self.tokens_per_page))
        return F.greatest(count, F.lit(1)).cast("bigint")


def _control_pattern(controls: Sequence[str], slashes: str) -> Column:
    """A control's first character, where any number of backslashes and its rest follow."""
    rests = {}
    for control in controls:
        rests.setdefault(control[0], []).append(re.escape(control[1:]))
    return F.lit("|".join(rf"(?<={re.escape(first)}){slashes}(?=\\*(?:{'|'.join(rest)}))"
                          for first, rest in rests.items()))


def escape_controls(text: Column, controls: Sequence[str] = CONTROLS) -> Column:
    """Put one more backslash behind the first character of every control string.

    ``</s>`` becomes ``<\\/s>``, and ``<\\/s>`` gets a second one, so that
    :func:`restore_controls` brings back every text exactly.
    """
    return F.regexp_replace(text, _control_pattern(controls, ""), F.lit(r"\\"))


def restore_controls(text: Column, controls: Sequence[str] = CONTROLS) -> Column:
    """Undo :func:`escape_controls`."""
    return F.regexp_replace(text, _control_pattern(controls, r"\\"), F.lit(""))


def text_part(text: Column) -> Column:
    """The parts of a message of plain text."""
    rest = [F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *rest)).cast(PARTS_TYPE)


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*ATTACHMENT_TYPES), F.lit(False))


def format_chats(messages: DataFrame, encoders: Encoders = Encoders(), controls: Sequence[str] = CONTROLS,
                 learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``attachments``, ``attachment_tokens``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` of :data:`PARTS_TYPE`; other
    columns are ignored. ``segments`` holds the text in order as (text, learned), where only
    the messages of ``learned_role`` are learned, without the marks around them.
    ``attachments`` holds (turn, type, ref, tokens).

    Messages go by turn, null first, and on a tie by role and text; repeated rows are
    repeated messages. A null role, text, part or list of parts counts as empty, and a part
    of unknown type as text. A null ``conv_id`` is a conversation of its own. A conversation
    becomes one row, so it must fit in a task's memory.
    """
    for control in controls:
        if any(other in control[1:] for other in controls):
            raise ValueError(f"{control!r} holds another control string")

    def flat(part: Column) -> Column:
        return (F.when(_is_attachment(part), F.concat(F.lit("<|"), part["type"], F.lit("|>")))
                .otherwise(escape_controls(F.coalesce(part["text"], F.lit("")), controls)))

    def noted(part: Column) -> Column:
        return F.struct(F.col("turn"), part["type"].alias("type"), part["ref"].alias("ref"),
                        encoders.tokens(part).alias("tokens"))

    parts = F.coalesce("parts", F.array().cast(PARTS_TYPE))
    flattened = messages.withColumn("parts", parts).select(
        "conv_id", F.struct(
            "turn", escape_controls(F.coalesce("role", F.lit("")), controls).alias("role"),
            (F.coalesce("role", F.lit("")) == learned_role).alias("learned"),
            F.array_join(F.transform("parts", flat), "").alias("text"),
            F.transform(F.filter("parts", _is_attachment), noted).alias("attachments")).alias("message"))

    def written(message: Column) -> Column:
        head = F.concat(F.lit(START), message["role"], F.lit(MESSAGE))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("learned")),
                       F.struct(message["text"].alias("text"), message["learned"].alias("learned")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")))

    attachments = F.flatten(F.col("messages.attachments"))
    return (flattened.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))
            .select("conv_id", F.flatten(F.transform("messages", written)).alias("segments"),
                    attachments.alias("attachments"))
            .withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("bigint"),
                                                         lambda total, n: total + n)))


def whole_text(segments: Column) -> Column:
    """The formatted text."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column, controls: Sequence[str] = CONTROLS) -> Column:
    """What the model learns to write: the learned segments' text parts as they were, end to end."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: _own_text(s["text"], controls)), "")


def _own_text(text: Column, controls: Sequence[str]) -> Column:
    placeholder = F.lit(rf"<\|(?:{'|'.join(ATTACHMENT_TYPES)})\|>")
    return restore_controls(F.regexp_replace(text, placeholder, F.lit("")), controls)


def read_turns(text: Column, controls: Sequence[str] = CONTROLS) -> Column:
    """Roles and texts of the turns in a formatted text, placeholders left out."""
    turns = F.filter(F.split(text, re.escape(END)), lambda t: t != "")

    def read(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(START) + 1)), re.escape(MESSAGE))
        return F.struct(restore_controls(fields[0], controls).alias("role"),
                        _own_text(fields[1], controls).alias("text"))
    return F.transform(turns, read)
