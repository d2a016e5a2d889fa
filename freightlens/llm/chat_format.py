"""Format conversations for training from a declarative template, and read them back.

A finite-state machine over the roles checks the order of turns.  Each turn
becomes a few text segments, each with a flag that says whether the model is
trained on it.  Control strings inside a text are escaped, so a text can never
open or close a turn, and reading the output gives the exact texts again.

A conversation is worked through row by row, sorted within its partition, so
its length doesn't matter for memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ESCAPE = "␛"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``open`` role ``after_role`` text ``close``.

    ``control`` lists every string that must not occur in a text as such.
    ``next_roles`` is the state machine: the roles that may follow each role,
    with "" as the start; a conversation may end after the roles in ``last``.
    """

    open: str = "<s>"
    after_role: str = "\n"
    close: str = "</s>\n"
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained: frozenset[str] = frozenset({"assistant"})
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: frozenset[str] = frozenset({"assistant"})

    def escape(self, text: str) -> str:
        """Put a mark after the first character of each control string, and a different one after each mark in the text."""
        starts = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.control)
        return re.sub(starts, lambda m: f"{m[0]}{ESCAPE}1", text.replace(ESCAPE, f"{ESCAPE}0"))

    def unescape(self, text: str) -> str:
        return text.replace(f"{ESCAPE}1", "").replace(f"{ESCAPE}0", ESCAPE)

    def escape_role(self, role: str) -> str:
        return self.escape(role).replace("\n", f"{ESCAPE}2")

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's segments with their loss flags."""
        return [(f"{self.open}{self.escape_role(role)}{self.after_role}", False), (self.escape(text), role in self.trained), (self.close, False)]

    def parse(self, turn: str) -> tuple[str, str]:
        """(role, text) of a formatted turn."""
        if not (turn.startswith(self.open) and turn.endswith(self.close)):
            raise ValueError("not a formatted turn")
        role, _, text = turn[len(self.open):len(turn) - len(self.close)].partition(self.after_role)
        return self.unescape(role.replace(f"{ESCAPE}2", "\n")), self.unescape(text)


def format_chats(rows: DataFrame, template: ChatTemplate = ChatTemplate(), conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Format conversations, one row per turn: conv_id, position, segments (text, loss), in_order.

    Turns are taken by ``turn_col``; rows that tie, repeated ones included,
    all stay, by role and then text.  A null role or text is an empty one.
    ``in_order`` is false where the state machine allows no such role after
    the one before.  Rows with a null conv_id form a conversation of their
    own.  Other columns are ignored.
    """
    id_type = rows.schema[conv_col].dataType
    segment = T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("loss", T.BooleanType())]))
    schema = T.StructType([T.StructField("conv_id", id_type), T.StructField("position", T.LongType()),
                           T.StructField("segments", segment), T.StructField("in_order", T.BooleanType())])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = object()
        position, before = 0, ""
        for batch in batches:
            out = []
            for key, conv, role, text in batch.itertuples(index=False):
                if key != last:
                    last, position, before = key, 0, ""
                out.append((conv, position, [{"text": t, "loss": on} for t, on in template.segments(role, text)],
                            role in template.next_roles.get(before, ())))
                position, before = position + 1, role
            yield pd.DataFrame(out, columns=schema.names)

    turns = rows.select(F.to_json(F.struct(F.col(conv_col).alias("c"))).alias("key"), F.col(conv_col).alias("conv_id"),
                        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = turns.repartition("key").sortWithinPartitions("key", "turn", "role", "text").select("key", "conv_id", "role", "text")
    return ordered.mapInPandas(write, schema)


class ConversationDigest:
    """Running digests of a conversation as it is read back, turn by turn."""

    def __init__(self):
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()
        self.valid, self.role = True, ""

    def add(self, template: ChatTemplate, segments: list, in_order: bool) -> None:
        turn = "".join(s["text"] for s in segments)
        self.role, text = template.parse(turn)
        self.all.update(f"{self.role}\n{text}\n".encode())
        for s in segments:
            if s["loss"]:
                trained = template.unescape(s["text"])
                self.loss.update(trained.encode())
                self.loss_chars += len(trained)
        self.turns, self.chars, self.valid = self.turns + 1, self.chars + len(turn), self.valid and bool(in_order)

    def row(self, template: ChatTemplate) -> tuple:
        return (self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.valid and self.role in template.last)


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back, one row each.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per
    turn), loss_chars, loss_sha256 (the text that is trained on),
    formatted_chars, valid (the roles follow the state machine to an end).
    """
    results = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"
    schema = T.StructType([formatted.schema["conv_id"], *T._parse_datatype_string(results).fields])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, conv_id, digest = None, None, None
        for batch in batches:
            done = []
            for key, conv, segments, in_order in batch.itertuples(index=False):
                if key != last:
                    if digest:
                        done.append((conv_id, *digest.row(template)))
                    last, conv_id, digest = key, conv, ConversationDigest()
                digest.add(template, segments, in_order)
            yield pd.DataFrame(done, columns=schema.names)
        if digest:
            yield pd.DataFrame([(conv_id, *digest.row(template))], columns=schema.names)

    keyed = formatted.withColumn("key", F.to_json(F.struct(F.col("conv_id").alias("c"))))
    ordered = keyed.repartition("key").sortWithinPartitions("key", "position").select("key", "conv_id", "segments", "in_order")
    return ordered.mapInPandas(read, schema)
