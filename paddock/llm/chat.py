"""Conversations as training text: marked turns, attachments as placeholders, and a loss mask.

Each turn becomes ``<|turn|>role``, a line end, its content and ``<|end|>``; a conversation is its turns one
after the other. Control strings inside roles and texts get a backslash after their first character,
so they can't be mistaken for markers and the original can be read back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
#: Control strings of common chat formats, and the placeholders.
CONTROLS = [
    TURN, END, "<|image|>", "<|audio|>", "<|document|>", "<|attachment|>", "<|im_start|>", "<|im_end|>",
    "<|startoftext|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<unk>", "<pad>"]
INSIDE = "|".join(re.escape(c[1:]) for c in CONTROLS)
TO_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{INSIDE}))")
ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{INSIDE}))")

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = ("formatted string, loss array<struct<start int, end int>>, "
             "attachments array<struct<type string, ref string, at int, tokens int>>")


def escape(text: str) -> str:
    return TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def joined_texts(parts: Iterable[dict]) -> Iterator[dict]:
    """The parts with neighbouring texts made one, so a control string divided between them is seen."""
    for is_text, run in groupby(parts, lambda part: part["type"] == "text"):
        yield from [{"type": "text", "text": "".join(part["text"] or "" for part in run)}] if is_text else run


class PartVisitor:
    """Flattens typed content parts, in order, into text with placeholders.

    An attachment is recorded with its reference, the position of its placeholder and the number of tokens
    that a model puts in its place: image tiles, audio frames or document pages.
    """

    def __init__(self, tile: int = 28, frames_per_second: float = 25.0, tokens_per_page: int = 512):
        self.tile, self.frames_per_second, self.tokens_per_page = tile, frames_per_second, tokens_per_page

    def flatten(self, parts: list[dict], at: int) -> tuple[str, list[dict]]:
        out, attachments = [], []
        for part in joined_texts(parts):
            visit = getattr(self, f"visit_{part['type']}", self.visit_attachment)
            text, tokens = visit(part)
            if tokens is not None:
                attachments.append({"type": part["type"], "ref": part["ref"], "at": at, "tokens": tokens})
            out.append(text)
            at += len(text)
        return "".join(out), attachments

    def visit_text(self, part: dict) -> tuple[str, None]:
        return escape(part["text"] or ""), None

    def visit_image(self, part: dict) -> tuple[str, int]:
        return "<|image|>", math.ceil((part["width"] or 0) / self.tile) * math.ceil((part["height"] or 0) / self.tile)

    def visit_audio(self, part: dict) -> tuple[str, int]:
        return "<|audio|>", math.ceil((part["seconds"] or 0) * self.frames_per_second)

    def visit_document(self, part: dict) -> tuple[str, int]:
        return "<|document|>", (part["pages"] or 0) * self.tokens_per_page

    def visit_attachment(self, part: dict) -> tuple[str, int]:
        return "<|attachment|>", 0


def format_turn(role: str | None, parts: list[dict] | None, visitor: PartVisitor) -> tuple[str, list[dict], list[dict]]:
    head = TURN + escape((role or "").replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    body, attachments = visitor.flatten(parts or [], len(head))
    loss = [{"start": len(head), "end": len(head) + len(body)}] if role == "assistant" else []
    return head + body + END, loss, attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn. Attachments stay placeholders."""
    head, _, body = formatted.removeprefix(TURN).removesuffix(END).partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
    return role, unescape(body)


def text_part(text: Column) -> Column:
    """The content of a turn that is only text."""
    nothing = "NULL AS ref, NULL AS width, NULL AS height, NULL AS seconds, NULL AS pages"
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *map(F.expr, nothing.split(", ")))).cast(
        f"array<{PART}>")


def format_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 parts_col: str = "parts", visitor: PartVisitor | None = None) -> DataFrame:
    """Formats every turn: ``formatted``, the ``loss`` spans (what an assistant says) and the ``attachments``.

    A NULL role counts as empty, and so do NULL texts and contents. Parts of an unknown type become
    ``<|attachment|>``. One row per input row, repeated rows included.
    """
    visitor = visitor or PartVisitor()

    @F.pandas_udf(FORMATTED)
    def formatted(roles: pd.Series, contents: pd.Series) -> pd.DataFrame:
        rows = [format_turn(role, parts if parts is None else list(parts), visitor) for role, parts in zip(roles, contents)]
        return pd.DataFrame(rows, columns=["formatted", "loss", "attachments"])

    made = turns.select(conv_col, turn_col, formatted(F.col(role_col), F.col(parts_col)).alias("made"))
    return made.select(conv_col, turn_col, "made.*")


class Digest:
    """What has been read back of one conversation so far."""

    def __init__(self):
        self.turns, self.loss_chars, self.chars = 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        role, text = read_turn(formatted)
        self.turns += 1
        self.chars += len(formatted)
        self.all.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        for span in loss:
            said = unescape(formatted[span["start"]:span["end"]])
            self.loss_chars += len(said)
            self.loss.update(said.encode("utf-8", "surrogatepass"))

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def digest_conversations(formatted: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Reads formatted turns back and sums up each conversation: its turns and what the loss mask covers.

    Turns come in order of ``turn``; turns with the same number in order of their formatted text. Spark sorts
    the turns and a task passes over them one by one, so a conversation of any length needs little memory.
    """
    conv_type = formatted.schema[conv_col].dataType.simpleString()
    columns = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = f"conv {conv_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, text, loss in zip(batch["conv"], batch["formatted"], batch["loss"]):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, *digest.row()))
                    current, digest = conv, Digest()
                digest.add(text, loss)
            yield pd.DataFrame(done, columns=columns)
        if digest is not None:
            yield pd.DataFrame([(current, *digest.row())], columns=columns)

    ordered = formatted.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), "formatted", "loss")
    ordered = ordered.repartition("conv").sortWithinPartitions("conv", "turn", "formatted")
    return ordered.select("conv", "formatted", "loss").mapInPandas(digest, schema).withColumnRenamed("conv", conv_col)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats text conversations (conv_id, turn, role, text) and returns the digest read back from the output."""
    turns = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    return digest_conversations(format_turns(turns))
