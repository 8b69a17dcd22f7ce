"""Chat formatting of turns with typed content parts.

A visitor flattens the parts of a turn (text, image, audio, document) into one string. Text is
escaped, every other part leaves a placeholder, and its reference and the number of tokens that the
placeholder expands to are recorded in the same order. Turns are then joined into one string per
conversation, with a mask of the text that training should learn from.

A conversation becomes one value, so its turns must fit into one row; turns are formatted before
they are brought together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.llm.workers import send_library

# The template's control strings. None of them can occur in escaped text.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<|image|>", "<|audio|>", "<|document|>")
ESCAPE = "\\"
LEARNED_ROLE = "assistant"
PART = "struct<type:string,text:string,ref:string,units:int>"


class PartVisitor:
    """Column expressions for each type of part. ``units`` are image tiles, seconds of audio or pages."""

    tokens_per_unit = {"image": 256, "audio": 25, "document": 512}

    def text(self, text: Column) -> Column:
        return escape(text)

    def image(self, part: Column) -> Column:
        return F.lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return F.lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return F.lit("<|document|>")

    def visit(self, done: Column, part: Column) -> Column:
        """``done`` with one more part; a part of an unknown or null type counts as text.

        ``written`` is formatted already. Texts gather in ``pending`` until another kind of part
        follows, as a control string could otherwise form from two harmless ones.
        """
        mark = F.when(part["type"] == "image", self.image(part)).when(part["type"] == "audio", self.audio(part)).when(part["type"] == "document", self.document(part))
        written = F.when(mark.isNotNull(), F.concat(done["written"], self.text(done["pending"]), mark)).otherwise(done["written"])
        pending = F.when(mark.isNotNull(), F.lit("")).otherwise(F.concat(done["pending"], F.coalesce(part["text"], F.lit(""))))
        return F.struct(written.alias("written"), pending.alias("pending"))

    def flatten(self, parts: Column) -> Column:
        """All parts of a turn as one formatted string."""
        empty = F.struct(F.lit("").alias("written"), F.lit("").alias("pending"))
        return F.aggregate(parts, empty, self.visit, lambda done: F.concat(done["written"], self.text(done["pending"])))

    def attachment(self, part: Column) -> Column:
        rate = F.lit(0)
        for kind, tokens in self.tokens_per_unit.items():
            rate = F.when(part["type"] == kind, tokens).otherwise(rate)
        return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), (F.coalesce(part["units"], F.lit(1)) * rate).alias("tokens"))


def escape(text: Column) -> Column:
    """Puts a backslash before backslashes and inside control strings, behind their first character."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit(ESCAPE), F.lit(ESCAPE * 2))
    rest = "|".join(re.escape(c[1:]) for c in CONTROL)
    return F.regexp_replace(doubled, f"([<\\[])(?={rest})", "$1\\\\")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", parts_col: str | None = None) -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted``, ``mask`` (runs of characters, each with
    ``length`` and ``learn``) and ``attachments`` (``type``, ``ref`` and ``tokens`` of each placeholder).

    Turns come in the order of ``turn_col``, then role and text; repeated rows are all kept. Null
    texts and roles count as empty. ``parts_col`` names an array of content parts to use in place of
    ``text_col``. Rows without a conversation identifier form one conversation.
    """
    visitor = PartVisitor()
    role = F.coalesce(F.col(role_col), F.lit(""))
    parts = F.array(F.struct(F.lit("text").alias("type"), F.col(text_col).alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))).cast(f"array<{PART}>")
    parts = parts if parts_col is None else F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>"))
    learned = role == LEARNED_ROLE
    # A line end inside a role is escaped, as the first plain one ends the role.
    head = F.concat(F.lit("<s>"), F.replace(escape(role), F.lit("\n"), F.lit("\\\n")), F.lit("\n"), F.when(learned, "").otherwise("[INST] "))
    turn = F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), visitor.flatten(parts).alias("body"), head.alias("head"),
        F.when(learned, "</s>").otherwise(" [/INST]</s>").alias("tail"), learned.alias("learn"),
        F.transform(F.filter(parts, lambda p: p["type"].isin(*visitor.tokens_per_unit)), visitor.attachment).alias("attachments"),
    )
    chats = turns.select(F.col(conv_col).alias("conv"), turn.alias("t")).groupBy("conv").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    run = lambda text, learn: F.struct(F.length(text).alias("length"), learn.alias("learn"))
    return chats.select(
        F.col("conv").alias(conv_col),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], t["tail"])), "").alias("formatted"),
        F.flatten(F.transform("turns", lambda t: F.array(run(t["head"], F.lit(False)), run(t["body"], t["learn"]), run(t["tail"], F.lit(False))))).alias("mask"),
        F.flatten(F.col("turns.attachments")).alias("attachments"),
    )


_TURN = re.compile(r"<s>((?:\\.|[^\\\n])*)\n(.*?)</s>", re.S)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation; placeholders stay in the text."""
    for role, body in _TURN.findall(formatted):
        role = unescape(role)
        yield role, unescape(body if role == LEARNED_ROLE else body[len("[INST] ") : -len(" [/INST]")])


def read_learned(formatted: str, mask: Iterable) -> Iterator[str]:
    """The unescaped texts under the mask, in order."""
    begin = 0
    for length, learn in mask:
        if learn:
            yield unescape(formatted[begin : begin + length])
        begin += length


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_back(chats: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What a reader finds in formatted conversations: the number of turns, a digest of their roles and
    texts, and the length and digest of the text to learn from. Tells whether a corpus was written whole."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, mask in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = list(read_turns(formatted))
                learned = "".join(read_learned(formatted, [(m["length"], m["learn"]) for m in mask]))
                rows.append((len(turns), _digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), _digest(learned), len(formatted)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names=names)

    send_library(chats.sparkSession)
    kept = chats.select(F.col(conv_col).alias("conv"), "formatted", "mask")
    schema = f"conv {kept.schema['conv'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return kept.mapInArrow(read, schema).withColumnRenamed("conv", conv_col)
