"""Chat conversations as training text that reads back exactly.

A turn is written as a start mark with its role, its text, and an end mark.  The
format has a deterministic parser.  Every turn is parsed again as soon as it is
written: if its role or text reads back differently, because it holds a mark or
something that looks like an escape, it is written escaped, which always reads
back.  So ordinary text stays as it is and no text can end its turn or open
another one.

An escape puts one backslash into ``<|``, ``<\\|``, ``<n|`` and the like, after the
``<``; reading takes one away.  In a role ``<n|`` stands for a line break.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.shipping import ship_package

START, END = "<|im_start|>", "<|im_end|>"
_PLAIN = re.compile(r"<(\\*n?\|)")
_ESCAPED = re.compile(r"<(\\?)(\\*n?\|)")


def escape(text: str) -> str:
    return _PLAIN.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[0] == "<n|" else "<" + m[2], text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, stop) of every turn; the text stands, escaped, between start and stop."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        stop = formatted.find("<|", at + len(START))
        if not formatted.startswith(START, at) or not at < line < stop or not formatted.startswith(END + "\n", stop):
            raise ValueError(f"no turn at character {at}")
        role, text = formatted[at + len(START) : line], formatted[line + 1 : stop]
        turns.append((unescape(role), unescape(text), line + 1, stop))
        at = stop + len(END) + 1
    return turns


def _reads_back(formatted: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse(formatted)] == [(role, text)]
    except ValueError:
        return False


def format_turn(role: str, text: str) -> str:
    plain = f"{START}{role}\n{text}{END}\n"
    if _reads_back(plain, role, text):
        return plain
    return f"{START}{escape(role).replace('\n', '<n|')}\n{escape(text)}{END}\n"


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and where the assistant's texts stand in it."""
    formatted = "".join(format_turn(role, text) for role, text in turns)
    found = parse(formatted)
    if [turn[:2] for turn in found] != turns:
        raise ValueError("a conversation doesn't read back as it was written")
    return formatted, [(start, stop) for role, _, start, stop in found if role == "assistant"]


def _formatted(spark: SparkSession, turns: Column) -> Column:
    ship_package(spark)

    @pandas_udf("formatted string, loss array<struct<start:int,stop:int>>")
    def made(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from marquee.llm import chat

        for conversations in batches:
            rows = [chat.format_turns([(t["role"], t["text"]) for t in turns]) for turns in conversations]
            yield pd.DataFrame(
                [(text, [{"start": a, "stop": b} for a, b in loss]) for text, loss in rows], columns=["formatted", "loss"]
            )

    return made(turns)


def format_conversations(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss, the spans of the assistant's texts.

    Spans count characters from 0 and leave out the end mark.  Turns come in the order of
    ``turn``, null first; rows of one turn by role, then text.  Repeated rows are turns of
    their own.  A null role or text is empty.  Rows with a null conversation id form one
    conversation.  Other columns are left out.  A conversation becomes one text, so all its
    turns must fit one row.
    """
    turns = rows.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.select("conv_id", _formatted(rows.sparkSession, F.col("turns")).alias("f")).select("conv_id", "f.*")


def digests(spark: SparkSession, formatted: Column, loss: Column) -> Column:
    """What a formatted conversation holds, read back from it alone.

    A struct of n_turns, turns_sha256 (role, line break, text, line break per turn),
    loss_chars and loss_sha256 (the texts inside the loss spans, unescaped).
    """
    ship_package(spark)

    @pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        from marquee.llm import chat

        for texts, spans in batches:
            rows = []
            for text, loss in zip(texts, spans, strict=True):
                turns = chat.parse(text)
                said = "".join(f"{role}\n{body}\n" for role, body, _, _ in turns)
                learnt = "".join(chat.unescape(text[span["start"] : span["stop"]]) for span in loss)
                rows.append((len(turns), sha256(said.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return read(formatted, loss)
