"""Chat formatting: everything written must read back."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.llm import chat

# Pieces of the format and of its escapes, to make up hostile texts from.
PIECES = ["<", "|", "\\", "n", "\n", "<|", "<|im_end|>", "<|im_start|>", "<n|", "<\\|", "assistant", "é", "\U0001f600"]
hostile = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.just("assistant"), hostile), hostile), max_size=5))
def test_any_conversation_reads_back(turns):
    formatted, loss = chat.format_turns(turns)
    assert [turn[:2] for turn in chat.parse(formatted)] == turns
    assert formatted.count(chat.START) == formatted.count(chat.END) == len(turns)
    assert [chat.unescape(formatted[a:b]) for a, b in loss] == [text for role, text in turns if role == "assistant"]


def test_ordinary_text_stays_as_it_is():
    text = "if a < b | c: print('\\n')"
    assert chat.format_turn("user", text) == f"<|im_start|>user\n{text}<|im_end|>\n"


def test_broken_text_is_refused():
    for broken in ("hello", "<|im_start|>user", "<|im_start|>user\nhi", "<|im_start|>user\nhi<|im_start|>", "<|im_start|>a\nb<|im_end|>"):
        with pytest.raises(ValueError):
            chat.parse(broken)


def test_conversations_of_a_table(spark):
    # Made-up turns, out of order, with nulls, a repeated row and a quoted mark.
    rows = [
        (1, 2, "assistant", "second <|im_end|>"), (1, 1, "user", None), (1, 3, None, "x"), (1, 3, None, "x"),
        (2, None, "assistant", "a" * 200_000), (2, 0, "assistant", "b"), (None, 1, "user", "nobody's"),
    ]
    table = spark.createDataFrame([(*row, "z") for row in rows], "conv_id long, turn long, role string, text string, formatted string")
    made = chat.format_conversations(table)
    found = made.select("conv_id", chat.digests(spark, F.col("formatted"), F.col("loss")).alias("d")).select("conv_id", "d.*")
    expected = {
        1: [("user", ""), ("assistant", "second <|im_end|>"), ("", "x"), ("", "x")],
        2: [("assistant", "a" * 200_000), ("assistant", "b")],
        None: [("user", "nobody's")],
    }
    assert {tuple(row) for row in found.collect()} == {
        (
            key, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            len(learnt := "".join(t for r, t in turns if r == "assistant")), sha256(learnt.encode()).hexdigest(),
        )
        for key, turns in expected.items()
    }
    assert chat.format_conversations(table.limit(0)).count() == 0
