"""Token counts by heap-driven byte-pair merging.

A text is cut into words at its spaces, which no vocabulary piece crosses.
Each word starts as a linked list of characters; the adjacent pair whose joined
piece ranks lowest (the first of equals) is merged again and again until no
pair is a piece.  The count is the initial symbols minus the merges; no token
ids are made.  A character outside the vocabulary counts one token per UTF-8
byte (byte fallback).

Words repeat, so every Python worker remembers the counts of the words it has
seen, up to ``MEMORY`` words of at most ``LONG_WORD`` characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.shipping import ship_package

SPACE = "▁"
MEMORY = 600_000
LONG_WORD = 48
_WORD = re.compile(" +[^ ]*")


def read_ranks(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece byte-pair model with their merge ranks (low merges first)."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as source:
        model.ParseFromString(source.read())
    trainer, rules = model.trainer_spec, model.normalizer_spec
    ordinary = [p for p in model.pieces if p.type == p.NORMAL]
    if trainer.model_type != trainer.BPE or not trainer.byte_fallback:
        raise ValueError(f"{path} is not a byte-pair model with byte fallback")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{path} normalises texts in a way that is not supported")
    if any(p.type == p.USER_DEFINED for p in model.pieces) or any(
        SPACE in p.piece.lstrip(SPACE) for p in ordinary
    ):
        raise ValueError(f"{path} has pieces that cross words")
    return {p.piece: -p.score for p in ordinary}


def merged_count(word: str, ranks: dict[str, float]) -> int:
    """Tokens of one word (white space written as ``SPACE``)."""
    symbols = list(word)
    n = len(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    rank_of = ranks.get
    heap = []
    for i in range(n - 1):
        pair = symbols[i] + symbols[i + 1]
        rank = rank_of(pair)
        if rank is not None:
            heap.append((rank, i, pair))
    heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if not symbols[i] or j >= n or len(symbols[i]) + len(symbols[j]) != len(pair):
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = pair, ""
        merges += 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            longer = pair + symbols[k]
            rank = rank_of(longer)
            if rank is not None:
                heappush(heap, (rank, i, longer))
        h = before[i]
        if h >= 0:
            longer = symbols[h] + pair
            rank = rank_of(longer)
            if rank is not None:
                heappush(heap, (rank, h, longer))
    extra = sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s > "\x7f" and s not in ranks)
    return n - merges + extra


class WordCounts(dict):
    """Token counts of words, each worked out when first asked for."""

    def __init__(self, ranks: dict[str, float], memory: int = MEMORY):
        super().__init__()
        self.ranks, self.memory = ranks, memory

    def __missing__(self, word: str) -> int:
        count = merged_count(SPACE + word.replace(" ", SPACE), self.ranks)
        if len(word) <= LONG_WORD:
            if len(self) >= self.memory:
                self.clear()
            self[word] = count
        return count

    def of_text(self, text: str | None) -> int:
        """Tokens of a whole text; a null or empty text has none."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [w[1:] for w in _WORD.findall(" " + text)]
        else:
            words = text.split(" ")
        return sum(map(self.__getitem__, words))


_COUNTS: dict[str, WordCounts] = {}


def token_count(spark: SparkSession, text: Column, model_path: str) -> Column:
    """The number of tokens of ``text`` (long) under the model at ``model_path``.

    The driver reads the model and sends it to the workers, so executors need
    no copy of the file.  Null and empty texts count 0.
    """
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(model_path))
    name = f"{spark.sparkContext.applicationId} {model_path}"

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from marquee.llm import tokens

        if name not in tokens._COUNTS:
            tokens._COUNTS[name] = tokens.WordCounts(ranks.value)
        counts = tokens._COUNTS[name]
        for texts in batches:
            yield pd.Series([counts.of_text(t) for t in texts], dtype="int64")

    return count(text)


def with_token_counts(
    docs: DataFrame, model_path: str, text: str = "text", limit: int = 4096
) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Every row of ``docs`` is kept, repeated rows too; a null text counts as
    empty.  Columns of these names in ``docs`` are replaced.
    """
    counted = docs.withColumn("n_tokens", token_count(docs.sparkSession, docs[text], model_path))
    return counted.withColumn(
        "n_bytes", F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
