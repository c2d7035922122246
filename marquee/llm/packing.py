"""Pack documents into fixed-capacity token sequences by harmonic classes.

Piece lengths fall into classes of 1/k of the capacity, k a power of two, and a
sequence of class k is filled with exactly k pieces.  Documents may be cut, so
each is cut into whole sequences and then into one piece for every binary digit
of what remains; every piece fills its slot and no sequence needs padding.
Each task fills its own sequences, without a shuffle or any exchange between
workers.  What is left open in a class at the end of a task (fewer than k
pieces) is closed as shorter sequences whose lengths are powers of two.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shipping import ship_package

# How byte-level vocabularies divide a text before they merge its bytes.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
COLUMNS = [column.split()[0] for column in PIECES.split(", ")]


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The pieces of a byte-level vocabulary as bytes; it writes each byte as one printable character."""
    from tokenizers.pre_tokenizers import ByteLevel

    alphabet = sorted(ByteLevel.alphabet())
    byte_of = {c: ord(c) for c in alphabet if ord(c) < 256}
    others = sorted(set(range(256)) - set(byte_of.values()))
    byte_of |= dict(zip((c for c in alphabet if ord(c) > 255), others, strict=True))
    return {bytes(map(byte_of.__getitem__, piece)): i for piece, i in vocabulary.items()}


class TokenIds:
    """Token ids of texts (little-endian unsigned 32-bit) as the tokenizer's definition gives them.

    Plain byte-level vocabularies whose ids follow their merges are encoded by
    tiktoken, which gives the same ids in a quarter of the time.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.fast = self._fast(json.loads(definition))

    @staticmethod
    def _fast(rules: dict):
        cut, model, added = rules.get("pre_tokenizer") or {}, rules["model"], rules.get("added_tokens", [])
        special = {t["content"]: t["id"] for t in added}
        pieces = {piece: i for piece, i in (model.get("vocab") or {}).items() if piece not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges") or []]
        plain = (
            model.get("type") == "BPE"
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space")
            and not rules.get("normalizer")
            and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
            and len(pieces) == 256 + len(merges)
            and all(pieces.get("".join(m)) == 256 + i for i, m in enumerate(merges))
        )
        if not plain:
            return None
        from tiktoken import Encoding

        return Encoding(
            "byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=byte_ranks(pieces), special_tokens=special
        )

    def of_text(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
            except ValueError:  # a run of white space too long for its pattern
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class Packer:
    """Fills the sequences of one task with pieces (doc id, start, length, document tokens, ids)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def close(self, pieces: list[tuple]) -> list[tuple]:
        """Put pieces of one length into a sequence of their own."""
        sequence = self.next_id
        self.next_id += 1
        return [(*p[:4], sequence, i * p[2], p[4]) for i, p in enumerate(pieces)]

    def add(self, doc_id: int | None, ids: bytes) -> list[tuple]:
        """Cut a document into pieces; return the pieces whose sequences are now full."""
        done, start, total = [], 0, len(ids) // 4
        while start < total:
            length = min(self.capacity, 1 << ((total - start).bit_length() - 1))
            waiting = self.open.setdefault(length, [])
            waiting.append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
            start += length
            if len(waiting) * length == self.capacity:
                done += self.close(self.open.pop(length))
        return done

    def finish(self) -> list[tuple]:
        """Close what is open in runs of a power of two pieces."""
        done = []
        for waiting in self.open.values():
            while waiting:
                run = 1 << (len(waiting).bit_length() - 1)
                done += self.close(waiting[:run])
                waiting = waiting[run:]
        self.open = {}
        return done


_IDS: dict[str, TokenIds] = {}


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise every whole text, end it with ``end_id`` and pack it into sequences.

    One row per piece: its document, the ids before it there, its length, the
    document's token count, its sequence and its offset in it, and its ids as
    little-endian unsigned 32-bit integers (``numpy.frombuffer(ids, "<u4")``).
    Every id is in exactly one piece and a sequence has no gaps.  A null or
    empty text packs as its end token alone; repeated rows are packed each;
    other columns are left out.  ``capacity`` is a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())
    name = f"{spark.sparkContext.applicationId} {tokenizer_path}"
    end = np.array([end_id], "<u4").tobytes()

    def pack_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from marquee.llm import packing

        if name not in packing._IDS:
            packing._IDS[name] = packing.TokenIds(definition.value)
        tokens = packing._IDS[name]
        packer = packing.Packer(capacity, TaskContext.get().partitionId() << 40)

        def rows(done: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(done, columns=COLUMNS).astype({"doc_id": "Int64"})

        for batch in batches:
            yield rows([
                piece
                for key, value in zip(batch["doc_id"], batch["text"], strict=True)
                for piece in packer.add(None if pd.isna(key) else int(key), tokens.of_text(value) + end)
            ])
        yield rows(packer.finish())

    return docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    ).mapInPandas(pack_task, PIECES)
