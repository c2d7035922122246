"""Score documents by the cross-entropy difference of two n-gram models.

Both models count bigrams of tokens from one public vocabulary: the target model
those of chosen texts, the background model those of the whole corpus.  A
bigram's probability is mixed from its own and its token's frequency.  The loss
of a token is its negative log-probability; a document's score is the mean of
target loss less background loss, so a lower score is closer to the target.

Every bigram has its own exact count.  As their number grows with the corpus, no
executor holds them all: texts are dealt into blocks, and each block's distinct
bigrams get their counts from the whole corpus.  Those that other blocks have too
come back to the block; of the rest it knows all occurrences itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType
from tokenizers import Tokenizer

from marquee.llm.packing import TokenIds
from marquee.llm.shipping import ship_package
from marquee.session import broadcast_if_small, freeze

UNIGRAMS = 1 << 16
START = UNIGRAMS  # stands before the first token of a text
BLOCK = 1 << 20  # tokens whose distinct bigrams are looked up together
#: How many times a token must have been seen for its bigrams to weigh as much as single tokens.
STRENGTH = 5.0

_TOKENIZERS: dict[str, TokenIds] = {}


def previous(ids: np.ndarray) -> np.ndarray:
    return np.concatenate([[START], ids[:-1]]) if len(ids) else ids


def bigrams(ids: np.ndarray) -> np.ndarray:
    """Every token and the one before it, as one number."""
    return previous(ids) * UNIGRAMS + ids


def worker_tokenizer(name: str, definition: Broadcast) -> TokenIds:
    if name not in _TOKENIZERS:
        _TOKENIZERS[name] = TokenIds(definition.value)
    return _TOKENIZERS[name]


def in_blocks(texts: DataFrame, name: str, definition: Broadcast) -> DataFrame:
    """The token ids of ``texts`` (doc_id, is_target, text) with the number of their block; a text is never split."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from marquee.llm import lmscore

        tokenizer = lmscore.worker_tokenizer(name, definition)
        block, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            encoded, numbers = [], []
            for text in batch.column("text"):
                ids = np.frombuffer(tokenizer.of_text(text.as_py()), "<u4").astype("<u2")
                if filled and filled + len(ids) + 1 > BLOCK:
                    block, filled = block + 1, 0
                filled += len(ids) + 1
                encoded.append(ids.tobytes())
                numbers.append(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("is_target"), pa.array(encoded, pa.binary()), pa.array(numbers, pa.int64())],
                ["doc_id", "is_target", "ids", "block"],
            )

    return texts.mapInArrow(dealt, StructType([
        texts.schema["doc_id"], texts.schema["is_target"], StructField("ids", BinaryType()), StructField("block", LongType()),
    ]))


def tally(texts: list[np.ndarray], chosen: list[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct bigrams of some texts, the place of every token's bigram among them, and their counts.

    The counts have two rows: those in all texts and those in chosen ones.
    """
    found, at = np.unique(np.concatenate([bigrams(ids) for ids in texts]), return_inverse=True)
    wanted = np.repeat(chosen, [len(ids) for ids in texts])
    return found, at, np.stack([np.bincount(part, minlength=len(found)) for part in (at, at[wanted])])


def block_bigrams(blocks: DataFrame) -> DataFrame:
    """(block, bigram, background, target): how often every block has its bigrams, in all and in chosen texts."""

    def counts(block: int, texts: list[np.ndarray], chosen: list[bool]) -> pa.RecordBatch:
        from marquee.llm import lmscore

        found, _, counts = lmscore.tally(texts, chosen)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in (np.full(len(found), block), found, *counts)],
            ["block", "bigram", "background", "target"],
        )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, texts, chosen = None, [], []
        for batch in batches:
            for block, is_target, ids in zip(*(batch.column(c).to_pylist() for c in ("block", "is_target", "ids")), strict=True):
                if block != current and texts:
                    yield counts(current, texts, chosen)
                    texts, chosen = [], []
                current = block
                texts.append(np.frombuffer(ids, "<u2").astype("int64"))
                chosen.append(is_target)
        if texts:
            yield counts(current, texts, chosen)

    return blocks.select("block", "is_target", "ids").mapInArrow(
        counted, "block long, bigram long, background long, target long"
    )


def count_tokens(pairs: DataFrame) -> np.ndarray:
    """How often every token, and the start of a text, occurs: rows background and target."""
    first = F.col("bigram") >= START * UNIGRAMS
    totals = pairs.groupBy((F.col("bigram") % UNIGRAMS).alias("token"), first.alias("first")).agg(
        F.sum("background").alias("background"), F.sum("target").alias("target")
    )
    counts = np.zeros((2, UNIGRAMS + 1))
    for row in totals.toLocalIterator():
        both = (row["background"], row["target"])
        counts[:, row["token"]] += both
        if row["first"]:
            counts[:, START] += both
    return counts


def losses(ids: np.ndarray, pairs: np.ndarray, tokens: np.ndarray, total: float) -> np.ndarray:
    """Each token's loss, in nats, under a model of ``total`` tokens with these counts of bigrams and tokens."""
    alone = (tokens[ids] + 0.5) / (total + 0.5 * UNIGRAMS)
    return -np.log((pairs + STRENGTH * alone) / (tokens[previous(ids)] + STRENGTH))


def cross_entropy_difference(
    docs: DataFrame, targets: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every row of ``docs`` against the documents whose ids are in ``targets``.

    Returns doc_id, n_tokens, target_loss and background_loss (means per token)
    and score, their difference.  Null and empty texts have no losses and the
    score 0.  Ids that ``docs`` lacks, and null ids, have no effect.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as source:
        rules = source.read()
    if Tokenizer.from_str(rules).get_vocab_size() > UNIGRAMS:
        raise ValueError(f"vocabularies of more than {UNIGRAMS:,} tokens are not supported")
    definition = spark.sparkContext.broadcast(rules)
    name = f"{spark.sparkContext.applicationId} {tokenizer_path}"
    wanted = targets.select(F.col(doc_id).alias("_id"), F.lit(True).alias("_chosen")).dropna().distinct()

    wanted = broadcast_if_small(wanted)  # so that texts stay where they are
    texts = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    texts = texts.join(wanted, texts["doc_id"] == wanted["_id"], "left").select(
        "doc_id", F.coalesce("_chosen", F.lit(False)).alias("is_target"), "text"
    )
    blocks = freeze(in_blocks(texts, name, definition))
    pairs = block_bigrams(blocks)
    counted = spark.sparkContext.broadcast(count_tokens(pairs))
    everywhere = Window.partitionBy("bigram")  # a block has a bigram once, so common ones stay small
    totals = [F.sum(c).over(everywhere).alias(c) for c in ("background", "target")]
    shared = pairs.select("block", "bigram", *totals, F.count(F.lit(1)).over(everywhere).alias("blocks")).filter("blocks > 1")

    def scored(texts: pa.Table, shared: pa.Table) -> pa.Table:
        from marquee.llm import lmscore

        tokens = counted.value
        totals = tokens[:, : lmscore.UNIGRAMS].sum(axis=1)
        every = [np.frombuffer(value, "<u2").astype("int64") for value in texts.column("ids").to_pylist()]
        found, at, counts = lmscore.tally(every, texts.column("is_target").to_pylist())
        counts[:, np.searchsorted(found, shared.column("bigram").to_numpy())] = [
            shared.column(c).to_numpy() for c in ("background", "target")
        ]
        rows, start = [], 0
        for ids in every:
            pairs = counts[:, at[start : start + len(ids)]]
            start += len(ids)
            own = [float(lmscore.losses(ids, pairs[i], tokens[i], totals[i]).mean()) if len(ids) else None for i in (1, 0)]
            rows.append((len(ids), *own))
        n_tokens, target, background = zip(*rows, strict=True)
        return pa.table({
            "doc_id": texts.column("doc_id"), "n_tokens": pa.array(n_tokens, pa.int64()),
            "target_loss": pa.array(target, pa.float64()), "background_loss": pa.array(background, pa.float64()),
        })

    result = StructType([
        StructField("doc_id", blocks.schema["doc_id"].dataType), StructField("n_tokens", LongType()),
        StructField("target_loss", DoubleType()), StructField("background_loss", DoubleType()),
    ])
    return (
        blocks.groupBy("block").cogroup(shared.drop("blocks").groupBy("block")).applyInArrow(scored, result)
        .withColumn("score", F.coalesce(F.col("target_loss") - F.col("background_loss"), F.lit(0.0)))
    )
