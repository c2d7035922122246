"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder): the documents that the stage before
kept, and the folder with the other tables.  :func:`run` writes what a stage
returns as Parquet under the cluster's shared folder and reads it again for the
next one, so a lost executor never costs more than the stage at hand.

Documents keep all their columns up to the last stage, whatever their names.  Null
texts count as empty ones.  Repeated rows are one document from the second stage on,
but different texts under one id stay documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import mixing, neardup, packing, quality, substrings
from marquee.session import broadcast_if_small, scratch_dir

#: Documents scored below this are rejected.
LEAST_QUALITY = 0.3


def _beside(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns out of the way in ``rest``."""
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_given"), *others).alias("rest"))


def _restored(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    kept = {c: F.col(c) if c in ("doc_id", "text") else F.col("rest")[c] for c in columns} | changed
    return docs.select(*(kept[c].alias(c) for c in columns))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    texts = _beside(docs)
    scored = quality.with_score(texts, quality.fit_rules(texts, labels))
    return _restored(scored.filter(F.col("score") >= LEAST_QUALITY), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates, that of the least id; documents without an id all stay."""
    text = F.coalesce("text", F.lit(""))
    named = _beside(docs).withColumn("row", F.concat(F.unhex(F.lpad(F.hex("doc_id"), 16, "0")), F.unhex(F.md5(text))))
    known = named.filter("doc_id is not null")
    found = neardup.near_duplicates(known, doc_id="row").groupBy(F.col("doc_id").alias("row")).agg(
        F.count(F.lit(1)).alias("copies"), F.first("kept").alias("kept")
    )
    # Most documents stay as they are; where the others are few, no text has to move.
    others = broadcast_if_small(found.filter("copies > 1 or not kept"))
    repeated = known.join(others.filter("kept").select("row"), "row", "left_semi").dropDuplicates(["row"])
    chosen = known.join(others, "row", "left_anti").unionByName(repeated)
    return _restored(chosen.unionByName(named.filter("doc_id is null")), docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur earlier; what has no text left goes.

    Different texts that share one id stay whole.
    """
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    named = _beside(docs).join(broadcast_if_small(shared), "doc_id", "left")
    cleaned = substrings.remove_repeats(named.withColumn("own", F.when(F.col("rows").isNull(), F.col("doc_id"))), doc_id="own")
    cut = F.size("spans") > 0
    text = F.when(cut, substrings.as_text(F.col("kept"))).otherwise(F.col("text"))
    cleaned = cleaned.withColumn("text", text).filter(~cut | (F.trim("text") != ""))
    size = F.when(cut, F.char_length("text").cast("long")).otherwise(F.col("rest")["n_chars"])
    return _restored(cleaned, docs.columns, n_chars=size)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned until their sources have the target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", remove_repeated_passages),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
