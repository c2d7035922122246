"""The operators applied to the tables of one folder, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    divergence,
    extraction,
    fertility,
    lmscore,
    mixing,
    neardup,
    packing,
    quality,
    substrings,
    tokens,
    topk,
)
from marquee.session import freeze


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(
    spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model", vocabularies: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 4,096 tokens."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    counted = tokens.with_token_counts(docs, _vocabulary(model, vocabularies))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json", vocabularies: str | None = None
) -> DataFrame:
    """Every piece of every document in sequences of at most 1,024 tokens."""
    pieces = packing.pack(_read(spark, folder, "documents"), _vocabulary(tokenizer, vocabularies))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture takes of every document."""
    docs = _read(spark, folder, "documents")
    sized = freeze(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    taken = mixing.with_copies(sized, mixing.mixing_plan(sized))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def fertility_filter(
    spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model", vocabularies: str | None = None
) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the rules keep it."""
    docs = _read(spark, folder, "documents")
    return fertility.fertility_rules(docs, _vocabulary(model, vocabularies)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_tokens", "chars_per_token", "byte_share", "entropy",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _read(spark, folder, "labels").filter(~held_out)
    rules = quality.fit_rules(docs, labels)
    return quality.with_score(docs, rules).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, folder: str, size: int = 2, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document, by runs of ``size`` words."""
    return neardup.near_duplicates(_read(spark, folder, "documents"), size, percent)


def repeated_passages(spark: SparkSession, folder: str, length: int = 100) -> DataFrame:
    """What is left of every document without the strings of ``length`` bytes that occur earlier."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    cleaned = substrings.remove_repeats(docs, length)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = extraction.with_main_text(_read(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every ``every``-th vector with all others, in 1/256 steps."""
    vectors = _read(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"), "embedding"
    )
    whole = vectors.filter(topk.is_finite(F.col("embedding"))).drop("embedding")
    return topk.top_k(whole, whole.filter(F.col("vec_id") % every == 0), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def language_model_scores(
    spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json", vocabularies: str | None = None
) -> DataFrame:
    """How much closer every document is to the well-rated ones than to the corpus (lower is closer)."""
    labels = _read(spark, folder, "labels")
    return lmscore.cross_entropy_difference(
        _read(spark, folder, "documents"), labels.filter("quality = 1 and toxic = 0"), _vocabulary(tokenizer, vocabularies)
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of every language differ from each other, and the terms they overuse."""
    return divergence.source_divergence(_read(spark, folder, "documents"))
