"""Title and name search: vectors, stemmed full-text search and trigram indexes."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalogue
from marquee.operators.publish import current_entry, reuse_or_build, source_fingerprint
from marquee.operators.search import (
    analyse_query,
    lexemes,
    match_all,
    postings,
    substring_search,
    trigram_postings,
    vectors,
)
from marquee.session import store_dir

DEFAULT_QUERY = "the last star wars"
DEFAULT_NEEDLE = "garash"


def _titles(spark: SparkSession, folder: str) -> DataFrame:
    media = Catalogue(spark, folder).media
    return media.filter(F.col("title").isNotNull()).select("id", "title").distinct()


def title_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """English text-search vector of every distinct (id, title)."""
    return vectors(_titles(spark, folder), ["id", "title"], "title")


def title_text_search(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Titles whose lexemes include every lexeme of a plain-text query (full scan)."""
    terms = analyse_query(spark, query)
    if not terms:
        return _titles(spark, folder).limit(0)
    # Only occurrences of the query's lexemes matter: filter before grouping.
    hits = lexemes(_titles(spark, folder), "title").filter(F.col("lexeme").isin(terms))
    return match_all(hits, ["id", "title"], terms)


def build_title_index(spark: SparkSession, folder: str, index_root: str) -> DataFrame:
    """Write the title postings, clustered by lexeme, as a published table.

    The entry records the media files it was built from (path, size and
    modification time); building again over unchanged files reuses it, and
    a changed table triggers a rebuild.
    """
    media = Catalogue(spark, folder).media

    def build() -> DataFrame:
        post = postings(_titles(spark, folder), ["id", "title"], "title").select("lexeme", "id", "title", "positions")
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return post.repartitionByRange(n, "lexeme", "id").sortWithinPartitions("lexeme", "id")

    return reuse_or_build(spark, index_root, media, build)


def _index_home(spark: SparkSession, purpose: str, source: DataFrame) -> str:
    return store_dir(spark, purpose, json.dumps(source_fingerprint(source)))


def title_search_index(spark: SparkSession, folder: str, index_root: str | None = None) -> DataFrame:
    """The inverted index of title lexemes, one posting per lexeme and title.

    Without ``index_root`` the index lives in a folder named after the media
    files it indexes, so building it again over the same files reuses it.
    """
    root = index_root or _index_home(spark, "title-index", Catalogue(spark, folder).media)
    return build_title_index(spark, folder, root)


def search_title_index(spark: SparkSession, index: DataFrame, query: str) -> DataFrame:
    """Answer a plain-text search from the postings table."""
    return match_all(index, ["id", "title"], analyse_query(spark, query))


def index_source(spark: SparkSession, index_root: str) -> list | None:
    entry = current_entry(spark, index_root)
    return None if entry is None else entry.get("source")


def trigram_name_search(
    spark: SparkSession, folder: str, needle: str = DEFAULT_NEEDLE, index_root: str | None = None
) -> DataFrame:
    """Case-insensitive substring search on names through a trigram postings table."""
    people = Catalogue(spark, folder).person.filter(F.col("name").isNotNull()).select("id", "name").distinct()
    root = index_root or _index_home(spark, "name-trigrams", Catalogue(spark, folder).person)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    post = reuse_or_build(
        spark,
        root,
        Catalogue(spark, folder).person,
        lambda: trigram_postings(people, ["id", "name"], "name").repartitionByRange(n, "trigram", "id").sortWithinPartitions("trigram", "id"),
    )
    return substring_search(people, post, ["id", "name"], "name", needle)


TRIGRAM_NAME_SEARCH_SQL = """select distinct id, name from person
 where name is not null and contains(lower(name), lower('garash'))"""
