"""Self-contained title documents for a search site or an export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalogue


def _billing_order(entries: Column) -> Column:
    """Cast entries by ordering, actor and character, NULL last each time."""
    keyed = F.transform(entries, lambda e: F.struct(
        e["ordering"].isNull().alias("a"), e["ordering"].alias("b"), e["actor_id"].alias("c"),
        e["character"].isNull().alias("d"), e["character"].alias("e"), e.alias("entry"),
    ))
    return F.transform(F.array_sort(keyed), lambda k: k["entry"])


def title_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per distinct (id, title, media_type, release_year) with all that belongs to the id.

    genres and alternative_titles are sorted distinct texts; directors and cast have one entry
    per distinct credit of a person who exists, with the person's name.  What is missing is an
    empty list.  Every side table moves once by title id, where its lists are put together; the
    credits of a prolific person are joined to the name before that, in as many tasks as they
    need.  A document holds a title's whole cast, so that must fit one row.
    """
    c = Catalogue(spark, folder)
    names = c.person.groupBy("id").agg(F.min("name").alias("name"))

    def lists(rows: DataFrame, **columns: Column) -> DataFrame:
        return rows.groupBy(F.col("media_id").alias("id")).agg(*(F.collect_set(v).alias(k) for k, v in columns.items()))

    def credited(table: str, person: str) -> DataFrame:
        return c.table(table).join(names, F.col(person) == names["id"])

    documents = (
        c.media.select("id", "title", "media_type", "release_year").distinct()
        .join(lists(c.have_genre, genres=F.col("genre")), "id", "left")
        .join(lists(credited("directed", "director_id"), directors=F.struct(F.col("director_id").alias("id"), "name")), "id", "left")
        .join(lists(credited("play", "actor_id"), cast=F.struct("ordering", "actor_id", "name", "character")), "id", "left")
        .join(lists(c.aka, alternative_titles=F.col("title")), "id", "left")
    )
    in_order = {"genres": F.array_sort, "directors": F.array_sort, "cast": _billing_order, "alternative_titles": F.array_sort}
    return documents.select(
        "id", "title", "media_type", "release_year",
        *(F.coalesce(order(F.col(name)), F.array()).alias(name) for name, order in in_order.items()),
    )
