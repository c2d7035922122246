"""Find the same title or person under different spellings and ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import CATALOGUE_NAMES, Catalogue, table_files
from marquee.operators.publish import publish_together
from marquee.session import broadcast_if_small, freeze, scratch_dir


def name_key(text: Column) -> Column:
    """What two spellings of one name share: lower case, composed accents, single spaces and none at the ends.

    Accents and punctuation matter.  Only text beyond ASCII goes through Python.
    """

    @F.pandas_udf("string")
    def composed(values: pd.Series) -> pd.Series:
        return values.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")

    lowered = F.lower(text)
    beyond_ascii = F.when(lowered.rlike(r"[^\x00-\x7F]"), lowered)
    return F.trim(F.regexp_replace(F.coalesce(composed(beyond_ascii), lowered), r"[ \t\r\n]+", " "))


def link_titles(spark: SparkSession, folder: str, wanted: DataFrame, root: str | None = None) -> DataFrame:
    """Find the catalogue id of every film of ``wanted`` (title, year) under any of its titles.

    One row per distinct entry: how many ids have the entry's year and one of whose titles is the
    entry's, and the id if it is the only one.  An entry without title or year fits nothing.
    ``root`` then holds every fitting id of the entries with several (title, year, media_id).
    """
    c = Catalogue(spark, folder)
    year = F.col("release_year").cast("int").alias("year")
    own = c.media.select("id", year, F.explode(F.array("title", "original_title")).alias("name"))
    others = c.aka.select(F.col("media_id").alias("id"), F.col("title").alias("name")).distinct()
    others = others.join(c.media.select("id", year).distinct(), "id").select("id", "year", "name")
    named = own.union(others).filter("name is not null and year is not null and id is not null")
    named = freeze(named.select("id", "year", name_key(F.col("name")).alias("key")).distinct())
    fits = named.groupBy("key", "year").agg(F.count(F.lit(1)).alias("found"), F.min("id").alias("first"))
    entries = freeze(wanted.select("title", F.col("year").cast("int").alias("year")).distinct().withColumn("key", name_key(F.col("title"))))
    linked = freeze(entries.join(fits, ["key", "year"], "left").select(
        "title", "year", "key", F.coalesce("found", F.lit(0)).cast("bigint").alias("titles_found"),
        F.when(F.col("found") == 1, F.col("first")).alias("media_id"),
    ))
    unclear = linked.filter("titles_found > 1").select("title", "year", "key")
    choices = unclear.join(named, ["key", "year"]).select("title", "year", F.col("id").alias("media_id"))
    publish_together(spark, root or scratch_dir(spark, "linked-titles"), {"choices": choices})
    return linked.drop("key")


LINK_TITLES_SQL = r"""
with names as (select id, release_year as year, unnest([title, original_title]) as name from media
               union all select m.id, m.release_year, a.title from media m join aka a on a.media_id = m.id),
named as (select distinct id, year, trim(regexp_replace(nfc_normalize(lower(name)), '[ \t\r\n]+', ' ', 'g'), ' ') as key
          from names where name is not null and year is not null)
select w.title, w.year, count(n.id) as titles_found, case when count(n.id) = 1 then min(n.id) end as media_id
from wanted w left join named n
  on n.year = w.year and n.key = trim(regexp_replace(nfc_normalize(lower(w.title)), '[ \t\r\n]+', ' ', 'g'), ' ')
group by w.title, w.year
"""


def replaced_people(person: DataFrame) -> DataFrame:
    """(person_id, kept_id): the ids of people who also have a smaller one.

    People are the same if their names are spelling variants and their birth dates equal; a missing
    one equals nothing.  Ids that stand on several different rows take no part.
    """
    rows = person.filter("id is not null").distinct()
    unclear = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    known = rows.filter("name is not null and birthdate is not null").join(broadcast_if_small(unclear), "id", "left_anti")
    known = freeze(known.select("id", "birthdate", name_key(F.col("name")).alias("key")))
    several = known.groupBy("key", "birthdate").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return known.join(several, ["key", "birthdate"]).filter("id <> kept_id").select(F.col("id").alias("person_id"), "kept_id")


#: The columns that name a person, and whether a row may stand in the table more than once.
PERSON_COLUMNS = {
    "play": ("actor_id", True), "directed": ("director_id", False),
    "known_for": ("person_id", False), "have_profession": ("person_id", False),
}


def merge_people(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Give people with several ids the least of them, in all tables that refer to people.

    One row per id given up, with the id that replaces it and the acting and directing credits that
    move.  ``root`` then holds the whole catalogue; its five changed tables are published together.
    """
    c = Catalogue(spark, folder)
    replaced = broadcast_if_small(replaced_people(c.person))
    frames = {"person": c.person.join(replaced, F.col("id") == F.col("person_id"), "left_anti")}
    for name, (column, repeats) in PERSON_COLUMNS.items():
        table = c.table(name)
        moved = table.join(replaced.select(F.col("person_id").alias("_old"), "kept_id"), F.col(column) == F.col("_old"), "left")
        moved = moved.withColumn(column, F.coalesce("kept_id", column)).select(table.columns)
        frames[name] = moved if repeats else moved.distinct()
    credits = c.play.select(F.col("actor_id").alias("person_id")).unionAll(c.directed.select("director_id"))
    credits = credits.join(replaced, "person_id", "left_semi").groupBy("person_id").agg(F.count(F.lit(1)).alias("credits"))
    report = freeze(replaced.join(credits, "person_id", "left").select("person_id", "kept_id", F.coalesce("credits", F.lit(0)).alias("credits")))
    others = {name: table_files(spark, folder, name) for name in CATALOGUE_NAMES if name not in frames}
    publish_together(spark, root or scratch_dir(spark, "merged-people"), frames, others)
    return report


MERGE_PEOPLE_SQL = r"""
with p as (select distinct * from person), s as (
  select id, birthdate, trim(regexp_replace(nfc_normalize(lower(name)), '[ \t\r\n]+', ' ', 'g'), ' ') as key
  from p where id in (select id from p group by id having count(*) = 1) and name is not null and birthdate is not null),
m as (select id, min(id) over (partition by key, birthdate) as kept_id from s),
c as (select actor_id as id from play union all select director_id from directed)
select m.id as person_id, m.kept_id, (select count(*) from c where c.id = m.id) as credits from m where m.id <> m.kept_id
"""
