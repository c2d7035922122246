"""Per-row expressions over whole tables: labels, dates, decades and hours.

All of these are projections of built-in column functions, so they run
inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.catalog import Catalogue
from marquee.functions.dates import (
    age_in_days,
    parse_date_style,
    to_char,
    years_before,
)
from marquee.functions.text import loose_label, strict_label, title_year

AS_OF = dt.date(2027, 1, 1)


def media_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``TITLE (year)`` labels for every media row."""
    m = Catalogue(spark, folder).media
    return m.select("id", title_year(F.col("title"), F.col("release_year")).alias("label"))


def media_decade_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Decade by truncating division (1984 gives 198) and duration in hours."""
    m = Catalogue(spark, folder).media
    hours = F.round(F.col("duration_mn").cast("decimal(20,0)") / F.lit(60).cast("decimal(2,0)"), 6)
    return m.select(
        "id",
        "release_year",
        F.expr("cast(release_year div 10 as int)").alias("decade"),
        "duration_mn",
        hours.cast(T.DecimalType(16, 6)).alias("hours"),
    )


def birthdate_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """Birth dates written out in lower-case English and in French."""
    p = Catalogue(spark, folder).person
    d = F.col("birthdate")
    return p.select(
        "id",
        "birthdate",
        to_char(d, "FMday DD FMmonth YYYY").alias("text_en"),
        to_char(d, "TMday DD TMmonth YYYY", "fr").alias("text_fr"),
    )


def parse_birthdate_frame(texts: DataFrame, style: str = "DMY") -> DataFrame:
    """Parse a ``(id, text)`` frame of written dates under a date style."""
    return texts.select("id", parse_date_style(F.col("text"), style).alias("birthdate"))


def person_age_days(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Age in whole days at a fixed date."""
    p = Catalogue(spark, folder).person
    return p.select("id", "name", "birthdate", age_in_days(F.col("birthdate"), as_of).alias("age_days"))


def recent_movies(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, years: int = 10) -> DataFrame:
    """Films less than ``years`` old at ``as_of``, judged by release year."""
    m = Catalogue(spark, folder).media
    return m.filter((F.col("media_type") == "movie") & (F.col("release_year") > as_of.year - years))


def born_years_ago(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, years: int = 50) -> DataFrame:
    """People born at least ``years`` calendar years before ``as_of``."""
    p = Catalogue(spark, folder).person
    cutoff = years_before(as_of, years)
    return p.filter(F.col("birthdate") <= cutoff).select("id", "name", "birthdate", cutoff.alias("cutoff"))


def births_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """People and rows per year and month of birth."""
    p = Catalogue(spark, folder).person.filter(F.col("birthdate").isNotNull())
    return p.groupBy(
        F.year("birthdate").alias("birth_year"), F.month("birthdate").alias("birth_month")
    ).agg(F.count_distinct("id").alias("n_people"), F.count(F.lit(1)).alias("n_rows"))


def person_display_name(spark: SparkSession, folder: str) -> DataFrame:
    """``name (birth_year)`` built strictly and skipping missing parts."""
    p = Catalogue(spark, folder).person
    return p.select(
        "id",
        strict_label(F.col("name"), F.col("birth_year")).alias("strict_label"),
        loose_label(F.col("name"), F.col("birth_year")).alias("loose_label"),
    )


def person_exists(
    spark: SparkSession, folder: str, names: Sequence[str | None] = ("Veminel Wynissto", "Nobody Here", "unny garash")
) -> DataFrame:
    """Per listed name: how many people carry exactly that name, and whether any."""
    listed = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")
    p = Catalogue(spark, folder).person
    counts = p.join(listed.filter(F.col("name").isNotNull()), "name", "left_semi").groupBy("name").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = listed.join(counts, listed["name"].eqNullSafe(counts["name"]), "left").select(
        listed["name"], F.coalesce(counts["n"], F.lit(0)).cast("bigint").alias("n_matches")
    )
    return joined.withColumn("found", F.col("n_matches") > 0)


MEDIA_LABELS_SQL = "select id, upper(title) || ' (' || release_year || ')' as label from media"
MEDIA_DECADE_HOURS_SQL = """select id, release_year, (release_year // 10)::int as decade, duration_mn,
 round(duration_mn::decimal(20,0) / 60, 6)::decimal(16,6) as hours from media"""
PERSON_AGE_DAYS_SQL = "select id, name, birthdate, (date '2027-01-01' - birthdate)::int as age_days from person"
RECENT_MOVIES_SQL = "select * from media where media_type = 'movie' and release_year > 2017"
BORN_YEARS_AGO_SQL = """select id, name, birthdate, (date '2027-01-01' - interval 50 year)::date as cutoff
 from person where birthdate <= (date '2027-01-01' - interval 50 year)::date"""
BIRTHS_BY_YEAR_MONTH_SQL = """select year(birthdate)::int as birth_year, month(birthdate)::int as birth_month,
 count(distinct id) as n_people, count(*) as n_rows from person where birthdate is not null group by 1, 2"""
PERSON_DISPLAY_NAME_SQL = """select id, name || ' (' || birth_year || ')' as strict_label,
 coalesce(name, '') || ' (' || coalesce(birth_year::varchar, '') || ')' as loose_label from person"""
PERSON_EXISTS_SQL = """select l.name, (select count(*) from person p where p.name = l.name) as n_matches,
 (select count(*) from person p where p.name = l.name) > 0 as found
 from (values ('Veminel Wynissto'), ('Nobody Here'), ('unny garash')) l(name)"""
BIRTHDATE_FORMATTED_SQL = """select id, birthdate, lower(strftime(birthdate, '%A %d %B %Y')) as text_en,
 ['dimanche','lundi','mardi','mercredi','jeudi','vendredi','samedi'][dayofweek(birthdate) + 1] || ' ' ||
 strftime(birthdate, '%d') || ' ' ||
 ['janvier','février','mars','avril','mai','juin','juillet','août','septembre','octobre','novembre','décembre'][month(birthdate)]
 || ' ' || strftime(birthdate, '%Y') as text_fr from person"""
