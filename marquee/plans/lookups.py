"""Lookups and filters on people and titles, and the movie view.

Every filter here is a plain column predicate, so Catalyst pushes equality,
range, NULL and prefix tests into the Parquet scan (row groups whose
statistics cannot match are skipped) and prunes unread columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalogue
from marquee.functions.text import casefold_equals, regex_search, starts_with, wildcard_match
from marquee.operators.ranking import top_k, value_ranks
from marquee.operators.relational import number_within_groups
from marquee.plans.films import DEFAULT_NAMES

MOVIE_VIEW = "v_movie"


def media_by_type(spark: SparkSession, folder: str, media_type: str = "movie") -> DataFrame:
    """Media rows of one exact type."""
    return Catalogue(spark, folder).media.filter(F.col("media_type") == media_type)


def media_by_year_range(spark: SparkSession, folder: str, first: int = 1970, last: int = 1979) -> DataFrame:
    """Media rows released between two years, both included."""
    return Catalogue(spark, folder).media.filter(F.col("release_year").between(first, last))


def person_name_prefix(spark: SparkSession, folder: str, prefix: str = "Sa") -> DataFrame:
    """People whose name starts with ``prefix``, case-sensitively."""
    return Catalogue(spark, folder).person.filter(starts_with(F.col("name"), prefix))


def person_name_ilike(spark: SparkSession, folder: str, text: str = "VEMINEL wynissto") -> DataFrame:
    """People whose whole name equals ``text`` when case is ignored."""
    return Catalogue(spark, folder).person.filter(casefold_equals(F.col("name"), text))


def person_name_regex(spark: SparkSession, folder: str, pattern: str = "^Sa[a-z]+ K|garash$") -> DataFrame:
    """People whose name holds a match of a case-sensitive regular expression."""
    return Catalogue(spark, folder).person.filter(regex_search(F.col("name"), pattern))


def title_regex_ci(spark: SparkSession, folder: str, pattern: str = "^star( wars?| in)") -> DataFrame:
    """Media whose title matches a case-insensitive regular expression."""
    return Catalogue(spark, folder).media.filter(regex_search(F.col("title"), pattern, ignore_case=True))


def person_lookup_casefold(
    spark: SparkSession, folder: str, names: Sequence[str] = DEFAULT_NAMES
) -> DataFrame:
    """People whose lower-cased name is one of ``names``."""
    wanted = sorted({n for n in names if n is not None})
    return Catalogue(spark, folder).person.filter(F.lower("name").isin(wanted))


def people_missing_birthdate(spark: SparkSession, folder: str, year: int = 1950) -> DataFrame:
    """People with a birth year before ``year`` but no birth date (and a sane death year)."""
    p = Catalogue(spark, folder).person
    rule = (
        F.col("birthdate").isNull()
        & F.col("birth_year").isNotNull()
        & (F.col("birth_year") < year)
        & ~(F.col("death_year").isNotNull() & (F.col("death_year") < F.col("birth_year")))
    )
    return p.filter(rule)


def movie_view_frame(media: DataFrame) -> DataFrame:
    return media.filter(F.col("media_type") == "movie").select(
        "id", "title", "original_title", F.col("release_year").alias("year"), "duration_mn", "media_type"
    )


def movie_view(spark: SparkSession, folder: str) -> DataFrame:
    """The movie view: media of type ``movie`` with ``release_year`` as ``year``.

    It is also registered as the temporary view ``v_movie``; as a view it
    re-reads the table on every query, so it always shows current rows.
    """
    view = movie_view_frame(Catalogue(spark, folder).media)
    view.createOrReplaceTempView(MOVIE_VIEW)
    return spark.table(MOVIE_VIEW)


def movies_title_like(spark: SparkSession, folder: str, pattern: str = "%House%") -> DataFrame:
    """Movies whose whole title fits a pattern with the wildcards ``%`` and ``_``."""
    return movie_view(spark, folder).filter(wildcard_match(F.col("title"), pattern))


def distinct_media_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct media type text, NULL included, with its row count."""
    return Catalogue(spark, folder).media.groupBy("media_type").agg(F.count(F.lit(1)).alias("n_rows"))


def check_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Media rows breaking the year rule (release year before 1850); NULL passes."""
    return Catalogue(spark, folder).media.filter(~(F.col("release_year") >= 1850))


def longest_media_top_k(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k longest titles by duration."""
    m = Catalogue(spark, folder).media.filter(F.col("duration_mn").isNotNull())
    best = top_k(m, [F.col("duration_mn").desc(), F.col("id"), F.col("title").asc_nulls_last()], k)
    return best.select("position", "duration_mn", "id", "title", "media_type")


def rank_duration_in_type(spark: SparkSession, folder: str) -> DataFrame:
    """Number titles within each media type from longest to shortest.

    A window partitioned by type would put a dominant type (episodes) into a
    single task; :func:`number_within_groups` numbers along one range-bucketed
    global order instead.
    """
    m = Catalogue(spark, folder).media.filter(
        F.col("media_type").isNotNull() & F.col("duration_mn").isNotNull()
    ).select("media_type", "duration_mn", "id")
    ranked = number_within_groups(m, ["media_type"], [F.col("duration_mn").desc(), F.col("id")], "rn")
    return ranked.select("media_type", "rn", "duration_mn", "id")


def person_names_collated(spark: SparkSession, folder: str, collation: str = "UNICODE") -> DataFrame:
    """Distinct names ranked by linguistic collation instead of code points.

    Names are grouped by their collation key, so canonically equivalent
    spellings form one class and share a position; classes are ranked with
    their sizes as weights, and the rank joins back on the same key.
    """
    names = Catalogue(spark, folder).person.filter(F.col("name").isNotNull()).select("name").distinct()
    keyed = names.select("name", F.collate("name", collation).alias("__key"))
    ranks = value_ranks(keyed, F.col("__key"), key="__key")
    return keyed.join(ranks, "__key").select("name", F.col("rank_min").alias("position"))


MEDIA_BY_TYPE_SQL = "select * from media where media_type = 'movie'"
MEDIA_BY_YEAR_RANGE_SQL = "select * from media where release_year between 1970 and 1979"
PERSON_NAME_PREFIX_SQL = "select * from person where starts_with(name, 'Sa')"
PERSON_NAME_ILIKE_SQL = "select * from person where lower(name) = lower('VEMINEL wynissto')"
PERSON_NAME_REGEX_SQL = "select * from person where regexp_matches(name, '^Sa[a-z]+ K|garash$')"
PERSON_LOOKUP_CASEFOLD_SQL = """select * from person where lower(name) in
 ('nelgał wynel','veminel wynissto','saan kabelroan','holuis lukemoror','unny garash')"""
PEOPLE_MISSING_BIRTHDATE_SQL = """select * from person where birthdate is null and birth_year is not null
 and birth_year < 1950 and not (death_year is not null and death_year < birth_year)"""
MOVIE_VIEW_SQL = """select id, title, original_title, release_year as year, duration_mn, media_type
 from media where media_type = 'movie'"""
MOVIES_TITLE_LIKE_SQL = """
select id, title, original_title, release_year as year, duration_mn, media_type from media
where media_type = 'movie' and title like '%House%'
"""
DISTINCT_MEDIA_TYPES_SQL = "select media_type, count(*) as n_rows from media group by media_type"
CHECK_RELEASE_YEAR_SQL = "select * from media where release_year < 1850"
