"""Genre labels as arrays: gather, test membership and containment, unnest.

The catalogue stores genres as a bridge table.  ``media_genre_arrays`` turns
it into the array-typed form; the membership queries filter the bridge first
(the label test is pushed into the scan) so only matching rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalogue
from marquee.functions.arrays import sorted_set

DEFAULT_GENRE = "Drama"
DEFAULT_GENRES = ("Drama", "Comedy")


def genre_arrays_frame(have_genre: DataFrame) -> DataFrame:
    return have_genre.groupBy("media_id").agg(sorted_set(F.col("genre")).alias("genres"))


def media_genre_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """One row per media id of the bridge with its sorted, distinct genre labels."""
    return genre_arrays_frame(Catalogue(spark, folder).have_genre)


def media_with_genre(spark: SparkSession, folder: str, genre: str = DEFAULT_GENRE) -> DataFrame:
    """Media ids whose genre array holds ``genre``."""
    g = Catalogue(spark, folder).have_genre
    return g.filter(F.col("genre") == genre).select("media_id").distinct()


def media_with_all_genres(
    spark: SparkSession, folder: str, genres: Sequence[str] = DEFAULT_GENRES
) -> DataFrame:
    """Media ids whose genre array contains every listed label.

    Equivalent to ``genres @> list``: count the distinct listed labels each
    title carries and keep titles carrying all of them.
    """
    wanted = sorted(set(genres))
    if not wanted:
        raise ValueError("the list of genres must not be empty")
    g = Catalogue(spark, folder).have_genre
    hits = (
        g.filter(F.col("genre").isin(wanted))
        .groupBy("media_id")
        .agg(F.count_distinct("genre").alias("__hits"))
        .filter(F.col("__hits") == len(wanted))
        .select("media_id")
    )
    sizes = (
        g.join(hits, "media_id", "left_semi")
        .groupBy("media_id")
        .agg(F.count_distinct("genre").cast("int").alias("n_genres"))
    )
    return sizes


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct elements across all genre arrays and how many arrays hold each."""
    arrays = media_genre_arrays(spark, folder)
    return (
        arrays.select("media_id", F.explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )


MEDIA_GENRE_ARRAYS_SQL = """select media_id, list_sort(list(distinct genre)) as genres
 from have_genre group by media_id"""
MEDIA_WITH_GENRE_SQL = "select distinct media_id from have_genre where genre = 'Drama'"
MEDIA_WITH_ALL_GENRES_SQL = """select media_id, count(distinct genre)::int as n_genres from have_genre
 group by media_id having count(distinct genre) filter (where genre in ('Drama', 'Comedy')) = 2"""
GENRE_VOCABULARY_SQL = "select genre, count(distinct media_id) as n_titles from have_genre group by genre"
