"""Whole catalogues made from others: cleaned, reduced to movies, cut to one year, or renumbered."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import CATALOGUE, CATALOGUE_NAMES, Catalogue, table_files
from marquee.operators.cleaning import add_clean, publish_clean
from marquee.operators.constraints import union_all
from marquee.operators.keys import MIN_BIGINT, assign_stepped
from marquee.operators.publish import publish_together
from marquee.operators.warehouse import Warehouse
from marquee.session import broadcast_if_small, freeze, scratch_dir

#: Limits of the movie catalogue.
MOVIE_TITLE_LENGTH, ROLE_LENGTH, LONGEST_DURATION, FIRST_YEAR = 300, 100, 32767, 1850


def publish_clean_catalogue(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the ten tables without the rows that break a rule; count what was set aside and why."""
    tables = Catalogue(spark, folder).tables(CATALOGUE_NAMES)
    return publish_clean(tables, CATALOGUE, root or scratch_dir(spark, "clean-catalogue"))


def append_delivery(spark: SparkSession, delivery: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Add a later delivery to the clean catalogue under ``root``; count the rows added and set aside.

    Every rule stays in force: a row that breaks one, alone or together with what the catalogue
    already holds, is set aside with its reason.
    """
    return add_clean(delivery, CATALOGUE, root)


def build_movie_catalogue(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Derive the movie catalogue from a clean one and publish its four tables; return the movies.

    Movies have a title of at most 300 characters and a year from 1850 on; of several with one
    title and year the least id is taken, and of several directors the least.  ``play`` has one
    row per movie and actor with the first role, in billing order, that is given and fits its
    100 characters.  ``person`` keeps everyone, so every reference finds its row.
    """
    c = Catalogue(spark, folder)
    fits = (F.col("media_type") == "movie") & (F.char_length("title") <= MOVIE_TITLE_LENGTH) & (F.col("release_year") >= FIRST_YEAR)
    chosen = c.media.filter(fits).groupBy("title", "release_year").agg(F.min(F.struct("id", "duration_mn")).alias("m"))
    directors = c.directed.groupBy(F.col("media_id").alias("id")).agg(F.min("director_id").alias("director_id"))
    duration = F.when(F.col("m.duration_mn") <= LONGEST_DURATION, F.col("m.duration_mn")).cast("smallint")
    movie = freeze(
        chosen.select("m.id", "title", F.col("release_year").alias("year"), duration.alias("duration"))
        .join(directors, "id", "left")
    )
    taken = movie.select(F.col("id").alias("media_id"))
    given = F.when(F.char_length("character") <= ROLE_LENGTH, F.struct(F.col("ordering").isNull(), "ordering", "character"))
    play = c.play.join(taken, "media_id", "left_semi").groupBy(F.col("media_id").alias("movie_id"), "actor_id")
    genres = c.have_genre.join(taken, "media_id", "left_semi")
    publish_together(spark, root or scratch_dir(spark, "movie-catalogue"), {
        "movie": movie,
        "person": c.person.select("id", "name", "birthdate"),
        "play": play.agg(F.min(given)["character"].alias("role")),
        "have_genre": genres.select(F.col("media_id").alias("movie_id"), "genre"),
    })
    return movie


def _with_episodes(titles: DataFrame, links: DataFrame) -> DataFrame:
    """``titles`` (id) and their episodes, the episodes of these, and so on."""
    taken = newest = freeze(titles.distinct())
    while not newest.isEmpty():
        episodes = links.join(newest, links["series_id"] == newest["id"], "left_semi").select(F.col("episode_id").alias("id"))
        newest = freeze(episodes.distinct().join(taken, "id", "left_anti"))
        taken = freeze(taken.union(newest))
    return taken


def cut_sub_catalogue(spark: SparkSession, folder: str, year: int = 1984, root: str | None = None) -> DataFrame:
    """Publish the titles of one year with all that belongs to them; count the rows taken per table.

    Episodes come with their series, but not the other way round.  People come with their acting
    and directing credits, and with what is known of them within the part taken.
    """
    c = Catalogue(spark, folder)
    titles = _with_episodes(c.media.filter(F.col("release_year") == year).select("id"), c.have_episode)

    def of(table: str, column: str, ids: DataFrame) -> DataFrame:
        return c.table(table).join(ids.select(F.col("id").alias(column)), column, "left_semi").select(c.table(table).columns)

    play, directed = of("play", "media_id", titles), of("directed", "media_id", titles)
    people = freeze(play.select(F.col("actor_id").alias("id")).union(directed.select("director_id")).distinct())
    known = of("known_for", "media_id", titles).join(people.withColumnRenamed("id", "person_id"), "person_id", "left_semi")
    cut = {
        "person": of("person", "id", people), "media": of("media", "id", titles),
        "have_genre": of("have_genre", "media_id", titles), "profession": c.profession,
        "have_profession": of("have_profession", "person_id", people), "known_for": known.select("person_id", "media_id"),
        "directed": directed, "play": play, "have_episode": of("have_episode", "series_id", titles),
        "aka": of("aka", "media_id", titles),
    }
    root = root or scratch_dir(spark, f"catalogue-of-{year}")
    publish_together(spark, root, cut)
    after = Catalogue(spark, root)
    return union_all([
        c.table(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"))
        .crossJoin(after.table(name).agg(F.count(F.lit(1)).alias("rows_taken")))  # one row each
        for name in CATALOGUE_NAMES
    ])


#: Every column that holds title ids: the titles' own, and those that refer to them.
TITLE_COLUMNS = [("media", "id")] + [
    (spec.name, fk.columns[0]) for spec in CATALOGUE for fk in spec.foreign_keys if fk.parent == "media"
]


def renumber_titles(
    spark: SparkSession, folder: str, start: int = -1, step: int = -1, minimum: int = MIN_BIGINT, maximum: int = -1,
    root: str | None = None,
) -> DataFrame:
    """Give every title a new id from a rising or falling sequence, in all tables that refer to titles.

    Ids without a title take part as well, so every join finds the rows it found before.  One row
    per old id, in whose order the new ones are given, with the rows that had it.  If the sequence
    would leave its range, nothing changes.  ``root`` then holds the catalogue and the last id given.
    """
    c = Catalogue(spark, folder)
    uses = union_all([
        c.table(table).groupBy(F.col(column).alias("old_id")).agg(F.count(F.lit(1)).alias("n"))
        .select("old_id", F.lit(table == "media").alias("own"), "n")
        for table, column in TITLE_COLUMNS
    ])
    ids = uses.filter("old_id is not null").groupBy("old_id").agg(
        *(F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias(name)
          for own, name in ((F.col("own"), "title_rows"), (~F.col("own"), "reference_rows")))
    )
    numbered = freeze(assign_stepped(ids, ["old_id"], start, step, maximum, "new_id", minimum))
    given = broadcast_if_small(numbered.select("old_id", "new_id"))
    frames: dict[str, DataFrame] = {}
    for table, column in TITLE_COLUMNS:
        rows = frames.get(table, c.table(table))
        renamed = rows.join(given, rows[column] == given["old_id"], "left").withColumn(column, F.col("new_id"))
        frames[table] = renamed.select(rows.columns)
    root = root or scratch_dir(spark, "renumbered-catalogue")
    others = {name: table_files(spark, folder, name) for name in CATALOGUE_NAMES if name not in frames}
    publish_together(spark, root, frames, others)
    if (count := numbered.count()) > 0:
        Warehouse(spark, root, root).set_last_id("media", start + step * (count - 1))
    return numbered.select("old_id", "new_id", "title_rows", "reference_rows")


RENUMBER_TITLES_SQL = """
with u as (select id, 1 as t, 0 as r from media union all select media_id, 0, 1 from have_genre
           union all select media_id, 0, 1 from known_for union all select media_id, 0, 1 from directed
           union all select media_id, 0, 1 from play union all select media_id, 0, 1 from aka
           union all select series_id, 0, 1 from have_episode union all select episode_id, 0, 1 from have_episode)
select id as old_id, -row_number() over (order by id) as new_id, sum(t)::bigint as title_rows, sum(r)::bigint as reference_rows
from u where id is not null group by id
"""
