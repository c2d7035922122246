"""Film reports: careers, filmographies, cast lists and catalogue summaries.

Each public function takes ``(spark, folder, ...parameters)``, reads the
catalogue tables of ``folder`` and returns a DataFrame.  The ``*_frame``
functions hold the logic on DataFrames so that other jobs can reuse it.

Credit counts follow the catalogue's rules: a credit counts once per media
row it joins, media rows being taken distinct (a reused id that names two
different titles counts twice), and credits whose title is missing do not
count.  To keep that join from multiplying rows, media is first reduced to
one row per id holding how many distinct rows carry the id and their year
range; every credit then joins at most one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalogue
from marquee.operators.ranking import row_positions, top_k
from marquee.operators.relational import number_within_groups, percent_of_total
from marquee.session import freeze

#: Prolific people present at every scale of the sample catalogue.
#: Credited titles up to this number are sent to every executor.
FEW_TITLES = 1_000_000
DEFAULT_NAMES = (
    "nelgał wynel",
    "veminel wynissto",
    "saan kabelroan",
    "holuis lukemoror",
    "unny garash",
)
DEFAULT_TITLE = "Sea"
DEFAULT_PERSON_ID = 7


def media_years(media: DataFrame) -> DataFrame:
    """One row per media id: distinct rows carrying it and their year range."""
    # Hash-partitioning on id serves both the row de-duplication and the
    # per-id aggregation, so the media rows are shuffled once.
    return (
        media.repartition("id")
        .distinct()
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("release_year").alias("min_year"),
            F.max("release_year").alias("max_year"),
        )
    )


def credit_summary(credits: DataFrame, person_col: str, years: DataFrame, suffix: str) -> DataFrame:
    """Credits, first and last year per person over credits that join a title.

    The per-person aggregation is partial first (map-side), so a person who
    holds a tenth of all credits reaches the shuffle as one row per task.
    """
    joined = credits.join(years, credits["media_id"] == years["id"], "inner")
    return joined.groupBy(F.col(person_col).alias("pid")).agg(
        F.sum("copies").cast("bigint").alias(f"movie_count_{suffix}"),
        F.min("min_year").alias(f"first_year_{suffix}"),
        F.max("max_year").alias(f"last_year_{suffix}"),
    )


def select_people(person: DataFrame, names: Sequence[str]) -> DataFrame:
    """Person rows whose lower-cased name is one of ``names`` (exact, untrimmed)."""
    wanted = sorted({n for n in names if n is not None})
    return person.filter(F.lower("name").isin(wanted))


def _restrict(credits: DataFrame, person_col: str, people: DataFrame | None) -> DataFrame:
    if people is None:
        return credits
    ids = people.select(F.col("id").alias("__sel")).distinct()
    return credits.join(ids, credits[person_col] == ids["__sel"], "left_semi")


def _credited(media: DataFrame, *credits: DataFrame) -> DataFrame:
    """Media rows of the titles in ``credits``, found before media is shuffled if the titles are few."""
    titles = credits[0].select("media_id")
    for more in credits[1:]:
        titles = titles.union(more.select("media_id"))
    titles = freeze(titles.distinct())
    if titles.count() <= FEW_TITLES:
        titles = F.broadcast(titles)
    return media.join(titles, media["id"] == titles["media_id"], "left_semi")


def _attach(base: DataFrame, summary: DataFrame, suffix: str) -> DataFrame:
    out = base.join(summary, base["id"] == summary["pid"], "left").drop("pid")
    return out.withColumn(f"movie_count_{suffix}", F.coalesce(f"movie_count_{suffix}", F.lit(0)).cast("bigint"))


def career_frame(
    person: DataFrame, play: DataFrame, directed: DataFrame, media: DataFrame, names: Sequence[str] | None
) -> DataFrame:
    people = person if names is None else select_people(person, names)
    base = people.select("id", "name", "birth_year").distinct()
    chosen = None if names is None else people
    plays = _restrict(play, "actor_id", chosen)
    directs = _restrict(directed, "director_id", chosen)
    years = media_years(media if names is None else _credited(media, plays, directs))
    acting = credit_summary(plays, "actor_id", years, "a")
    directing = credit_summary(directs, "director_id", years, "d")
    out = _attach(_attach(base, acting, "a"), directing, "d")
    return out.select(
        "id", "name", "birth_year",
        "movie_count_a", "first_year_a", "last_year_a",
        "movie_count_d", "first_year_d", "last_year_d",
    )


def career_summary(spark: SparkSession, folder: str, names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """Acting and directing careers side by side for people chosen by name."""
    c = Catalogue(spark, folder)
    return career_frame(c.person, c.play, c.directed, c.media, names).orderBy("name", "id")


def career_summary_all(spark: SparkSession, folder: str) -> DataFrame:
    """The career summary of every person of the catalogue in one pass."""
    c = Catalogue(spark, folder)
    return career_frame(c.person, c.play, c.directed, c.media, None)


def actor_summary(spark: SparkSession, folder: str, names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """Acting credits and year range per (id, name), namesakes kept apart."""
    c = Catalogue(spark, folder)
    people = select_people(c.person, names)
    base = people.select("id", "name").distinct()
    plays = _restrict(c.play, "actor_id", people)
    acting = credit_summary(plays, "actor_id", media_years(_credited(c.media, plays)), "a")
    out = _attach(base, acting, "a")
    return out.select(
        "id", "name",
        F.col("movie_count_a").alias("movie_count"),
        F.col("first_year_a").alias("first_year"),
        F.col("last_year_a").alias("last_year"),
    )


def director_summary(spark: SparkSession, folder: str, names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """Directing credits and year range per person id."""
    c = Catalogue(spark, folder)
    people = select_people(c.person, names)
    base = people.select("id").distinct()
    directs = _restrict(c.directed, "director_id", people)
    directing = credit_summary(directs, "director_id", media_years(_credited(c.media, directs)), "d")
    return _attach(base, directing, "d").select("id", "movie_count_d", "first_year_d", "last_year_d")


def filmography(spark: SparkSession, folder: str, name: str = DEFAULT_NAMES[1]) -> DataFrame:
    """Every acting credit of the people with a lower-cased name, by year."""
    c = Catalogue(spark, folder)
    people = select_people(c.person, [name]).select(F.col("id").alias("person_id"), "name")
    credits = people.join(c.play, people["person_id"] == c.play["actor_id"])
    media = c.media.select(F.col("id").alias("mid"), "title", "release_year")
    rows = credits.join(media, credits["media_id"] == media["mid"]).select(
        "person_id", "name", "media_id", "title", "release_year", "character"
    )
    order: list[Column] = [
        F.col("release_year").asc_nulls_last(),
        F.col("media_id"),
        F.col("title").asc_nulls_last(),
        F.col("character").asc_nulls_last(),
        F.col("person_id"),
    ]
    out = row_positions(rows, order, "position")
    return out.select("position", "person_id", "name", "media_id", "title", "release_year", "character")


def cast_list(spark: SparkSession, folder: str, title: str = DEFAULT_TITLE) -> DataFrame:
    """The cast of every title with exactly this text, in billing order."""
    c = Catalogue(spark, folder)
    media = c.media.filter(F.col("title") == title).select(
        F.col("id").alias("media_id"), "title", "release_year"
    )
    credits = media.join(c.play, "media_id")
    person = c.person.select(F.col("id").alias("actor_id"), "name")
    return (
        credits.join(person, "actor_id")
        .select("media_id", "title", "release_year", "ordering", "actor_id", "name", "character")
        .orderBy(F.col("ordering").asc_nulls_last(), "media_id", "actor_id")
    )


def known_for_titles(spark: SparkSession, folder: str, person_id: int = DEFAULT_PERSON_ID) -> DataFrame:
    """Titles a person is known for, by person id."""
    c = Catalogue(spark, folder)
    person = c.person.filter(F.col("id") == person_id).select(F.col("id").alias("person_id"), "name")
    known = c.known_for.filter(F.col("person_id") == person_id)
    media = c.media.select(F.col("id").alias("media_id"), "title")
    return person.join(known, "person_id").join(media, "media_id").select(
        "person_id", "name", "media_id", "title"
    )


def top_actors_by_credits(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k people with the most acting credits, with name and year range."""
    c = Catalogue(spark, folder)
    years = media_years(c.media)
    joined = c.play.select("actor_id", "media_id").join(
        years, c.play["media_id"] == years["id"], "left"
    )
    per_actor = joined.groupBy("actor_id").agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("credits"),
        F.min("min_year").alias("first_year"),
        F.max("max_year").alias("last_year"),
    )
    best = top_k(per_actor, [F.col("credits").desc(), F.col("actor_id")], k)
    # At most k ids: a bounded broadcast to pick the names.
    names = (
        c.person.join(F.broadcast(best.select(F.col("actor_id").alias("id"))), "id", "left_semi")
        .groupBy(F.col("id").alias("actor_id"))
        .agg(F.max("name").alias("name"))
    )
    return best.join(F.broadcast(names), "actor_id", "left").select(
        "position", "actor_id", "name", "credits", "first_year", "last_year"
    )


def title_alternates(spark: SparkSession, folder: str, title: str = DEFAULT_TITLE) -> DataFrame:
    """Alternative titles of every title with exactly this text."""
    c = Catalogue(spark, folder)
    ids = c.media.filter(F.col("title") == title).select(F.col("id").alias("mid")).distinct()
    aka = c.aka.join(ids, c.aka["media_id"] == ids["mid"], "left_semi").dropDuplicates(["id"])
    return aka.select(
        "media_id",
        F.col("id").alias("aka_id"),
        "ordering",
        F.col("title").alias("aka_title"),
        "region",
        "language",
        "aka_types",
        "is_original",
    )


def series_episode_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes, seasons and season range per series, with its title."""
    c = Catalogue(spark, folder)
    links = c.have_episode.groupBy("series_id").agg(
        F.count_distinct("episode_id").alias("n_episodes"),
        F.count_distinct("season_number").alias("n_seasons"),
        F.min("season_number").alias("first_season"),
        F.max("season_number").alias("last_season"),
    )
    titles = (
        c.media.join(links.select(F.col("series_id").alias("id")), "id", "left_semi")
        .groupBy(F.col("id").alias("series_id"))
        .agg(F.max("title").alias("title"))
    )
    return links.join(titles, "series_id", "left").select(
        "series_id", "title", "n_episodes", "n_seasons", "first_season", "last_season"
    )


def profession_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """People per profession, professions nobody holds included."""
    c = Catalogue(spark, folder)
    counts = c.have_profession.groupBy("prof_id").agg(F.count_distinct("person_id").alias("n_people"))
    prof = c.profession.select(F.col("id").alias("prof_id"), "name")
    return prof.join(counts, "prof_id", "left").select(
        "prof_id", "name", F.coalesce("n_people", F.lit(0)).cast("bigint").alias("n_people")
    )


def genre_counts(spark: SparkSession, folder: str, min_titles: int = 1) -> DataFrame:
    """Titles and label rows per genre label, keeping labels used enough."""
    c = Catalogue(spark, folder)
    return (
        c.have_genre.groupBy("genre")
        .agg(F.count_distinct("media_id").alias("n_titles"), F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_titles") >= min_titles)
    )



def credits_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Acting credits per release decade and media type, with their share of all credits.

    Credits count as in the career reports (once per distinct media row they
    join); the decade truncates the year (1984 gives 198) and is NULL for
    titles without a year.  Credits are first reduced per title, so the join
    to media sees one row per title, not one per credit.
    """
    c = Catalogue(spark, folder)
    per_title = c.play.groupBy("media_id").agg(F.count(F.lit(1)).alias("__credits"))
    media = c.media.repartition("id").distinct().select(
        F.col("id").alias("media_id"),
        F.expr("cast(release_year div 10 as int)").alias("decade"),
        "media_type",
    )
    joined = per_title.join(media, "media_id")
    counts = joined.groupBy("decade", "media_type").agg(F.sum("__credits").cast("bigint").alias("n_credits"))
    out = percent_of_total(counts, "n_credits", "percent_credits")
    return out.select("decade", "media_type", "n_credits", F.col("percent_credits").cast("decimal(7,2)"))


def billing_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Number the credits of every title 1..n in billing order.

    Order: ``ordering`` (NULL last), then actor id, then character (NULL
    last); only fully identical credits tie.  Numbering is balanced even
    for titles with very large casts.
    """
    play = Catalogue(spark, folder).play
    order = [F.col("ordering").asc_nulls_last(), F.col("actor_id"), F.col("character").asc_nulls_last()]
    out = number_within_groups(play, ["media_id"], order, "billing")
    return out.select("media_id", "billing", "ordering", "actor_id", "character")



def aka_title_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Alternative titles per region and language: titles covered, original markings, rows.

    Copies of an aka row (same id) count once.  NULL region or language is a
    group of its own.  Grouping is partial map-side, so the commonest
    (NULL, NULL) group reaches the shuffle as one row per task.
    """
    aka = Catalogue(spark, folder).aka.dropDuplicates(["id"])
    return aka.groupBy("region", "language").agg(
        F.count_distinct("media_id").alias("n_titles"),
        F.count_distinct(F.when(F.col("is_original"), F.col("media_id"))).alias("n_original_titles"),
        F.count(F.lit(1)).alias("n_aka"),
    )

CAREER_SUMMARY_SQL = """
with sel as (
  select distinct id, name, birth_year from person
  where lower(name) in ('nelgał wynel','veminel wynissto','saan kabelroan','holuis lukemoror','unny garash')
), m as (select distinct * from media),
a as (
  select s.id, count(m.id) as c, min(m.release_year) as lo, max(m.release_year) as hi
  from (select distinct id from sel) s join play p on p.actor_id = s.id join m on m.id = p.media_id
  group by s.id
), d as (
  select s.id, count(m.id) as c, min(m.release_year) as lo, max(m.release_year) as hi
  from (select distinct id from sel) s join directed p on p.director_id = s.id join m on m.id = p.media_id
  group by s.id
)
select sel.id, sel.name, sel.birth_year,
  coalesce(a.c, 0)::bigint as movie_count_a, a.lo as first_year_a, a.hi as last_year_a,
  coalesce(d.c, 0)::bigint as movie_count_d, d.lo as first_year_d, d.hi as last_year_d
from sel left join a on a.id = sel.id left join d on d.id = sel.id
"""

CAREER_SUMMARY_ALL_SQL = """
with sel as (select distinct id, name, birth_year from person), m as (select distinct * from media),
a as (
  select p.actor_id as id, count(*) as c, min(m.release_year) as lo, max(m.release_year) as hi
  from play p join m on m.id = p.media_id group by p.actor_id
), d as (
  select p.director_id as id, count(*) as c, min(m.release_year) as lo, max(m.release_year) as hi
  from directed p join m on m.id = p.media_id group by p.director_id
)
select sel.id, sel.name, sel.birth_year,
  coalesce(a.c, 0)::bigint as movie_count_a, a.lo as first_year_a, a.hi as last_year_a,
  coalesce(d.c, 0)::bigint as movie_count_d, d.lo as first_year_d, d.hi as last_year_d
from sel left join a on a.id = sel.id left join d on d.id = sel.id
"""

ACTOR_SUMMARY_SQL = """
with sel as (
  select distinct id, name from person
  where lower(name) in ('nelgał wynel','veminel wynissto','saan kabelroan','holuis lukemoror','unny garash')
), m as (select distinct * from media),
a as (
  select p.actor_id as id, count(*) as c, min(m.release_year) as lo, max(m.release_year) as hi
  from play p join m on m.id = p.media_id
  where p.actor_id in (select id from sel) group by p.actor_id
)
select sel.id, sel.name, coalesce(a.c, 0)::bigint as movie_count, a.lo as first_year, a.hi as last_year
from sel left join a on a.id = sel.id
"""

DIRECTOR_SUMMARY_SQL = """
with sel as (
  select distinct id from person
  where lower(name) in ('nelgał wynel','veminel wynissto','saan kabelroan','holuis lukemoror','unny garash')
), m as (select distinct * from media),
d as (
  select p.director_id as id, count(*) as c, min(m.release_year) as lo, max(m.release_year) as hi
  from directed p join m on m.id = p.media_id
  where p.director_id in (select id from sel) group by p.director_id
)
select sel.id, coalesce(d.c, 0)::bigint as movie_count_d, d.lo as first_year_d, d.hi as last_year_d
from sel left join d on d.id = sel.id
"""

CAST_LIST_SQL = """
select m.id as media_id, m.title, m.release_year, p.ordering, p.actor_id, pe.name, p.character
from media m join play p on p.media_id = m.id join person pe on pe.id = p.actor_id
where m.title = 'Sea'
"""

KNOWN_FOR_TITLES_SQL = """
select pe.id as person_id, pe.name, k.media_id, m.title
from person pe join known_for k on k.person_id = pe.id join media m on m.id = k.media_id
where pe.id = 7
"""

TITLE_ALTERNATES_SQL = """
select distinct a.media_id, a.id as aka_id, a.ordering, a.title as aka_title, a.region, a.language,
  a.aka_types, a.is_original
from aka a where a.media_id in (select id from media where title = 'Sea')
"""

SERIES_EPISODE_SUMMARY_SQL = """
select e.series_id, (select max(title) from media m where m.id = e.series_id) as title,
  count(distinct e.episode_id) as n_episodes, count(distinct e.season_number) as n_seasons,
  min(e.season_number) as first_season, max(e.season_number) as last_season
from have_episode e group by e.series_id
"""

PROFESSION_HEADCOUNT_SQL = """
select p.id as prof_id, p.name, count(distinct h.person_id) as n_people
from profession p left join have_profession h on h.prof_id = p.id group by p.id, p.name
"""

GENRE_COUNTS_SQL = """
select genre, count(distinct media_id) as n_titles, count(*) as n_rows
from have_genre group by genre having count(distinct media_id) >= 1
"""

CREDITS_BY_DECADE_SQL = """
with m as (select distinct * from media),
c as (select (m.release_year // 10)::int as decade, m.media_type, count(*) as n
      from play p join m on m.id = p.media_id group by 1, 2)
select decade, media_type, n as n_credits,
  round(100 * n::decimal(38,6) / (select sum(n) from c), 2)::decimal(7,2) as percent_credits from c
"""

BILLING_POSITIONS_SQL = """
select media_id, row_number() over (partition by media_id order by ordering nulls last, actor_id,
  character nulls last)::int as billing, ordering, actor_id, character from play
"""

AKA_TITLE_COVERAGE_SQL = """
with a as (select * from (select *, row_number() over (partition by id) as k from aka) where k = 1)
select region, language, count(distinct media_id) as n_titles,
  count(distinct case when is_original then media_id end) as n_original_titles, count(*) as n_aka
from a group by region, language
"""
