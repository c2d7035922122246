"""Post-load validation of the catalogue against its declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import CATALOGUE, SPECS, Catalogue
from marquee.operators.constraints import (
    union_all,
    length_overflows,
    null_counts,
    require_clean,
    validate,
)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every column the catalogue declares required."""
    c = Catalogue(spark, folder)
    return union_all([null_counts(c.table(s.name), s.name, s.required) for s in CATALOGUE if s.required])


def oversize_values(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than their declared maximum, per limited column."""
    c = Catalogue(spark, folder)
    return union_all([length_overflows(c.table(s.name), s.name, s.lengths) for s in CATALOGUE if s.lengths])


def validate_catalogue(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Violations of the twenty key, uniqueness and reference constraints."""
    c = Catalogue(spark, folder)
    report = validate(c.tables([s.name for s in CATALOGUE]), CATALOGUE)
    if strict:
        return require_clean(report)
    return report


def person_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows whose id occurs on more than one row, with copy and version counts."""
    person = Catalogue(spark, folder).person
    cols = SPECS["person"].columns
    versions = person.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("id").agg(
        F.sum("copies").cast("bigint").alias("id_rows"), F.count(F.lit(1)).alias("id_versions")
    ).filter(F.col("id_rows") > 1)
    return versions.join(per_id, "id").select(*cols, "copies", "id_rows", "id_versions")


SERIES_TYPES = ("tvSeries", "tvMiniSeries")


def episode_link_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Series-to-episode links that point nowhere, at themselves, or from a non-series.

    One row per problem link (repeats kept) with a flag per issue.  Media
    are first reduced to one row per id (exists, is a series), so each link
    joins at most one row on each side; links of long-running series are
    skewed on series_id, which AQE splits.
    """
    c = Catalogue(spark, folder)
    kinds = c.media.groupBy("id").agg(
        F.max(F.coalesce(F.col("media_type").isin(*SERIES_TYPES), F.lit(False))).alias("is_series")
    )
    series = kinds.select(F.col("id").alias("s_id"), F.col("is_series"))
    episodes = kinds.select(F.col("id").alias("e_id"))
    links = c.have_episode.join(series, c.have_episode["series_id"] == series["s_id"], "left").join(
        episodes, F.col("episode_id") == episodes["e_id"], "left"
    )
    flagged = links.select(
        "series_id",
        "episode_id",
        "season_number",
        "episode_number",
        F.col("s_id").isNull().alias("missing_series"),
        F.col("e_id").isNull().alias("missing_episode"),
        (F.col("series_id") == F.col("episode_id")).alias("self_link"),
        (F.col("s_id").isNotNull() & ~F.col("is_series")).alias("series_not_a_series"),
    )
    return flagged.filter(
        F.col("missing_series") | F.col("missing_episode") | F.col("self_link") | F.col("series_not_a_series")
    )


#: Credits of each kind: their table, its person column, and the professions that match.
CREDIT_KINDS = (
    ("acting", "play", "actor_id", ("actor", "actress")),
    ("directing", "directed", "director_id", ("director",)),
)


def credits_without_profession(spark: SparkSession, folder: str) -> DataFrame:
    """People with acting or directing credits but no such profession, with their credits.

    Credits are counted per person before they move, so prolific people are one row.
    Profession names match in any case and with white space at either end.
    """
    c = Catalogue(spark, folder)
    name = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    held = c.have_profession.join(c.profession.select(F.col("id").alias("prof_id"), name.alias("held")), "prof_id")
    people = c.person.select(F.col("id").alias("person_id")).distinct()
    gaps = []
    for kind, table, person, professions in CREDIT_KINDS:
        credits = c.table(table).groupBy(F.col(person).alias("person_id")).agg(F.count(F.lit(1)).alias("credits"))
        matched = held.filter(F.col("held").isin(*professions)).select("person_id").distinct()
        lacking = credits.join(people, "person_id", "left_semi").join(matched, "person_id", "left_anti")
        gaps.append(lacking.select("person_id", F.lit(kind).alias("credit_kind"), "credits"))
    return union_all(gaps)


def _not_null_sql() -> str:
    parts = [
        f"select '{s.name}' as table_name, '{c}' as column_name, count(*) filter (where \"{c}\" is null) as null_rows from {s.name}"
        for s in CATALOGUE
        for c in s.required
    ]
    return "\nunion all\n".join(parts)


def _oversize_sql() -> str:
    parts = [
        f"select '{s.name}' as table_name, '{c}' as column_name, {n} as max_length, "
        f"count(*) filter (where length(\"{c}\") > {n}) as over_rows, max(length(\"{c}\")) as longest from {s.name}"
        for s in CATALOGUE
        for c, n in s.lengths.items()
    ]
    return "\nunion all\n".join(parts)


def _validate_sql() -> str:
    parts = []
    for s in CATALOGUE:
        if s.primary_key:
            key = ", ".join(s.primary_key)
            nul = " or ".join(f"{k} is null" for k in s.primary_key)
            parts.append(
                f"select '{s.name}' as table_name, '{s.primary_key_name}' as constraint_name, "
                f"(select count(*) from {s.name} where {nul}) + coalesce((select sum(n) from (select count(*) n from {s.name} "
                f"where not ({nul}) group by {key} having count(*) > 1)), 0) as violations"
            )
        for name, cols in s.unique:
            key = ", ".join(cols)
            parts.append(
                f"select '{s.name}', '{name}', coalesce((select sum(n) from (select count(*) n from {s.name} "
                f"where {key} is not null group by {key} having count(*) > 1)), 0)"
            )
        for fk in s.foreign_keys:
            c, p = fk.columns[0], fk.parent_columns[0]
            parts.append(
                f"select '{s.name}', '{fk.name}', (select count(*) from {s.name} x where x.{c} is not null "
                f"and not exists (select 1 from {fk.parent} y where y.{p} = x.{c}))"
            )
    return "\nunion all\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
OVERSIZE_VALUES_SQL = _oversize_sql()
VALIDATE_CATALOGUE_SQL = _validate_sql()
PERSON_KEY_VIOLATIONS_SQL = """
with v as (select id, name, birthdate, birth_year, death_year, count(*) as copies from person
           group by id, name, birthdate, birth_year, death_year),
i as (select id, sum(copies)::bigint as id_rows, count(*) as id_versions from v group by id having sum(copies) > 1)
select v.*, i.id_rows, i.id_versions from v join i on i.id = v.id
"""

EPISODE_LINK_ISSUES_SQL = """
with k as (select id, bool_or(coalesce(media_type in ('tvSeries', 'tvMiniSeries'), false)) as is_series
           from media group by id),
f as (
  select e.series_id, e.episode_id, e.season_number, e.episode_number,
    s.id is null as missing_series, p.id is null as missing_episode,
    e.series_id = e.episode_id as self_link, s.id is not null and not s.is_series as series_not_a_series
  from have_episode e left join k s on s.id = e.series_id left join k p on p.id = e.episode_id
)
select * from f where missing_series or missing_episode or self_link or series_not_a_series
"""

CREDITS_WITHOUT_PROFESSION_SQL = """
with credits as (select actor_id as person_id, 'acting' as credit_kind, count(*) as credits from play group by actor_id
                 union all select director_id, 'directing', count(*) from directed group by director_id),
held as (select h.person_id, trim(lower(p.name), e' \\t\\n\\r') as name from have_profession h join profession p on p.id = h.prof_id)
select * from credits c
where c.person_id in (select id from person)
  and not exists (select 1 from held h where h.person_id = c.person_id
                  and case c.credit_kind when 'acting' then h.name in ('actor', 'actress') else h.name = 'director' end)
"""
