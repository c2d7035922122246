import datetime as dt

import pytest

from marquee.plans import expressions as ex
from marquee.plans import genres as gn
from marquee.plans import lookups as lk
from tests.oracle import assert_matches, duck

CASES = [
    (lk.media_by_type, lk.MEDIA_BY_TYPE_SQL),
    (lk.media_by_year_range, lk.MEDIA_BY_YEAR_RANGE_SQL),
    (lk.person_name_prefix, lk.PERSON_NAME_PREFIX_SQL),
    (lk.person_name_ilike, lk.PERSON_NAME_ILIKE_SQL),
    (lk.person_name_regex, lk.PERSON_NAME_REGEX_SQL),
    (lk.person_lookup_casefold, lk.PERSON_LOOKUP_CASEFOLD_SQL),
    (lk.people_missing_birthdate, lk.PEOPLE_MISSING_BIRTHDATE_SQL),
    (lk.movie_view, lk.MOVIE_VIEW_SQL),
    (lk.distinct_media_types, lk.DISTINCT_MEDIA_TYPES_SQL),
    (lk.check_release_year, lk.CHECK_RELEASE_YEAR_SQL),
    (ex.media_labels, ex.MEDIA_LABELS_SQL),
    (ex.media_decade_hours, ex.MEDIA_DECADE_HOURS_SQL),
    (ex.person_age_days, ex.PERSON_AGE_DAYS_SQL),
    (ex.birthdate_formatted, ex.BIRTHDATE_FORMATTED_SQL),
    (ex.recent_movies, ex.RECENT_MOVIES_SQL),
    (ex.born_years_ago, ex.BORN_YEARS_AGO_SQL),
    (ex.births_by_year_month, ex.BIRTHS_BY_YEAR_MONTH_SQL),
    (ex.person_display_name, ex.PERSON_DISPLAY_NAME_SQL),
    (ex.person_exists, ex.PERSON_EXISTS_SQL),
    (gn.media_genre_arrays, gn.MEDIA_GENRE_ARRAYS_SQL),
    (gn.media_with_genre, gn.MEDIA_WITH_GENRE_SQL),
    (gn.media_with_all_genres, gn.MEDIA_WITH_ALL_GENRES_SQL),
    (gn.genre_vocabulary, gn.GENRE_VOCABULARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, medium, query, sql):
    assert_matches(query(spark, medium), sql, medium)


def test_regex_ci_examples(spark):
    from pyspark.sql import functions as F

    from marquee.functions.text import regex_search

    df = spark.createDataFrame(
        [("Star Wars",), ("STAR IN the Night",), ("Star Trek",), ("Lone Star Wars",), ("ÉTÉ",), (None,)], "t string"
    )
    got = {r.t for r in df.filter(regex_search(F.col("t"), "^star( wars?| in)", ignore_case=True)).collect()}
    assert got == {"Star Wars", "STAR IN the Night"}
    assert df.filter(regex_search(F.col("t"), "^été", ignore_case=True)).count() == 1


def test_longest_top_k(spark, medium):
    rows = sorted(lk.longest_media_top_k(spark, medium, k=20).collect(), key=lambda r: r.position)
    want = [r[0] for r in duck(medium).execute(
        "select duration_mn from media where duration_mn is not null order by 1 desc limit 20").fetchall()]
    assert [r.duration_mn for r in rows] == want
    assert [r.position for r in rows] == list(range(1, 21))


def test_rank_duration_in_type(spark, medium):
    got = sorted((r.media_type, r.rn, r.duration_mn) for r in lk.rank_duration_in_type(spark, medium).collect())
    want = sorted(duck(medium).execute(
        "select media_type, row_number() over (partition by media_type order by duration_mn desc)::int, duration_mn "
        "from media where media_type is not null and duration_mn is not null").fetchall())
    assert got == want


def test_date_functions(spark):
    from pyspark.sql import functions as F

    from marquee.functions.dates import format_long_date, format_long_date_fr, parse_date_style

    df = spark.createDataFrame([(dt.date(1930, 8, 5),)], "d date")
    r = df.select(format_long_date(F.col("d")).alias("en"), format_long_date_fr(F.col("d")).alias("fr")).first()
    assert (r.en, r.fr) == ("tuesday 05 august 1930", "mardi 05 août 1930")
    texts = spark.createDataFrame([("2000-01-06",), ("05/07/2001",), (None,)], "t string")
    dmy = [r.d for r in texts.select(parse_date_style(F.col("t"), "DMY").alias("d")).collect()]
    mdy = [r.d for r in texts.select(parse_date_style(F.col("t"), "MDY").alias("d")).collect()]
    assert dmy == [dt.date(2000, 1, 6), dt.date(2001, 7, 5), None]
    assert mdy == [dt.date(2000, 1, 6), dt.date(2001, 5, 7), None]
    bad = spark.createDataFrame([("31/04/2001",)], "t string")
    with pytest.raises(Exception):
        bad.select(parse_date_style(F.col("t"), "DMY")).collect()


def test_birthdate_formatted(spark, medium):
    rows = ex.birthdate_formatted(spark, medium).filter("birthdate is not null").limit(50).collect()
    for r in rows:
        assert r.text_en.split(" ")[1] == f"{r.birthdate.day:02d}"
        assert r.text_fr.endswith(str(r.birthdate.year))


def test_array_functions(spark):
    from pyspark.sql import functions as F

    from marquee.functions.arrays import as_text, contains_all

    df = spark.createDataFrame(
        [(1, ["Drama", "War", "Action"]), (2, ["Drama", "War", "Comedy"]), (3, None)], "id int, g array<string>"
    )
    assert df.filter(F.array_contains("g", "War")).count() == 2
    assert df.select(F.explode("g")).count() == 6
    assert df.select(F.explode("g")).distinct().count() == 4
    got = {r.id: r.c for r in df.select("id", contains_all(F.col("g"), F.array(F.lit("War"), F.lit("Drama"), F.lit("War"))).alias("c")).collect()}
    assert got == {1: True, 2: True, 3: None}
    assert df.select(as_text(F.col("g"))).first()[0] == "{Drama,War,Action}"


def test_to_char_templates(spark):
    from pyspark.sql import functions as F

    from marquee.functions.dates import to_char

    df = spark.createDataFrame([(dt.date(1930, 8, 5),), (None,)], "d date")
    r = df.select(
        to_char(F.col("d"), "FMday DD FMmonth YYYY").alias("a"),
        to_char(F.col("d"), "TMday DD TMmonth YYYY", "fr").alias("b"),
        to_char(F.col("d"), "Day, DD Mon YYYY").alias("c"),
        to_char(F.col("d"), "YYYY-MM-DD").alias("e"),
        to_char(F.col("d"), "FMDD/FMMM").alias("f"),
    ).collect()
    assert (r[0].a, r[0].b) == ("tuesday 05 august 1930", "mardi 05 août 1930")
    assert r[0].c == "Tuesday  , 05 Aug 1930" and r[0].e == "1930-08-05" and r[0].f == "5/8"
    assert r[1].a is None
    with pytest.raises(ValueError):
        to_char(F.col("d"), "QQ")
