import pytest

from marquee.plans import films
from tests.oracle import assert_matches

CASES = [
    (films.career_summary, films.CAREER_SUMMARY_SQL),
    (films.career_summary_all, films.CAREER_SUMMARY_ALL_SQL),
    (films.actor_summary, films.ACTOR_SUMMARY_SQL),
    (films.director_summary, films.DIRECTOR_SUMMARY_SQL),
    (films.cast_list, films.CAST_LIST_SQL),
    (films.known_for_titles, films.KNOWN_FOR_TITLES_SQL),
    (films.title_alternates, films.TITLE_ALTERNATES_SQL),
    (films.series_episode_summary, films.SERIES_EPISODE_SUMMARY_SQL),
    (films.profession_headcount, films.PROFESSION_HEADCOUNT_SQL),
    (films.genre_counts, films.GENRE_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, medium, query, sql):
    assert assert_matches(query(spark, medium), sql, medium) > 0


def test_filmography_positions(spark, medium):
    rows = films.filmography(spark, medium).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1)) or sorted(
        r.position for r in rows
    ) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.position)
    years = [r.release_year for r in ordered]
    known = [y for y in years if y is not None]
    assert known == sorted(known)
    assert all(y is None for y in years[len(known):])


def test_top_actors(spark, medium):
    rows = sorted(films.top_actors_by_credits(spark, medium, k=10).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, 11))
    assert rows[0].actor_id == 7
    credits = [r.credits for r in rows]
    assert credits == sorted(credits, reverse=True)


def test_added_reports(spark, medium):
    assert assert_matches(films.credits_by_decade(spark, medium), films.CREDITS_BY_DECADE_SQL, medium) > 0
    assert assert_matches(films.billing_positions(spark, medium), films.BILLING_POSITIONS_SQL, medium) > 0
    assert assert_matches(films.aka_title_coverage(spark, medium), films.AKA_TITLE_COVERAGE_SQL, medium) > 0
