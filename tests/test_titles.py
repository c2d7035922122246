"""Title documents, distances between people, wildcard lookups and profession gaps."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.functions.text import wildcard_match
from marquee.plans import documents, integrity, lookups, network
from tests.oracle import assert_matches, duck


def plain_distances(credits, start):
    casts, roles = defaultdict(set), defaultdict(set)
    for title, person in credits:
        casts[title].add(person)
        roles[person].add(title)
    found, newest = {start: 0}, {start}
    while newest:
        newest = {p for q in newest for title in roles[q] for p in casts[title]} - found.keys()
        found |= dict.fromkeys(newest, max(found.values()) + 1)
    return found


def test_distances_equal_a_plain_search(spark, medium):
    credits = duck(medium).execute("select media_id, actor_id from play").fetchall()
    for person in (1000, 7, -1):
        found = {r.person_id: r.distance for r in network.costar_distance(spark, medium, person).collect()}
        assert found == plain_distances(credits, person)


def test_distances_along_a_chain(spark):
    chain = [(i, j) for i in range(6) for j in (i, i + 1)] * 2 + [(50, 51), (None, 3), (7, None)]
    random.Random(1).shuffle(chain)
    credits = spark.createDataFrame(chain, "media_id long, actor_id long")
    found = {r.person_id: r.distance for r in network.shared_title_distance(credits, 2).collect()}
    assert found == {0: 2, 1: 1, 2: 0, 3: 1, 4: 2, 5: 3, 6: 4}


def plain_documents(folder):
    con = duck(folder)
    names, lists = {}, defaultdict(lambda: [set(), set(), set(), set()])
    for person, name in con.execute("select id, name from person").fetchall():
        names[person] = min((n for n in (name, names.get(person)) if n is not None), default=None)
    for title, genre in con.execute("select media_id, genre from have_genre").fetchall():
        lists[title][0].add(genre)
    for title, person in con.execute("select media_id, director_id from directed").fetchall():
        if person in names:
            lists[title][1].add((person, names[person]))
    for title, person, place, role in con.execute("select media_id, actor_id, ordering, character from play").fetchall():
        if person in names:
            lists[title][2].add((place, person, names[person], role))
    for title, text in con.execute("select media_id, title from aka where title is not null").fetchall():
        lists[title][3].add(text)

    def billing(entry):
        return entry[0] is None, entry[0] or 0, entry[1], entry[3] is None, entry[3] or ""

    for row in con.execute("select distinct id, title, media_type, release_year from media").fetchall():
        genres, directors, cast, titles = lists[row[0]]
        yield (*row, tuple(sorted(genres)), tuple(sorted(directors)), tuple(sorted(cast, key=billing)), tuple(sorted(titles)))


def test_documents_hold_all_that_belongs_to_a_title(spark, medium):
    found = [
        (*row[:4], tuple(row.genres), tuple(map(tuple, row.directors)), tuple(map(tuple, row["cast"])), tuple(row.alternative_titles))
        for row in documents.title_documents(spark, medium).collect()
    ]
    expected = list(plain_documents(medium))
    assert len(found) == len(expected) and set(found) == set(expected)


@pytest.mark.parametrize(
    ("pattern", "fits", "fails"),
    [
        ("%House%", ["The House", "Houses of Glass", "a\nHouse\n"], ["Lighthouse", ""]),
        ("% House", ["The House", "\n House"], ["Houses of Glass", "House"]),
        ("%", ["", "a", "\n"], []),
        ("House", ["House"], ["house", "House ", "Houses"]),
        ("H_use", ["House", "H\nuse", "H\U0001f600use"], ["Huse", "Hoouse"]),
        (r"100\%", ["100%"], ["100", "1000"]),
        (r"a\_b%", ["a_b", "a_bc"], ["axb"]),
        (r"\a\\%", ["a\\", "a\\b"], ["a", "\\a\\"]),
        ("%\\", ["\\", "a\\"], ["a", ""]),
        ("a.c%[x]", ["a.c[x]"], ["abcx", "a.cx"]),
        ("", [""], [" "]),
    ],
)
def test_wildcards(spark, pattern, fits, fails):
    rows = spark.createDataFrame([(t,) for t in [*fits, *fails, None]], "title string")
    found = [r.title for r in rows.filter(wildcard_match(F.col("title"), pattern)).collect()]
    assert found == fits


def test_fixed_start_of_a_pattern_reaches_the_files(spark, medium):
    assert_matches(lookups.movies_title_like(spark, medium), lookups.MOVIES_TITLE_LIKE_SQL, medium)
    plan = lookups.movies_title_like(spark, medium, "House%sea_")._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(title,House)" in plan


def test_credits_without_profession(spark, medium):
    assert_matches(integrity.credits_without_profession(spark, medium), integrity.CREDITS_WITHOUT_PROFESSION_SQL, medium)
