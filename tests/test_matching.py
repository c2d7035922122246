"""Titles and people under several spellings and ids, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from marquee.catalog import CATALOGUE, SPECS, read_table
from marquee.operators.cleaning import publish_clean, rows_set_aside
from marquee.operators.publish import publish_together
from marquee.plans import catalogues, matching


def publish(spark, root: str, **rows) -> None:
    publish_together(spark, root, tables_of(spark, **rows))


def tables_of(spark, **rows) -> dict:
    return {
        spec.name: spark.createDataFrame(
            [(*row, *[None] * (len(spec.columns) - len(row))) for row in rows.get(spec.name, [])], spec.schema
        )
        for spec in CATALOGUE
    }


def test_titles_are_found_under_any_spelling(spark, workdir):
    publish(
        spark, f"{workdir}/in",
        media=[(1, "Café  Noir", "Black", "movie", 1990), (1, "Café  Noir", "Black", "movie", 1990), (2, "black", None, "movie", 1990),
               (3, "Lost", None, "movie", None), (4, "Reused", None, "movie", 2000), (4, "Other", None, "movie", 2001)],
        aka=[(1, 1, 1, "Kaffee"), (2, 4, 1, "Again"), (3, 9, 1, "Orphan")],
    )
    asked = [(" CAFÉ\tnoir ", 1990), ("Cafe noir", 1990), ("BLACK", 1990), ("kaffee", 1990), ("kaffee", 1991), ("Lost", None),
             ("reused", 2001), ("again", 2001), ("Orphan", 1990), (None, 1990), ("BLACK", 1990)]
    linked = matching.link_titles(spark, f"{workdir}/in", spark.createDataFrame(asked, "title string, year int"), f"{workdir}/out")
    assert {tuple(r) for r in linked.collect()} == {
        (" CAFÉ\tnoir ", 1990, 1, 1), ("Cafe noir", 1990, 0, None), ("BLACK", 1990, 2, None), ("kaffee", 1990, 1, 1),
        ("kaffee", 1991, 0, None), ("Lost", None, 0, None), ("reused", 2001, 0, None), ("again", 2001, 1, 4),
        ("Orphan", 1990, 0, None), (None, 1990, 0, None),
    }
    assert {tuple(r) for r in read_table(spark, f"{workdir}/out", "choices").collect()} == {("BLACK", 1990, 1), ("BLACK", 1990, 2)}


def test_people_are_merged_in_all_tables(spark, workdir):
    day = dt.date(1950, 1, 2)
    publish(
        spark, f"{workdir}/in",
        person=[(5, "Ann Lee", day), (3, "ann  lee ", day), (9, "ANN LEE", day), (9, "ANN LEE", day), (4, "Ann Lee", None),
                (1, "Ann Lee", day), (1, "Someone", day), (6, None, day), (7, None, day)],
        play=[(1, 5), (1, 5), (2, 9), (2, 4), (3, 1)], directed=[(1, 5), (1, 3)], known_for=[(9, 1), (5, 1), (3, 2)],
        have_profession=[(5, 1), (9, 1)],
    )
    report = matching.merge_people(spark, f"{workdir}/in", f"{workdir}/out")
    assert sorted(map(tuple, report.collect())) == [(5, 3, 3), (9, 3, 1)]
    after = {name: sorted(tuple(r[:2]) for r in read_table(spark, f"{workdir}/out", name).collect())
             for name in ("play", "directed", "known_for", "have_profession")}
    assert after == {"play": [(1, 3), (1, 3), (2, 3), (2, 4), (3, 1)], "directed": [(1, 3)], "known_for": [(3, 1), (3, 2)],
                     "have_profession": [(3, 1)]}
    assert sorted(r.id for r in read_table(spark, f"{workdir}/out", "person").collect()) == [1, 1, 3, 4, 6, 7]
    assert matching.merge_people(spark, f"{workdir}/out").count() == 0


def test_deliveries_keep_every_rule(spark, workdir):
    root = f"{workdir}/catalogue"
    first = tables_of(spark, person=[(1, "a"), (2, "b")], media=[(1, "m")], profession=[(1, "actor")], known_for=[(1, 1)])
    publish_clean(first, CATALOGUE, root)
    later = tables_of(
        spark, person=[(1, "changed"), (3, "c"), (3, "c"), (4, None), (5, "e"), (5, "f")], profession=[(2, "actor"), (3, "writer")],
        known_for=[(1, 1), (2, 1), (3, 1), (5, 1)],
    )
    report = {r.table_name: tuple(r[1:]) for r in catalogues.append_delivery(spark, later, root).collect()}
    assert report["person"] == (6, 1, 1, 3, 0, 1) and report["profession"] == (2, 0, 0, 1, 0, 1)
    assert report["known_for"] == (4, 0, 0, 1, 1, 2) and report["play"] == (0,) * 6
    people = read_table(spark, root, "person")
    assert {(r.id, r.name) for r in people.collect()} == {(1, "a"), (2, "b"), (3, "c")}
    aside = rows_set_aside(people, SPECS["person"]).collect()
    assert sorted((r.id, r.reason) for r in aside) == [(1, "bad_keys"), (4, "bad_values"), (5, "bad_keys"), (5, "bad_keys")]
