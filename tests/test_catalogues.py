"""Catalogues made from others, against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.catalog import CATALOGUE, CATALOGUE_NAMES, SPECS, Catalogue, read_table
from marquee.operators.cleaning import REASONS, rows_set_aside
from marquee.operators.keys import SequenceOverflow
from marquee.operators.warehouse import Warehouse
from marquee.plans import catalogues, integrity
from tests.oracle import assert_matches, duck


@pytest.fixture(scope="module")
def clean(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("clean") / "catalogue")
    return root, catalogues.publish_clean_catalogue(spark, small, root).collect()


def plain_clean(folder: str) -> dict[str, tuple[list, Counter]]:
    """Per table the rows that stay and the number that fall to each rule, one row at a time."""
    con, found = duck(folder), {}
    parents = ["person", "media", "profession"]
    for name in parents + [n for n in CATALOGUE_NAMES if n not in parents]:
        spec = SPECS[name]
        rows, fell = con.execute(f"select * from {name}").fetchall(), Counter()
        if spec.primary_key:
            fell["copies"] = len(rows) - len(set(rows))
            rows = list(set(rows))
        places = {c: i for i, c in enumerate(spec.columns)}

        def keep(rule, reason):
            nonlocal rows
            kept = [row for row in rows if rule(row)]
            fell[reason] += len(rows) - len(kept)
            rows = kept

        keep(lambda r: all(r[places[c]] is not None for c in spec.required)
             and all(len(r[places[c]] or "") <= n for c, n in spec.lengths.items()), "bad_values")
        keys = [[places[c] for c in key] for key in (spec.primary_key, *(u for _, u in spec.unique)) if key]
        uses = [Counter(tuple(row[i] for i in key) for row in rows) for key in keys]
        keep(lambda r: all(n[tuple(r[i] for i in key)] == 1 for key, n in zip(keys, uses)), "bad_keys")
        held = {fk.parent: {row[0] for row in found[fk.parent][0]} for fk in spec.foreign_keys}
        keep(lambda r: all(r[places[fk.columns[0]]] in held[fk.parent] for fk in spec.foreign_keys), "bad_references")
        found[name] = rows, fell
    return found


def as_counter(rows) -> Counter:
    return Counter(tuple(row) for row in rows)


def test_clean_catalogue_equals_row_by_row_rules(spark, small, clean):
    root, report = clean
    expected = plain_clean(small)
    assert [row.table_name for row in report] == list(CATALOGUE_NAMES)
    for row in report:
        rows, fell = expected[row.table_name]
        assert (row.copies, *(row[r] for r in REASONS), row.published) == (
            fell["copies"], *(fell[r] for r in REASONS), len(rows)
        ), row.table_name
        assert row.rows_in == row.published + row.copies + sum(row[r] for r in REASONS)
        published = read_table(spark, root, row.table_name)
        assert as_counter(published.collect()) == as_counter(rows)
        aside = rows_set_aside(published, SPECS[row.table_name])
        assert Counter(r.reason for r in aside.collect()) == Counter({r: fell[r] for r in REASONS if fell[r]})


def test_clean_catalogue_breaks_no_rule(spark, clean):
    root, _ = clean
    assert {r.violations for r in integrity.validate_catalogue(spark, root, strict=True).collect()} == {0}
    assert {r.null_rows for r in integrity.check_not_null(spark, root).collect()} == {0}
    assert {r.over_rows for r in integrity.oversize_values(spark, root).collect()} == {0}


def test_empty_tables_stay_empty(spark, small, workdir):
    for spec in CATALOGUE:
        spark.createDataFrame([], spec.schema).write.parquet(f"{workdir}/in/{spec.name}.parquet")
    report = catalogues.publish_clean_catalogue(spark, f"{workdir}/in", f"{workdir}/out").collect()
    assert {tuple(row)[1:] for row in report} == {(0,) * 6}
    assert read_table(spark, f"{workdir}/out", "play").count() == 0


def test_movie_catalogue(spark, clean, workdir):
    root, _ = clean
    c = Catalogue(spark, root)
    movies = {}
    for m in sorted(c.media.collect()):
        if m.media_type == "movie" and m.title is not None and len(m.title) <= 300 and (m.release_year or 0) >= 1850:
            movies.setdefault((m.title, m.release_year), m)
    directors = defaultdict(list)
    for d in c.directed.collect():
        directors[d.media_id].append(d.director_id)
    expected = {
        (m.id, m.title, m.release_year, None if (m.duration_mn or 0) > 32767 else m.duration_mn, min(directors[m.id], default=None))
        for m in movies.values()
    }
    found = catalogues.build_movie_catalogue(spark, root, f"{workdir}/movies").collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    small = {name: spark.read.parquet(*_places(spark, f"{workdir}/movies", name)) for name in ("movie", "person", "play", "have_genre")}
    ids, people = {row[0] for row in expected}, {row.id for row in small["person"].collect()}
    play = small["play"].collect()
    assert {row[4] for row in expected} - {None} <= people and {row.actor_id for row in play} <= people
    credits = defaultdict(list)
    for row in c.play.collect():
        if row.media_id in ids:
            credits[row.media_id, row.actor_id].append((row.ordering is None, row.ordering or 0, row.character))
    given = {key: sorted(r for r in rows if r[2] is not None and len(r[2]) <= 100) for key, rows in credits.items()}
    assert as_counter(play) == Counter((*key, rows[0][2] if rows else None) for key, rows in given.items())
    genres = Counter((g.media_id, g.genre) for g in c.have_genre.collect() if g.media_id in ids)
    assert as_counter(small["have_genre"].collect()) == genres


def _places(spark, root, name):
    from marquee.catalog import table_files

    return table_files(spark, root, name)


def test_sub_catalogue_is_complete(spark, clean, workdir):
    root, _ = clean
    c = Catalogue(spark, root)
    year = c.media.filter("release_year is not null").groupBy("release_year").count().orderBy(F.desc("count")).first()[0]
    report = {r.table_name: r for r in catalogues.cut_sub_catalogue(spark, root, year, f"{workdir}/cut").collect()}
    assert {r.violations for r in integrity.validate_catalogue(spark, f"{workdir}/cut").collect()} == {0}
    taken = {m.id for m in c.media.collect() if m.release_year == year}
    links = c.have_episode.collect()
    while more := {e.episode_id for e in links if e.series_id in taken} - taken:
        taken |= more
    play = [p for p in c.play.collect() if p.media_id in taken]
    directed = [d for d in c.directed.collect() if d.media_id in taken]
    people = {p.actor_id for p in play} | {d.director_id for d in directed}
    assert report["media"].rows_taken == len(taken) and report["person"].rows_taken == len(people)
    assert report["play"].rows_taken == len(play) and report["play"].rows_before == c.play.count()
    assert report["known_for"].rows_taken == sum(k.person_id in people and k.media_id in taken for k in c.known_for.collect())
    assert report["have_episode"].rows_taken == sum(e.series_id in taken for e in links)


def test_episodes_in_a_circle_end(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 3), (8, 9)], "series_id long, episode_id long")
    start = spark.createDataFrame([(1,), (1,)], "id long")
    assert sorted(r.id for r in catalogues._with_episodes(start, links).collect()) == [1, 2, 3]


def test_renumbered_titles_keep_their_joins(spark, small, workdir):
    root = f"{workdir}/renumbered"
    assert_matches(catalogues.renumber_titles(spark, small, root=root), catalogues.RENUMBER_TITLES_SQL, small)
    new = {r.old_id: r.new_id for r in catalogues.renumber_titles(spark, small, 5, 3, maximum=10**9).collect()}
    assert [new[old] for old in sorted(new)] == list(range(5, 5 + 3 * len(new), 3))
    before, after = Catalogue(spark, small), Catalogue(spark, root)
    for table, column in catalogues.TITLE_COLUMNS[1:]:
        joined = [c.table(table).join(c.media, F.col(column) == c.media["id"]).count() for c in (before, after)]
        assert joined[0] == joined[1]
    order = {old: -i for i, old in enumerate(sorted(new), 1)}
    links = as_counter(after.have_episode.collect())
    assert links == Counter((order[a], order[b], *rest) for a, b, *rest in before.have_episode.collect())
    assert Warehouse(spark, root, root).last_id("media") == -len(new)
    with pytest.raises(SequenceOverflow):
        catalogues.renumber_titles(spark, small, minimum=-5, root=root)
    assert as_counter(Catalogue(spark, root).have_episode.collect()) == links
