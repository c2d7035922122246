"""Full deliveries and lists of changes: what they report and what they leave behind."""

from __future__ import annotations

import pytest

from marquee.catalog import read_table
from marquee.operators.warehouse import Warehouse
from marquee.plans import changes, deliveries
from marquee.plans.changes import Change
from tests.oracle import assert_matches, duck, rows_of

TITLES = "id long, title string, year int"


def test_refresh_reports_and_applies_a_delivery(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    wh.publish("media", spark.createDataFrame([(1, "a", 1), (2, None, None), (3, "c", 3), (4, "d", None), (5, "e", 5)], TITLES))
    new = [(1, "a", 1), (2, None, None), (3, "C", None), (4, "d", 4), (6, "f", 6)]
    delivery = spark.createDataFrame(new, TITLES).select("year", "id", "title")
    found = {tuple(row[:2]): row.changed_columns for row in deliveries.refresh_table(wh, "media", delivery).collect()}
    assert found == {(3, "updated"): ["title", "year"], (4, "updated"): ["year"], (5, "deleted"): [], (6, "inserted"): []}
    assert sorted(map(tuple, wh.read("media").collect())) == sorted(new)
    assert deliveries.refresh_table(wh, "media", delivery).count() == 0
    for bad in ([(1, "a", 1), (1, "b", 1)], [(None, "a", 1)]):
        with pytest.raises(ValueError, match="repeated or missing"):
            deliveries.refresh_table(wh, "media", spark.createDataFrame(bad, TITLES))
    assert sorted(map(tuple, wh.read("media").collect())) == sorted(new)


STATEMENTS = (
    Change("play", "ordering > 3"),
    Change("media", "media_type is null", {"media_type": "'movie'", "duration_mn": "coalesce(duration_mn, 0) + release_year"}),
    Change("play", "actor_id = 7", {"ordering": "ordering + 3", "media_id": "ordering"}),
    Change("media", "media_type = 'movie' and duration_mn > 1000"),
    Change("play", "ordering > 3"),
)


def test_changes_equal_statements_run_in_order(spark, small, workdir):
    con = duck(small)
    for table in ("play", "media"):
        con.execute(f"create table new_{table} as select * from {table}")
    expected, touched = [], []
    for i, change in enumerate(STATEMENTS, 1):
        name = f"new_{change.table}"
        values = ", ".join(f"{c} = {v}" for c, v in (change.set or {}).items())
        sql = f"update {name} set {values} where {change.where}" if values else f"delete from {name} where {change.where}"
        touched.append(con.execute(f"{sql} returning *").fetchall())
        left = con.execute(f"select count(*) from {name}").fetchone()[0]
        expected.append((i, change.table, "update" if values else "delete", len(touched[-1]), left))
    root = f"{workdir}/changed"
    assert sorted(map(tuple, changes.apply_changes(spark, small, STATEMENTS, root).collect())) == expected
    for table in ("play", "media"):
        assert rows_of(map(tuple, read_table(spark, root, table).collect())) == rows_of(con.execute(f"from new_{table}").fetchall())
    assert_matches(read_table(spark, root, "person"), "select * from person", small)
    for i, rows in enumerate(touched, 1):
        assert rows_of(map(tuple, changes.touched_rows(spark, small, STATEMENTS, i).collect())) == rows_of(rows)


def test_a_failing_statement_leaves_every_table(spark, small, workdir):
    root = f"{workdir}/changed"
    changes.apply_changes(spark, small, STATEMENTS[:1], root)
    before = read_table(spark, root, "play").count()
    bad = (Change("play", "true"), Change("media", "id > 0", {"duration_mn": "1 div 0"}))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        changes.apply_changes(spark, root, bad, root)
    assert read_table(spark, root, "play").count() == before


def test_counters_are_found_again(spark, small):
    from marquee.session import store_dir

    changes.realign_sequence(spark, small)
    last = duck(small).execute("select max(id) from aka").fetchone()[0]
    assert Warehouse(spark, store_dir(spark, "warehouse", small), small).last_id("aka") == last


def test_a_restored_export_stays(spark, small, workdir):
    from marquee.plans import io

    io.export_dataset(spark, small, "copy_text", "both", f"{workdir}/export", names=["play", "profession"])
    report = io.restore_dataset(spark, small, f"{workdir}/export", f"{workdir}/restored").collect()
    assert [(r.table_name, r.identical) for r in report] == [("play", True), ("profession", True)]
    assert_matches(read_table(spark, f"{workdir}/restored", "play"), "select * from play", small)


def test_changed_statistics_replace_earlier_ones(spark, workdir, monkeypatch):
    from marquee.streaming import statements

    monkeypatch.setattr(statements, "MOST_BATCHES", 3)
    root, latest = f"{workdir}/stats", {}
    for batch in (0, 1, 2, 2, 3, 4, 5):
        rows = [(user, "q", batch + user, 1.0 * batch, None, batch) for user in range(batch % 3, 4)]
        latest |= {row[0]: row[:5] for row in rows}
        columns = "userid long, query string, calls long, total_time_ms double, mean_time_ms double, batch long"
        statements.add_changed(spark.createDataFrame(rows, columns), root)
        assert {r.userid: tuple(r) for r in statements.current_stats(spark, root).collect()} == latest


def test_statistics_of_a_later_call_replace_the_earlier(spark, small):
    from marquee.operators.publish import read_current
    from marquee.plans import profiling
    from marquee.session import store_dir

    for _ in range(2):
        profiling.analyze_tables(spark, small, "person")
    profiling.analyze_tables(spark, small, "profession")
    stored = read_current(spark, store_dir(spark, "statistics", small))
    columns = stored.groupBy("table_name", "column_name").count().collect()
    assert {r["count"] for r in columns} == {1} and {r.table_name for r in columns} >= {"person", "profession"}
