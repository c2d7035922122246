from marquee.operators.warehouse import Warehouse
from marquee.plans import changes
from tests.oracle import assert_matches, duck


def test_realign_sequence(spark, medium, workdir):
    out = changes.realign_sequence(spark, medium, root=f"{workdir}/wh")
    assert_matches(
        out,
        "select 'person', max(id), max(id) + 1 from person union all select 'media', max(id), max(id) + 1 from media "
        "union all select 'profession', max(id), max(id) + 1 from profession union all select 'aka', max(id), max(id) + 1 from aka",
        medium,
    )
    wh = Warehouse(spark, f"{workdir}/wh", medium)
    assert wh.next_id("person") == duck(medium).execute("select max(id) + 1 from person").fetchall()[0][0]


def test_delete_where(spark, medium, workdir):
    root = f"{workdir}/wh"
    deleted = changes.delete_where(spark, medium, [9, 12], root=root)
    assert_matches(deleted, "select * from play where media_id in (9, 12)", medium)
    kept = Warehouse(spark, root, medium).read("play")
    assert_matches(kept, "select * from play where not coalesce(media_id in (9, 12), false)", medium)


def test_update_returning(spark, medium, workdir):
    root = f"{workdir}/wh"
    changed = changes.update_returning(spark, medium, 9, "tvMovie", root=root)
    assert_matches(
        changed,
        "select id, title, original_title, 'tvMovie', release_year, end_year, duration_mn from media where id = 9",
        medium,
    )
    table = Warehouse(spark, root, medium).read("media")
    assert_matches(
        table,
        "select id, title, original_title, case when id = 9 then 'tvMovie' else media_type end, release_year, "
        "end_year, duration_mn from media",
        medium,
    )
    assert changes.update_returning(spark, medium, -5, "x", root=root).count() == 0


def test_view_rule_cases(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("A House", 2025, None), ("A House", 2025, "movie"), ("A House", 2025, "series")],
                                 "title string, year int, media_type string")
    shown = F.coalesce(F.col("media_type") == "movie", F.lit(False))
    assert [r[0] for r in rows.select(shown).collect()] == [False, True, False]
    ruled = changes.default_media_type(rows)
    assert [r[0] for r in ruled.select(shown).collect()] == [True, True, False]


def test_appends_write_only_new_rows_and_compaction_merges(spark, medium, workdir):
    from marquee.operators.layout import compact
    from marquee.operators.publish import current_entry

    root = f"{workdir}/wh"
    wh = Warehouse(spark, root, medium)
    # Made-up new people for the append.
    new = spark.createDataFrame([(10**9, "New Person"), (10**9 + 1, "Another One")], "id bigint, name string")
    changes.insert_rows(wh, "person", new)
    changes.insert_rows(wh, "person", new.selectExpr("id + 2 as id", "name"))
    entry = current_entry(spark, f"{root}/person")
    assert len(entry["parts"]) == 3
    total = duck(medium).execute("select count(*) from person").fetchall()[0][0] + 4
    assert entry["rows"] == total and wh.read("person").count() == total
    compact(wh.read("person"), wh.table_root("person"))
    after = current_entry(spark, f"{root}/person")
    assert "parts" not in after and wh.read("person").count() == total


def test_an_earlier_version_stays_readable_after_a_delete(spark, medium, workdir):
    root = f"{workdir}/wh"
    before = Warehouse(spark, root, medium)
    before.publish("play", before.read("play"))
    old = before.read("play")
    changes.delete_where(spark, medium, [9], root=root)
    assert_matches(old, "select * from play", medium)
    assert_matches(before.read("play"), "select * from play where not coalesce(media_id = 9, false)", medium)
