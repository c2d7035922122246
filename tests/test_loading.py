"""Loading in awkward order and into tables that are already published (rows are made up)."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from marquee.catalog import STATEMENT_LOG, Catalogue
from marquee.operators.publish import publish_table
from marquee.operators.warehouse import Warehouse
from marquee.plans import changes, workload
from marquee.sources.dump import read_copy_block
from marquee.streaming.statements import current_stats, run_statement_stats
from tests.oracle import assert_matches


def test_append_to_a_loaded_catalogue(spark, small, workdir):
    people = spark.read.parquet(f"{small}/profession.parquet")
    publish_table(people, f"{workdir}/loaded/profession")
    warehouse = Warehouse(spark, f"{workdir}/changes", f"{workdir}/loaded")
    warehouse.append("profession", people.limit(2))
    warehouse.append("profession", people.limit(1))
    assert warehouse.read("profession").count() == people.count() + 3


def test_restarted_counter_gives_its_own_value_first(spark, small, workdir):
    warehouse = Warehouse(spark, workdir, small)
    warehouse.set_last_id("person", 100, restart=True)
    batch = spark.createDataFrame([("b",), ("a",)], "name string")
    rows, last = changes.assign_ids(spark, warehouse, "person", batch, ["name"])
    assert sorted(r.id for r in rows.collect()) == [100, 101] and last == 101
    assert warehouse.next_id("person") == 102


def test_dump_rows_that_look_like_headers(spark, workdir):
    path = f"{workdir}/dump.sql"
    with open(path, "w", encoding="utf-8") as out:
        out.write(
            "COPY public.other (a) FROM stdin;\nCOPY public.label (genre, id) FROM stdin;\n\\.\n\n"
            "COPY public.label (genre, id) FROM stdin;\nCOPY that\t1\nCOPY x (y) FROM stdin;\t2\n\\N\t3\n\\.\n"
        )
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("genre", T.StringType())])
    rows = {r.id: r.genre for r in read_copy_block(spark, path, "label", schema).collect()}
    assert rows == {1: "COPY that", 2: "COPY x (y) FROM stdin;", 3: None}


@pytest.mark.parametrize("newest_first", [True, False])
def test_statistics_of_late_and_old_files(spark, workdir, newest_first):
    source = f"{workdir}/log"
    for month in (10, 11, 12):
        rows = [(month * 10 + i, dt.datetime(2026, month, 1 + i), 1, "SELECT", None, "q", 2.0, 1) for i in range(5)]
        frame = spark.createDataFrame([*rows, rows[0]], STATEMENT_LOG.schema)
        frame.coalesce(1).write.mode("append").parquet(source)
        for name in os.listdir(source):
            path = os.path.join(source, name)
            if name.endswith(".parquet") and os.path.getmtime(path) > 1e9 + 1e8:
                age = -month if newest_first else month
                os.utime(path, (1e9 + age * 4e6, 1e9 + age * 4e6))
        if month == 11:  # stop and restart with the rest
            run_statement_stats(spark, source, f"{workdir}/stats", f"{workdir}/progress")
    run_statement_stats(spark, source, f"{workdir}/stats", f"{workdir}/progress")
    assert [(r.calls, r.total_time_ms) for r in current_stats(spark, f"{workdir}/stats").collect()] == [(15, 30.0)]


def test_small_log_files_share_a_batch(spark, small, workdir):
    log = Catalogue(spark, small).statement_log
    log.repartition(5).write.parquet(f"{workdir}/log")
    query = run_statement_stats(spark, f"{workdir}/log", f"{workdir}/stats", f"{workdir}/progress")
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [log.count()]
    assert_matches(current_stats(spark, f"{workdir}/stats"), workload.STATEMENT_STATS_SQL, small)
