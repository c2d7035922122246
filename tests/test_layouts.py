import json
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators import layout
from marquee.operators.layout import partitioned_layout, sorted_layout, zone_map_layout
from marquee.operators.publish import current_entry
from marquee.plans import layouts as ly
from marquee.plans import lookups as lk
from tests.oracle import assert_matches, duck


def key_ranges(table, key):
    per_file = table.groupBy(F.col("_metadata.file_path")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    return sorted((r.low, r.high) for r in per_file.filter("low is not null").collect())


def assert_ranges_meet_at_most(ranges):
    assert len(ranges) > 3
    for (_, high), (low, _) in zip(ranges, ranges[1:]):
        assert high <= low


def test_layout_sorted_same_rows_and_pruning(spark, medium, workdir):
    back = ly.layout_sorted(spark, medium, root=f"{workdir}/sorted", target_bytes=20_000)
    assert_matches(back, "select * from person", medium)
    ranges = key_ranges(back, "id")
    assert_ranges_meet_at_most(ranges)
    assert sum(low <= 7 <= high for low, high in ranges) == 1
    hit = back.filter("id = 7")
    assert "EqualTo(id,7)" in hit._jdf.queryExecution().executedPlan().toString()
    assert_matches(hit, "select * from person where id = 7", medium)


def test_layout_sorted_by_name_prefix(spark, medium, workdir):
    back = ly.layout_sorted(spark, medium, key="name", root=f"{workdir}/byname", target_bytes=20_000)
    assert sum(low <= "Sb" and high >= "Sa" for low, high in key_ranges(back, "name")) < 4
    assert_matches(back.filter(F.col("name").startswith("Sa")), "select * from person where starts_with(name, 'Sa')", medium)


def test_layout_expression(spark, medium, workdir):
    back = ly.layout_expression(spark, medium, root=f"{workdir}/lower", target_bytes=20_000)
    assert_matches(back, "select *, lower(name) from person", medium)
    assert_ranges_meet_at_most(key_ranges(back, "name_lower"))
    got = back.filter("name_lower = 'veminel wynissto'").drop("name_lower")
    want = lk.person_lookup_casefold(spark, medium, ["veminel wynissto"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_value_on_half_the_rows_is_written_by_several_tasks(spark, workdir):
    odd = ["", "=", "==x", None, "a b", "%"]
    rows = [(i, "movie" if i % 2 else odd[i // 2 % 6], 1999 if i % 2 else i // 200) for i in range(20_000)]
    spark.createDataFrame(rows, "id long, kind string, year int").write.parquet(f"{workdir}/in")
    table = spark.read.parquet(f"{workdir}/in")
    parts = partitioned_layout(table, "kind", f"{workdir}/kinds", target_bytes=20_000)
    assert sorted(parts.collect(), key=lambda r: r.id) == sorted(table.collect(), key=lambda r: r.id)
    movies = parts.filter("kind = 'movie'")
    assert movies.select("_metadata.file_path").distinct().count() > 2
    assert parts.filter("kind = ''").select("id").count() == sum(kind == "" for _, kind, _ in rows)
    zones = zone_map_layout(table, "year", f"{workdir}/years", target_bytes=20_000).collect()
    assert sum(z.min_year == z.max_year == 1999 for z in zones) > 1 and sum(z.n_rows for z in zones) == len(rows)


@pytest.fixture
def shrunk(spark, workdir, monkeypatch):
    """A table whose file is far smaller than its rows in memory, and tasks that may sort few of them."""
    monkeypatch.setattr(layout, "SORTED_BYTES", 200_000)
    year = "if(id % 9 = 0, null, id div 100) as year"
    spark.range(10_000).selectExpr("id", "'the same text everywhere' as name", year).write.parquet(f"{workdir}/in")
    return spark.read.parquet(f"{workdir}/in")


def test_zone_map_of_a_shrunk_file_is_sorted_by_several_tasks(shrunk, workdir):
    zones = zone_map_layout(shrunk, "year", f"{workdir}/years").collect()
    assert len(zones) > 4 and sum(z.n_rows for z in zones) == 10_000


def test_one_text_of_a_shrunk_file_is_written_by_several_tasks(shrunk, workdir):
    back = partitioned_layout(shrunk, "name", f"{workdir}/names")
    assert back.select("_metadata.file_path").distinct().count() > 2
    assert back.count() == 10_000


def test_derived_key_of_a_shrunk_file_is_sorted_by_several_tasks(shrunk, workdir):
    back = sorted_layout(shrunk.withColumn("digits", F.lpad("id", 5, "0")), "digits", f"{workdir}/digits")
    assert_ranges_meet_at_most(key_ranges(back, "digits"))


def test_shrunk_file_is_sorted_by_several_tasks(shrunk, workdir):
    back = sorted_layout(shrunk, "id", f"{workdir}/sorted")
    assert_ranges_meet_at_most(key_ranges(back, "id"))
    assert sorted(r.id for r in back.collect()) == list(range(10_000))


def test_layout_partitioned(spark, medium, workdir):
    root = f"{workdir}/bytype"
    back = ly.layout_partitioned(spark, medium, root=root)
    assert_matches(back, "select * from media", medium)
    movies = back.filter(F.col("media_type") == "movie")
    plan = movies._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "PartitionFilters" in line][0]
    assert "media_type" in scan.split("PartitionFilters:")[1].split("]")[0] and "movie" in scan
    movies.collect()
    scan_node = movies._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert int(scan_node.metrics().apply("numFiles").value()) == 1
    assert sorted(map(tuple, movies.collect())) == sorted(map(tuple, lk.media_by_type(spark, medium).collect()))
    assert back.filter(F.col("media_type").isNull()).count() == duck(medium).execute(
        "select count(*) from media where media_type is null").fetchall()[0][0]


def test_layout_zone_map(spark, medium, workdir):
    root = f"{workdir}/zones"
    report = ly.layout_zone_map(spark, medium, root=root, target_bytes=20_000).collect()
    total = duck(medium).execute("select count(*) from media").fetchall()[0][0]
    assert sum(r.n_rows for r in report) == total
    known = sorted((r.min_year, r.max_year) for r in report if r.min_year is not None)
    for (lo1, hi1), (lo2, hi2) in zip(known, known[1:]):
        assert hi1 <= lo2
    assert any(r.min_year is None for r in report)


def test_layout_bucketed(spark, medium, workdir):
    back = ly.layout_bucketed(spark, medium, buckets=8, root=f"{workdir}/buckets")
    assert_matches(back, "select * from play", medium)
    person = spark.read.parquet(f"{medium}/person.parquet").repartition(8, "id")
    joined = back.join(person, back["actor_id"] == person["id"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    bucket_side = [line for line in plan.splitlines() if "FileScan parquet" in line and "actor_id" in line]
    assert bucket_side and "Exchange hashpartitioning(actor_id" not in plan
    files = back.select("_metadata.file_path").distinct().count()
    assert files <= 8 + 16  # one per bucket, and some for the most frequent actor
    assert joined.count() == duck(medium).execute("select count(*) from play p join person pe on pe.id = p.actor_id").fetchall()[0][0]


def test_layout_partial(spark, medium, workdir):
    back = ly.layout_partial(spark, medium, root=f"{workdir}/pilot")
    assert_matches(back, "select * from media where media_type = 'tvPilot'", medium)
    recorded = json.dumps(current_entry(spark, f"{workdir}/pilot"))
    size = os.path.getsize(f"{medium}/media.parquet")
    assert "media.parquet" in recorded and str(size) in recorded  # a file replaced under its name shows


def test_compact_twice(spark, medium, workdir):
    root = f"{workdir}/wh"
    once = ly.compact_table(spark, medium, root=root)
    assert_matches(once, "select * from play", medium)
    twice = ly.compact_table(spark, medium, root=root, reprofile=True)
    assert_matches(twice, "select * from play", medium)
