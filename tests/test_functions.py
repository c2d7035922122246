import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.functions import sql as S
from marquee.operators import relational as R


def test_concat_rules(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("c", None)], "s string, n int")
    rows = df.select(S.concat_strict(F.col("s"), F.lit("-"), F.col("n")).alias("x"),
                     S.concat_skip_null(F.col("s"), F.lit("-"), F.col("n")).alias("y")).collect()
    assert [(r.x, r.y) for r in rows] == [("a-1", "a-1"), (None, "-2"), (None, "c-")]


def test_replace_first_and_split(spark):
    df = spark.createDataFrame([("aXbXc",), ("none",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(S.replace_first(F.col("s"), "X", "-")).collect()]
    assert got == ["a-bXc", "none", "", None]
    idx = spark.createDataFrame([("CREATE INDEX i ON t USING btree (a, b)",)], "d string")
    assert idx.select(S.replace_first(F.col("d"), r".*\((.*)\)", r"\1")).first()[0] == "a, b"
    parts = [r[0] for r in df.select(S.split_to_array(F.col("s"), "X")).collect()]
    assert parts == [["a", "b", "c"], ["none"], [], None]
    dots = spark.createDataFrame([("a.b",)], "s string").select(S.split_to_array(F.col("s"), ".")).first()[0]
    assert dots == ["a", "b"]


def test_division_and_rounding(spark):
    df = spark.createDataFrame([(1984, 90, 1.005), (-7, 45, 2.5)], "y int, d int, x double")
    r = df.select(S.int_divide(F.col("y"), F.lit(10)).alias("dec"),
                  S.decimal_divide(F.col("d"), F.lit(60), 2).alias("h"),
                  S.round_half_away(F.col("x"), 2).alias("r")).collect()
    assert r[0].dec == 198 and r[1].dec == 0
    assert spark.createDataFrame([(-7,)], "a int").select(S.int_divide(F.col("a"), F.lit(2))).first()[0] == -3
    assert r[0].h == Decimal("1.50") and r[0].r == Decimal("1.01")


def test_dates_intervals_and_case(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29), dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2, 1))],
                               "d date, a timestamp_ntz, b timestamp_ntz")
    r = df.select(S.shift_years(F.col("d"), -1).alias("s"), S.date_part("year", F.col("d")).alias("y"),
                  S.micros_between(F.col("b"), F.col("a")).alias("m"),
                  (F.col("a") + S.interval_from_text(F.lit("35 days 3 hours"))).alias("t"),
                  S.first_true((F.col("d") > F.lit(dt.date(2030, 1, 1)), F.lit("late")),
                               (F.col("d") > F.lit(dt.date(2000, 1, 1)), F.lit("recent"))).alias("c")).first()
    assert r.s == dt.date(2019, 2, 28) and r.y == 2020 and r.m == 90_000_000_000
    assert r.t == dt.datetime(2026, 2, 5, 3) and r.c == "recent"
    clock = df.select(*[c.alias(k) for k, c in S.clock().items()]).first()
    assert clock.current_date is not None


def test_array_text(spark):
    df = spark.createDataFrame([(["Drama", "War"],)], "g array<string>")
    assert df.select(S.array_text(F.col("g"))).first()[0] == "{Drama,War}"
    odd = spark.createDataFrame([(["a,b", None, "", 'q"'],)], "g array<string>")
    assert odd.select(S.array_text(F.col("g"))).first()[0] == '{"a,b",NULL,"","q\\""}'


def test_exact_numbers_first_matches_and_intervals(spark):
    row = spark.range(1).select(
        S.int_divide(F.lit(2**53 + 1), F.lit(1)).alias("whole"),
        S.decimal_divide(F.lit(1), F.lit(3)).alias("third"),
        S.replace_first(F.lit("ab ac ab"), "a(?=c)", "X").alias("ahead"),
        *(S.interval_from_text(F.lit(t).cast("string")).isNull().alias(n) for n, t in (("none", None), ("junk", "abc"))),
        (F.lit("2026-01-01").cast("timestamp") + S.interval_from_text(F.lit("1 day 03:04:05"))).cast("string").alias("t"),
    ).first()
    assert row.whole == 2**53 + 1 and str(row.third) == "0.3333333333333333" and row.ahead == "ab Xc ab"
    assert row.none and row.junk and row.t == "2026-01-02 03:04:05"


def test_percent_of_total_and_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "g string, v int")
    got = {r.v: r.percent for r in R.percent_of_total(df, "v").collect()}
    assert got[2] == Decimal("50.00") and got[1] == Decimal("25.00")
    # Made-up crews with tied fees.
    crew = spark.createDataFrame(
        [("sound", 31, 70), ("sound", 30, 70), ("sound", 32, 95), ("light", 41, 20), ("light", 40, 20)],
        "team string, member int, fee int")
    rows = R.number_within_groups(crew, ["team"], [F.col("fee").desc(), F.col("member")]).collect()
    assert {r.member: r.rn for r in rows} == {32: 1, 30: 2, 31: 3, 40: 1, 41: 2}


def test_subqueries_and_array_join(spark):
    outer = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    inner = spark.createDataFrame([(1, "x"), (2, "y")], "k2 int, v string")
    got = {r.k: r.v for r in R.lookup_one(outer, inner, "k", "k2", "v", "v").collect()}
    assert got == {1: "x", 2: "y", 3: None}
    twice = spark.createDataFrame([(1, "x"), (1, "z")], "k2 int, v string")
    assert R.lookup_one(outer.filter("k = 3"), twice, "k", "k2", "v", "v").first().v is None
    with pytest.raises(Exception):
        R.lookup_one(outer, twice, "k", "k2", "v", "v").collect()
    assert R.one_value(inner, F.count(F.lit(1))).first()[0] == 2
    idx = spark.createDataFrame([("t", "a"), ("t", "c")], "tab string, col string")
    defs = spark.createDataFrame([("t", ["a", "b"])], "tname string, cols array<string>")
    assert R.join_array_member(idx, defs, "tab", "tname", "col", "cols").count() == 1
    a = spark.createDataFrame([(1, None), (1, None)], "x int, y string")
    assert R.union_distinct(a, a).count() == 1


def test_scan_and_create_table(spark, medium, workdir):
    assert R.scan_table(spark, medium, "public.person").count() == R.scan_table(spark, medium, "person").count()
    # Made-up rows: one fits the person table, one has a name longer than its limit.
    good = spark.createDataFrame([(1, "Ann")], "id bigint, name string")
    back = R.create_table(good, "person", f"{workdir}/person")
    assert back.columns == ["id", "name", "birthdate", "birth_year", "death_year"] and back.count() == 1
    bad = spark.createDataFrame([(2, "x" * 151)], "id bigint, name string")
    with pytest.raises(ValueError):
        R.create_table(bad, "person", f"{workdir}/person2")


def test_command_line_runner(spark, small, workdir):
    from marquee.__main__ import main

    out = f"{workdir}/careers"
    main(["films.career_summary", small, "--param", 'names=["veminel wynissto"]', "--out", out])
    rows = spark.read.parquet(out).collect()
    assert [r.id for r in rows] == [7]
