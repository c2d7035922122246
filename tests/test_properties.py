"""Property tests: round trips and laws that must hold for any input."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.sql import replace_first, split_to_array
from marquee.sources.export import copy_lines, parse_copy_lines, same_rows

TEXT = st.text(alphabet=st.sampled_from(list("ab\\\t\n\r N'\"é")), max_size=8)
ROWS = st.lists(st.tuples(st.integers(-(2**40), 2**40), st.one_of(st.none(), TEXT)), min_size=1, max_size=12)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ROWS)
def test_copy_text_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, s string")
    lines = spark.createDataFrame(copy_lines(df).collect())
    assert same_rows(df, parse_copy_lines(lines, df.schema))


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="ab,.", max_size=6)), min_size=1, max_size=10))
def test_split_matches_sql(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(split_to_array(F.col("s"), ",")).collect()]
    want = [None if v is None else ([] if v == "" else v.split(",")) for v in values]
    assert got == want


@SETTINGS
@given(values=st.lists(st.text(alphabet="abx-", max_size=8), min_size=1, max_size=10))
def test_replace_first_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(replace_first(F.col("s"), "x+", "<>")).collect()]
    assert got == [re.sub("x+", "<>", v, count=1) for v in values]


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=30),
       ids=st.lists(st.integers(0, 5), max_size=3))
def test_delete_keeps_plus_deleted_is_input(spark, rows, ids):
    df = spark.createDataFrame(rows, "media_id int, actor_id int")
    cond = F.coalesce(F.col("media_id").isin(ids), F.lit(False))
    assert same_rows(df, df.filter(~cond).unionByName(df.filter(cond)))


def test_copy_lines_with_wrong_field_count_fail(spark):
    import pytest

    lines = spark.createDataFrame([("1\tx\textra",)], "value string")
    schema = spark.createDataFrame([], "id bigint, s string").schema
    with pytest.raises(Exception):
        parse_copy_lines(lines, schema).select("id").collect()
