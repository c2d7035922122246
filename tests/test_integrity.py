import re

import pytest

from marquee.catalog import CATALOGUE, Catalogue
from marquee.operators import constraints
from marquee.operators.constraints import ConstraintViolation
from marquee.plans import integrity as ig
from marquee.plans import lookups as lk
from tests.oracle import assert_matches

CASES = [
    (ig.check_not_null, ig.CHECK_NOT_NULL_SQL),
    (ig.oversize_values, ig.OVERSIZE_VALUES_SQL),
    (ig.validate_catalogue, ig.VALIDATE_CATALOGUE_SQL),
    (ig.person_key_violations, ig.PERSON_KEY_VIOLATIONS_SQL),
    (ig.episode_link_issues, ig.EPISODE_LINK_ISSUES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, medium, query, sql):
    assert assert_matches(query(spark, medium), sql, medium) > 0


def test_strict_mode_raises(spark, medium):
    with pytest.raises(ConstraintViolation):
        ig.validate_catalogue(spark, medium, strict=True)


def test_validate_reports_all_twenty(spark, medium):
    rows = ig.validate_catalogue(spark, medium).collect()
    assert len(rows) == 20
    assert {r.constraint_name for r in rows} >= {"pk_person", "unique_profession", "fk_aka_media"}


def test_tasks_that_count_keys_grow_in_number(spark, medium, monkeypatch):
    monkeypatch.setattr(constraints, "KEYED_ROWS", 5_000)
    plan = ig.validate_catalogue(spark, medium)._jdf.queryExecution().executedPlan().toString()
    tasks = [int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)]
    keys = sum(Catalogue(spark, medium).table(s.name).count() for s in CATALOGUE if s.primary_key)
    assert len(tasks) == 3 and min(tasks) >= keys / 5_000
    assert_matches(ig.validate_catalogue(spark, medium), ig.VALIDATE_CATALOGUE_SQL, medium)


def test_check_rule_null_passes(spark):
    from pyspark.sql import functions as F

    from marquee.operators.constraints import failing_rows

    df = spark.createDataFrame([(1, 1800), (2, None), (3, 1900)], "id int, y int")
    assert [r.id for r in failing_rows(df, F.col("y") >= 1850).collect()] == [1]
    assert lk.check_release_year is not None


def test_out_of_range(spark):
    from marquee.operators.constraints import out_of_range

    df = spark.createDataFrame([(1, "7"), (40000, "x"), (None, None)], "n bigint, s string")
    got = {r.column_name: r.bad_rows for r in out_of_range(df, "t", {"n": "smallint", "s": "int"}).collect()}
    assert got == {"n": 1, "s": 1}


def test_sql_label_function(spark):
    from marquee.functions.text import register_sql_functions

    register_sql_functions(spark)
    assert spark.sql("select title_year('E.T.', 1982)").first()[0] == "E.T. (1982)"
