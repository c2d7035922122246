"""Query-workload reports from the statement log.

The log holds one row per executed statement.  Some rows are delivered
twice (same ``log_id``, same values) and some arrive late, so every report
first keeps one row per ``log_id`` and filters on ``logged_at`` rather than
on arrival order.  Per-statement aggregation is partial (map-side), so a
statement that dominates the log reaches the shuffle as one row per task.
Times that are summed for money-like reports are read as exact decimals of
three places and rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import CATALOGUE_NAMES, Catalogue
from marquee.operators.ranking import top_k

SINCE = dt.datetime(2026, 10, 1, 0, 0, 0)
DEFAULT_USER = 24576
EXACT_MS = "decimal(18,3)"


def unique_statements(log: DataFrame, since: dt.datetime = SINCE) -> DataFrame:
    """One row per ``log_id`` logged at or after ``since``."""
    return log.filter(F.col("logged_at") >= F.lit(since)).dropDuplicates(["log_id"])


def statement_stats_frame(log: DataFrame, since: dt.datetime = SINCE) -> DataFrame:
    rows = unique_statements(log, since)
    return rows.groupBy("userid", "query").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration_ms").alias("total_time_ms"),
        F.avg("duration_ms").alias("mean_time_ms"),
    )


def statement_stats(spark: SparkSession, folder: str, since: dt.datetime = SINCE) -> DataFrame:
    """Calls, total and mean time per user and normalised statement since ``since``."""
    return statement_stats_frame(Catalogue(spark, folder).statement_log, since)


def _exact_stats(log: DataFrame, since: dt.datetime) -> DataFrame:
    rows = unique_statements(log, since).withColumn("__ms", F.col("duration_ms").cast(EXACT_MS))
    return rows.groupBy("userid", "query").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("__ms").alias("total"),
        F.avg("__ms").alias("mean"),
        F.count("__ms").alias("timed"),
    )


def _mean2(total: Column, count: Column) -> Column:
    """``total / count`` of non-negative times, rounded once to 2 places, half away from zero."""
    thousandths = (total * 1000).cast("decimal(38,0)")
    return (F.call_function("div", 2 * thousandths + 10 * count, 20 * count) / 100).cast("decimal(20,2)")


def _round2(c: Column, kind: str) -> Column:
    return F.round(c, 2).cast(kind)


def slowest_statements(
    spark: SparkSession, folder: str, userid: int = DEFAULT_USER, k: int = 20, since: dt.datetime = SINCE
) -> DataFrame:
    """One user's k slowest statements by mean time, with their share of the user's time."""
    log = Catalogue(spark, folder).statement_log.filter(F.col("userid") == userid)
    stats = _exact_stats(log, since)
    whole = stats.agg(F.sum("total").alias("__all"))
    shared = stats.crossJoin(F.broadcast(whole)).withColumn(
        "__pct", F.try_divide(F.col("total") * 100, F.col("__all"))
    )
    best = top_k(shared, [F.col("mean").desc_nulls_first(), F.col("query")], k)
    return best.select(
        "position",
        "query",
        "calls",
        F.when(F.col("timed") > 0, _mean2(F.col("total"), F.col("timed"))).alias("avg_time_ms"),
        _round2(F.col("total"), "decimal(20,2)").alias("total_time_ms"),
        _round2(F.col("__pct"), "decimal(7,2)").alias("percent_time"),
    )


def workload_by_user(
    spark: SparkSession, folder: str, usenames: Sequence[str] | None = None, since: dt.datetime = SINCE
) -> DataFrame:
    """Statements, calls and time per named database user, costliest first."""
    c = Catalogue(spark, folder)
    stats = _exact_stats(c.statement_log, since)
    per_user = stats.groupBy("userid").agg(
        F.count(F.lit(1)).alias("nb_queries"),
        F.sum("calls").alias("total_calls"),
        F.sum("total").alias("__total"),
    )
    users = c.db_users
    if usenames is not None:
        users = users.filter(F.col("usename").isin(list(usenames)))
    joined = per_user.join(users, per_user["userid"] == users["usesysid"], "inner")
    return joined.select(
        "usename",
        "usesysid",
        F.col("nb_queries").cast("bigint").alias("nb_queries"),
        F.col("total_calls").cast("bigint").alias("total_calls"),
        _round2(F.col("__total"), "decimal(20,2)").alias("total_time_ms"),
    ).orderBy(F.col("total_time_ms").desc_nulls_last(), "usesysid")


def session_span_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first and last statement time and the span between them."""
    log = Catalogue(spark, folder).statement_log
    per_user = log.groupBy("userid").agg(
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
        F.count_distinct("log_id").alias("n_statements"),
    )
    return per_user.select(
        "userid",
        "first_at",
        "last_at",
        F.timestamp_diff("MICROSECOND", F.col("first_at"), F.col("last_at")).cast("bigint").alias("span_us"),
        "n_statements",
    )


def maintenance_frame(log: DataFrame, counts: DataFrame, since: dt.datetime = SINCE) -> DataFrame:
    rows = unique_statements(log, since)
    affected = F.coalesce(F.col("rows_affected"), F.lit(0))
    changes = rows.groupBy(F.col("target_table").alias("table_name")).agg(
        F.sum(F.when(F.col("command").isin("UPDATE", "DELETE"), affected).otherwise(0)).alias("n_dead"),
        F.sum(F.when(F.col("command").isin("INSERT", "UPDATE", "DELETE"), affected).otherwise(0)).alias("n_changed"),
    )
    joined = counts.join(changes, "table_name", "left")
    dead = F.coalesce(F.col("n_dead"), F.lit(0)).cast("bigint")
    changed = F.coalesce(F.col("n_changed"), F.lit(0)).cast("bigint")
    return joined.select(
        "table_name",
        "n_rows",
        dead.alias("n_dead"),
        changed.alias("n_changed"),
        (dead > F.lit(50) + F.lit(0.2) * F.col("n_rows")).alias("compact_due"),
        (changed > F.lit(50) + F.lit(0.1) * F.col("n_rows")).alias("profile_due"),
    )


def row_counts(spark: SparkSession, folder: str, names: Sequence[str] = CATALOGUE_NAMES) -> DataFrame:
    c = Catalogue(spark, folder)
    parts = [c.table(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def maintenance_due(spark: SparkSession, folder: str, since: dt.datetime = SINCE) -> DataFrame:
    """Tables due for compaction or re-profiling from rows changed since ``since``."""
    c = Catalogue(spark, folder)
    return maintenance_frame(c.statement_log, row_counts(spark, folder), since)


def row_census(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the ten catalogue tables."""
    return row_counts(spark, folder).select("table_name", F.col("n_rows").alias("nb_row"))


STATEMENT_STATS_SQL = """
with u as (select distinct * from statement_log where logged_at >= timestamp '2026-10-01 00:00:00')
select userid, query, count(*) as calls, sum(duration_ms) as total_time_ms, avg(duration_ms) as mean_time_ms
from u group by userid, query
"""

WORKLOAD_BY_USER_SQL = """
with u as (select distinct * from statement_log where logged_at >= timestamp '2026-10-01 00:00:00'),
s as (select userid, query, count(*) as calls, sum(duration_ms::decimal(18,3)) as total from u group by 1, 2)
select d.usename, d.usesysid, count(*) as nb_queries, sum(s.calls)::bigint as total_calls,
  round(sum(s.total), 2)::decimal(20,2) as total_time_ms
from s join db_users d on d.usesysid = s.userid group by d.usename, d.usesysid
"""

SESSION_SPAN_PER_USER_SQL = """
select userid, min(logged_at) as first_at, max(logged_at) as last_at,
  date_diff('microsecond', min(logged_at), max(logged_at)) as span_us, count(distinct log_id) as n_statements
from statement_log group by userid
"""

ROW_CENSUS_SQL = """
select 'person' as table_name, count(*) as nb_row from person union all
select 'media', count(*) from media union all select 'have_genre', count(*) from have_genre union all
select 'profession', count(*) from profession union all
select 'have_profession', count(*) from have_profession union all
select 'known_for', count(*) from known_for union all select 'directed', count(*) from directed union all
select 'play', count(*) from play union all select 'have_episode', count(*) from have_episode union all
select 'aka', count(*) from aka
"""

MAINTENANCE_DUE_SQL = """
with u as (select distinct * from statement_log where logged_at >= timestamp '2026-10-01 00:00:00'),
c as (""" + ROW_CENSUS_SQL + """),
ch as (
  select target_table as table_name,
    sum(case when command in ('UPDATE', 'DELETE') then coalesce(rows_affected, 0) else 0 end) as n_dead,
    sum(case when command in ('INSERT', 'UPDATE', 'DELETE') then coalesce(rows_affected, 0) else 0 end) as n_changed
  from u group by 1
)
select c.table_name, c.nb_row as n_rows, coalesce(ch.n_dead, 0)::bigint as n_dead,
  coalesce(ch.n_changed, 0)::bigint as n_changed,
  coalesce(ch.n_dead, 0) > 50 + 0.2 * c.nb_row as compact_due,
  coalesce(ch.n_changed, 0) > 50 + 0.1 * c.nb_row as profile_due
from c left join ch on ch.table_name = c.table_name
"""
