"""Relational building blocks with the catalogue's SQL semantics.

* :func:`percent_of_total`: each row's share of a grand total.  The total is
  one aggregate row, broadcast to every task (a literal ``OVER ()`` window
  would pull the whole table into one task).
* :func:`number_within_groups`: ``row_number() OVER (PARTITION BY g ORDER
  BY x)`` that stays balanced when one group holds a large share of the rows:
  rows are numbered along one global order (range-bucketed), and each
  group's numbers start from its first position.
* :func:`join_array_member`: equi-join plus "value is in that array".
* :func:`one_value` / :func:`lookup_one`: scalar and correlated subqueries;
  a correlated lookup that finds several rows is an error, as in SQL.
* :func:`union_distinct`, :func:`scan_table`, :func:`create_table`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import SPECS, TableSpec, read_table
from marquee.operators.constraints import length_overflows
from marquee.operators.publish import publish_table
from marquee.operators.ranking import row_positions


def percent_of_total(df: DataFrame, value: str, name: str = "percent", places: int = 2) -> DataFrame:
    """``100 * x / sum(x) OVER ()`` on exact decimals, rounded half away from zero."""
    total = df.agg(F.sum(F.col(value).cast("decimal(38,6)")).alias("__total"))
    share = F.try_divide(F.col(value).cast("decimal(38,6)") * 100, F.col("__total"))
    return df.crossJoin(F.broadcast(total)).withColumn(name, F.round(share, places)).drop("__total")


def number_within_groups(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rn"
) -> DataFrame:
    """1..n within each group following ``order`` (make ``order`` total for repeatable numbers)."""
    keys = [F.col(g) for g in groups]
    placed = row_positions(df, [*keys, *order], "__pos")
    starts = placed.groupBy(*groups).agg(F.min("__pos").alias("__start"))
    return placed.join(starts, list(groups), "inner").withColumn(
        name, (F.col("__pos") - F.col("__start") + 1).cast("int")
    ).drop("__pos", "__start")


def join_array_member(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, value: str, array: str
) -> DataFrame:
    """``l.k = r.k AND l.x = ANY(r.xs)``, joined on both key and element.

    The array is opened into its distinct elements first, so rows of a frequent key only meet
    the arrays that hold their value.
    """
    opened = right.withColumn("__member", F.explode(F.array_distinct(array)))
    cond = (left[left_key] == opened[right_key]) & (left[value] == opened["__member"])
    return left.join(opened, cond, "inner").drop("__member")


def one_value(df: DataFrame, expr: Column, name: str = "value") -> DataFrame:
    """A one-row, one-column frame: the scalar subquery ``(SELECT expr FROM df)``."""
    return df.agg(expr.alias(name))


def lookup_one(
    outer: DataFrame, inner: DataFrame, outer_key: str, inner_key: str, value: str, name: str
) -> DataFrame:
    """``(SELECT value FROM inner WHERE inner_key = outer.outer_key)`` per outer row.

    NULL when nothing matches; an error when an outer row matches several rows.
    """
    per_key = inner.groupBy(F.col(inner_key).alias("__k")).agg(
        F.count(F.lit(1)).alias("__n"), F.first(value).alias("__v")
    )
    several = F.raise_error(F.lit("more than one row returned by a subquery used as an expression"))
    found = outer.join(per_key, outer[outer_key] == per_key["__k"], "left")
    return found.withColumn(name, F.when(F.col("__n") > 1, several).otherwise(F.col("__v"))).drop("__k", "__n", "__v")


def union_distinct(first: DataFrame, second: DataFrame) -> DataFrame:
    """``q1 UNION q2``: positional union without duplicates (NULLs compare equal)."""
    return first.union(second).distinct()


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table by plain or schema-qualified name (``public.person``)."""
    plain = name.split(".")[-1].strip('"').lower()
    return read_table(spark, folder, plain)


def conform(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns of ``spec`` in order and type; columns the rows lack become NULL."""
    return rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in spec.schema.fields
        ]
    )


def create_table(rows: DataFrame, spec: TableSpec | str, root: str) -> DataFrame:
    """Create (or replace with a new version) a typed table; rows must fit it.

    Values that cannot be cast fail the job (ANSI casts); text longer than a
    declared length or NULLs in required columns are refused before anything
    is published.
    """
    spec = SPECS[spec] if isinstance(spec, str) else spec
    typed = conform(rows, spec)
    problems = []
    if spec.lengths:
        over = length_overflows(typed, spec.name, spec.lengths).filter(F.col("over_rows") > 0).collect()
        problems += [f"{r.column_name} longer than {r.max_length} on {r.over_rows} rows" for r in over]
    if spec.required:
        counts = typed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required]).first()
        problems += [f"{c} NULL on {counts[c]} rows" for c in spec.required if counts[c]]
    if problems:
        raise ValueError(f"rows do not fit {spec.name}: " + "; ".join(problems))
    return publish_table(typed, root)
