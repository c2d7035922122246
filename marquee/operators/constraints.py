"""Integrity checks that return violation counts instead of rejecting rows.

Parquet tables do not enforce keys or CHECK rules, so the catalogue is
loaded first and validated afterwards, as a bulk load does.  Each check is a
job: NOT NULL and length rules are one aggregation per table; keys are a
group-by on the key; references are joins of the counted non-NULL child keys
against the parent keys.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.catalog import TableSpec

#: Rows whose keys one task counts, about.
KEYED_ROWS = 1_000_000


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows where each listed column is NULL, one scan for all columns."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)]
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").cast("bigint").alias("null_rows"))
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(F.lit(table).alias("table_name"), F.inline(F.array(*structs)))


def length_overflows(df: DataFrame, table: str, limits: Mapping[str, int]) -> DataFrame:
    """Per text column: values longer than the limit (in code points) and the longest."""
    cols = list(limits)
    aggs: list[Column] = []
    for i, c in enumerate(cols):
        n = F.char_length(F.col(c))
        aggs += [F.count_if(n > limits[c]).alias(f"__o{i}"), F.max(n).alias(f"__l{i}")]
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(limits[c]).cast("int").alias("max_length"),
            F.col(f"__o{i}").cast("bigint").alias("over_rows"),
            F.col(f"__l{i}").cast("int").alias("longest"),
        )
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.lit(table).alias("table_name"), F.inline(F.array(*structs)))


def out_of_range(df: DataFrame, table: str, targets: Mapping[str, str]) -> DataFrame:
    """Per column: non-NULL values that do not fit a target type (``try_cast`` gives NULL)."""
    cols = list(targets)
    aggs = [
        F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(targets[c]).isNull()).alias(f"__x{i}")
        for i, c in enumerate(cols)
    ]
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(targets[c]).alias("target_type"),
            F.col(f"__x{i}").cast("bigint").alias("bad_rows"),
        )
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.lit(table).alias("table_name"), F.inline(F.array(*structs)))


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One-row count of rows whose key has a NULL part or occurs more than once."""
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    nulls = df.filter(has_null).agg(F.count(F.lit(1)).alias("v"))
    dupes = (
        df.filter(~has_null)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
    )
    return nulls.unionByName(dupes).agg(F.sum("v").cast("bigint").alias("violations"))


def unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL value occurs more than once; keys with a NULL never clash."""
    present = df.dropna(subset=list(columns))
    return (
        present.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
    )


def orphan_rows(child: DataFrame, columns: Sequence[str], parent: DataFrame, parent_columns: Sequence[str]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row."""
    present = child.dropna(subset=list(columns))
    keys = parent.select(*[F.col(p).alias(f"__p{i}") for i, p in enumerate(parent_columns)])
    cond = None
    for i, c in enumerate(columns):
        term = present[c] == keys[f"__p{i}"]
        cond = term if cond is None else cond & term
    return present.join(keys, cond, "left_anti")


def orphan_count(child: DataFrame, columns: Sequence[str], parent: DataFrame, parent_columns: Sequence[str]) -> DataFrame:
    """Number of orphan child rows.

    Child keys are counted first (map-side), so a key held by a large share
    of the child rows reaches the anti join as one row with its count, and
    the parent keys are de-duplicated the same way.
    """
    keys = child.dropna(subset=list(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    parents = parent.select(*parent_columns).distinct()
    orphans = orphan_rows(keys, columns, parents, parent_columns)
    return orphans.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("violations"))


def failing_rows(df: DataFrame, rule: Column) -> DataFrame:
    """Rows for which a CHECK rule is false; a NULL (unknown) result passes."""
    return df.filter(~F.coalesce(rule, F.lit(True)))


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _common_key_type(frames_and_cols) -> str:
    """bigint when every key column is integral (cheaper to hash and compare), else string."""
    for df, cols in frames_and_cols:
        for c in cols:
            if not isinstance(df.schema[c].dataType, _INTEGRAL):
                return "string"
    return "bigint"


def _tasks(*frames: DataFrame) -> int:
    """Number of tasks that get about ``KEYED_ROWS`` rows each.

    Left to itself, Spark joins partitions by their compressed size, so a task gets more keys as tables grow.
    """
    return max(frames[0].sparkSession.sparkContext.defaultParallelism, math.ceil(sum(f.count() for f in frames) / KEYED_ROWS))


def _named(counts: DataFrame, names: Sequence[tuple[str, str]]) -> DataFrame:
    """(table_name, constraint_name, violations) of counts (number, violations), by place in ``names``."""
    table, constraint = (F.array(*map(F.lit, column))[F.col("number")] for column in zip(*names, strict=True))
    return counts.select(table.alias("table_name"), constraint.alias("constraint_name"), "violations")


def key_report(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """Primary-key violations of all tables in one shuffle.

    Every table contributes ``(number of the constraint, key as an array)``; keys are
    counted together and rows of keys seen more than once, plus rows whose
    key has a NULL part, are the violations.
    """
    specs = [s for s in specs if s.primary_key]
    kind = _common_key_type([(tables[s.name], s.primary_key) for s in specs])
    parts = []
    for number, spec in enumerate(specs):
        key = F.array(*[F.col(k).cast(kind) for k in spec.primary_key])
        has_null = F.lit(False)
        for k in spec.primary_key:
            has_null = has_null | F.col(k).isNull()
        parts.append(tables[spec.name].select(F.lit(number).alias("number"), F.when(~has_null, key).alias("key")))
    keys = union_all(parts)
    nulls = keys.filter(F.col("key").isNull()).groupBy("number").agg(F.count(F.lit(1)).alias("v"))
    repeats = (
        keys.filter(F.col("key").isNotNull())
        .repartition(_tasks(keys), "number", "key")
        .groupBy("number", "key")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .groupBy("number")
        .agg(F.sum("n").alias("v"))
    )
    counts = nulls.unionByName(repeats).groupBy("number").agg(F.sum("v").cast("bigint").alias("violations"))
    return _named(counts, [(s.name, s.primary_key_name) for s in specs])


def reference_report(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """Orphan counts of every single-column reference in one join.

    Child and parent keys are dealt to the same tasks.  Each counts its child keys per
    constraint as they arrive (a key held by a tenth of the child rows becomes one row),
    de-duplicates its parent keys, and finds the orphans.
    """
    links = [(spec, fk) for spec in specs for fk in spec.foreign_keys]
    kind = _common_key_type(
        [pair for spec, fk in links for pair in ((tables[spec.name], fk.columns), (tables[fk.parent], fk.parent_columns))]
    )
    targets = list(dict.fromkeys((fk.parent, *fk.parent_columns) for _, fk in links))
    children = union_all([
        tables[spec.name].select(
            F.lit(number).alias("number"),
            F.lit(targets.index((fk.parent, *fk.parent_columns))).alias("parent"),
            F.col(*fk.columns).cast(kind).alias("key"),
        )
        for number, (spec, fk) in enumerate(links)
    ])
    parents = union_all([
        tables[name].select(F.lit(parent).alias("parent"), F.col(column).cast(kind).alias("key"))
        for parent, (name, column) in enumerate(targets)
    ])
    tasks = _tasks(children, parents)
    child_keys, parent_keys = (
        keys.filter(F.col("key").isNotNull()).repartition(tasks, "parent", "key") for keys in (children, parents)
    )
    counts = (
        child_keys.groupBy("parent", "key", "number")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(parent_keys.distinct().withColumn("known", F.lit(True)), ["parent", "key"], "left")
        .filter(F.col("known").isNull())  # an anti join would move below the union and shuffle for every constraint
        .groupBy("number")
        .agg(F.sum("n").cast("bigint").alias("violations"))
    )
    return _named(counts, [(spec.name, fk.name) for spec, fk in links])


def validate(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]) -> DataFrame:
    """Violation counts of every key, uniqueness and reference constraint, zeros included."""
    listed = []
    for spec in specs:
        if spec.primary_key:
            listed.append((spec.name, spec.primary_key_name))
        listed += [(spec.name, name) for name, _ in spec.unique]
        listed += [(spec.name, fk.name) for fk in spec.foreign_keys]
    spark = next(iter(tables.values())).sparkSession
    every = spark.createDataFrame(listed, "table_name string, constraint_name string")
    found = [key_report(tables, specs), reference_report(tables, specs)]
    for spec in specs:
        for name, cols in spec.unique:
            found.append(
                unique_violations(tables[spec.name], cols).select(
                    F.lit(spec.name).alias("table_name"), F.lit(name).alias("constraint_name"), "violations"
                )
            )
    counts = union_all(found)
    return every.join(counts, ["table_name", "constraint_name"], "left").select(
        "table_name", "constraint_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


class ConstraintViolation(RuntimeError):
    """Raised in strict mode when any constraint has violating rows."""


def require_clean(report: DataFrame) -> DataFrame:
    """Strict mode: raise before anything is published if any count is above zero."""
    bad = report.filter(F.col("violations") > 0).collect()
    if bad:
        summary = ", ".join(f"{r.constraint_name}={r.violations}" for r in bad)
        raise ConstraintViolation(f"constraints violated: {summary}")
    return report
