"""Sort the rows of related tables into those that meet every declared rule and the rest.

Tables are taken in the order of their references, so that a row whose parent was set
aside is set aside too.  Each table is written once, split by outcome; what stands under
``outcome=published`` is the clean table, and the other outcomes hold the rows set aside
with their reason.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.catalog import ForeignKey, TableSpec, table_files
from marquee.operators.constraints import union_all
from marquee.operators.publish import path_exists, publish_together
from marquee.session import broadcast_if_small, freeze

#: Why a row is set aside; the first that applies counts.
REASONS = ("bad_values", "bad_keys", "bad_references")
PUBLISHED = "published"


def has_bad_value(spec: TableSpec) -> Column:
    """NULL in a required column, or text over its declared length."""
    tests = [F.col(c).isNull() for c in spec.required]
    tests += [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in spec.lengths.items()]
    return reduce(Column.__or__, tests, F.lit(False))


def _orphans(
    tables: Mapping[str, DataFrame], references: Sequence[tuple[str, ForeignKey]], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """(reference, key): the referring values that match no row of their parent.

    Keys are made distinct before they move, so one that stands on a tenth of the rows is one row.
    """
    wanted = [
        tables[name].select(F.lit(fk.parent).alias("parent"), F.lit(fk.name).alias("reference"), F.col(fk.columns[0]).alias("key"))
        for name, fk in references
    ]
    held = {fk.parent: fk.parent_columns[0] for _, fk in references}
    found = [parents[name].select(F.lit(name).alias("parent"), F.col(key).alias("key")) for name, key in held.items()]
    missing = union_all(wanted).filter("key is not null").distinct().join(union_all(found), ["parent", "key"], "left_anti")
    return missing.select("reference", "key")


def _with_outcome(
    rows: DataFrame, spec: TableSpec, orphans: DataFrame | None, held: DataFrame | None = None
) -> DataFrame:
    bad_value = has_bad_value(spec)
    keys = [key for key in (spec.primary_key, *(columns for _, columns in spec.unique)) if key]
    if set(spec.primary_key) == set(spec.columns) and held is None:
        keys.remove(spec.primary_key)  # the rows are distinct already
    marked, bad_key, bad_reference = rows, F.lit(False), F.lit(False)
    for i, key in enumerate(keys):
        given = rows.filter(~bad_value).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        repeated = given.filter("n > 1").select(*key)
        if held is not None:  # few rows are added to many, so their keys go to the table's
            taken = held.select(*key).join(broadcast_if_small(given.select(*key)), list(key))
            repeated = repeated.union(taken).distinct()
        repeated = broadcast_if_small(repeated.withColumn(f"_key{i}", F.lit(True)))
        marked = marked.join(repeated, list(key), "left")
        bad_key |= F.col(f"_key{i}").isNotNull()
    for i, fk in enumerate(spec.foreign_keys):
        missing = orphans.filter(F.col("reference") == fk.name)
        missing = missing.select(F.col("key").alias(fk.columns[0]), F.lit(True).alias(f"_orphan{i}"))
        marked = marked.join(missing, fk.columns[0], "left")
        bad_reference |= F.col(f"_orphan{i}").isNotNull()
    reasons = zip(REASONS, (bad_value, bad_key, bad_reference), strict=True)
    outcome = F.coalesce(*(F.when(applies, F.lit(reason)) for reason, applies in reasons), F.lit(PUBLISHED))
    return marked.select(*spec.columns, outcome.alias("outcome"))


def publish_clean(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], root: str) -> DataFrame:
    """Publish the clean rows of all tables together under ``root``; report what became of each table's rows.

    Rows of a table with a primary key that equal another in every column are copies: one stays.
    Then a row is set aside for a bad value, for a key that several remaining rows share (all of
    them go), or for a reference to no published row.  References are to single columns.
    """
    places, report = _sort_out(tables, specs, root)
    publish_together(report.sparkSession, root, {}, {name: [place] for name, place in places.items()})
    return report


def add_clean(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], root: str) -> DataFrame:
    """Add the clean rows of a delivery to the tables published together under ``root``; report as above.

    The rules are those of :func:`publish_clean`.  A key that a published row has is bad too, and
    references may point to published rows as well as to added ones.  The files of the published
    rows stay as they are; readers see the added rows of all tables at once, or none.
    """
    spark = next(iter(tables.values())).sparkSession
    files = {spec.name: table_files(spark, root, spec.name) for spec in specs}
    places, report = _sort_out(tables, specs, root, {name: spark.read.parquet(*paths) for name, paths in files.items()})
    publish_together(spark, root, {}, {name: [*paths, places[name]] for name, paths in files.items()})
    return report.withColumnRenamed(PUBLISHED, "added")


def _sort_out(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], root: str, held: Mapping[str, DataFrame] | None = None
) -> tuple[dict[str, str], DataFrame]:
    """Write the rows of all tables by outcome; return where the clean ones lie, and the counts."""
    spark = next(iter(tables.values())).sparkSession
    target, held = f"{root.rstrip('/')}/sorted-{uuid.uuid4().hex[:12]}", held or {}
    clean: dict[str, DataFrame] = {}
    waiting = list(specs)
    while waiting:
        ready = [spec for spec in waiting if all(fk.parent in clean for fk in spec.foreign_keys)]
        if not ready:
            raise ValueError("tables refer to each other in a circle")
        references = [(spec.name, fk) for spec in ready for fk in spec.foreign_keys]
        orphans = broadcast_if_small(_orphans(tables, references, clean)) if references else None
        for spec in ready:
            rows = tables[spec.name].select(*spec.columns)
            if spec.primary_key:
                rows = freeze(rows.distinct())
            place = f"{target}/{spec.name}"
            _with_outcome(rows, spec, orphans, held.get(spec.name)).write.partitionBy("outcome").parquet(place)
            if not path_exists(spark, f"{place}/outcome={PUBLISHED}"):
                rows.limit(0).write.parquet(f"{place}/outcome={PUBLISHED}")
            clean[spec.name] = spark.read.parquet(f"{place}/outcome={PUBLISHED}")
            if spec.name in held:
                clean[spec.name] = clean[spec.name].unionByName(held[spec.name])
            waiting.remove(spec)
    report = union_all([_report(tables[spec.name], spec, f"{target}/{spec.name}") for spec in specs])
    return {name: f"{target}/{name}/outcome={PUBLISHED}" for name in clean}, report


def _with_outcomes(spark: SparkSession, spec: TableSpec, place: str) -> DataFrame:
    schema = T.StructType([*spec.schema.fields, T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(place)


def _report(source: DataFrame, spec: TableSpec, place: str) -> DataFrame:
    sorted_out = _with_outcomes(source.sparkSession, spec, place)
    counts = sorted_out.agg(*(F.count_if(F.col("outcome") == o).alias(o) for o in (*REASONS, PUBLISHED)))
    given = source.agg(F.count(F.lit(1)).alias("rows_in"))
    copies = F.col("rows_in") - sum((F.col(o) for o in (*REASONS, PUBLISHED)), F.lit(0))
    return given.crossJoin(counts).select(  # one row each
        F.lit(spec.name).alias("table_name"), "rows_in", copies.cast("bigint").alias("copies"), *REASONS, PUBLISHED
    )


def rows_set_aside(published: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of one table that were set aside when ``published`` was made or added to, with their reason."""
    inner = f"/outcome={PUBLISHED}/"
    places = sorted({path.split(inner)[0] for path in published.inputFiles() if inner in path})
    rows = union_all([_with_outcomes(published.sparkSession, spec, place) for place in places])
    return rows.filter(F.col("outcome") != PUBLISHED).withColumnRenamed("outcome", "reason")
