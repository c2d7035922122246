"""Column profiles computed from any table: counts, NULLs, widths, distincts.

Profiles are one row per column.  Each table is scanned once by a single
wide aggregation; its one-row result is turned into rows with ``inline``.
Exact distinct counts use Spark's distinct-aggregate rewrite (the values of
each column are de-duplicated map-side before the shuffle); estimated counts
use HyperLogLog sketches, which keep memory fixed per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored width in bytes of fixed-size types.
FIXED_WIDTHS = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def width_of(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.octet_length(c)
    for kind, width in FIXED_WIDTHS.items():
        if isinstance(field.dataType, kind):
            return F.when(c.isNotNull(), F.lit(width))
    return F.octet_length(c.cast("string"))


def _sketchable(field: T.StructField) -> Column:
    """The column in a type the HyperLogLog sketch accepts, one value per value."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return c
    if isinstance(field.dataType, (T.ShortType, T.ByteType)):
        return c.cast("int")
    return c.cast("string")


def _distinct_text(field: T.StructField) -> Column:
    """A text form with one value per distinct value (0.0 and -0.0 are one value)."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def _basic_one(name: str, df: DataFrame) -> DataFrame:
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count(F.col(f.name)).alias(f"__nn{i}"))
        aggs.append(F.sum(width_of(f)).alias(f"__w{i}"))
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col(f"__w{i}").alias("width_sum"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(*aggs).select(F.lit(name).alias("table_name"), F.col("__rows").alias("rows"), F.inline(F.array(*structs)))


def _empty_seen(field: T.StructField) -> Column:
    """1 if a text column holds the empty string, which sketches leave out."""
    if not isinstance(field.dataType, T.StringType):
        return F.lit(0)
    return F.coalesce(F.max((F.col(field.name) == "").cast("int")), F.lit(0))


def _estimated_one(name: str, df: DataFrame) -> DataFrame:
    aggs = [
        (F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(f), 15)).cast("double") + _empty_seen(f)).alias(f"__d{i}")
        for i, f in enumerate(df.schema.fields)
    ]
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"__d{i}").alias("n_distinct"))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(*aggs).select(F.lit(name).alias("table_name"), F.inline(F.array(*structs)))


def exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, non-NULL count, width sum and exact distinct count of every column.

    All cells of all tables become ``(table, column, value text, width)``
    rows in one union.  Grouping by value (map-side first) gives each
    distinct value's count and width; grouping those by column gives every
    figure, so the whole profile is two shuffles however many columns and
    tables it covers.
    """
    parts = []
    for name, df in tables.items():
        structs = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                _distinct_text(f).alias("value"),
                width_of(f).cast("bigint").alias("width"),
            )
            for f in df.schema.fields
        ]
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*structs))))
    per_value = union_all(parts).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("width").alias("w")
    )
    found = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
        F.sum("w").alias("width_sum"),
        F.count("value").cast("double").alias("n_distinct"),
    )
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame(
        [(n, f.name, i) for n, df in tables.items() for i, f in enumerate(df.schema.fields)],
        "table_name string, column_name string, __pos int",
    )
    return columns.join(found, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("non_null", F.lit(0)).alias("non_null"),
        "width_sum",
        F.coalesce("n_distinct", F.lit(0.0)).alias("n_distinct"),
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile(tables: Mapping[str, DataFrame], distinct: str = "exact") -> DataFrame:
    """Per column: rows, NULL fraction, mean non-NULL byte width and distinct count.

    ``distinct`` is ``exact`` or ``estimate``: a HyperLogLog sketch with
    2^15 buckets per column (about 0.6 % standard error, so a 5 % relative
    bound holds at eight standard errors) whose memory does not grow with
    the data.  In estimate mode row, NULL and width figures come from one
    scan per table with no shuffle of values.
    """
    if distinct == "exact":
        out = exact_profile(tables)
    else:
        basic = union_all([_basic_one(n, df) for n, df in tables.items()])
        counts = union_all([_estimated_one(n, df) for n, df in tables.items()])
        out = basic.join(counts, ["table_name", "column_name"], "left")
    return out.select(
        "table_name",
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.try_divide(F.col("rows") - F.col("non_null"), F.col("rows")).cast("double").alias("null_frac"),
        F.try_divide(F.col("width_sum"), F.col("non_null")).cast("double").alias("avg_width"),
        F.coalesce(F.col("n_distinct"), F.lit(0.0)).alias("n_distinct"),
    )


def signed_distinct(profile_df: DataFrame, overrides: Sequence[tuple[str, str, object]] = ()) -> DataFrame:
    """Signed distinct counts: a count when ratio <= 0.1, else minus the ratio.

    ``overrides`` is a list of ``(table, column, value or 'reset')``; the
    last entry for a column wins, and ``reset`` returns to the computed value.
    """
    ratio = F.try_divide(F.col("n_distinct"), F.col("rows"))
    computed = profile_df.select(
        "table_name",
        "column_name",
        "rows",
        F.when(ratio > 0.1, -ratio).otherwise(F.coalesce(F.col("n_distinct"), F.lit(0.0))).cast("double").alias("computed"),
    )
    last: dict[tuple[str, str], object] = {}
    for table, column, value in overrides:
        last[(table, column)] = value
    rows = [(t, c, None if v == "reset" else float(v)) for (t, c), v in last.items()]
    if not rows:
        return computed.select("table_name", "column_name", "rows", F.col("computed").alias("n_distinct"))
    spark = profile_df.sparkSession
    ov = spark.createDataFrame(rows, "table_name string, column_name string, value double")
    joined = computed.join(ov, ["table_name", "column_name"], "left")
    return joined.select(
        "table_name", "column_name", "rows", F.coalesce("value", "computed").alias("n_distinct")
    )


def value_text(field: T.StructField) -> Column:
    """Text form of a value: decimal integers, ISO dates, true/false, strings as stored."""
    return F.col(field.name).cast("string")


def unpivot_values(df: DataFrame) -> DataFrame:
    """One ``(column_name, value)`` row per non-NULL cell, values as text."""
    structs = [F.struct(F.lit(f.name).alias("column_name"), value_text(f).alias("value")) for f in df.schema.fields]
    return df.select(F.inline(F.array(*structs))).filter(F.col("value").isNotNull())


def exact_top_values(cells: DataFrame, k: int, salt_buckets: int | None = None) -> DataFrame:
    """Top ``k`` values per column by count, ties by value text, exactly.

    A column with millions of distinct values would put all of them into
    one window task.  Values are first ranked inside ``salt_buckets``
    hash slices of each column, keeping each slice's top ``k``; the global
    top ``k`` is always among those survivors, so the final window sees at
    most ``k * salt_buckets`` rows per column.
    """
    if salt_buckets is None:
        salt_buckets = max(64, int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("value")]
    sliced = counts.withColumn("__slice", F.pmod(F.xxhash64("value"), F.lit(salt_buckets)))
    survivors = sliced.withColumn(
        "__r", F.row_number().over(Window.partitionBy("column_name", "__slice").orderBy(*order))
    ).filter(F.col("__r") <= k)
    ranked = survivors.withColumn(
        "rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)).cast("int")
    ).filter(F.col("rank") <= k)
    return ranked.select("column_name", "rank", "value", "n")


def approx_top_values(cells: DataFrame, k: int, tracked: int = 65536, spare: int = 4) -> DataFrame:
    """Top ``k`` values per column from a frequent-items sketch.

    One pass builds a fixed-size sketch per column (``approx_top_k``); its
    ``spare * k`` candidates are then counted exactly, which only touches
    rows equal to a candidate.  Candidates are bounded by the number of
    columns times ``spare * k``, so their broadcast is bounded too.
    """
    sketch = cells.groupBy("column_name").agg(
        F.expr(f"approx_top_k(value, {spare * k}, {tracked})").alias("__top")
    )
    candidates = sketch.select("column_name", F.explode("__top").alias("__c")).select(
        "column_name", F.col("__c.item").alias("value")
    )
    exact = (
        cells.join(F.broadcast(candidates), ["column_name", "value"], "left_semi")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = [F.col("n").desc(), F.col("value")]
    ranked = exact.withColumn(
        "rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)).cast("int")
    ).filter(F.col("rank") <= k)
    return ranked.select("column_name", "rank", "value", "n")


def common_values(tables: Mapping[str, DataFrame], k: int, approximate: bool = False) -> DataFrame:
    """Most common values of every column with their share of the table's rows."""
    parts = []
    for name, df in tables.items():
        cells = unpivot_values(df)
        top = approx_top_values(cells, k) if approximate else exact_top_values(cells, k)
        total = df.agg(F.count(F.lit(1)).alias("__total"))
        parts.append(
            top.crossJoin(F.broadcast(total)).select(
                F.lit(name).alias("table_name"),
                "column_name",
                "rank",
                "value",
                (F.col("n") / F.col("__total")).cast("double").alias("freq"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def advice_labels(signed: DataFrame) -> DataFrame:
    """Index-worth labels on both advice scales, two rows per column."""
    n = F.col("n_distinct")
    scale_a = F.when(n > 0, "poor").when(n < -0.5, "high").when(n < -0.1, "medium").otherwise("special")
    scale_b = (
        F.when(n > 0, "poor")
        .when(n <= -0.99, "excellent")
        .when(n < -0.3, "good")
        .when(n < -0.01, "evaluate")
        .otherwise("special")
    )
    both = F.array(
        F.struct(F.lit("A").alias("scale"), scale_a.alias("label")),
        F.struct(F.lit("B").alias("scale"), scale_b.alias("label")),
    )
    return signed.select("table_name", "column_name", "n_distinct", F.inline(both)).select(
        "table_name", "column_name", "scale", "n_distinct", "label"
    )


def size_pretty(size: Column) -> Column:
    """Readable size: divide by 1024, rounding half up, while 10240 or more."""
    units = ["bytes", "kB", "MB", "GB", "TB"]
    steps = [size.cast("bigint")]
    for _ in units[1:]:
        steps.append(F.floor((steps[-1] * 2 + 1024) / 2048).cast("bigint"))
    out = F.concat(steps[-1].cast("string"), F.lit(f" {units[-1]}"))
    for value, unit in reversed(list(zip(steps[:-1], units[:-1]))):
        out = F.when(value < 10240, F.concat(value.cast("string"), F.lit(f" {unit}"))).otherwise(out)
    return out
