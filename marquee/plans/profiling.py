"""Catalogue profiling: statistics, selectivity, advice and the data dictionary.

These jobs compute, from the tables themselves, the figures a database keeps
in its statistics catalogue: NULL fractions, widths, distinct counts (exact
or estimated), most common values, physical-order correlation, and from them
selectivity rankings and index advice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import ALL_NAMES, CATALOGUE_NAMES, Catalogue, table_path
from marquee.operators.profile import (
    advice_labels,
    common_values,
    profile,
    signed_distinct,
    size_pretty,
)
from marquee.operators.ranking import row_positions, value_ranks
from marquee.session import broadcast_if_small, store_dir

#: Index definitions audited by default: (table, index, definition, size in bytes).
DEFAULT_INDEXES = (
    ("media", "idx_media_type", "CREATE INDEX idx_media_type ON media (media_type)", 8388608),
    ("media", "idx_media_year", "CREATE INDEX idx_media_year ON media USING brin (release_year)", 49152),
    ("play", "idx_play_actor", "CREATE INDEX idx_play_actor ON play (actor_id)", 125829120),
    ("play", "idx_play_media", "CREATE INDEX idx_play_media ON play (media_id)", 115343360),
    ("person", "idx_person_name", "CREATE INDEX idx_person_name ON person (lower(name))", 31457280),
    ("known_for", "pk_known_for", "CREATE INDEX pk_known_for ON known_for (person_id, media_id)", 41943040),
)


def _tables(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return Catalogue(spark, folder).tables(names)


def profile_columns(spark: SparkSession, folder: str, names: Sequence[str] = ALL_NAMES) -> DataFrame:
    """Rows, NULL fraction, mean width and exact distinct count of every column."""
    prof = profile(_tables(spark, folder, names), "exact")
    return prof.withColumn("n_distinct", F.col("n_distinct").cast("bigint"))


def analyze_tables(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    stats_dir: str | None = None,
) -> DataFrame:
    """Estimate column profiles for one table or all, and store them.

    The statistics table at ``stats_dir`` keeps one row per analysed column;
    a new analysis replaces the rows of the columns it covers and keeps the
    others; the result holds the chosen tables only.  Without ``stats_dir`` it is
    the folder kept for ``folder``, which later sessions find.  The merged table is written to a fresh version folder and the
    ``_CURRENT`` pointer is switched afterwards, so readers never see a
    half-written table.
    """
    names = ALL_NAMES if table is None else (table,)
    est = profile(_tables(spark, folder, names), "estimate").select(
        "table_name",
        "column_name",
        "rows",
        "null_frac",
        F.coalesce(F.col("n_distinct"), F.lit(0.0)).cast("double").alias("n_distinct_est"),
    )
    stats_dir = stats_dir or store_dir(spark, "statistics", folder)
    from marquee.operators.publish import publish_table, read_current

    previous = read_current(spark, stats_dir)
    if previous is not None:
        kept = previous.join(est.select("table_name", "column_name"), ["table_name", "column_name"], "left_anti")
        merged = kept.unionByName(est)
    else:
        merged = est
    return publish_table(merged, stats_dir).filter(F.col("table_name").isin(*names))


def signed_n_distinct(
    spark: SparkSession,
    folder: str,
    overrides: Sequence[tuple[str, str, object]] = (),
    names: Sequence[str] = CATALOGUE_NAMES,
) -> DataFrame:
    """Signed distinct count per column with optional overrides and resets."""
    signed = signed_distinct(profile(_tables(spark, folder, names), "exact"), overrides)
    return signed.select("table_name", "column_name", "n_distinct")


def selectivity_exact(spark: SparkSession, folder: str, table: str = "media", column: str = "media_type") -> DataFrame:
    """Distinct over non-NULL values and over all rows for one column."""
    df = Catalogue(spark, folder).table(table)
    c = F.col(column)
    agg = df.agg(
        F.count_distinct(c).alias("n_distinct"),
        F.count(c).alias("n_values"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        "n_distinct",
        "n_values",
        "n_rows",
        F.try_divide(F.col("n_distinct"), F.col("n_values")).cast("double").alias("sel_values"),
        F.try_divide(F.col("n_distinct"), F.col("n_rows")).cast("double").alias("sel_rows"),
    )


def selectivity_ranking(spark: SparkSession, folder: str, names: Sequence[str] = CATALOGUE_NAMES) -> DataFrame:
    """Decode signed distinct counts into counts and 4-place selectivities, ranked."""
    signed = signed_distinct(profile(_tables(spark, folder, names), "exact"))
    n = F.col("n_distinct")
    count = F.when(n > 0, n).otherwise(F.round((-n * F.col("rows")).cast("decimal(38,6)"), 0)).cast("bigint")
    # distinct / rows rounded half up to 4 places in integer arithmetic, so no
    # intermediate rounding can move a value that sits on a half.
    ten_thousandths = (F.col("distinct_count") * 20000 + F.col("rows")).cast("decimal(38,0)") / (
        F.col("rows") * 2
    ).cast("decimal(38,0)")
    decoded = signed.withColumn("distinct_count", count).withColumn(
        "selectivity",
        F.when(
            F.col("rows") > 0,
            (F.floor(ten_thousandths).cast("decimal(20,0)") / F.lit(10000)).cast("decimal(10,4)"),
        ),
    )
    # One row per column of the catalogue: a window over the whole profile is small.
    ranked = decoded.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("selectivity").desc_nulls_last())).cast("int")
    )
    return ranked.select("table_name", "column_name", "n_distinct", "distinct_count", "selectivity", "rank")


def index_advice(spark: SparkSession, folder: str, names: Sequence[str] = CATALOGUE_NAMES) -> DataFrame:
    """Index-worth labels on both advice scales for every column."""
    signed = signed_distinct(profile(_tables(spark, folder, names), "exact"))
    return advice_labels(signed)


def index_audit(
    spark: SparkSession,
    folder: str,
    indexes: Sequence[tuple[str, str, str, int]] = DEFAULT_INDEXES,
    only_poor: bool = False,
) -> DataFrame:
    """Indexes on low-selectivity key columns, largest first, with readable sizes."""
    defs = spark.createDataFrame(
        list(indexes), "table_name string, index_name string, definition string, size_bytes bigint"
    )
    keys = defs.select(
        "table_name",
        "index_name",
        "size_bytes",
        F.explode(F.split(F.regexp_extract("definition", r"\(([^()]*)\)[^()]*$", 1), r"\s*,\s*")).alias("column_name"),
    )
    wanted: dict[str, set[str]] = {}
    for row in keys.select("table_name", "column_name").distinct().collect():  # one row per index key
        wanted.setdefault(row.table_name, set()).add(row.column_name)
    tables = {
        name: df.select(*(c for c in df.columns if c in wanted[name]))
        for name, df in _tables(spark, folder, sorted(wanted)).items()
        if wanted[name] & set(df.columns)
    }
    signed = signed_distinct(profile(tables, "exact"))
    joined = keys.join(signed, ["table_name", "column_name"], "inner")
    n = F.col("n_distinct")
    out = joined.select(
        "table_name",
        "index_name",
        "column_name",
        "n_distinct",
        "size_bytes",
        size_pretty(F.col("size_bytes")).alias("size_pretty"),
        F.when(n > 0, "likely useless").when(n > -0.1, "borderline").otherwise("ok").alias("evaluation"),
    )
    if only_poor:
        out = out.filter(n > 0)
    return out.orderBy(F.col("size_bytes").desc(), "index_name", "column_name")


def most_common_values(
    spark: SparkSession, folder: str, names: Sequence[str] = ("person", "media"), k: int = 10
) -> DataFrame:
    """Each column's k most frequent values and their share of all rows (exact)."""
    return common_values(_tables(spark, folder, names), k, approximate=False)


def most_common_values_approx(
    spark: SparkSession, folder: str, names: Sequence[str] = ("person", "media", "play"), k: int = 10
) -> DataFrame:
    """Each column's most frequent values from fixed-size sketches."""
    return common_values(_tables(spark, folder, names), k, approximate=True)


def order_correlation(
    spark: SparkSession, folder: str, table: str = "media", position_among: str = "all"
) -> DataFrame:
    """Correlation between storage order and value order, per column.

    Storage position comes from each row's index in its file and the rows of the
    files before it, so no row moves for it (``all``, the default), or is counted
    among the rows where the column is not NULL (``present``).
    Value ranks are mean ranks of tied values, computed on distinct values
    with their counts.
    """
    if position_among not in ("all", "present"):
        raise ValueError("position_among must be 'all' or 'present'")
    df = Catalogue(spark, folder).table(table)
    stored = df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )
    earlier = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("__file").agg(F.count(F.lit(1)).alias("n"))
    offsets = broadcast_if_small(files.select("__file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before")))
    placed = stored.join(offsets, "__file").withColumn("__pos", F.col("__before") + F.col("__row") + 1)
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if position_among == "all":
            present = placed.filter(c.isNotNull()).select(c.alias("__v"), "__pos")
        else:
            kept = stored.filter(c.isNotNull()).select(c.alias("__v"), "__file", "__row")
            present = row_positions(kept, [F.col("__file"), F.col("__row")], "__pos").select("__v", "__pos")
        ranks = value_ranks(present, F.col("__v"), key="__v")
        joined = present.join(ranks, "__v")
        parts.append(
            joined.agg(F.corr(F.col("__pos").cast("double"), F.col("rank_avg")).alias("correlation")).select(
                F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), "correlation"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", F.when(F.isnan("correlation"), None).otherwise(F.col("correlation")).alias("correlation")
    )


def table_inventory(spark: SparkSession, folder: str, names: Sequence[str] = ALL_NAMES) -> DataFrame:
    """Data dictionary: columns with position, type and nullability, plus table rows and bytes."""
    c = Catalogue(spark, folder)
    columns = []
    sizes = None
    for name in names:
        df = c.table(name)
        for i, f in enumerate(df.schema.fields, start=1):
            columns.append((name, f.name, i, f.dataType.simpleString(), f.nullable))
        per_file = df.select(
            F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")
        ).groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s"))
        size = per_file.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("table_rows"),
            F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("table_bytes"),
        )
        sizes = size if sizes is None else sizes.unionByName(size)
    cols = spark.createDataFrame(
        columns, "table_name string, column_name string, position int, data_type string, nullable boolean"
    )
    return cols.join(sizes, "table_name")


def table_file_bytes(folder: str, name: str) -> int:
    """Bytes of a local table folder or file, for tests and reports."""
    path = table_path(folder, name)
    if os.path.isfile(path):
        return os.path.getsize(path)
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs)


def _profile_sql(names: Sequence[str]) -> str:
    from marquee.catalog import SPECS
    from pyspark.sql import types as T

    from marquee.operators.profile import FIXED_WIDTHS

    parts = []
    for t in names:
        for f in SPECS[t].schema.fields:
            c = f'"{f.name}"'
            if isinstance(f.dataType, T.StringType):
                width = f"avg(strlen({c}))"
            else:
                size = next(v for k, v in FIXED_WIDTHS.items() if isinstance(f.dataType, k))
                width = f"case when count({c}) > 0 then {size}.0 end"
            parts.append(
                f"select '{t}' as table_name, '{f.name}' as column_name, count(*) as rows, "
                f"(count(*) - count({c}))::double / count(*) as null_frac, {width} as avg_width, "
                f"count(distinct {c}) as n_distinct from {t}"
            )
    return "\nunion all\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql(ALL_NAMES)

SELECTIVITY_EXACT_SQL = """select 'media' as table_name, 'media_type' as column_name,
 count(distinct media_type) as n_distinct, count(media_type) as n_values, count(*) as n_rows,
 count(distinct media_type)::double / nullif(count(media_type), 0) as sel_values,
 count(distinct media_type)::double / nullif(count(*), 0) as sel_rows from media"""


def _distinct_sql(names: Sequence[str]) -> str:
    from marquee.catalog import SPECS

    return "\nunion all\n".join(
        f"select '{t}' as table_name, '{f.name}' as column_name, count(distinct \"{f.name}\") as d, count(*) as r from {t}"
        for t in names
        for f in SPECS[t].schema.fields
    )


_SIGNED = f"""
with p as ({_distinct_sql(CATALOGUE_NAMES)})
select table_name, column_name, r,
  case when r > 0 and d::double / r > 0.1 then -(d::double / r) else d::double end as n_distinct from p
"""

SIGNED_N_DISTINCT_SQL = f"select table_name, column_name, n_distinct from ({_SIGNED})"

SELECTIVITY_RANKING_SQL = f"""
with s as ({_SIGNED}),
c as (select *, case when n_distinct > 0 then n_distinct::bigint else round(-n_distinct * r)::bigint end as distinct_count from s),
k as (select *, case when r > 0 then round(distinct_count::decimal(38,10) / r, 4)::decimal(10,4) end as selectivity from c)
select table_name, column_name, n_distinct, distinct_count, selectivity,
  (rank() over (order by selectivity desc nulls last))::int as rank from k
"""

INDEX_ADVICE_SQL = f"""
with s as ({_SIGNED})
select table_name, column_name, 'A' as scale, n_distinct,
  case when n_distinct > 0 then 'poor' when n_distinct < -0.5 then 'high' when n_distinct < -0.1 then 'medium'
       else 'special' end as label from s
union all
select table_name, column_name, 'B', n_distinct,
  case when n_distinct > 0 then 'poor' when n_distinct <= -0.99 then 'excellent' when n_distinct < -0.3 then 'good'
       when n_distinct < -0.01 then 'evaluate' else 'special' end from s
"""


def _common_values_sql(names: Sequence[str], k: int) -> str:
    from marquee.catalog import SPECS

    cells = "\nunion all\n".join(
        f"select '{t}' as table_name, '{f.name}' as column_name, \"{f.name}\"::varchar as value,"
        f" (select count(*) from {t}) as total from {t} where \"{f.name}\" is not null"
        for t in names
        for f in SPECS[t].schema.fields
    )
    return f"""
with c as ({cells}),
g as (select table_name, column_name, value, count(*) as n, any_value(total) as total from c group by 1, 2, 3),
r as (select *, row_number() over (partition by table_name, column_name order by n desc, value) as rank from g)
select table_name, column_name, rank::int as rank, value, n::double / total as freq from r where rank <= {k}
"""


MOST_COMMON_VALUES_SQL = _common_values_sql(("person", "media"), 10)
