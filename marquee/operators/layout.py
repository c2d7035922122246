"""Physical layouts that make one access pattern cheap, and compaction.

Each layout writes a new published version of a table (nothing is written
over files being read) and returns the rows read back, which always equal
the input as a multiset.  What each layout buys:

* sorted: files hold ranges of the key, so an equality or prefix filter skips
  the row groups whose minimum and maximum exclude it;
* partitioned: one directory per value, so a filter on the value prunes
  every other directory before any file is opened;
* zone map: rows clustered by a range key, NULL keys in files of their own,
  with each file's minimum and maximum recorded;
* bucketed: hash buckets sorted on the key, so joins on the key read the
  table without a shuffle;
* partial: the rows of a rare value as a table of their own.

File counts follow the data: the number of output files is the input size
divided by the target file size, or more where the rows that a task sorts would
take too much memory.  A value that many rows share is written by several tasks.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.publish import current_entry, publish_table
from marquee.session import broadcast_if_small

TARGET_FILE_BYTES = 128 * 1024 * 1024
#: What the rows that one task sorts take in memory, about.
SORTED_BYTES = 128 * 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Total size of the files ``df`` reads (listing only, no data read)."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        p = jvm.org.apache.hadoop.fs.Path(f)
        total += p.getFileSystem(conf).getFileStatus(p).getLen()
    return total


def file_count(df: DataFrame, target_bytes: int) -> int:
    return max(1, math.ceil(input_bytes(df) / max(1, target_bytes)))


def memory_bytes(df: DataFrame) -> int:
    """About what all rows take in a sort: eight bytes a column, texts and nested values by their length."""
    fixed = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    long = [F.col(f"`{f.name}`").cast("string") for f in df.schema if not isinstance(f.dataType, fixed)]
    size = F.lit(8 * (len(df.columns) + 6)).cast("long")
    for value in long:
        size = size + F.coalesce(F.octet_length(value), F.lit(0))
    return df.agg(F.sum(size)).first()[0] or 0


def sort_count(df: DataFrame, target_bytes: int) -> int:
    """Number of tasks that sort and write ``df``: files reach the target only if their rows fit in memory."""
    return max(file_count(df, target_bytes), math.ceil(memory_bytes(df) / SORTED_BYTES))


def in_ranges(df: DataFrame, count: int, *keys: Column | str) -> DataFrame:
    """``df`` in ``count`` sorted ranges of ``keys``.

    Rows of one key are told apart by a hash, so a frequent key spreads over as many ranges
    as its rows are worth and neighbouring ranges may share the key at their border.
    """
    apart = F.xxhash64(*df.columns)
    return df.repartitionByRange(count, *keys, apart).sortWithinPartitions(*keys)


def by_key(df: DataFrame, key: Column, count: int, rows: int) -> DataFrame:
    """``df`` with the rows of one key together, in about ``count`` tasks of ``rows`` rows.

    A key with more rows than that is dealt to several tasks.  There are no more such keys
    than tasks, so their list is small.
    """
    keyed = df.withColumn("_key", key)
    frequent = keyed.groupBy("_key").agg(F.ceil(F.count(F.lit(1)) / rows).alias("_tasks")).filter("_tasks > 1")
    frequent = broadcast_if_small(frequent.withColumnRenamed("_key", "_frequent"))
    part = F.pmod(F.xxhash64(*df.columns), F.coalesce("_tasks", F.lit(1)))
    dealt = keyed.join(frequent, F.col("_key").eqNullSafe(F.col("_frequent")), "left").withColumn("_part", part)
    return dealt.repartition(count, "_key", "_part").select(df.columns)


def rows_per_file(df: DataFrame, target_bytes: int) -> int:
    return max(1, math.ceil(df.count() / file_count(df, target_bytes)))


def sorted_layout(df: DataFrame, key: str, root: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Range-partition and sort on ``key``.

    A plain filter on the key then skips the row groups whose minimum and maximum exclude it;
    a Parquet bloom filter lets it skip those that only lack an exact value.
    """
    ordered = in_ranges(df, sort_count(df, target_bytes), key)
    return publish_table(ordered, root, writer=lambda w: w.option(f"parquet.bloom.filter.enabled#{key}", "true"))


def partitioned_layout(df: DataFrame, column: str, root: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """One directory per distinct text of ``column`` (NULL has its own), in files near ``target_bytes``.

    Directory names cannot tell the empty string from NULL.  So the empty string, and any text
    that starts like its stand-in, is stored with ``=`` in front, which reading takes away; a
    filter on the column still opens the matching directory only.
    """
    spark, value = df.sparkSession, F.col(column)
    count = sort_count(df, target_bytes)
    rows = max(1, math.ceil(df.count() / count))
    stored = F.when((value == "") | value.startswith("="), F.concat(F.lit("="), value)).otherwise(value)
    publish_table(
        by_key(df, value, count, rows).withColumn(column, stored), root, writer=lambda w: w.partitionBy(column)
    )
    schema = df.schema
    back = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{current_entry(spark, root)['data']}")
    return back.withColumn(column, F.regexp_replace(value, "^=", "")).select(df.columns)


def zone_map_layout(df: DataFrame, key: str, root: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Cluster rows by ``key`` across files, NULL keys in files of their own.

    Rows are range-partitioned on (key is NULL, key) and written split by a
    ``key_known`` directory, so a file never mixes NULL and non-NULL keys
    and the ranges of different files meet at their borders at most.  Returns
    one row per file: name, rows, minimum and maximum key.
    """
    flag = "key_known"
    staged = df.withColumn(flag, F.col(key).isNotNull())
    ordered = in_ranges(staged, sort_count(df, target_bytes), flag, key)  # in the order that the writer needs
    publish_table(ordered, root, writer=lambda w: w.partitionBy(flag))
    return zone_report(df.sparkSession, root, key, df.schema)


def zone_report(spark: SparkSession, root: str, key: str, schema) -> DataFrame:
    entry = current_entry(spark, root)
    table = spark.read.parquet(f"{root.rstrip('/')}/{entry['data']}")
    # Files of the two key_known directories may share a base name, so keep the directory.
    name = F.regexp_extract("path", r"([^/]+/[^/]+)$", 1)
    per_file = table.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(key).alias("min_year"), F.max(key).alias("max_year")
    )
    return per_file.select(name.alias("file_name"), "n_rows", "min_year", "max_year")


def bucketed_layout(df: DataFrame, key: str, buckets: int, location: str, table_name: str | None = None) -> DataFrame:
    """Write ``df`` bucketed and sorted on ``key`` as a catalog table at ``location``.

    Joins on ``key`` against another side hash-partitioned into the same
    number of buckets need no exchange on this side.  Each bucket is written by
    one task, so there is one file per bucket, but for the rows of a frequent key:
    several tasks write them, to further files of its bucket.
    """
    spark = df.sparkSession
    name = table_name or f"bucketed_{key}_{uuid.uuid4().hex[:8]}"
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    rows = max(1, math.ceil(2 * df.count() / buckets), rows_per_file(df, TARGET_FILE_BYTES))
    (
        by_key(df, bucket, buckets, rows).write.mode("errorifexists")
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", location)
        .saveAsTable(name)
    )
    return spark.table(name)


def partial_layout(df: DataFrame, rule: Column, root: str, source: dict) -> DataFrame:
    """Keep the rows matching ``rule`` as a table of their own, noting its source version."""
    return publish_table(df.filter(rule), root, extra={"source": source})


def compact(df: DataFrame, root: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite ``df`` into files near ``target_bytes`` as the next version of ``root``.

    The row count written is checked against the input before readers are
    switched, so a compaction never changes the rows.
    """
    # A scan already packs small files into splits, so tasks write what they read and nothing is shuffled.
    return publish_table(df.coalesce(file_count(df, target_bytes)), root, expected_rows=df.count())
