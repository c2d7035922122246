"""Statement statistics maintained continuously from the statement log stream.

The log arrives in ``log_id`` order, so some rows come late (their
``logged_at`` up to a few days before rows already seen) and some come
twice.  The stream keeps the first row of every ``log_id`` and remembers all
ids, without a watermark, so files may arrive in any order and no row is
dropped for being late.  That state grows with the log: on a cluster let it
live on disk (``spark.sql.streaming.stateStore.providerClass`` set to Spark's
RocksDB provider).  Aggregates per (user, statement) live in the
stream's state; every micro-batch adds the statements it changed to the table.
Progress and state are in the checkpoint folder, so a restart resumes from
the last committed batch and counts nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import STATEMENT_LOG
from marquee.operators.publish import current_entry, entry_paths, publish_table, read_current

#: Files count however much older they are than the newest one.
ANY_AGE = "36500d"
#: Bytes of log files that one batch reads, about.
BATCH_BYTES = 128 * 1024 * 1024
#: Batches that lie side by side before they are merged.
MOST_BATCHES = 64
SINCE = dt.datetime(2026, 10, 1, 0, 0, 0)


def statement_stats_stream(stream: DataFrame, since: dt.datetime = SINCE) -> DataFrame:
    unique = stream.dropDuplicates(["log_id"])
    return (
        unique.filter(F.col("logged_at") >= F.lit(since))
        .groupBy("userid", "query")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.sum("duration_ms").alias("total_time_ms"),
            F.count("duration_ms").alias("__timed"),
        )
    )


def newest(rows: DataFrame) -> DataFrame:
    """Of each user's statement the figures of its last batch."""
    figures = F.max_by(F.struct("calls", "total_time_ms", "mean_time_ms"), "batch")
    last = rows.groupBy("userid", "query").agg(figures.alias("f"), F.max("batch").alias("batch"))
    return last.select("userid", "query", "f.*", "batch")


def add_changed(changed: DataFrame, table_root: str) -> None:
    """Add the statements that a batch changed; what they replace is left out when reading.

    A batch so writes its own rows only.  Once there are ``MOST_BATCHES`` of them, the table
    is written anew without the replaced rows.  A batch that is processed again changes nothing.
    """
    spark = changed.sparkSession
    entry = current_entry(spark, table_root)
    if entry is None:
        publish_table(changed, table_root)
        return
    places = entry_paths(table_root, entry)
    if len(places) < MOST_BATCHES:
        publish_table(changed, table_root, keep_parts=places, kept_rows=entry["rows"])
    else:
        publish_table(newest(read_current(spark, table_root).unionByName(changed)), table_root)


def run_statement_stats(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    since: dt.datetime = SINCE,
    files_per_batch: int | None = None,
):
    """Process every log file available now, publish the statistics, and stop.

    A batch takes files up to ``BATCH_BYTES``, however many they are, or ``files_per_batch`` of them.
    Each batch opens the state of all partitions, so many small ones would take far longer.
    """
    most = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = (
        spark.readStream.schema(STATEMENT_LOG.schema)
        .option(*most)
        .option("maxFileAge", ANY_AGE)
        .parquet(source)
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        mean = F.try_divide(F.col("total_time_ms"), F.col("__timed"))
        add_changed(
            batch.select("userid", "query", "calls", "total_time_ms", mean.alias("mean_time_ms"), F.lit(batch_id).alias("batch")),
            table_root,
        )

    query = (
        statement_stats_stream(stream, since)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_stats(spark: SparkSession, table_root: str) -> DataFrame:
    table = read_current(spark, table_root)
    if table is None:
        return spark.createDataFrame(
            [], "userid bigint, query string, calls bigint, total_time_ms double, mean_time_ms double"
        )
    return newest(table).drop("batch")
