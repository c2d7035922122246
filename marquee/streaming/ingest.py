"""Continuous load of catalogue text files as they land in a folder.

Files are named ``<table>--<n>.tsv`` and use the bulk-load format.  One
Structured Streaming query per table reads the files of that table (a glob
filter on the shared landing folder) with the declared schema, and appends them to a Parquet table through the file sink.

Exactly once: the source's checkpoint records which files were taken, and
the sink records which batches were committed in its own log, so a restart
skips loaded files and a re-run batch does not duplicate rows.  A file that
cannot be parsed fails its batch, nothing of it is committed, and the query
stops with the error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import CATALOGUE, TableSpec
from marquee.operators.publish import path_exists
from marquee.streaming.statements import ANY_AGE
from marquee.sources.tsv import _decode_booleans, _text_schema


def table_stream(spark: SparkSession, landing: str, spec: TableSpec, files_per_batch: int = 1) -> DataFrame:
    raw = (
        spark.readStream.schema(_text_schema(spec.schema))
        .option("header", True)
        .option("sep", "\t")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("pathGlobFilter", f"{spec.name}--*.tsv")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .csv(landing)
    )
    return _decode_booleans(raw, spec.schema)


def run_ingest(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoints: str,
    specs: Sequence[TableSpec] = CATALOGUE,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> list:
    """Start one appending stream per table; with ``available_now`` wait until caught up.

    A batch takes up to ``files_per_batch`` files and loads them in parallel; a
    bad file holds back the others of its batch.
    """
    queries = []
    for spec in specs:
        writer = (
            table_stream(spark, landing, spec, files_per_batch)
            .writeStream.format("parquet")
            .option("path", f"{root.rstrip('/')}/{spec.name}")
            .option("checkpointLocation", f"{checkpoints.rstrip('/')}/{spec.name}")
            .queryName(f"ingest_{spec.name}_{abs(hash(root)) % 10**8}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def ingested_rows(spark: SparkSession, root: str, specs: Sequence[TableSpec] = CATALOGUE) -> DataFrame:
    """Rows committed so far per table that received at least one file."""
    parts = []
    for spec in specs:
        path = f"{root.rstrip('/')}/{spec.name}"
        if path_exists(spark, f"{path}/_spark_metadata"):
            parts.append(spark.read.schema(spec.schema).parquet(path).agg(
                F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("rows")
            ))
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
