"""Logical export and restore of catalogue tables.

An export folder holds, per table, ``<table>/schema.json`` (the Spark
schema) and ``<table>/data`` in one of two formats, plus ``manifest.json``:

* ``copy_text``: one line per row, fields separated by tabs, NULL written
  ``\\N`` and backslash, tab, newline and carriage return escaped as
  ``\\\\``, ``\\t``, ``\\n``, ``\\r`` (the COPY text format);
* ``columnar``: Parquet files compressed with zstd.

Rows are written and read by executors in parallel; only the schema and the
manifest (one entry per table) pass through the driver.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.catalog import read_table
from marquee.operators.publish import publish_together, read_text_file, write_text_file
from marquee.sources.dump import _decode, checked_fields, strict_cast

FORMATS = ("copy_text", "columnar")
CONTENTS = ("schema", "data", "both")


def schema_text(schema: T.StructType) -> str:
    """``name type`` pairs in column order, joined by ``, ``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)


def _escape(c: F.Column) -> F.Column:
    text = c.cast("string")
    for raw, code in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(code))
    return F.coalesce(text, F.lit("\\N"))


def copy_lines(df: DataFrame) -> DataFrame:
    """Rows as COPY text lines."""
    return df.select(F.concat_ws("\t", *[_escape(F.col(f.name)) for f in df.schema]).alias("value"))


def parse_copy_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """COPY text lines back to typed rows; a wrong field count is an error."""
    fields = checked_fields(F.col("value"), len(schema.fields), "a COPY line")
    return lines.select(
        *[strict_cast(_decode(fields[i]), f.dataType, f.name).alias(f.name) for i, f in enumerate(schema)]
    )


def export_tables(
    tables: Mapping[str, DataFrame], folder: str, fmt: str = "columnar", content: str = "both"
) -> DataFrame:
    """Export tables with their schema; returns the manifest."""
    if fmt not in FORMATS or content not in CONTENTS:
        raise ValueError(f"format must be one of {FORMATS} and content one of {CONTENTS}")
    spark = next(iter(tables.values())).sparkSession
    root = folder.rstrip("/")
    manifest = []
    for name, df in tables.items():
        write_text_file(spark, f"{root}/{name}/schema.json", df.schema.json())
        rows = 0
        if content in ("data", "both"):
            target = f"{root}/{name}/data"
            if fmt == "columnar":
                df.write.mode("errorifexists").option("compression", "zstd").parquet(target)
                rows = spark.read.parquet(target).count()
            else:
                copy_lines(df).write.mode("errorifexists").text(target)
                rows = spark.read.text(target).count()
        manifest.append({"table_name": name, "format": fmt, "rows": rows, "schema": schema_text(df.schema), "content": content})
    write_text_file(spark, f"{root}/manifest.json", json.dumps(manifest, indent=1))
    return spark.createDataFrame(
        [(m["table_name"], m["format"], m["rows"], m["schema"]) for m in manifest],
        "table_name string, format string, rows bigint, schema string",
    )


def read_manifest(spark: SparkSession, folder: str) -> list[dict]:
    return json.loads(read_text_file(spark, f"{folder.rstrip('/')}/manifest.json"))


def restore_table(spark: SparkSession, folder: str, entry: dict) -> DataFrame:
    root = f"{folder.rstrip('/')}/{entry['table_name']}"
    schema = T.StructType.fromJson(json.loads(read_text_file(spark, f"{root}/schema.json")))
    if entry.get("content") == "schema":
        return spark.createDataFrame([], schema)
    if entry["format"] == "columnar":
        return spark.read.schema(schema).parquet(f"{root}/data")
    return parse_copy_lines(spark.read.text(f"{root}/data"), schema)


def restore_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {m["table_name"]: restore_table(spark, folder, m) for m in read_manifest(spark, folder)}


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two tables with the same columns, in one shuffle."""
    both = a.withColumn("_n", F.lit(1)).unionByName(b.select(*a.columns).withColumn("_n", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0").isEmpty()


def restore_and_compare(
    spark: SparkSession, folder: str, sources: Mapping[str, DataFrame], root: str
) -> DataFrame:
    """Restore every table of the manifest under ``root``, all at once, and check it equals its source."""
    restored = restore_tables(spark, folder)
    publish_together(spark, root, restored)
    report = []
    for name in restored:
        table = read_table(spark, root, name)
        report.append((name, table.count(), same_rows(sources[name], table)))
    return spark.createDataFrame(report, "table_name string, rows bigint, identical boolean")
