"""Bulk load of header-first, tab-separated UTF-8 text into typed tables.

Columns bind by position to the declared schema (never inferred).  Quoting
is CSV-style with double quotes, so quoted fields may hold tabs, quotes and
newlines; an unquoted empty field is NULL and a quoted empty field is the
empty string.  Quoted newlines need ``multiLine``, which reads each file in
one task; it is on by default because the format allows them, and can be
turned off for files known to have none so that large files split.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.catalog import CATALOGUE, TableSpec
from marquee.operators.publish import path_exists
from marquee.operators.warehouse import Warehouse

log = logging.getLogger(__name__)

_TRUE = ("t", "true", "1", "y", "yes", "on")
_FALSE = ("f", "false", "0", "n", "no", "off")


def _text_schema(schema: T.StructType) -> T.StructType:
    """Booleans are read as text and decoded, so both t/f and true/false load."""
    return T.StructType(
        [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType) else f.dataType, True) for f in schema]
    )


def _decode_booleans(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            low = F.lower(F.trim(c))
            c = (
                F.when(c.isNull(), F.lit(None).cast("boolean"))
                .when(low.isin(*_TRUE), F.lit(True))
                .when(low.isin(*_FALSE), F.lit(False))
                .otherwise(F.raise_error(F.concat(F.lit(f"invalid boolean in {f.name}: "), c)).cast("boolean"))
            )
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read delimited text with the declared schema; a bad record fails the read."""
    raw = (
        spark.read.schema(_text_schema(schema))
        .option("header", True)
        .option("sep", "\t")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return _decode_booleans(raw, schema)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write rows in the same format (header, tabs, quotes, NULL as a bare empty field)."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", "\t")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_directory(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = CATALOGUE,
    multiline: bool = True,
) -> DataFrame:
    """Load ``<table>.tsv`` of ``folder`` for each spec into the warehouse.

    Returns one row per file found with the records loaded.  A missing file
    is logged and skipped; the first file that fails stops the load with
    its error, and that table is not published.  Each table is published as
    a new version, so loading the same folder again replaces, never doubles.
    """
    report = []
    for spec in specs:
        path = f"{folder.rstrip('/')}/{spec.name}.tsv"
        if not path_exists(spark, path):
            log.warning("no file for table %s at %s", spec.name, path)
            continue
        start = time.perf_counter()
        warehouse.publish(spec.name, read_tsv(spark, path, spec.schema, multiline))
        rows = warehouse.version(spec.name)["rows"]
        log.info("loaded %s: %d rows in %.2f s", spec.name, rows, time.perf_counter() - start)
        report.append((spec.name, rows))
    return spark.createDataFrame(report, "table_name string, rows bigint")
