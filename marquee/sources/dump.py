"""Rows of one table out of a plain-text database dump.

A dump holds blocks ``COPY <table> (<columns>) FROM stdin;`` ... ``\\.``
with one tab-separated line per row, ``\\N`` for NULL and backslash
escapes.  Lines are read in parallel; each line's place in the file is
(file, split start, position within the split).  The block markers are read
in order and turned into the few intervals of the wanted table; data lines are kept by a range join against
those intervals, split, decoded and cast.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import freeze

_HEADER = re.compile(r"^COPY\s+(?:[\w\"]+\.)?\"?(\w+)\"?\s*\((.*)\)\s+FROM\s+stdin;\s*$", re.IGNORECASE)
_HEADER_LINE = r"(?i)^COPY .* FROM stdin;\s*$"
_PLACEHOLDER = "\u0000"


def _decode(field: F.Column) -> F.Column:
    """``\\N`` alone is NULL; ``\\\\``, ``\\t``, ``\\n``, ``\\r`` decode to their characters."""
    out = F.replace(field, F.lit("\\\\"), F.lit(_PLACEHOLDER))
    for code, char in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")):
        out = F.replace(out, F.lit(code), F.lit(char))
    out = F.replace(out, F.lit(_PLACEHOLDER), F.lit("\\"))
    return F.when(field == F.lit("\\N"), F.lit(None)).otherwise(out)


def checked_fields(line: F.Column, n: int, what: str) -> F.Column:
    """The tab-separated fields of a line; a line with another field count fails the job.

    Every output column is taken from this one guarded array, so the check
    cannot be pruned away when only some columns are read.
    """
    fields = F.split(line, "\t", -1)
    return F.when(
        F.size(fields) != n, F.raise_error(F.concat(F.lit(f"expected {n} fields in {what}: "), line))
    ).otherwise(fields)


def strict_cast(text: F.Column, data_type, what: str) -> F.Column:
    """Cast text to ``data_type``; text that does not convert fails the job (any ANSI setting)."""
    value = text.try_cast(data_type)
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {what} from: "), text)),
    ).otherwise(value)


def read_copy_block(spark: SparkSession, path: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``table`` from the COPY blocks of a dump file (or folder)."""
    # Frozen, so that both passes below see the same places however many executors there are.
    lines = freeze(spark.read.text(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file"),
        F.struct(
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),
        ).alias("pos"),
    ))
    markers = lines.filter(F.col("value").rlike(_HEADER_LINE) | (F.col("value") == "\\."))
    intervals = []
    inside, wanted = None, None  # the file whose block is open, and the block if it is of the table
    for m in markers.orderBy("file", "pos").toLocalIterator():
        if m.value == "\\.":
            if wanted is not None and inside == m.file:
                intervals.append((*wanted[:2], (m.pos.split, m.pos.line), wanted[2]))
            inside = wanted = None
        elif inside != m.file:  # else a data line that looks like a header
            header = _HEADER.match(m.value)
            inside, wanted = m.file, None
            if header and header.group(1) == table:
                columns = [c.strip().strip('"') for c in header.group(2).split(",")]
                wanted = (m.file, (m.pos.split, m.pos.line), columns)
    if not intervals:
        return spark.createDataFrame([], schema)
    layouts = {tuple(cols) for *_, cols in intervals}
    if len(layouts) != 1:
        raise ValueError(f"blocks of {table} disagree on their columns: {sorted(layouts)}")
    columns = list(layouts.pop())
    missing = [f.name for f in schema if f.name not in columns]
    if missing:
        raise ValueError(f"COPY header of {table} lacks columns {missing}")
    bounds = spark.createDataFrame(
        [(f, s[0], s[1], e[0], e[1]) for f, s, e, _ in intervals],
        "bfile string, s_split bigint, s_line bigint, e_split bigint, e_line bigint",
    )
    start = F.struct(F.col("s_split").alias("split"), F.col("s_line").alias("line"))
    end = F.struct(F.col("e_split").alias("split"), F.col("e_line").alias("line"))
    inside = lines.join(
        F.broadcast(bounds), (F.col("file") == F.col("bfile")) & (F.col("pos") > start) & (F.col("pos") < end)
    )
    fields = checked_fields(F.col("value"), len(columns), table)
    return inside.select(
        *[
            strict_cast(_decode(fields[columns.index(f.name)]), f.dataType, f"{table}.{f.name}").alias(f.name)
            for f in schema
        ]
    )
