"""Text column functions with the catalogue's SQL meaning."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def title_year(title: Column, year: Column) -> Column:
    """Upper-cased title, a space and the year in parentheses; NULL if either is NULL."""
    return F.concat(F.upper(title), F.lit(" ("), year.cast("string"), F.lit(")"))


def strict_label(name: Column, year: Column) -> Column:
    """``name (year)`` with strict concatenation: any NULL piece gives NULL."""
    return F.concat(name, F.lit(" ("), year.cast("string"), F.lit(")"))


def loose_label(name: Column, year: Column) -> Column:
    """``name (year)`` skipping NULL pieces, so never NULL."""
    return F.concat_ws("", name, F.lit(" ("), year.cast("string"), F.lit(")"))


def casefold_equals(col: Column, text: str) -> Column:
    """Equality after Unicode lower-casing both sides (spaces and forms still matter)."""
    return F.lower(col) == F.lower(F.lit(text))


def regex_search(col: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Unanchored regular-expression search; ``ignore_case`` folds every letter."""
    prefix = "(?iu)" if ignore_case else ""
    return col.rlike(prefix + pattern)


def starts_with(col: Column, prefix: str) -> Column:
    """Literal, case-sensitive prefix test; pushed to the Parquet reader."""
    return col.startswith(prefix)


def wildcard_match(col: Column, pattern: str) -> Column:
    """Whether the whole text fits ``pattern``: ``%`` any run of characters, ``_`` exactly one.

    A backslash makes the next character literal; at the end it stands for itself.  The fixed
    text before the first wildcard is tested on its own as well, which the Parquet reader can do.
    """
    pieces = re.findall(r"(?s)\\.|.", pattern)
    literal = [p[-1] if len(p) == 2 else None if p in "%_" else p for p in pieces]
    prefix = "".join(itertools.takewhile(lambda c: c is not None, literal))
    if None not in literal:
        return col == prefix
    marked = "".join(p if c is None else "\\" + c if c in "%_\\" else c for p, c in zip(pieces, literal, strict=True))
    return col.startswith(prefix) & col.like(marked) if prefix else col.like(marked)


def register_sql_functions(spark: SparkSession) -> None:
    """Register the catalogue's label function for SQL users of the session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION title_year(title STRING, year INT) RETURNS STRING "
        "RETURN concat(upper(title), ' (', cast(year AS STRING), ')')"
    )
