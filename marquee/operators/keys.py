"""Surrogate keys for batches of new rows: serial, stepped and identity keys.

Keys are dense and repeatable: a batch is numbered by a total order with
range-bucketed positions (:mod:`marquee.operators.ranking`), so the same
batch gets the same keys however it is split into files or partitions, and
no task ever holds the whole batch.  Counters move only when the caller
publishes the rows, so a failed job spends no ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import row_positions

MIN_BIGINT, MAX_BIGINT = -(2**63), 2**63 - 1


class SequenceOverflow(RuntimeError):
    """The batch would pass a bound of the sequence; nothing was written."""


class IdentityViolation(RuntimeError):
    """Ids were supplied for an ALWAYS identity column without override."""


def assign_serial(
    batch: DataFrame, order: Sequence[Column | str], last: int | None, name: str = "id"
) -> tuple[DataFrame, int]:
    """Give ``batch`` ids ``last + 1 .. last + n`` in ``order``; return rows and new last."""
    placed = row_positions(batch, order, "__n")
    n = placed.count()
    base = last or 0
    return placed.withColumn(name, (F.lit(base) + F.col("__n")).cast("bigint")).drop("__n"), base + n


def assign_stepped(
    batch: DataFrame,
    order: Sequence[Column | str],
    start: int = 1,
    step: int = 1,
    maximum: int = MAX_BIGINT,
    name: str = "id",
    minimum: int = MIN_BIGINT,
) -> DataFrame:
    """Number ``batch`` as ``start + step * (pos - 1)``; fail before writing past ``minimum`` or ``maximum``.

    A negative step makes the numbers fall.
    """
    if step == 0:
        raise ValueError("a sequence needs a step other than 0")
    placed = row_positions(batch, order, "__n")
    n = placed.count()
    if n and not all(minimum <= end <= maximum for end in (start, start + step * (n - 1))):
        raise SequenceOverflow(f"{n} rows from {start} by {step} leave the range {minimum} to {maximum}")
    return placed.withColumn(name, (F.lit(start) + F.lit(step) * (F.col("__n") - 1)).cast("bigint")).drop("__n")


def assign_identity(
    batch: DataFrame,
    order: Sequence[Column | str],
    supplied: str,
    existing_ids: DataFrame,
    last: int | None,
    mode: str = "by_default",
    override: bool = False,
) -> DataFrame:
    """Apply the ALWAYS / BY DEFAULT identity rule to a batch.

    Supplied ids are refused under ``always`` unless ``override``; otherwise
    they are kept and do not move the counter.  Other rows draw ``last + 1``
    onwards in ``order``.  ``clash`` flags ids that equal an existing id or
    another id of the batch.
    """
    if mode not in ("always", "by_default"):
        raise ValueError("mode must be 'always' or 'by_default'")
    if mode == "always" and not override and batch.filter(F.col(supplied).isNotNull()).limit(1).count():
        raise IdentityViolation("cannot insert a supplied id into an ALWAYS identity column")
    drawn, _ = assign_serial(batch.filter(F.col(supplied).isNull()), order, last, "id")
    given = batch.filter(F.col(supplied).isNotNull()).withColumn("id", F.col(supplied).cast("bigint"))
    rows = drawn.withColumn("supplied", F.lit(False)).unionByName(given.withColumn("supplied", F.lit(True)))
    known = existing_ids.select(F.col("id").alias("__known")).distinct().withColumn("__exists", F.lit(True))
    repeats = rows.groupBy(F.col("id").alias("__rid")).agg(F.count(F.lit(1)).alias("__times"))
    flagged = rows.join(known, rows["id"] == known["__known"], "left").join(
        repeats, rows["id"] == repeats["__rid"], "left"
    )
    return flagged.withColumn(
        "clash", F.coalesce(F.col("__exists"), F.lit(False)) | (F.col("__times") > 1)
    ).drop("__known", "__exists", "__rid", "__times")
