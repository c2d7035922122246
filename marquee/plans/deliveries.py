"""Bring a published table up to date with a full delivery of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.warehouse import Warehouse
from marquee.session import freeze


def row_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """(key, change, changed_columns) for every key that was inserted, deleted or updated.

    Keys are unique in ``old`` and in ``new``.  NULL equals NULL and nothing else.
    """
    columns = [c for c in old.columns if c != key]
    before = old.select(F.col(key), F.struct(*columns).alias("before"))
    after = new.select(F.col(key), F.struct(*columns).alias("after"))
    changed = F.filter(
        F.array(*(F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in columns)),
        lambda name: name.isNotNull(),
    )
    change = (
        F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted")
        .when(F.size(changed) > 0, "updated")
    )
    updated = F.when(F.col("change") == "updated", changed).otherwise(F.array().cast("array<string>"))
    return (
        before.join(after, key, "full").withColumn("change", change).filter("change is not null")
        .select(key, "change", updated.alias("changed_columns"))
    )


def refresh_table(wh: Warehouse, table: str, delivery: DataFrame, key: str = "id") -> DataFrame:
    """Replace a table by its newest full delivery; return what changed.

    A delivery in which a key is NULL or occurs twice is refused and the table stays as it was.
    """
    old = wh.read(table)
    delivery = delivery.select(*old.columns)
    twice = delivery.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") > 1) | F.col(key).isNull())
    found = twice.limit(3).collect()
    if found:
        raise ValueError(f"{table} is delivered with repeated or missing keys, such as {[row[0] for row in found]}")
    changes = freeze(row_changes(old, delivery, key))
    wh.publish(table, delivery)
    return changes
