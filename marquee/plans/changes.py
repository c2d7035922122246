"""Rule-checked changes to the catalogue: keys, inserts, deletes, updates.

Every change reads the current version of a table, builds the complete new
version, checks its row count and only then switches readers to it (see
:mod:`marquee.operators.publish`).  A failed or rejected batch therefore
leaves the table as it was, and counters advance only after a publish.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import CATALOGUE_NAMES, SPECS, read_table, table_files
from marquee.operators.constraints import union_all
from marquee.operators.keys import MAX_BIGINT, assign_identity, assign_serial, assign_stepped
from marquee.operators.publish import publish_together
from marquee.operators.relational import conform
from marquee.operators.warehouse import Warehouse
from marquee.session import freeze, scratch_dir, store_dir

SERIAL_TABLES = ("person", "media", "profession", "aka")


def _warehouse(spark: SparkSession, folder: str, root: str | None) -> Warehouse:
    return Warehouse(spark, root or scratch_dir(spark, "warehouse"), folder)


def realign_sequence(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Move each serial counter to its table's largest id and store it.

    Without ``root`` the counters lie in the folder kept for ``folder``, where later sessions find them.
    """
    wh = _warehouse(spark, folder, root or store_dir(spark, "warehouse", folder))
    parts = [wh.read(t).agg(F.lit(t).alias("table_name"), F.max("id").alias("last_value")) for t in SERIAL_TABLES]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    frozen = report.cache()
    for r in frozen.collect():  # one row per serial table
        wh.set_last_id(r.table_name, r.last_value)
    return frozen.select(
        "table_name",
        F.col("last_value").cast("bigint").alias("last_value"),
        F.coalesce(F.col("last_value") + 1, F.lit(1)).cast("bigint").alias("next_value"),
    )


def assign_ids(
    spark: SparkSession, wh: Warehouse, table: str, batch: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Consecutive ids after the table's last id for ``batch``; stores the new last id."""
    if wh.last_id(table) is not None:
        last = wh.next_id(table) - 1  # a restarted counter gives its own value first
    else:
        last = wh.read(table).agg(F.max("id")).first()[0]
    rows, new_last = assign_serial(batch, [F.col(c) for c in order], last)
    wh.set_last_id(table, new_last)
    return rows, new_last


def stepped_ids(
    batch: DataFrame, order: Sequence[str], start: int = 1000, step: int = 10, maximum: int = MAX_BIGINT
) -> DataFrame:
    """Number a batch with a stepped sequence, failing before any write past the maximum."""
    return assign_stepped(batch, [F.col(c) for c in order], start, step, maximum)


def identity_insert(
    wh: Warehouse, batch: DataFrame, order: Sequence[str], supplied: str, mode: str = "by_default", override: bool = False
) -> DataFrame:
    """Identity-key rule for a batch of people, with clash flags."""
    person = wh.read("person")
    last = person.agg(F.max("id")).first()[0]
    return assign_identity(batch, [F.col(c) for c in order], supplied, person.select("id"), last, mode, override)


def insert_rows(wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Append rows giving only some columns; missing columns become NULL.

    Only the new rows are written; the appended table is published in one
    switch and returned read back.
    """
    return wh.append(table, conform(rows, SPECS[table]))


def insert_values(wh: Warehouse, batch: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Give new people ids from the counter and append them; returns (table, new rows)."""
    wh.realign("person")
    rows, _ = assign_ids(wh.spark, wh, "person", batch, order)
    table = insert_rows(wh, "person", rows)
    return table, rows


def default_media_type(rows: DataFrame) -> DataFrame:
    """Insert rule of the media table: a NULL media type becomes ``movie``."""
    return rows.withColumn("media_type", F.coalesce(F.col("media_type"), F.lit("movie")))


def insert_through_movie_view(wh: Warehouse, batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Insert through the movie view: rename, apply the rule, key and check rows.

    View columns map to the table (``year`` is ``release_year``).  Rows the
    view would not show after the rule (type other than ``movie``) are
    rejected with a NULL id and never reach the table.  Accepted rows get
    ids after the realigned counter, are appended in one publish, and only
    then does the counter move.
    """
    wh.realign("media")
    last = wh.last_id("media") or 0
    ruled = default_media_type(batch)
    checked = ruled.withColumn("accepted", F.coalesce(F.col("media_type") == "movie", F.lit(False)))
    accepted, new_last = assign_serial(checked.filter("accepted"), [F.col(c) for c in order], last)
    rejected = checked.filter(~F.col("accepted")).withColumn("id", F.lit(None).cast("bigint"))
    # Positions are frozen inside assign_serial, so recomputing this is repeatable.
    frozen = accepted.unionByName(rejected)
    insert = frozen.filter("accepted").select(
        "id", "title", F.col("year").alias("release_year"), "media_type"
    )
    insert_rows(wh, "media", insert)
    wh.set_last_id("media", new_last)
    return frozen


@dataclass(frozen=True)
class Change:
    """Delete the rows of ``table`` where ``where`` is true, or give their columns the values of ``set``."""

    table: str
    where: str | Column
    set: Mapping[str, str | Column] | None = None


#: Credits of people with even ids go, films get their missing type, and films before 1850 go.
DEFAULT_CHANGES = (
    Change("play", "actor_id % 2 = 0"),
    Change("media", "media_type is null", {"media_type": "'movie'"}),
    Change("media", "media_type = 'movie' and release_year < 1850"),
)


def _as_column(value: str | Column) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def _changed(table: DataFrame, changes: Sequence[tuple[int, Change]]) -> DataFrame:
    """All rows, deleted ones marked ``_gone``, with a mark ``_hit<n>`` per change that touched them."""
    rows = table.withColumn("_gone", F.lit(False))
    for number, change in changes:
        hit = f"_hit{number}"
        rows = rows.withColumn(hit, ~F.col("_gone") & F.coalesce(_as_column(change.where), F.lit(False)))
        if change.set is None:
            rows = rows.withColumn("_gone", F.col("_gone") | F.col(hit))
        else:  # all new values are computed from the old ones
            rows = rows.withColumns({
                c: F.when(F.col(hit), _as_column(v).cast(table.schema[c].dataType)).otherwise(F.col(c))
                for c, v in change.set.items()
            })
    return rows


def apply_changes(
    spark: SparkSession, folder: str, changes: Sequence[Change] = DEFAULT_CHANGES, root: str | None = None
) -> DataFrame:
    """Apply deletes and updates in order and publish all changed tables together.

    A row is touched where the condition is true, not where it is false or NULL, and each
    statement sees the effect of those before it.  ``root`` then holds the whole catalogue, its
    unchanged tables in their old files.  If anything fails, nothing is published.  Returns per
    statement the rows it touched and the table's rows after it; :func:`touched_rows` has the rows.
    """
    if not changes:
        raise ValueError("no changes given")
    numbered: dict[str, list[tuple[int, Change]]] = {}
    for number, change in enumerate(changes, 1):
        numbered.setdefault(change.table, []).append((number, change))
    frames, reports = {}, []
    for name, own in numbered.items():
        table = read_table(spark, folder, name)
        rows = _changed(table, own)
        frames[name] = rows.filter("not _gone").select(table.columns)
        gone = F.lit(False)
        lines, counts = [], []
        for number, change in own:
            if change.set is None:
                gone = gone | F.col(f"_hit{number}")
            counts += [F.count_if(f"_hit{number}").alias(f"hit{number}"), F.count_if(~gone).alias(f"left{number}")]
            lines.append(F.struct(
                F.lit(number).alias("statement"), F.lit(name).alias("table_name"),
                F.lit("delete" if change.set is None else "update").alias("action"),
                F.col(f"hit{number}").alias("rows_changed"), F.col(f"left{number}").alias("rows_after"),
            ))
        reports.append(rows.agg(*counts).select(F.inline(F.array(*lines))))
    others = {name: table_files(spark, folder, name) for name in CATALOGUE_NAMES if name not in frames}
    report = freeze(union_all(reports))
    publish_together(spark, root or scratch_dir(spark, "changed-catalogue"), frames, others)
    return report


def touched_rows(spark: SparkSession, folder: str, changes: Sequence[Change], statement: int) -> DataFrame:
    """The rows that one of the statements deletes or updates: deleted ones as they were, updated ones as they become.

    ``folder`` holds the tables as they were before the changes.
    """
    name = changes[statement - 1].table
    own = [(n, c) for n, c in enumerate(changes[:statement], 1) if c.table == name]
    table = read_table(spark, folder, name)
    return _changed(table, own).filter(f"_hit{statement}").select(table.columns)


def _change_one(wh: Warehouse, change: Change) -> DataFrame:
    """Write the changed table as a new version in one job and switch to it; return the touched rows."""
    table = wh.read(change.table)
    rows = _changed(table, [(1, change)])
    wh.publish(change.table, rows.filter("not _gone").select(table.columns))
    return rows.filter("_hit1").select(table.columns)


def delete_where(
    spark: SparkSession, folder: str, media_ids: Sequence[int] = (9,), root: str | None = None
) -> DataFrame:
    """Delete the acting credits of the given titles; return the deleted rows.

    A row is deleted only when its condition is true (a NULL media_id is kept).
    """
    return _change_one(_warehouse(spark, folder, root), Change("play", F.col("media_id").isin(list(media_ids))))


def update_returning(
    spark: SparkSession, folder: str, media_id: int = 9, media_type: str = "tvMovie", root: str | None = None
) -> DataFrame:
    """Set a new media type on every row of one media id; return the changed rows."""
    change = Change("media", F.col("id") == media_id, {"media_type": F.lit(media_type)})
    return _change_one(_warehouse(spark, folder, root), change)
