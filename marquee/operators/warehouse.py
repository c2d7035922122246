"""A folder of published tables over a read-only base catalogue.

Changes (inserts, deletes, updates, compaction, loads) never touch the files
they read.  A :class:`Warehouse` keeps each changed table as a versioned
table under ``root/<table>`` (see :mod:`marquee.operators.publish`) and
falls back to the base folder for tables that were never changed.  Key
counters live beside the tables under ``root/_counters/<table>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import read_table, table_path
from marquee.operators.publish import (
    current_entry,
    entry_paths,
    load_value,
    path_exists,
    publish_table,
    read_current,
    source_fingerprint,
    store_value,
)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def table_root(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        current = read_current(self.spark, self.table_root(name))
        if current is not None:
            return current
        if self.base is None:
            raise FileNotFoundError(f"table {name} has no published version")
        return read_table(self.spark, self.base, name)

    def version(self, name: str) -> dict:
        """Identity of the version a reader of ``name`` sees now."""
        entry = current_entry(self.spark, self.table_root(name))
        if entry is not None:
            return {"table": name, "data": entry["data"], "rows": entry["rows"]}
        df = read_table(self.spark, self.base, name)
        return {"table": name, "base_files": source_fingerprint(df)}

    def publish(self, name: str, df: DataFrame, **kwargs) -> DataFrame:
        """Replace ``name`` with the rows of ``df`` (a complete new version)."""
        return publish_table(df, self.table_root(name), **kwargs)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to ``name`` without rewriting what is already there.

        Only the new rows are written; the new version lists the earlier
        locations plus the new folder, and readers switch to it at once.
        """
        entry = current_entry(self.spark, self.table_root(name))
        if entry is not None:
            parts, kept = entry_paths(self.table_root(name), entry), int(entry["rows"])
        else:
            base = read_table(self.spark, self.base, name)
            path, published = table_path(self.base, name), f"{self.base.rstrip('/')}/{name}"
            loaded = None if path_exists(self.spark, path) else current_entry(self.spark, published)
            parts = entry_paths(published, loaded) if loaded else [path]
            kept = base.count()
        added = rows.count()
        return publish_table(
            rows, self.table_root(name), expected_rows=added, keep_parts=parts, kept_rows=kept
        )

    # Key counters -----------------------------------------------------
    def _counter_root(self, table: str) -> str:
        return f"{self.root}/_counters/{table}"

    def last_id(self, table: str) -> int | None:
        entry = load_value(self.spark, self._counter_root(table))
        return None if entry is None else entry.get("last")

    def set_last_id(self, table: str, last: int | None, restart: bool = False) -> None:
        """Record the counter; ``restart`` means the next id is ``last`` itself."""
        store_value(self.spark, self._counter_root(table), {"last": last, "restart": restart})

    def next_id(self, table: str, step: int = 1) -> int:
        entry = load_value(self.spark, self._counter_root(table))
        if entry is None or entry.get("last") is None:
            return 1
        if entry.get("restart"):
            return entry["last"]
        return entry["last"] + step

    def realign(self, table: str, column: str = "id") -> int | None:
        """Move the counter of ``table`` to its largest key."""
        last = self.read(table).agg(F.max(column)).first()[0]
        self.set_last_id(table, last)
        return last
