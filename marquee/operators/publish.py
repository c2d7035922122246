"""All-or-nothing table publication on plain files.

A published table lives under a root folder::

    root/data-<n>-<id>/   one folder of Parquet files per version
    root/_log/<n>         one small JSON entry per published version

A change writes a complete new data folder, checks it, and only then adds
the next log entry (written under a temporary name and renamed, so it
appears whole or not at all).  Readers take the highest entry.  Files being
read are never overwritten, a failed job leaves only an unreferenced folder,
and a rerun simply publishes the next version.  The same log stores small
durable values such as key counters.  One writer per root is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_LOG = "_log"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


class VersionLog:
    """Numbered, append-only JSON entries under ``root/_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder = f"{self.root}/{_LOG}"

    def latest(self) -> tuple[int, dict] | None:
        fs, p = _fs(self.spark, self.folder)
        if not fs.exists(p):
            return None
        numbers = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.isdigit():
                numbers.append(int(name))
        if not numbers:
            return None
        n = max(numbers)
        return n, json.loads(self._read(f"{self.folder}/{n:012d}"))

    def append(self, entry: dict) -> int:
        current = self.latest()
        n = 1 if current is None else current[0] + 1
        fs, folder = _fs(self.spark, self.folder)
        fs.mkdirs(folder)
        tmp = _path(self.spark, f"{self.folder}/.tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(entry, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        target = _path(self.spark, f"{self.folder}/{n:012d}")
        if not fs.rename(tmp, target):
            fs.delete(tmp, False)
            raise RuntimeError(f"another writer published version {n} of {self.root}")
        return n

    def _read(self, path: str) -> str:
        fs, p = _fs(self.spark, path)
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def current_entry(spark: SparkSession, root: str) -> dict | None:
    latest = VersionLog(spark, root).latest()
    return None if latest is None else latest[1]


def entry_paths(root: str, entry: dict) -> list[str]:
    """Data locations of a published version: its own folder, or every part of an append chain."""
    return list(entry.get("parts") or [f"{root.rstrip('/')}/{entry['data']}"])


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The published version of the table at ``root``, or None if there is none."""
    entry = current_entry(spark, root)
    if entry is None:
        return None
    return spark.read.parquet(*entry_paths(root, entry))


def publish_table(
    df: DataFrame,
    root: str,
    *,
    expected_rows: int | None = None,
    extra: dict | None = None,
    writer=None,
    keep_parts: list[str] | None = None,
    kept_rows: int = 0,
) -> DataFrame:
    """Write ``df`` as the next version of ``root`` and switch readers to it.

    The row count is observed while writing and checked against the files
    read back (and ``expected_rows`` when given) before the switch.
    ``writer`` may adjust the ``DataFrameWriter`` (partitioning, sorting,
    file size).  With ``keep_parts`` the new files are an append: the
    version is those earlier locations (holding ``kept_rows`` rows) plus the
    new folder, so nothing already written is copied.  Returns the
    published rows read back.
    """
    spark = df.sparkSession
    log = VersionLog(spark, root)
    latest = log.latest()
    n = 1 if latest is None else latest[0] + 1
    name = f"data-{n:06d}-{uuid.uuid4().hex[:8]}"
    target = f"{root.rstrip('/')}/{name}"
    obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    w = observed.write.mode("errorifexists").format("parquet")
    if writer is not None:
        w = writer(w)
    w.save(target)
    written = int(obs.get["rows"])
    back = spark.read.parquet(target)
    read_rows = back.count()
    if read_rows != written or (expected_rows is not None and written != expected_rows):
        raise RuntimeError(
            f"refusing to publish {root}: wrote {written} rows, read back {read_rows}, expected {expected_rows}"
        )
    entry = {"data": name, "rows": written}
    if keep_parts is not None:
        entry["parts"] = [*keep_parts, target]
        entry["rows"] = kept_rows + written
    entry.update(extra or {})
    # Every part is opened before readers switch: an unreadable one leaves the old version in place.
    table = spark.read.parquet(*entry["parts"]) if keep_parts is not None else back
    log.append(entry)
    return table


def publish_together(
    spark: SparkSession,
    root: str,
    frames: Mapping[str, DataFrame],
    placed: Mapping[str, list[str]] | None = None,
) -> None:
    """Write several tables, then switch readers of ``root`` to all of them at once.

    ``placed`` names tables whose files already stand where they will stay.  If a
    write fails, every table remains as it was.
    """
    target = f"{root.rstrip('/')}/data-{uuid.uuid4().hex[:12]}"
    tables = dict(placed or {})
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
        tables[name] = [f"{target}/{name}"]
    VersionLog(spark, root).append({"tables": tables})


def store_value(spark: SparkSession, root: str, value: dict) -> int:
    """Durably record a small value (a counter, a progress mark)."""
    return VersionLog(spark, root).append(value)


def load_value(spark: SparkSession, root: str) -> dict | None:
    return current_entry(spark, root)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a schema, a manifest) in one piece."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    return VersionLog(spark, "/")._read(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def source_fingerprint(df: DataFrame) -> list[list]:
    """Path, size and modification time of every file ``df`` reads."""
    spark = df.sparkSession
    out = []
    for f in sorted(df.inputFiles()):
        fs, p = _fs(spark, f)
        status = fs.getFileStatus(p)
        out.append([f, int(status.getLen()), int(status.getModificationTime())])
    return out


def reuse_or_build(spark: SparkSession, root: str, source: DataFrame, build) -> DataFrame:
    """Read the table at ``root`` if it was built from the same files as ``source``.

    Otherwise ``build()`` is published there with the source's fingerprint,
    so a derived table (an index, a layout) is rebuilt only when its source
    changed.
    """
    fingerprint = source_fingerprint(source)
    entry = current_entry(spark, root)
    if entry is not None and entry.get("source") == fingerprint:
        return spark.read.parquet(*entry_paths(root, entry))
    return publish_table(build(), root, extra={"source": fingerprint})
