"""Session helpers: shared scratch space and lineage cuts.

Jobs that must freeze an intermediate result (a range bucketing that has to
stay identical between two passes, a staged batch before it is published)
write it to the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by every executor, so a lost executor never takes a frozen
result with it.  On a local session without that setting a private folder is
created once per session; a cluster session without it is refused.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCRATCH_KEY = "marquee.scratch.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up on local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster session needs a shared folder"
        )
    local = tempfile.mkdtemp(prefix="marquee-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared scratch root, unique to this call."""
    root = spark.conf.get(_SCRATCH_KEY, None)
    if not root:
        root = os.path.join(_strip_scheme(checkpoint_dir(spark)), "marquee-work")
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def store_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder where lasting results about ``source``, a folder or the fingerprint of a table, are kept.

    It lies in the folder that ``spark.checkpoint.dir`` names, not in the session's own
    part of it, so a later session finds what an earlier one stored.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(checkpoint_dir(spark))
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return os.path.join(_strip_scheme(root), "marquee-store", f"{purpose}-{digest}")


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Freeze ``df`` and send it to every executor if it has at most ``rows`` rows."""
    frozen = freeze(df)
    return F.broadcast(frozen) if frozen.count() <= rows else frozen


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where a later pass must see exactly the rows and partitions an
    earlier pass saw (sampling-based range bounds are not re-drawn).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
