"""Connected components of a link table, as repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import freeze


def _stars(edges: DataFrame, downward: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of every node on its smallest one."""
    both = edges if downward else edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = both.join(lowest, "u")
    hung = linked.filter("v <> m" if downward else "v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if downward:
        hung = hung.union(lowest.select("u", F.col("m").alias("v")))
    return hung.filter("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v); a component is named by its smallest node.

    Large and small stars alternate until nothing changes.  Each round is
    written to the checkpoint folder; a hub's links are split over tasks by
    adaptive execution, and no component is gathered anywhere.
    """
    edges = freeze(
        links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct()
    )
    mark = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == mark or found[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = found
        edges = freeze(_stars(_stars(edges, downward=False), downward=True))
