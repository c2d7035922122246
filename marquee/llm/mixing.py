"""Mix sources to target weights by repeating documents.

Every source has a size (the words of its documents) and a weight.  Targets
share the size of the whole in proportion to the weights, but none exceeds
``most`` times its source's size; what it can't take goes to the others by
weight.  A source's repetition rate is its target over its size.  Each document
is taken floor(rate) times, plus one copy drawn by a hash of its id with the
fraction as probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import freeze

#: Draws tried per source; the one whose words come nearest to the target counts.
DRAWS = 16
#: Plans of up to this many sources are sent to every executor.
SMALL_PLAN = 50_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(doc_id: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the document and the seed alone."""
    return F.pmod(F.xxhash64(doc_id.cast("string"), seed), F.lit(1 << 52)) / float(1 << 52)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Targets for sources given as (source, source_size).

    Sources are ordered by code point, null last, and take ``weights`` in turn.
    With r = most * size / weight ascending, the sources before some point stop
    at their cap and the rest share what is left; the level of that share is the
    highest over all such points.  One row per source passes through one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(
        F.array(*map(F.lit, map(float, weights))), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1
    )
    everything = Window.partitionBy()
    earlier = Window.orderBy("reach", "place").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0.0))
    return (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("reach", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - before("cap"))
        .withColumn("sharing", F.sum("weight").over(everything) - before("weight"))
        .withColumn("level", F.max(F.col("left") / F.col("sharing")).over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mixing_plan(
    sized: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size",
    weights: tuple[float, ...] = (5, 2, 1), most: float = 3,
) -> DataFrame:
    """One row per source: source_size, target, rate and the seed of its draws.

    A source without words has rate 0.
    """
    rows = sized.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(size).alias("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = freeze(
        source_targets(sizes, weights, most).withColumn(
            "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        )
    )
    part = F.col("rate") - F.floor("rate")
    drawn = [
        F.sum(F.when(_draw(F.col("doc_id"), F.lit(seed)) < part, F.col("size")).otherwise(0)).alias(f"_{seed}")
        for seed in range(DRAWS)
    ]
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    off = F.array(*(F.struct(F.abs(F.col(f"_{seed}") - wanted), F.lit(seed).alias("seed")) for seed in range(DRAWS)))
    keys = ["source", "source_size", "target", "rate"]
    return freeze(
        _with_plan(rows, plan).groupBy(*keys).agg(*drawn)
        .select(*keys, F.array_min(off)["seed"].alias("seed"))
    )


def _with_plan(rows: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    plan = plan.withColumnRenamed("source", "_source")
    if plan.count() <= SMALL_PLAN:
        plan = F.broadcast(plan)
    return rows.join(plan, rows[source].eqNullSafe(plan["_source"])).drop("_source")


def with_copies(
    sized: DataFrame, plan: DataFrame, doc_id: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Every row of ``sized`` with its source's plan and ``copies``, the times it is taken.

    Rows of one id are drawn alike, and a rerun takes the same copies.
    """
    rate = F.col("rate")
    extra = _draw(F.col(doc_id), F.col("seed")) < rate - F.floor(rate)
    return _with_plan(sized, plan, source).withColumn("copies", (F.floor(rate) + extra.cast("int")).cast("int"))


def mix(
    docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
    weights: tuple[float, ...] = (5, 2, 1), most: float = 3,
) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    columns = docs.columns
    sized = docs.select(
        F.col(doc_id).alias("_id"), F.col(source).alias("_from"), F.struct(*(docs[c] for c in columns)).alias("_row"),
        word_count(docs[text]).alias("_size"),
    )
    plan = mixing_plan(sized, "_id", "_from", "_size", weights, most)
    taken = with_copies(sized, plan, "_id", "_from").filter("copies > 0")
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")
