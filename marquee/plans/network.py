"""How far people are apart, counted in shared titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalogue
from marquee.session import broadcast_if_small, freeze


def shared_title_distance(credits: DataFrame, person_id: int) -> DataFrame:
    """(person_id, distance) for everyone linked to one person by credits (media_id, actor_id).

    The search steps from people to their titles and on to the casts, so a cast of any size is
    read once and never paired with itself.  Titles that have been reached are left out of the
    later steps: whoever stands in one has been found.
    """
    spark = credits.sparkSession
    rest = freeze(credits.select("media_id", "actor_id").dropna().distinct())
    reached = found = spark.range(1).select(F.lit(person_id).cast("bigint").alias("actor_id"), F.lit(0).alias("distance"))
    distance = 0
    while not found.isEmpty():
        distance += 1
        newest = broadcast_if_small(found.select("actor_id"))
        titles = rest.join(newest, "actor_id", "left_semi").select("media_id").distinct()
        marked = freeze(
            rest.join(broadcast_if_small(titles.withColumn("met", F.lit(True))), "media_id", "left")
        )
        rest = marked.filter("met is null").drop("met")
        casts = marked.filter("met").select("actor_id").distinct()
        found = freeze(casts.join(newest, "actor_id", "left_anti").withColumn("distance", F.lit(distance)))
        reached = reached.union(found)
    return reached.select(F.col("actor_id").alias("person_id"), "distance")


def costar_distance(spark: SparkSession, folder: str, person_id: int = 1000) -> DataFrame:
    """How many shared titles separate every actor from one person; the unreachable are left out."""
    return shared_title_distance(Catalogue(spark, folder).play, person_id)
