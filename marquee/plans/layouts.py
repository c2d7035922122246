"""Catalogue layouts: sorted, partitioned, zone-mapped, bucketed, derived and partial copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import SPECS, Catalogue
from marquee.operators.layout import (
    TARGET_FILE_BYTES,
    bucketed_layout,
    compact,
    partial_layout,
    partitioned_layout,
    sorted_layout,
    zone_map_layout,
)
from marquee.operators.profile import profile
from marquee.operators.publish import publish_table
from marquee.operators.warehouse import Warehouse
from marquee.session import scratch_dir


def layout_sorted(
    spark: SparkSession, folder: str, key: str = "id", root: str | None = None, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Person rewritten in non-overlapping ranges of ``key`` (id or name)."""
    person = Catalogue(spark, folder).person
    return sorted_layout(person, key, root or scratch_dir(spark, f"person-by-{key}"), target_bytes)


def layout_expression(
    spark: SparkSession, folder: str, root: str | None = None, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Person with its lower-cased name stored as an extra, sorted column."""
    person = Catalogue(spark, folder).person.withColumn("name_lower", F.lower("name"))
    return sorted_layout(person, "name_lower", root or scratch_dir(spark, "person-by-lower-name"), target_bytes)


def layout_partitioned(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Media split into one directory per exact media type, NULL included."""
    media = Catalogue(spark, folder).media
    return partitioned_layout(media, "media_type", root or scratch_dir(spark, "media-by-type"))


def layout_zone_map(
    spark: SparkSession, folder: str, root: str | None = None, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Media clustered by release year; one row per file with its year range."""
    media = Catalogue(spark, folder).media
    return zone_map_layout(media, "release_year", root or scratch_dir(spark, "media-by-year"), target_bytes)


def layout_bucketed(
    spark: SparkSession, folder: str, key: str = "actor_id", buckets: int = 256, root: str | None = None
) -> DataFrame:
    """Acting credits stored bucketed and sorted on each of their keys.

    Both copies are written (by actor and by title); the one for ``key`` is
    returned.  All rows of one actor share a bucket, as hash bucketing
    requires; the copy by title spreads that actor's rows.
    """
    play = Catalogue(spark, folder).play
    base = root or scratch_dir(spark, "play-bucketed")
    copies = {}
    for k in ("actor_id", "media_id"):
        copies[k] = bucketed_layout(play, k, buckets, f"{base}/{k}")
    return copies[key]


def layout_partial(
    spark: SparkSession, folder: str, media_type: str = "tvPilot", root: str | None = None
) -> DataFrame:
    """The rows of one rare media type kept as a small table of their own."""
    wh = Warehouse(spark, scratch_dir(spark, "warehouse"), folder)
    media = wh.read("media")
    return partial_layout(
        media, F.col("media_type") == media_type, root or scratch_dir(spark, f"media-{media_type}"), wh.version("media")
    )


def compact_table(
    spark: SparkSession,
    folder: str,
    table: str = "play",
    target_bytes: int = TARGET_FILE_BYTES,
    reprofile: bool = False,
    root: str | None = None,
) -> DataFrame:
    """Rewrite a table into files near the target size, keeping exactly its rows."""
    wh = Warehouse(spark, root or scratch_dir(spark, "warehouse"), folder)
    current = wh.read(table)
    back = compact(current, wh.table_root(table), target_bytes)
    if reprofile:
        publish_table(profile({table: back}, "exact"), f"{wh.root}/_statistics/{table}")
    return back.select(*SPECS[table].columns)


PERSON_ROWS_SQL = "select * from person"
MEDIA_ROWS_SQL = "select * from media"
PLAY_ROWS_SQL = "select * from play"
PERSON_WITH_LOWER_NAME_SQL = "select *, lower(name) as name_lower from person"
RARE_TYPE_ROWS_SQL = "select * from media where media_type = 'tvPilot'"
