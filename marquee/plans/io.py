"""Catalogue import and export jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marquee.catalog import CATALOGUE, CATALOGUE_NAMES, SPECS, Catalogue
from marquee.operators.warehouse import Warehouse
from marquee.session import scratch_dir
from marquee.sources.dump import read_copy_block
from marquee.sources.export import export_tables, restore_and_compare
from marquee.sources.tsv import load_directory


def load_catalogue(spark: SparkSession, tsv_folder: str, root: str) -> DataFrame:
    """Bulk-load ``<table>.tsv`` files into typed, published tables under ``root``."""
    return load_directory(spark, tsv_folder, Warehouse(spark, root), CATALOGUE)


def load_genre_dump(spark: SparkSession, dump_path: str) -> DataFrame:
    """The have_genre rows of a plain-text dump."""
    return read_copy_block(spark, dump_path, "have_genre", SPECS["have_genre"].schema)


def export_dataset(
    spark: SparkSession, folder: str, fmt: str = "columnar", content: str = "both", target: str | None = None,
    names: Sequence[str] = CATALOGUE_NAMES,
) -> DataFrame:
    """Export the named catalogue tables, all ten by default, with their schema and a manifest."""
    tables = Catalogue(spark, folder).tables(names)
    return export_tables(tables, target or scratch_dir(spark, "export"), fmt, content)


def restore_dataset(spark: SparkSession, folder: str, export_folder: str, root: str | None = None) -> DataFrame:
    """Restore an export into tables under ``root`` and compare each with the catalogue it came from."""
    sources = Catalogue(spark, folder).tables(CATALOGUE_NAMES)
    return restore_and_compare(spark, export_folder, sources, root or scratch_dir(spark, "restored"))
