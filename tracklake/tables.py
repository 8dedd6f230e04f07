"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Readers are lazy: column pruning and filters of the query reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three warehouse tables of ``folder`` keyed by name."""
    return {name: read_table(spark, folder, name) for name in schemas.TABLE_SCHEMAS}


def warehouse_paths(folder: str) -> dict[str, str]:
    """Where the three warehouse tables of ``folder`` lie, by name."""
    return {name: f"{folder.rstrip('/')}/{name}.parquet" for name in schemas.TABLE_SCHEMAS}


def song(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song")


def album(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "album")


def artist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "artist")


def playlist_response(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "playlist_response")


def staged_line(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_line")
