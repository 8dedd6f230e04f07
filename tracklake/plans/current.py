"""Current tables: one row per id out of the append-only loads.

Every refresh writes the three tables to a version folder of its own and ends with a
marker file.  Readers take the newest version with a marker, so they never see half a
refresh, and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.sources.files import create_marker, list_files


def current_rows(table: DataFrame) -> DataFrame:
    """One whole row for each id, the first column of ``table``.

    It comes from the latest snapshot that has the id; of differing rows there, the
    greatest by the columns from left to right stays, null below every value.  Null ids,
    and header lines that were loaded as rows, are left out.
    """
    key = table.columns[0]
    latest = F.max(F.struct(F.col("snapshot_id").alias("_snapshot"), F.struct(*table.columns).alias("row")))
    return table.where(F.col(key) != key).groupBy(F.col(key).alias("_key")).agg(latest.alias("latest")).select("latest.row.*")


def write_version(tables: dict[str, DataFrame], folder: str) -> str:
    """Write ``tables`` to a new version below ``folder`` and mark it as finished; return its name."""
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{version}/{name}")
    create_marker(next(iter(tables.values())).sparkSession, f"{folder}/_versions/{version}")
    return version


def newest_version(spark: SparkSession, folder: str) -> str:
    """The last finished version below ``folder``."""
    versions = [path.rsplit("/", 1)[1] for path in list_files(spark, f"{folder}/_versions")]
    if not versions:
        raise ValueError(f"no finished refresh below {folder}")
    return max(versions)


def refresh_current_tables(tables: dict[str, DataFrame], folder: str) -> str:
    """Write the current song, album and artist tables below ``folder``; return the version."""
    return write_version({name: current_rows(table) for name, table in tables.items()}, folder)


def read_current_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the current tables as of the last finished refresh."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(f"{folder}/{newest_version(spark, folder)}/{name}")


CURRENT_SONG_SQL = """
SELECT song_id, song_name, duration_ms, url, popularity, song_added, album_id, artist_id, snapshot_id
FROM song WHERE song_id <> 'song_id'
QUALIFY ROW_NUMBER() OVER (
    PARTITION BY song_id
    ORDER BY snapshot_id DESC, song_name DESC NULLS LAST, duration_ms DESC NULLS LAST, url DESC NULLS LAST,
             popularity DESC NULLS LAST, song_added DESC NULLS LAST, album_id DESC NULLS LAST,
             artist_id DESC NULLS LAST) = 1
"""
