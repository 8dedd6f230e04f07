"""What the append-only loads say about the past: versions of each row, and songs as they were.

Snapshots are ordered by ``snapshot_id``, however late they were loaded.  An id has one
row in a snapshot: of differing ones the greatest by the declared columns from left to
right, null below every value.  Null ids, and header lines that were loaded as rows, are
left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.plans.current import newest_version, write_version


def declared_columns(table: DataFrame) -> list[str]:
    """The columns that a staged file fills: all before the marks of the load, the id first."""
    return table.columns[: table.columns.index("snapshot_id")]


def _known(table: DataFrame) -> Column:
    key = table.columns[0]
    return F.col(key) != key


def row_versions(table: DataFrame) -> DataFrame:
    """The declared columns with ``valid_from`` and ``valid_to`` for each version of each id.

    A version starts in the first snapshot of an id, and wherever a value differs from the
    id's snapshot before; values that change back start a new one.  It is valid to the
    snapshot where the next one starts, the last one to null.  Rows are merged before the
    shuffle, so an id has at most one row for each snapshot in a window.
    """
    columns = declared_columns(table)
    one = (table.where(_known(table)).groupBy(F.col(columns[0]).alias("id"), F.col("snapshot_id").alias("valid_from"))
           .agg(F.max(F.struct(*columns)).alias("row")))
    in_order = Window.partitionBy("id").orderBy("valid_from")
    starts = one.withColumn("before", F.lag("row").over(in_order)).where(~F.col("row").eqNullSafe(F.col("before")))
    return starts.withColumn("valid_to", F.lead("valid_from").over(in_order)).select("row.*", "valid_from", "valid_to")


def refresh_history(tables: dict[str, DataFrame], folder: str) -> str:
    """Write the history of the song, album and artist tables below ``folder``; return the version."""
    return write_version({name: row_versions(table) for name, table in tables.items()}, folder)


def read_history(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The history of one table as of the last finished refresh."""
    return spark.read.parquet(f"{folder}/{newest_version(spark, folder)}/{name}")


def _as_it_was(table: DataFrame, asked: DataFrame) -> DataFrame:
    """``id, snapshot_id, row`` for each pair of ``asked``: the id's row in its latest snapshot up to then."""
    columns = declared_columns(table)
    rows = table.where(_known(table)).select(
        F.col(columns[0]).alias("id"), "snapshot_id", F.struct(*columns).alias("row"), F.lit(False).alias("asked"))
    wanted = asked.select("id", "snapshot_id", F.lit(None).cast(rows.schema["row"].dataType).alias("row"), F.lit(True).alias("asked"))
    merged = rows.unionByName(wanted).groupBy("id", "snapshot_id").agg(F.max("row").alias("row"), F.max("asked").alias("asked"))
    latest = F.last("row", ignorenulls=True).over(Window.partitionBy("id").orderBy("snapshot_id"))
    return merged.withColumn("row", latest).where("asked").drop("asked")


def song_popularity_trend(song: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """One row for each song of each snapshot, with its album and artist as they were then.

    Album and artist values come from the latest snapshot that has the id and is not
    after the song's; without one they are null.  They are looked up once for each id
    and snapshot that songs name, so an artist with many songs is no large group, and
    the join back to the songs is spread over its snapshots.
    """
    columns = declared_columns(song)
    songs = (song.where(_known(song)).groupBy("snapshot_id", F.col("song_id").alias("id"))
             .agg(F.max(F.struct(*columns)).alias("row")).select("snapshot_id", "row.*"))
    for table in (album, artist):
        key = table.columns[0]
        asked = songs.select(F.col(key).alias("id"), "snapshot_id").where("id IS NOT NULL").distinct()
        found = _as_it_was(table, asked).toDF(key, "snapshot_id", table.columns[1])
        songs = songs.join(found, [key, "snapshot_id"], "left")
    return songs.select(
        "snapshot_id", "song_id", "song_name", "popularity", "duration_ms", "song_added",
        "album_id", F.col("name.name").alias("album_name"), "name.release_date", "name.total_tracks",
        "artist_id", F.col("artist_name.artist_name").alias("artist_name"))


ALBUM_HISTORY_SQL = """
WITH fetched AS (
    SELECT album_id, name, release_date, total_tracks, url, snapshot_id
    FROM album WHERE album_id <> 'album_id'
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY album_id, snapshot_id
        ORDER BY name DESC NULLS LAST, release_date DESC NULLS LAST, total_tracks DESC NULLS LAST, url DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM fetched
    WINDOW run AS (PARTITION BY album_id ORDER BY snapshot_id)
    QUALIFY ROW_NUMBER() OVER run = 1
        OR name IS DISTINCT FROM LAG(name) OVER run
        OR release_date IS DISTINCT FROM LAG(release_date) OVER run
        OR total_tracks IS DISTINCT FROM LAG(total_tracks) OVER run
        OR url IS DISTINCT FROM LAG(url) OVER run
)
SELECT album_id, name, release_date, total_tracks, url, snapshot_id AS valid_from,
       LEAD(snapshot_id) OVER (PARTITION BY album_id ORDER BY snapshot_id) AS valid_to
FROM starts
"""

SONG_POPULARITY_TREND_SQL = """
WITH songs AS (
    SELECT * FROM song WHERE song_id <> 'song_id'
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY song_id, snapshot_id
        ORDER BY song_name DESC NULLS LAST, duration_ms DESC NULLS LAST, url DESC NULLS LAST, popularity DESC NULLS LAST,
                 song_added DESC NULLS LAST, album_id DESC NULLS LAST, artist_id DESC NULLS LAST) = 1
), albums AS (
    SELECT * FROM album WHERE album_id <> 'album_id'
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY album_id, snapshot_id
        ORDER BY name DESC NULLS LAST, release_date DESC NULLS LAST, total_tracks DESC NULLS LAST, url DESC NULLS LAST) = 1
), artists AS (
    SELECT * FROM artist WHERE artist_id <> 'artist_id'
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY artist_id, snapshot_id ORDER BY artist_name DESC NULLS LAST, external_url DESC NULLS LAST) = 1
)
SELECT s.snapshot_id, s.song_id, s.song_name, s.popularity, s.duration_ms, s.song_added,
       s.album_id, b.name AS album_name, b.release_date, b.total_tracks, s.artist_id, r.artist_name
FROM songs s
ASOF LEFT JOIN albums b ON s.album_id = b.album_id AND s.snapshot_id >= b.snapshot_id
ASOF LEFT JOIN artists r ON s.artist_id = r.artist_id AND s.snapshot_id >= r.snapshot_id
"""
