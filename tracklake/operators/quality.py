"""Load monitoring, consistency checks and derived dashboard questions.

These answer the operational questions of the pipeline - what was loaded
when, how late, which keys repeat or dangle - and three dashboard questions
built on the views: the most popular songs, recent against older releases,
and the top-artists view under a date slicer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.dates import utc_date
from tracklake.operators import views as V

_KEYS = {"song": "song_id", "album": "album_id", "artist": "artist_id"}


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_record_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows loaded per table and UTC day of ``loaded_at``; late loads count on their day."""
    return _union_all([
        df.groupBy(utc_date(F.col("loaded_at")).alias("load_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "load_date", "row_count")
        for name, df in tables.items()])


def consistency_report(song: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """Eight counts: duplicate and null keys per table, orphan album and artist ids of songs."""
    rows = []
    for name, df in (("song", song), ("album", album), ("artist", artist)):
        key = _KEYS[name]
        dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.count_if(F.col("n") > 1).alias("violation_count")))
        nul = df.agg(F.count_if(F.col(key).isNull()).alias("violation_count"))
        rows.append(dup.select(F.lit("duplicate_key").alias("check_name"),
                               F.lit(name).alias("table_name"), "violation_count"))
        rows.append(nul.select(F.lit("null_key").alias("check_name"),
                               F.lit(name).alias("table_name"), "violation_count"))
    for check, col, dim, dim_key in (("orphan_album", "album_id", album, "album_id"),
                                     ("orphan_artist", "artist_id", artist, "artist_id")):
        keys = dim.select(F.col(dim_key).alias(col)).where(F.col(col).isNotNull()).distinct()
        orphans = (song.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
                   .agg(F.count(F.lit(1)).alias("violation_count")))
        rows.append(orphans.select(F.lit(check).alias("check_name"), F.lit("song").alias("table_name"),
                                   "violation_count"))
    return _union_all(rows).select("check_name", "table_name",
                                   F.col("violation_count").cast("bigint"))


def orphan_song_rows(song: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """Song rows whose album or artist id has no dimension row; ``missing`` says which."""
    album_ids = album.select(F.col("album_id").alias("_aid")).where(F.col("_aid").isNotNull()) \
        .distinct().withColumn("_has_album", F.lit(True))
    artist_ids = artist.select(F.col("artist_id").alias("_rid")).where(F.col("_rid").isNotNull()) \
        .distinct().withColumn("_has_artist", F.lit(True))
    s = song.select("song_id", "snapshot_id", "album_id", "artist_id")
    j = (s.join(album_ids, s.album_id == album_ids._aid, "left")
         .join(artist_ids, s.artist_id == artist_ids._rid, "left"))
    no_album = F.col("album_id").isNotNull() & F.col("_has_album").isNull()
    no_artist = F.col("artist_id").isNotNull() & F.col("_has_artist").isNull()
    missing = (F.when(no_album & no_artist, F.lit("both")).when(no_album, F.lit("album"))
               .when(no_artist, F.lit("artist")))
    return (j.where(no_album | no_artist)
            .select("song_id", "snapshot_id", "album_id", "artist_id", missing.alias("missing")))


def load_batch_summary(song: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """Per snapshot: rows per table, first and last load time, and lag from run to load."""
    def part(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy("snapshot_id")
                .agg(F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("lo"),
                     F.max("loaded_at").alias("hi"))
                .select("snapshot_id", F.lit(name).alias("t"), "n", "lo", "hi"))

    parts = _union_all([part(song, "song"), part(album, "album"), part(artist, "artist")])
    # The run stamp is UTC; an explicit zone keeps the session time zone out of it.
    run_at = F.concat(F.col("snapshot_id"), F.lit("Z")).try_cast("timestamp")
    first = F.col("first_loaded_at")
    return (parts.groupBy("snapshot_id")
            .agg(F.sum(F.when(F.col("t") == "song", F.col("n")).otherwise(0)).alias("song_rows"),
                 F.sum(F.when(F.col("t") == "album", F.col("n")).otherwise(0)).alias("album_rows"),
                 F.sum(F.when(F.col("t") == "artist", F.col("n")).otherwise(0)).alias("artist_rows"),
                 F.min("lo").alias("first_loaded_at"), F.max("hi").alias("last_loaded_at"))
            .select("snapshot_id", F.col("song_rows").cast("bigint"),
                    F.col("album_rows").cast("bigint"), F.col("artist_rows").cast("bigint"),
                    "first_loaded_at", "last_loaded_at",
                    F.floor((F.unix_micros(first) - F.unix_micros(run_at)) / F.lit(1_000_000))
                    .cast("bigint").alias("load_lag_seconds")))


def top_songs_by_popularity(song: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` songs with the highest best score, one row per id, ranked 1..n."""
    best = (song.where(F.col("popularity").isNotNull())
            .groupBy("song_id").agg(F.max("popularity").alias("popularity")))
    top = best.orderBy(F.col("popularity").desc(), F.col("song_id").asc()).limit(n)
    # ``top`` holds at most n rows, so ranking it in one window is cheap.
    w = Window.orderBy(F.col("popularity").desc(), F.col("song_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "song_id", "popularity")


def recent_vs_older_releases(song: DataFrame, album: DataFrame, as_of=None,
                             days: int = V.NEW_SONG_DAYS) -> DataFrame:
    """New against old by album release date over song x album pairs.

    Each song row pairs with every album row of its id; the pair's category is
    decided by that album row's release date.  Song rows are first reduced to
    per-(album_id, song_id) sums and album rows to per-(album_id, category)
    weights, so the join runs on one row per key.
    """
    cat = V.recency_category(F.col("release_date"), as_of, days)
    cats = (album.where(F.col("album_id").isNotNull())
            .groupBy("album_id", cat.alias("song_category"))
            .agg(F.count(F.lit(1)).alias("w")))
    facts = (song.where(F.col("album_id").isNotNull())
             .groupBy("album_id", "song_id")
             .agg(F.sum("popularity").alias("ps"), F.count("popularity").alias("pn")))
    pairs = facts.join(cats, "album_id")
    return (pairs.groupBy("song_category")
            .agg((F.sum(F.col("ps") * F.col("w")).cast("double")
                  / F.sum(F.col("pn") * F.col("w")).cast("double")).alias("avg_popularity"),
                 F.count_distinct("song_id").alias("song_count"))
            .orderBy("song_category"))


def slicer_top_artists(song: DataFrame, artist: DataFrame, date_from, date_to) -> DataFrame:
    """The top-five artists view over song rows added within [date_from, date_to]."""
    sliced = song.where(F.col("song_added").between(F.lit(date_from).cast("date"),
                                                    F.lit(date_to).cast("date")))
    return V.top_5_artists_view(sliced, artist)


DAILY_RECORD_COUNTS_SQL = """
SELECT 'song' AS table_name, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, CAST(COUNT(*) AS BIGINT) AS row_count FROM song GROUP BY 2
UNION ALL SELECT 'album', CAST(loaded_at AT TIME ZONE 'UTC' AS DATE), CAST(COUNT(*) AS BIGINT) FROM album GROUP BY 2
UNION ALL SELECT 'artist', CAST(loaded_at AT TIME ZONE 'UTC' AS DATE), CAST(COUNT(*) AS BIGINT) FROM artist GROUP BY 2
"""

CONSISTENCY_REPORT_SQL = """
SELECT 'duplicate_key' AS check_name, 'song' AS table_name,
       CAST((SELECT COUNT(*) FROM (SELECT song_id FROM song WHERE song_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT) AS violation_count
UNION ALL SELECT 'null_key', 'song', CAST((SELECT COUNT(*) FROM song WHERE song_id IS NULL) AS BIGINT)
UNION ALL SELECT 'duplicate_key', 'album', CAST((SELECT COUNT(*) FROM (SELECT album_id FROM album WHERE album_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
UNION ALL SELECT 'null_key', 'album', CAST((SELECT COUNT(*) FROM album WHERE album_id IS NULL) AS BIGINT)
UNION ALL SELECT 'duplicate_key', 'artist', CAST((SELECT COUNT(*) FROM (SELECT artist_id FROM artist WHERE artist_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
UNION ALL SELECT 'null_key', 'artist', CAST((SELECT COUNT(*) FROM artist WHERE artist_id IS NULL) AS BIGINT)
UNION ALL SELECT 'orphan_album', 'song', CAST((SELECT COUNT(*) FROM song s WHERE s.album_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM album a WHERE a.album_id = s.album_id)) AS BIGINT)
UNION ALL SELECT 'orphan_artist', 'song', CAST((SELECT COUNT(*) FROM song s WHERE s.artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artist a WHERE a.artist_id = s.artist_id)) AS BIGINT)
"""

ORPHAN_SONG_ROWS_SQL = """
WITH f AS (
  SELECT song_id, snapshot_id, album_id, artist_id,
         album_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM album a WHERE a.album_id = s.album_id) AS na,
         artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artist r WHERE r.artist_id = s.artist_id) AS nr
  FROM song s)
SELECT song_id, snapshot_id, album_id, artist_id,
       CASE WHEN na AND nr THEN 'both' WHEN na THEN 'album' ELSE 'artist' END AS missing
FROM f WHERE na OR nr
"""

LOAD_BATCH_SUMMARY_SQL = """
WITH u AS (
  SELECT snapshot_id, 'song' AS t, loaded_at FROM song
  UNION ALL SELECT snapshot_id, 'album', loaded_at FROM album
  UNION ALL SELECT snapshot_id, 'artist', loaded_at FROM artist),
g AS (
  SELECT snapshot_id,
         CAST(COUNT(*) FILTER (WHERE t = 'song') AS BIGINT) AS song_rows,
         CAST(COUNT(*) FILTER (WHERE t = 'album') AS BIGINT) AS album_rows,
         CAST(COUNT(*) FILTER (WHERE t = 'artist') AS BIGINT) AS artist_rows,
         MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
  FROM u GROUP BY snapshot_id)
SELECT *, CAST(floor((epoch_us(first_loaded_at) - epoch_us(CAST(strptime(snapshot_id, '%Y-%m-%dT%H:%M:%S.%f') AS TIMESTAMP) AT TIME ZONE 'UTC')) / 1000000.0) AS BIGINT) AS load_lag_seconds
FROM g
"""

TOP_SONGS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY popularity DESC, song_id) AS INTEGER) AS rank, song_id, popularity
FROM (SELECT song_id, MAX(popularity) AS popularity FROM song WHERE popularity IS NOT NULL GROUP BY song_id)
ORDER BY popularity DESC, song_id
LIMIT 10
"""

RECENT_VS_OLDER_SQL = """
SELECT CASE WHEN al.release_date >= DATE '{as_of}' - INTERVAL 20 DAY THEN 'New' ELSE 'Old' END AS song_category,
       AVG(s.popularity) AS avg_popularity, CAST(COUNT(DISTINCT s.song_id) AS BIGINT) AS song_count
FROM song s JOIN album al ON s.album_id = al.album_id
GROUP BY 1 ORDER BY 1
"""

SLICER_TOP_ARTISTS_SQL = """
WITH s AS (SELECT * FROM song WHERE song_added BETWEEN DATE '{date_from}' AND DATE '{date_to}'),
d AS (SELECT DISTINCT song_id, popularity, artist_id FROM s),
pool AS (SELECT song_id FROM d
         ORDER BY popularity DESC NULLS FIRST, song_id ASC NULLS LAST, artist_id ASC NULLS LAST
         LIMIT 50)
SELECT a.artist_name, CAST(COUNT(*) AS BIGINT) AS song_count
FROM d JOIN artist a ON d.artist_id = a.artist_id
WHERE d.song_id IN (SELECT song_id FROM pool)
GROUP BY a.artist_name
ORDER BY song_count DESC, a.artist_name ASC NULLS LAST
LIMIT 5
"""
