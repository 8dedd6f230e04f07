"""Training frame and features for the song popularity model.

The frame joins each song row to its album and artist rows; the joined bag
is carried collapsed, one row per distinct nine-column value with its number
of copies, computed from per-side weights so the star artist's repeated
dimension rows never multiply the fact rows.  Deduplication, null filling,
derived columns, min-max scaling, name levels and the split are native
column expressions.  Only scaling bounds and level counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.session import work_root

FRAME_COLUMNS = ["song_id", "song_name", "duration_ms", "popularity", "song_added",
                 "album_name", "release_date", "total_tracks", "artist_name"]
NUMERIC_FEATURES = ["duration_ms", "total_tracks", "song_added_year", "release_year",
                    "release_month", "duration_minutes"]
SCALED = ["duration_ms", "total_tracks", "duration_minutes"]
SPLIT_SEED = 42
TEST_CUTOFF = "33333333"
EPOCH = "1970-01-01"
ROWS_PER_TASK = 250_000
NAME_SHARES = 16


def _parts(rows: DataFrame) -> int:
    """Tasks for these rows if Spark's own dealing can give a task too many of them, else 0.

    However many shuffle partitions a session has, Spark merges them by their compressed
    size, down to one for each core.
    """
    spark, parts = rows.sparkSession, -(-rows.count() // ROWS_PER_TASK)
    fewest = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return parts if parts > fewest else 0


def _shares(levels: DataFrame) -> DataFrame:
    """Each row once for every share that the rows of a frequent key are split into."""
    return levels.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(NAME_SHARES - 1))))


def _share(*columns: str):
    return F.pmod(F.xxhash64(*columns), F.lit(NAME_SHARES)).cast("int")


def _dealt(rows: DataFrame, parts: int, *keys: str) -> DataFrame:
    """Deal rows to ``parts`` tasks by their keys, or leave that to Spark for 0."""
    return rows.repartition(parts, *keys) if parts else rows


def ml_training_frame(song: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """Distinct nine-column rows of song x album x artist with ``copies`` in the bag.

    Large tables are dealt to a number of tasks that follows their rows, so the memory
    of a task does not grow with the tables.  An artist with a large share of the
    songs is then joined in ``NAME_SHARES`` tasks.
    """
    parts = _parts(song)
    song_columns = ["song_id", "song_name", "duration_ms", "popularity", "song_added", "album_id", "artist_id"]
    s = (_dealt(song.where(F.col("album_id").isNotNull() & F.col("artist_id").isNotNull()).select(*song_columns), parts, *song_columns)
         .groupBy(*song_columns).agg(F.count(F.lit(1)).alias("cs")))
    a = (album.where(F.col("album_id").isNotNull())
         .groupBy("album_id", F.col("name").alias("album_name"), "release_date", "total_tracks")
         .agg(F.count(F.lit(1)).alias("ca")))
    r = (artist.where(F.col("artist_id").isNotNull())
         .groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("cr")))
    by_artist = ["artist_id"]
    if parts:
        by_artist.append("share")
        s, r = s.withColumn("share", _share("song_id", "song_name", "duration_ms", "popularity", "song_added")), _shares(r)
    joined = _dealt(_dealt(s, parts, "album_id").join(_dealt(a, parts, "album_id"), "album_id"), parts, *by_artist).join(_dealt(r, parts, *by_artist), by_artist)
    return (_dealt(joined.select(*FRAME_COLUMNS, "cs", "ca", "cr"), parts, *FRAME_COLUMNS).groupBy(*FRAME_COLUMNS)
            .agg(F.sum(F.col("cs") * F.col("ca") * F.col("cr")).cast("bigint").alias("copies")))


def ml_drop_duplicates(frame: DataFrame) -> DataFrame:
    """One row per distinct nine-column value (the collapsed frame without copies)."""
    return frame.select(*FRAME_COLUMNS)


def ml_null_profile(rows: DataFrame) -> DataFrame:
    """Null count per frame column, in frame order."""
    counts = rows.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c)
                        for c in FRAME_COLUMNS])
    return counts.unpivot([], FRAME_COLUMNS, "column_name", "null_count")


def fill_missing_columns() -> dict:
    return {
        "song_id": F.coalesce(F.col("song_id"), F.lit("0")),
        "song_name": F.coalesce(F.col("song_name"), F.lit("0")),
        "duration_ms": F.coalesce(F.col("duration_ms"), F.lit(0)),
        "popularity": F.coalesce(F.col("popularity"), F.lit(0)),
        "song_added": F.coalesce(F.col("song_added"), F.lit(EPOCH).cast("date")),
        "album_name": F.coalesce(F.col("album_name"), F.lit("0")),
        "release_date": F.coalesce(F.col("release_date"), F.lit(EPOCH).cast("date")),
        "total_tracks": F.coalesce(F.col("total_tracks"), F.lit(0)),
        "artist_name": F.coalesce(F.col("artist_name"), F.lit("0")),
    }


def ml_fill_missing(rows: DataFrame) -> DataFrame:
    """Every null becomes a typed zero: 0, '0' or 1970-01-01."""
    fills = fill_missing_columns()
    return rows.select(*[fills[c].alias(c) for c in FRAME_COLUMNS])


def ml_derive_features(filled: DataFrame) -> DataFrame:
    """Add added year, release year and month, and duration in fractional minutes."""
    return filled.withColumns({
        "song_added_year": F.year("song_added"),
        "release_year": F.year("release_date"),
        "release_month": F.month("release_date"),
        "duration_minutes": F.col("duration_ms") / F.lit(60000.0),
    })


@dataclass(frozen=True)
class ScaleBounds:
    """Min and max per scaled column, fitted on the whole frame before the split."""

    bounds: dict

    @classmethod
    def fit(cls, derived: DataFrame) -> "ScaleBounds":
        aggs = []
        for c in SCALED:
            aggs += [F.min(c).cast("double").alias(f"{c}_min"),
                     F.max(c).cast("double").alias(f"{c}_max")]
        row = derived.agg(*aggs).first()
        return cls({c: (row[f"{c}_min"], row[f"{c}_max"]) for c in SCALED})

    def column(self, c: str):
        lo, hi = self.bounds[c]
        if lo is None or hi is None or hi == lo:
            return F.lit(0.0)
        return (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)

    def sql(self, c: str) -> str:
        lo, hi = self.bounds[c]
        if lo is None or hi is None or hi == lo:
            return f"0.0 AS {c}"
        return f"(CAST({c} AS DOUBLE) - {lo!r}) / {hi - lo!r} AS {c}"


def ml_minmax_scale(derived: DataFrame, bounds: ScaleBounds | None = None) -> DataFrame:
    """Scale duration, track count and minutes to [0, 1]; a constant column becomes 0."""
    bounds = bounds or ScaleBounds.fit(derived)
    return derived.withColumns({c: bounds.column(c) for c in SCALED})


def name_levels(rows: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` with their 0-based position in code-point order.

    Ranges of names are numbered side by side, each from the count of the ranges
    before it, so no single task sees every level.  The ranges are drawn anew
    whenever they are computed, so they are kept before they are counted.
    """
    work_root(rows.sparkSession)  # where checkpoints go
    placed = (rows.select(F.col(column).alias("level")).distinct().repartitionByRange("level").sortWithinPartitions("level")
              .select("level", F.monotonically_increasing_id().alias("place")).checkpoint())
    # The id holds the partition above its 33 lowest bits, and the row in the partition in them.
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(  # one row per partition
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return placed.join(offsets, part == F.col("part")).select("level", (F.col("offset") + row).cast("int").alias("code"))


def ml_one_hot(scaled: DataFrame) -> DataFrame:
    """Album and artist name codes in sort order, with each name's number of levels."""
    out, parts = scaled, _parts(scaled)
    for name, prefix in (("album_name", "album"), ("artist_name", "artist")):
        levels = name_levels(scaled, name)
        count = levels.count()
        levels, keys = levels.withColumnRenamed("level", name).withColumnRenamed("code", f"{prefix}_code"), [name]
        if parts:
            out, levels, keys = out.withColumn("share", _share("song_id", "popularity", "song_added")), _shares(levels), [name, "share"]
        out = (_dealt(out, parts, *keys).join(_dealt(levels, parts, *keys), keys).drop("share")
               .withColumn(f"{prefix}_levels", F.lit(count).cast("int")))
    return out


def ml_assemble(coded: DataFrame) -> DataFrame:
    """The sparse feature vector as (size, indices, values) plus the label."""
    al, ar = F.col("album_levels"), F.col("artist_levels")
    numeric = F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v"))
                        for i, c in enumerate(NUMERIC_FEATURES)])
    album = F.when(F.col("album_code") > 0, F.array(F.struct(
        (F.lit(5) + F.col("album_code")).alias("i"), F.lit(1.0).alias("v"))))
    artist = F.when(F.col("artist_code") > 0, F.array(F.struct(
        (F.lit(4) + al + F.col("artist_code")).alias("i"), F.lit(1.0).alias("v"))))
    empty = F.array().cast("array<struct<i:int,v:double>>")
    entries = F.filter(F.concat(numeric, F.coalesce(album, empty), F.coalesce(artist, empty)),
                       lambda e: e["v"] != 0)
    return coded.select("song_id", F.col("popularity").cast("double").alias("label"),
                        (F.lit(6) + al - 1 + ar - 1).cast("int").alias("size"),
                        F.transform(entries, lambda e: e["i"]).cast("array<int>").alias("indices"),
                        F.transform(entries, lambda e: e["v"]).alias("values"))


def split_hash(seed: int = SPLIT_SEED):
    """MD5 of the seed and the nine filled values, each after a '|'."""
    parts = [F.lit(str(seed))]
    for c in FRAME_COLUMNS:
        parts += [F.lit("|"), F.col(c).cast("string")]
    return F.md5(F.concat(*parts))


def ml_train_test_split(filled: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Tag each filled row 'test' (about 20%) or 'train' by a seeded hash of its values."""
    is_test = F.substring(split_hash(seed), 1, 8) < F.lit(TEST_CUTOFF)
    return filled.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


TRAINING_FRAME_SQL = """
SELECT s.song_id, s.song_name, s.duration_ms, s.popularity, s.song_added,
       al.name AS album_name, al.release_date, al.total_tracks, a.artist_name,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM song s JOIN album al ON s.album_id = al.album_id JOIN artist a ON s.artist_id = a.artist_id
GROUP BY ALL
"""

DROP_DUPLICATES_SQL = """
SELECT DISTINCT s.song_id, s.song_name, s.duration_ms, s.popularity, s.song_added,
       al.name AS album_name, al.release_date, al.total_tracks, a.artist_name
FROM song s JOIN album al ON s.album_id = al.album_id JOIN artist a ON s.artist_id = a.artist_id
"""

NULL_PROFILE_SQL = """
WITH d AS (""" + DROP_DUPLICATES_SQL + """)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  SELECT 1 AS k, 'song_id' AS column_name, COUNT(*) FILTER (WHERE song_id IS NULL) AS null_count FROM d
  UNION ALL SELECT 2, 'song_name', COUNT(*) FILTER (WHERE song_name IS NULL) FROM d
  UNION ALL SELECT 3, 'duration_ms', COUNT(*) FILTER (WHERE duration_ms IS NULL) FROM d
  UNION ALL SELECT 4, 'popularity', COUNT(*) FILTER (WHERE popularity IS NULL) FROM d
  UNION ALL SELECT 5, 'song_added', COUNT(*) FILTER (WHERE song_added IS NULL) FROM d
  UNION ALL SELECT 6, 'album_name', COUNT(*) FILTER (WHERE album_name IS NULL) FROM d
  UNION ALL SELECT 7, 'release_date', COUNT(*) FILTER (WHERE release_date IS NULL) FROM d
  UNION ALL SELECT 8, 'total_tracks', COUNT(*) FILTER (WHERE total_tracks IS NULL) FROM d
  UNION ALL SELECT 9, 'artist_name', COUNT(*) FILTER (WHERE artist_name IS NULL) FROM d)
ORDER BY k
"""

FILL_MISSING_SQL = """
WITH d AS (""" + DROP_DUPLICATES_SQL + """)
SELECT coalesce(song_id, '0') AS song_id, coalesce(song_name, '0') AS song_name,
       coalesce(duration_ms, 0) AS duration_ms, coalesce(popularity, 0) AS popularity,
       coalesce(song_added, DATE '1970-01-01') AS song_added, coalesce(album_name, '0') AS album_name,
       coalesce(release_date, DATE '1970-01-01') AS release_date,
       coalesce(total_tracks, 0) AS total_tracks, coalesce(artist_name, '0') AS artist_name
FROM d
"""

DERIVE_FEATURES_SQL = """
WITH f AS (""" + FILL_MISSING_SQL + """)
SELECT *, CAST(year(song_added) AS INTEGER) AS song_added_year,
       CAST(year(release_date) AS INTEGER) AS release_year,
       CAST(month(release_date) AS INTEGER) AS release_month,
       duration_ms / 60000.0 AS duration_minutes
FROM f
"""

MINMAX_SCALE_SQL = """
WITH d AS (""" + DERIVE_FEATURES_SQL + """),
b AS (SELECT min(duration_ms) AS d0, max(duration_ms) AS d1, min(total_tracks) AS t0,
             max(total_tracks) AS t1, min(duration_minutes) AS m0, max(duration_minutes) AS m1 FROM d)
SELECT song_id, song_name,
       CASE WHEN d1 = d0 THEN 0.0 ELSE (duration_ms - d0) / CAST(d1 - d0 AS DOUBLE) END AS duration_ms,
       popularity, song_added, album_name, release_date,
       CASE WHEN t1 = t0 THEN 0.0 ELSE (total_tracks - t0) / CAST(t1 - t0 AS DOUBLE) END AS total_tracks,
       artist_name, song_added_year, release_year, release_month,
       CASE WHEN m1 = m0 THEN 0.0 ELSE (duration_minutes - m0) / (m1 - m0) END AS duration_minutes
FROM d, b
"""

ONE_HOT_SQL = """
WITH d AS (""" + FILL_MISSING_SQL + """),
al AS (SELECT album_name, CAST(ROW_NUMBER() OVER (ORDER BY album_name COLLATE "binary") - 1 AS INTEGER) AS album_code
       FROM (SELECT DISTINCT album_name FROM d)),
ar AS (SELECT artist_name, CAST(ROW_NUMBER() OVER (ORDER BY artist_name COLLATE "binary") - 1 AS INTEGER) AS artist_code
       FROM (SELECT DISTINCT artist_name FROM d))
SELECT d.song_id, d.album_name, al.album_code, CAST((SELECT COUNT(*) FROM al) AS INTEGER) AS album_levels,
       d.artist_name, ar.artist_code, CAST((SELECT COUNT(*) FROM ar) AS INTEGER) AS artist_levels
FROM d JOIN al USING (album_name) JOIN ar USING (artist_name)
"""

TRAIN_TEST_SPLIT_SQL = """
WITH f AS (""" + FILL_MISSING_SQL + """)
SELECT *, CASE WHEN substr(md5('42' || '|' || song_id || '|' || song_name || '|' || CAST(duration_ms AS VARCHAR)
              || '|' || CAST(popularity AS VARCHAR) || '|' || strftime(song_added, '%Y-%m-%d')
              || '|' || album_name || '|' || strftime(release_date, '%Y-%m-%d')
              || '|' || CAST(total_tracks AS VARCHAR) || '|' || artist_name), 1, 8) < '33333333'
          THEN 'test' ELSE 'train' END AS split
FROM f
"""
