"""Questions about successive runs: how scores move, and which staged files repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def popularity_drift(song: DataFrame) -> DataFrame:
    """Per snapshot, the mean popularity change of songs also scored in the snapshot before.

    A song's score is its highest one in the snapshot.  The first snapshot has none
    before it; without common songs the mean is null.
    """
    scores = song.where(F.col("popularity").isNotNull()).groupBy("snapshot_id", "song_id").agg(F.max("popularity").alias("score"))
    runs = song.select("snapshot_id").distinct().withColumn(
        "previous_snapshot_id", F.lag("snapshot_id").over(Window.orderBy("snapshot_id")))
    before = scores.toDF("previous_snapshot_id", "song_id", "old_score")
    changes = (scores.join(runs, "snapshot_id").join(before, ["previous_snapshot_id", "song_id"]).groupBy("snapshot_id")
               .agg(F.count("*").alias("song_count"), F.avg(F.col("score") - F.col("old_score")).alias("mean_popularity_change")))
    return runs.join(changes, "snapshot_id", "left").select(
        "snapshot_id", "previous_snapshot_id", F.coalesce("song_count", F.lit(0)).cast("long").alias("song_count"), "mean_popularity_change")


def stage_duplicate_files(lines: DataFrame) -> DataFrame:
    """Staged files with the same numbered lines as one staged earlier.

    Contents are compared by their line count and two sums of 64-bit hashes of all
    numbered lines, so no file's lines are gathered in one place.
    """
    def total(*parts: str) -> Column:
        return F.sum(F.xxhash64(*parts).cast("decimal(38,0)"))

    files = (lines.groupBy("file_name", "line_no", "line").agg(F.max("staged_at").alias("staged_at")).groupBy("file_name").agg(
        F.max("staged_at").alias("staged_at"), F.count("*").alias("line_count"),
        total("line_no", "line").alias("one"), total("line", "line_no").alias("two")))
    contents = ["line_count", "one", "two"]
    first = files.groupBy(*contents).agg(F.min(F.struct("staged_at", "file_name")).alias("first"))
    return (files.join(first, contents).where(F.col("file_name") != F.col("first.file_name"))
            .select("file_name", F.col("first.file_name").alias("original_file_name"), "line_count"))
