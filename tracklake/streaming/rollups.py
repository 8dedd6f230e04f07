"""Running dashboard totals kept current by Structured Streaming.

Appended warehouse rows arrive as Parquet files in a landing folder.  Each
rollup is a streaming aggregation with no watermark (every row counts, late
ones included); its state lives in the checkpoint, so a stop and restart
neither loses nor double counts rows.  After every micro-batch the complete
result is written to ``<out>/epoch=<batch_id>`` - replaying a batch rewrites
the same folder - and ``latest`` reads the newest complete epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake import schemas
from tracklake.functions.dates import utc_date, weekday_name
from tracklake.operators.views import minute_bucket


def read_appends(spark: SparkSession, landing: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``landing`` (oldest first)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def weekday_totals(song: DataFrame) -> DataFrame:
    return (song.groupBy(F.dayofweek("song_added").alias("dow"),
                         weekday_name(F.col("song_added")).alias("day_of_week"))
            .agg(F.sum("popularity").cast("bigint").alias("total_popularity")))


def minute_histogram(song: DataFrame) -> DataFrame:
    return (song.groupBy(minute_bucket(F.col("duration_ms")).alias("duration_minutes"))
            .agg(F.count("song_id").alias("song_count")))


def daily_loads(streams: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table_name"),
                       utc_date(F.col("loaded_at")).alias("load_date"))
             for name, df in streams.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name", "load_date").agg(F.count(F.lit(1)).alias("row_count"))


def run_complete(agg: DataFrame, out: str, checkpoint: str, name: str) -> None:
    """Drain the stream: process everything available, writing each epoch's totals."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    query = (agg.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest(spark: SparkSession, out: str) -> DataFrame:
    """The totals of the newest epoch written to ``out``."""
    from tracklake.sources.files import _fs
    fs, p = _fs(spark, out)
    epochs = [int(s.getPath().getName().split("=", 1)[1])
              for s in fs.listStatus(p) if s.getPath().getName().startswith("epoch=")]
    return spark.read.parquet(f"{out}/epoch={max(epochs)}")


def stream_listener_engagement(spark: SparkSession, landing: str, out: str,
                               checkpoint: str) -> DataFrame:
    """Weekday popularity totals over every song row landed so far."""
    run_complete(weekday_totals(read_appends(spark, landing, schemas.SONG)), out, checkpoint,
                 "listener_engagement")
    return (latest(spark, out).orderBy(F.col("dow").asc_nulls_last())
            .select("day_of_week", "total_popularity"))


def stream_duration_histogram(spark: SparkSession, landing: str, out: str,
                              checkpoint: str) -> DataFrame:
    """Whole-minute duration histogram over every song row landed so far."""
    run_complete(minute_histogram(read_appends(spark, landing, schemas.SONG)), out, checkpoint,
                 "duration_histogram")
    return latest(spark, out).orderBy(F.col("duration_minutes").asc_nulls_last())


def stream_daily_record_counts(spark: SparkSession, landings: dict[str, str], out: str,
                               checkpoint: str) -> DataFrame:
    """Rows per table and load day over every row landed so far in the three tables."""
    streams = {t: read_appends(spark, path, schemas.TABLE_SCHEMAS[t])
               for t, path in landings.items()}
    run_complete(daily_loads(streams), out, checkpoint, "daily_record_counts")
    return latest(spark, out)
