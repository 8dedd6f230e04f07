"""Streaming ingest: raw responses -> staged files -> tables, with the inputs archived.

``stream_responses`` reads fetched responses as they land, with no watermark: a
snapshot's playlists may arrive in different micro-batches, late and out of order.
Each batch adds its rows to a fetch store, then stages every snapshot it touched
anew, from all of that snapshot's fetches so far, into ``<stage>/epoch=<batch_id>/``.
The newest epoch of a file is its current version.  With a warehouse, the staged
files are loaded as such versions: their rows take the place of earlier ones, so a
late playlist that holds a song's first occurrence corrects the table.

Replaying a batch finds or rewrites the same epoch and the same load, so a restart
from the checkpoint neither loses nor duplicates rows.  When all that had landed is
processed, the inputs move to the archive, the last ones included.

``stream_auto_ingest`` reads staged CSV files as they arrive, each file whole,
and loads each batch into the warehouse with the same validation as the batch
loader and into the same tables.  The load ledger keeps a file name from loading
twice, and each batch is one load of its own, which a replay finds finished or
writes anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.operators.normalize import normalize_snapshots, unique_fetches
from tracklake.sources.files import data_files, move_tree
from tracklake.sources.staged_csv import COUNT_COLUMNS, COUNTS, csv_sink, lines_of_files, read_stage_files, snapshot_of
from tracklake.sources.warehouse import load_staged_lines, loaded_files

FETCH_COLUMNS = "snapshot_id string, playlist_pos int, playlist_name string, response string, epoch long, day string"


def stream_name(checkpoint: str) -> str:
    """A short name for a stream; those with checkpoints of their own number their batches alike."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:16]


def stream_responses(spark: SparkSession, landing: str, store: str, stage: str, checkpoint: str, archive: str | None = None,
                     warehouse: str | None = None, files_per_batch: int | None = None) -> None:
    """Drain the response landing folder into staged files and, if given, the tables of ``warehouse``.

    Files that landed before the call are processed when it returns, and then lie in
    ``archive``; later ones are left for the next call.
    """
    landed = [path for path, _, _ in data_files(spark, landing)]
    # Files can land long after they were written, so their age says nothing.
    reader = (spark.readStream.schema(schemas.PLAYLIST_RESPONSE)
              .option("recursiveFileLookup", "true").option("maxFileAge", "36500d"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def stage_batch(batch: DataFrame, epoch: int) -> None:
        # A snapshot's fetches share a day, so only the days of this batch are read back.
        (batch.select("snapshot_id", "playlist_pos", "playlist_name", "response", F.substring("snapshot_id", 1, 10).alias("day"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{store}/epoch={epoch}"))
        fetched = spark.read.schema(FETCH_COLUMNS).parquet(store).where(F.col("epoch") <= epoch)
        own = fetched.where(F.col("epoch") == epoch)
        days = [r.day for r in own.select("day").distinct().collect()]
        touched = own.select("snapshot_id").distinct()
        fetches = fetched.where(F.col("day").isin(days)).join(touched, "snapshot_id", "left_semi")
        csv_sink(normalize_snapshots(fetches.drop("epoch", "day")), touched, f"{stage}/epoch={epoch}")
        if warehouse:
            load_staged_lines(read_stage_files(spark, f"{stage}/epoch={epoch}"), warehouse,
                              load_id=f"{stream_name(checkpoint)}-{epoch:012d}", version=True)

    query = (reader.parquet(landing).writeStream.foreachBatch(stage_batch)
             .option("checkpointLocation", checkpoint).queryName("responses")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if archive:
        move_tree(spark, landed, landing, archive)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Every archived fetch as it landed; one that was delivered again counts once."""
    files = spark.read.schema(schemas.PLAYLIST_RESPONSE).option("recursiveFileLookup", "true").parquet(archive)
    return unique_fetches(files)


def staged_versions(spark: SparkSession, stage: str) -> DataFrame:
    """Data rows per (snapshot_id, entity) in the newest version of each staged file."""
    files = (spark.read.schema(COUNT_COLUMNS).option("recursiveFileLookup", "true").parquet(f"{stage}/epoch=*/{COUNTS}")
             .withColumn("epoch", F.regexp_extract("_metadata.file_path", r"/epoch=([0-9]+)/", 1).cast("long")))
    return (files.groupBy("entity", "file_name").agg(F.max_by("data_rows", "epoch").alias("rows"))
            .select(snapshot_of(F.col("file_name")).alias("snapshot_id"), "entity", "rows"))


def stream_auto_ingest(spark: SparkSession, stage: str, warehouse: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Drain newly staged CSV files into the warehouse; return the per-file ledger."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(f"{stage}/transformed_data/*/").select("value", "_metadata")

    def load_batch(batch: DataFrame, epoch: int) -> None:
        load_staged_lines(lines_of_files(batch), warehouse, load_id=f"stream-{stream_name(checkpoint)}-{epoch}")

    query = (raw.writeStream.foreachBatch(load_batch)
             .option("checkpointLocation", checkpoint).queryName("auto_ingest")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return loaded_files(spark, warehouse)
