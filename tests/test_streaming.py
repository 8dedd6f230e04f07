"""Responses as a stream: staged versions, corrected tables and archived inputs."""

from __future__ import annotations

import json

from tracklake import schemas, tables
from tracklake.functions.dates import utc_date
from tracklake.operators import normalize as N
from tracklake.sources import files, warehouse
from tracklake.streaming import ingest


def _drain(spark, root: str, **more) -> None:
    ingest.stream_responses(spark, f"{root}/landing", f"{root}/store", f"{root}/stage", f"{root}/checkpoint", f"{root}/archive", f"{root}/warehouse", **more)


def _rows(df) -> list[tuple]:
    return sorted(map(str, df.collect()))


def _check(spark, root: str, responses) -> None:
    """Tables, staged counts and archive are those of all responses; nothing waits."""
    held, batches = warehouse.read_warehouse(spark, f"{root}/warehouse"), N.normalize_snapshots(responses)
    songs = batches.songs.withColumn("song_added", utc_date("song_added"))
    for table, batch in (("song", songs), ("album", batches.albums), ("artist", batches.artists)):
        assert _rows(held[table].select(batch.columns)) == _rows(batch)
        assert held[table].where("source_file is null or loaded_at is null").count() == 0
    counts = {(r.snapshot_id, r.entity): r.rows for r in ingest.staged_versions(spark, f"{root}/stage").collect()}
    assert sum(n for (_, entity), n in counts.items() if entity == "songs") == songs.count()
    assert len(counts) == 3 * responses.select("snapshot_id").distinct().count()
    assert files.data_files(spark, f"{root}/landing") == []
    assert _rows(ingest.read_archive(spark, f"{root}/archive")) == _rows(responses.dropDuplicates(["snapshot_id", "playlist_pos"]))


def test_split_and_restarted_stream_equals_the_batch(spark, data_root, scratch):
    responses = tables.playlist_response(spark, f"{data_root}/odd")
    for part in responses.randomSplit([1.0, 1.0], 3):
        part.repartition(3).write.mode("append").parquet(f"{scratch}/landing/late")
        _drain(spark, scratch, files_per_batch=2)
    _check(spark, scratch, responses)
    _drain(spark, scratch)
    _check(spark, scratch, responses)


def _fetch(pos: int, popularity: int) -> tuple:
    """A made-up playlist response with one song."""
    track = {"id": "s", "name": "S", "popularity": popularity, "album": {"id": "b"}, "artists": [{"id": "a"}]}
    return "2025-01-01T00:00:00.000001", pos, f"list {pos}", "u", None, None, json.dumps({"items": [{"track": track}]})


def test_late_first_occurrence_replaces_the_loaded_row(spark, scratch):
    for fetch, shown in ((_fetch(1, 10), 10), (_fetch(2, 20), 10), (_fetch(0, 30), 30), (_fetch(0, 30), 30)):
        spark.createDataFrame([fetch], schemas.PLAYLIST_RESPONSE).write.mode("append").parquet(f"{scratch}/landing")
        _drain(spark, scratch)
        song, = warehouse.read_warehouse(spark, f"{scratch}/warehouse")["song"].collect()
        assert (song.song_id, song.popularity) == ("s", shown)
    # Files without rows are inputs too.
    assert files.data_files(spark, f"{scratch}/landing") == [] and ingest.read_archive(spark, f"{scratch}/archive").count() == 3
