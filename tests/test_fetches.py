"""Fetch checks, playlist rotation and current tables, on made-up rows worked out by hand."""

from __future__ import annotations

import json

import pytest

import oracle
from tracklake import tables
from tracklake.operators import fetches
from tracklake.plans import current

COLUMNS = "snapshot_id string, playlist_pos int, playlist_name string, playlist_url string, response string"


def _item(song: str | None, popularity: int | None = 5, **changes) -> dict:
    album = {"id": "b", "name": "B", "release_date": changes.get("released", "2024"), "artists": changes.get("artists", [{"id": "a"}])}
    return {"added_at": changes.get("added", "2025-01-01T00:00:00Z"), "track": {"id": song, "popularity": popularity, "album": album}}


def _fetch(snapshot: str, pos: int, url: str, items: list | None, total: int | None = None) -> tuple:
    return snapshot, pos, url, url, json.dumps({"items": items, "total": total})


def test_faults_are_counted_and_logged(spark):
    items = [_item("s1"), _item(None), _item("s1", added="soon"), _item("s2", released=None, artists=[]), {"track": None}]
    rows = [_fetch("r1", 0, "u", items, 9), _fetch("r1", 0, "u", items, 9), _fetch("r1", 1, "v", None), _fetch("r2", 0, "u", [_item("s1")], 0)]
    checked = fetches.checked_fetches(spark.createDataFrame(rows, COLUMNS))
    assert sorted(tuple(r) for r in fetches.fault_counts(checked).collect()) == [
        ("r1", 0, 2, 5, 4, 2, 1, 1, 1, 1), ("r1", 1, 1, 0, 0, 0, 0, 0, 0, 0), ("r2", 0, 1, 1, 0, 0, 0, 0, 0, 0)]
    assert sorted(tuple(r)[2:] for r in fetches.fault_log(checked).collect()) == [
        (1, "dropped_items"), (2, "bad_added_at"), (2, "repeated_items"), (3, "bad_release_date"), (3, "no_album_artist"), (4, "dropped_items")]


def test_playlist_rotation(spark):
    rows = [_fetch("r1", 0, "u", [_item("s1", 10), _item("s2", 20), _item("s2", 30)]), _fetch("r1", 1, "v", []),
            _fetch("r2", 3, "u", [_item("s1", 11), _item("s3", 7), _item("s4", None)]), _fetch("r3", 0, "u", None)]
    got = fetches.playlist_rotation(spark.createDataFrame(rows + rows[:1], COLUMNS)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("r1", 0, "u", None, 2, None, None, None, None), ("r1", 1, "v", None, 0, None, None, None, None),
        ("r2", 3, "u", "r1", 3, 2, 1, 7.0, 30.0), ("r3", 0, "u", "r2", 0, 0, 3, None, 9.0)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_current_songs_match_duckdb(spark, data_root, scratch, sf):
    folder = f"{data_root}/{sf}"
    for _ in range(2):
        current.refresh_current_tables(tables.warehouse(spark, folder), scratch)
    song = current.read_current_table(spark, scratch, "song").drop("source_file", "loaded_at")
    oracle.assert_same(song, oracle.duck(folder), current.CURRENT_SONG_SQL)
    album = current.read_current_table(spark, scratch, "album")
    assert album.count() == album.select("album_id").distinct().count() > 0
