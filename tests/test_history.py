"""Histories of the loaded tables, on made-up rows worked out by hand and against DuckDB."""

from __future__ import annotations

import pytest

import oracle
from tracklake import tables
from tracklake.plans import current, history

ALBUM = "album_id string, name string, release_date date, total_tracks int, url string, snapshot_id string"
ARTIST = "artist_id string, artist_name string, external_url string, snapshot_id string"
SONG = ("song_id string, song_name string, duration_ms int, url string, popularity int, song_added date, "
        "album_id string, artist_id string, snapshot_id string")


def test_values_that_change_back_start_a_version(spark):
    rows = [("b", "B", None, 3, "u", "r2"), ("b", "B", None, 3, "u", "r1"), ("b", "B", None, None, "u", "r4"), ("b", "B", None, 3, "u", "r6"),
            ("b", "A", None, 9, "u", "r2"), ("B", "other", None, 1, None, "r3"), ("album_id", "name", None, None, "url", "r1"),
            (None, "none", None, 1, None, "r1")]
    got = history.row_versions(spark.createDataFrame(rows + rows[:3], ALBUM)).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[5])) == [
        ("B", "other", None, 1, None, "r3", None), ("b", "B", None, 3, "u", "r1", "r4"),
        ("b", "B", None, None, "u", "r4", "r6"), ("b", "B", None, 3, "u", "r6", None)]


def test_songs_get_the_album_and_artist_of_their_time(spark):
    songs = [("s", "S", 1, "u", p, None, "b", a, r) for p, a, r in ((5, "a", "r1"), (6, "a", "r3"), (7, None, "r5"), (4, "a", "r3"))]
    albums = [("b", "late", None, 2, "u", "r4"), ("b", "early", None, 1, "u", "r2"), ("b", None, None, 1, "u", "r5")]
    artists = [("a", "A", "u", "r1"), ("a", "Z", "u", "r1"), ("a", "after", "u", "r6")]
    got = history.song_popularity_trend(spark.createDataFrame(songs + songs[:1], SONG), spark.createDataFrame(albums, ALBUM),
                                        spark.createDataFrame(artists, ARTIST)).collect()
    assert sorted((r.snapshot_id, r.popularity, r.album_name, r.total_tracks, r.artist_id, r.artist_name) for r in got) == [
        ("r1", 5, None, None, "a", "Z"), ("r3", 6, "early", 1, "a", "Z"), ("r5", 7, None, 1, None, None)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_histories_match_duckdb(spark, data_root, scratch, sf):
    folder = f"{data_root}/{sf}"
    loaded = tables.warehouse(spark, folder)
    history.refresh_history(loaded, scratch)
    album = history.read_history(spark, scratch, "album")
    oracle.assert_same(album, oracle.duck(folder), history.ALBUM_HISTORY_SQL)
    oracle.assert_same(history.song_popularity_trend(*loaded.values()), oracle.duck(folder), history.SONG_POPULARITY_TREND_SQL)
    for name, table in loaded.items():
        columns = history.declared_columns(table)
        last = history.read_history(spark, scratch, name).where("valid_to IS NULL").select(columns)
        now = current.current_rows(table).select(columns)
        assert last.exceptAll(now).isEmpty() and last.count() == now.count()
