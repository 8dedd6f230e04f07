"""The steps from a raw playlist response to song, album and artist rows, on made-up responses worked out by hand."""

from __future__ import annotations

import json

import pytest

from tracklake.operators import normalize as N

COLUMNS = "snapshot_id string, playlist_pos int, playlist_name string, response string"


def _track(song: str | None, name: str, album_artists: list, credited: list | None, **changes) -> dict:
    album = {"id": "b1", "name": "Album, One", "release_date": "2020-05", "total_tracks": 9,
             "external_urls": {"web": "http://b1"}, "artists": album_artists}
    return {"id": song, "name": name, "duration_ms": 1000, "popularity": 7, "external_urls": {"web": f"http://{song}"},
            "artists": credited, "album": album} | changes


ONE, TWO = {"id": "a1", "name": "One", "href": "h1"}, {"id": "a2", "name": "Two", "href": "h2"}
FIRST = [{"added_at": "2025-01-01T00:00:00Z", "track": _track("s1", "Song", [TWO, ONE], [ONE, TWO])},
         {"added_at": None, "track": None},
         {"added_at": "x", "track": _track(None, "local", [], None)}]
SECOND = [{"added_at": "later", "track": _track("s1", "Song again", [], [ONE | {"name": "Renamed"}], duration_ms=None)},
          {"added_at": "later", "track": _track("s2", "Solo", [], [], album=None)}]


@pytest.fixture(scope="module")
def responses(spark):
    bodies = [("r1", 1, "second", {"items": SECOND}), ("r1", 0, "first", {"items": FIRST}), ("r1", 2, "none", {"items": []}),
              ("r2", 0, "second", {"items": SECOND[:1]})]
    rows = [(*r[:3], json.dumps(r[3])) for r in bodies]
    return spark.createDataFrame(rows + rows[:2], COLUMNS)


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:4])


def test_items_keep_their_place_and_gaps(responses):
    got = _rows(N.playlist_items(responses).where("snapshot_id = 'r1'"))
    album = ("b1", "Album, One", "2020-05", 9, "http://b1")
    assert got == [
        ("r1", 0, "first", 0, "2025-01-01T00:00:00Z", "s1", "Song", 1000, 7, "http://s1", *album, "a2", 2),
        ("r1", 0, "first", 1, *[None] * 13),
        ("r1", 0, "first", 2, "x", None, "local", 1000, 7, "http://None", *album, None, None),
        ("r1", 1, "second", 0, "later", "s1", "Song again", None, 7, "http://s1", *album, None, 1),
        ("r1", 1, "second", 1, "later", "s2", "Solo", 1000, 7, "http://s2", *[None] * 6, 0)]


def test_songs_albums_and_artists_of_items(responses):
    items = N.parsed_items(responses).where("snapshot_id = 'r1'")
    assert _rows(N.extract_songs(items)) == [
        ("r1", 0, 0, "s1", "Song", 1000, "http://s1", 7, "2025-01-01T00:00:00Z", "b1", "a2"),
        ("r1", 1, 0, "s1", "Song again", None, "http://s1", 7, "later", "b1", None),
        ("r1", 1, 1, "s2", "Solo", 1000, "http://s2", 7, "later", None, None)]
    album = ("b1", "Album, One", "2020-05", 9, "http://b1")
    assert _rows(N.extract_albums(items)) == [("r1", 0, 0, *album), ("r1", 1, 0, *album), ("r1", 1, 1, *[None] * 5)]
    assert _rows(N.extract_artists(items)) == [
        ("r1", 0, 0, 0, "a1", "One", "h1"), ("r1", 0, 0, 1, "a2", "Two", "h2"), ("r1", 1, 0, 0, "a1", "Renamed", "h1")]


def test_the_first_row_of_a_snapshot_stays(responses):
    items = N.parsed_items(responses)
    songs = N.dedupe_songs(N.extract_songs(items)).select("snapshot_id", "song_id", "song_name", "song_added")
    assert sorted(map(tuple, songs.collect())) == [
        ("r1", "s1", "Song", "2025-01-01T00:00:00Z"), ("r1", "s2", "Solo", "later"), ("r2", "s1", "Song again", "later")]
    artists = N.dedupe_first(N.extract_artists(items), "artist_id", N.ARTIST_ORDER).select("snapshot_id", "artist_id", "artist_name")
    assert sorted(map(tuple, artists.collect())) == [("r1", "a1", "One"), ("r1", "a2", "Two"), ("r2", "a1", "Renamed")]


def test_documents_keep_the_first_place_and_the_last_body(spark):
    rows = [("r", 2, "b", '{"n": 2}'), ("r", 0, 'say "b"', '{"n": 0}'), ("r", 1, "b", '{"n": 1}'), ("r", 3, "a", '{"n":  3}'), ("r", 10, "é", "{}")]
    got = N.snapshot_assemble(spark.createDataFrame(rows + rows[:1], COLUMNS)).collect()
    assert [tuple(r) for r in got] == [("r", 5, '{"say \\"b\\"":{"n": 0},"b":{"n": 2},"a":{"n":  3},"é":{}}')]
