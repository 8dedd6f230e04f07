"""Normalisation of raw playlist responses into song, album and artist batches.

Input is the table of fetched responses: one row per (snapshot_id,
playlist_pos) holding the API body as JSON text; a re-delivered body is a
whole-row copy.  Bodies are parsed with an explicit schema of only the fields
used, items are unnested with their positions, and each entity is projected
from the nested track.  Deduplication never crosses a snapshot: the first row
per id within a snapshot wins, "first" meaning the smallest
(playlist_pos, item_pos[, artist_pos]).

Every step is a native expression (``from_json``, ``posexplode``, nested
field access, a row_number window); the only shuffles are the item-level
copy removal and the per-snapshot first-row windows, all keyed by snapshot.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.functions.dates import parse_added_at, parse_release_date

ITEM_KEY = ["snapshot_id", "playlist_pos", "item_pos"]


def json_string(text) -> F.Column:
    """The JSON encoding of a string value, quotes included."""
    arr = F.to_json(F.array(text))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def unique_fetches(responses: DataFrame) -> DataFrame:
    """One row per (snapshot_id, playlist_pos); re-delivered copies count once."""
    return responses.dropDuplicates(["snapshot_id", "playlist_pos"])


def snapshot_assemble(responses: DataFrame) -> DataFrame:
    """One document per run: playlist name -> body, keys in ascending playlist_pos.

    A repeated name keeps the key position of its first occurrence and the body
    of its last.  Bodies are inserted verbatim.  Partitioning once by
    snapshot_id serves both aggregation steps, so the bodies shuffle once.
    """
    fetches = (responses.select("snapshot_id", "playlist_pos", "playlist_name", "response")
               .repartition("snapshot_id")
               .dropDuplicates(["snapshot_id", "playlist_pos"]))
    per_name = (fetches.groupBy("snapshot_id", "playlist_name")
                .agg(F.min("playlist_pos").alias("first_pos"),
                     F.max_by("response", "playlist_pos").alias("response"),
                     F.count(F.lit(1)).alias("fetches")))
    entry = F.concat(json_string(F.col("playlist_name")), F.lit(":"), F.col("response"))
    return (per_name.groupBy("snapshot_id")
            .agg(F.sum("fetches").cast("int").alias("playlist_count"),
                 F.sort_array(F.collect_list(F.struct("first_pos", entry.alias("entry"))))
                 .alias("entries"))
            .select("snapshot_id", "playlist_count",
                    F.concat(F.lit("{"), F.array_join(F.col("entries.entry"), ","), F.lit("}"))
                    .alias("document")))


def parsed_items(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Unnested items of every fetch with the nested track kept for projection.

    One row per element of ``response.items`` (position ``item_pos``); empty
    or missing item lists give no rows.  With ``dedupe`` the copies of a
    re-delivered fetch are removed at item level, after projection, so raw
    bodies never cross a shuffle.
    """
    if "body" not in responses.columns:
        body = F.from_json("response", schemas.RESPONSE_BODY)
        responses = responses.select("snapshot_id", "playlist_pos", "playlist_name",
                                     body.alias("body"))
    items = (responses
             .select("snapshot_id", "playlist_pos", "playlist_name",
                     F.posexplode("body.items").alias("item_pos", "item")))
    if dedupe:
        items = items.dropDuplicates(ITEM_KEY)
    return items


def playlist_items(responses: DataFrame) -> DataFrame:
    """One flat row per playlist item, keeping order and repeated items."""
    t = F.col("item.track")
    alb = t.getField("album")
    return parsed_items(responses).select(
        "snapshot_id", "playlist_pos", "playlist_name", "item_pos",
        F.col("item.added_at").alias("added_at"),
        t.getField("id").alias("track_id"),
        t.getField("name").alias("track_name"),
        t.getField("duration_ms").alias("duration_ms"),
        t.getField("popularity").alias("popularity"),
        t.getField("external_urls").getField("web").alias("track_url"),
        alb.getField("id").alias("album_id"),
        alb.getField("name").alias("album_name"),
        alb.getField("release_date").alias("release_date"),
        alb.getField("total_tracks").alias("total_tracks"),
        alb.getField("external_urls").getField("web").alias("album_url"),
        F.get(alb.getField("artists"), 0).getField("id").alias("album_artist_id"),
        F.when(t.getField("artists").isNotNull(), F.size(t.getField("artists")))
        .alias("track_artist_count"),
    )


def _tracked(items: DataFrame) -> DataFrame:
    return items.where(F.col("item.track.id").isNotNull())


def _song_columns() -> list[Column]:
    t = F.col("item.track")
    return [
        t.getField("id").alias("song_id"),
        t.getField("name").alias("song_name"),
        t.getField("duration_ms").alias("duration_ms"),
        t.getField("external_urls").getField("web").alias("url"),
        t.getField("popularity").alias("popularity"),
        F.col("item.added_at").alias("song_added"),
        t.getField("album").getField("id").alias("album_id"),
        F.get(t.getField("album").getField("artists"), 0).getField("id").alias("artist_id"),
    ]


def extract_songs(items: DataFrame) -> DataFrame:
    """One song row per item with a track id; artist_id is the first album artist."""
    return _tracked(items).select("snapshot_id", "playlist_pos", "item_pos", *_song_columns())


def _album_columns() -> list[Column]:
    a = F.col("item.track.album")
    return [
        a.getField("id").alias("album_id"),
        a.getField("name").alias("name"),
        a.getField("release_date").alias("release_date"),
        a.getField("total_tracks").alias("total_tracks"),
        a.getField("external_urls").getField("web").alias("url"),
    ]


def extract_albums(items: DataFrame) -> DataFrame:
    """One album row per item with a track id, release date as raw text."""
    return _tracked(items).select("snapshot_id", "playlist_pos", "item_pos", *_album_columns())


def _artist_columns(a: Column) -> list[Column]:
    return [a.getField("id").alias("artist_id"), a.getField("name").alias("artist_name"), a.getField("href").alias("external_url")]


def extract_artists(items: DataFrame) -> DataFrame:
    """One row per credited track artist (not album artist) of items with a track id."""
    return (_tracked(items)
            .select("snapshot_id", "playlist_pos", "item_pos",
                    F.posexplode("item.track.artists").alias("artist_pos", "a"))
            .select("snapshot_id", "playlist_pos", "item_pos", "artist_pos",
                    *_artist_columns(F.col("a"))))


def dedupe_first(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep the first row per (snapshot_id, key) by ``order``; rows with a null key drop.

    Planned as a row_number window with a partial group limit before the
    shuffle, so at most one row per key leaves each map task.
    """
    w = Window.partitionBy("snapshot_id", key).orderBy(*order)
    return (df.where(F.col(key).isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


SONG_ORDER = ["playlist_pos", "item_pos"]
ARTIST_ORDER = ["playlist_pos", "item_pos", "artist_pos"]


def dedupe_songs(songs: DataFrame) -> DataFrame:
    return dedupe_first(songs, "song_id", SONG_ORDER).drop("playlist_pos", "item_pos")


def normalize_release_dates(albums: DataFrame) -> DataFrame:
    """Distinct raw release-date texts with their parsed dates."""
    raw = albums.select(F.col("release_date").alias("release_date_raw")).distinct()
    return raw.withColumn("release_date", parse_release_date(F.col("release_date_raw")))


def normalize_added_at(songs: DataFrame) -> DataFrame:
    """Distinct raw item added-at texts with their parsed UTC instants."""
    raw = songs.select(F.col("song_added").alias("added_at_raw")).distinct()
    return raw.withColumn("added_at", parse_added_at(F.col("added_at_raw")))


def entity_rows(items: DataFrame) -> DataFrame:
    """The three batches in one pass: ``snapshot_id, entity, id, songs, album, artist``.

    Each item gives a song, an album and its artists as rows tagged with their
    ``entity``; the columns of that name hold the row, the others are null.  One
    shuffle then finds the first row of every id, for all entities at once.
    """
    made = {"songs": F.struct(*_song_columns()), "album": F.struct(*_album_columns())}
    credited = F.transform("item.track.artists", lambda a: F.struct(*_artist_columns(a)))
    missing = {e: F.when(F.lit(False), row) for e, row in (*made.items(), ("artist", F.get(credited, 0)))}

    def tagged(entity: str, row: Column, pos: Column) -> Column:
        columns = missing | {entity: row}
        return F.struct(F.lit(entity).alias("entity"), row.getField(f"{entity.removesuffix('s')}_id").alias("id"), pos.alias("artist_pos"),
                        *[columns[e].alias(e) for e in columns])

    artists = F.transform(credited, lambda row, k: tagged("artist", row, k))
    every = F.concat(F.array(*[tagged(e, row, F.lit(0)) for e, row in made.items()]), F.coalesce(artists, F.array_repeat(tagged("artist", missing["artist"], F.lit(0)), 0)))
    rows = _tracked(items).select("snapshot_id", "playlist_pos", "item_pos", F.inline(every)).where("id is not null")
    first = Window.partitionBy("snapshot_id", "entity", "id").orderBy(*ARTIST_ORDER)
    return rows.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").select(
        "snapshot_id", "entity", "id",
        F.col("songs").withField("song_added", parse_added_at(F.col("songs.song_added"))).alias("songs"),
        F.col("album").withField("release_date", parse_release_date(F.col("album.release_date"))).alias("album"), "artist")


class Batches(NamedTuple):
    """The three per-snapshot entity batches of a transform, one by one and as :func:`entity_rows`."""

    songs: DataFrame
    albums: DataFrame
    artists: DataFrame
    rows: DataFrame


def normalize_snapshots(responses: DataFrame) -> Batches:
    """The whole transform: first row per id within each snapshot, dates parsed.

    Copies of a fetch are not removed first: they repeat the same positions,
    so the first-row rule picks identical rows either way.
    """
    items = parsed_items(responses, dedupe=False)
    songs = (dedupe_first(extract_songs(items), "song_id", SONG_ORDER)
             .select("snapshot_id", "song_id", "song_name", "duration_ms", "url", "popularity",
                     parse_added_at(F.col("song_added")).alias("song_added"),
                     "album_id", "artist_id"))
    albums = (dedupe_first(extract_albums(items), "album_id", SONG_ORDER)
              .select("snapshot_id", "album_id", "name",
                      parse_release_date(F.col("release_date")).alias("release_date"),
                      "total_tracks", "url"))
    artists = (dedupe_first(extract_artists(items), "artist_id", ARTIST_ORDER)
               .select("snapshot_id", "artist_id", "artist_name", "external_url"))
    return Batches(songs, albums, artists, entity_rows(items))
