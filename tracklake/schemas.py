"""Explicit schemas: warehouse tables, staged CSV headers and the raw API body.

Nothing in the package infers a schema.  The raw body schema lists only the
fields the transform reads; unknown fields in a body are ignored and missing
ones read as null.
"""

from __future__ import annotations

from pyspark.sql import types as T

LINEAGE = [
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
]

SONG_COLUMNS = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("song_name", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("song_added", T.DateType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
])

ALBUM_COLUMNS = T.StructType([
    T.StructField("album_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("total_tracks", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

ARTIST_COLUMNS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("external_url", T.StringType()),
])

SONG = T.StructType(SONG_COLUMNS.fields + LINEAGE)
ALBUM = T.StructType(ALBUM_COLUMNS.fields + LINEAGE)
ARTIST = T.StructType(ARTIST_COLUMNS.fields + LINEAGE)

TABLE_SCHEMAS = {"song": SONG, "album": ALBUM, "artist": ARTIST}
DECLARED_COLUMNS = {"song": SONG_COLUMNS, "album": ALBUM_COLUMNS, "artist": ARTIST_COLUMNS}

# Staged entity folder name -> warehouse table, and the folder/file stem used
# when writing staged files.
ENTITY_TABLE = {"songs": "song", "album": "album", "artist": "artist"}
TABLE_ENTITY = {v: k for k, v in ENTITY_TABLE.items()}

# Header line of each staged CSV file: the declared column names in order.
STAGED_HEADERS = {
    entity: [f.name for f in DECLARED_COLUMNS[table].fields]
    for entity, table in ENTITY_TABLE.items()
}

PLAYLIST_RESPONSE = T.StructType([
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("playlist_pos", T.IntegerType()),
    T.StructField("playlist_name", T.StringType()),
    T.StructField("playlist_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
])

STAGED_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("staged_at", T.TimestampType()),
])

_WEB = T.StructType([T.StructField("web", T.StringType())])

TRACK_ARTIST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("href", T.StringType()),
])

ALBUM_BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("total_tracks", T.IntegerType()),
    T.StructField("external_urls", _WEB),
    T.StructField("artists", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]))),
])

TRACK_BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("external_urls", _WEB),
    T.StructField("artists", T.ArrayType(TRACK_ARTIST)),
    T.StructField("album", ALBUM_BODY),
])

ITEM_BODY = T.StructType([
    T.StructField("added_at", T.StringType()),
    T.StructField("track", TRACK_BODY),
])

# One playlist's API response body.
RESPONSE_BODY = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM_BODY)),
    T.StructField("limit", T.IntegerType()),
    T.StructField("next", T.StringType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("previous", T.StringType()),
    T.StructField("total", T.IntegerType()),
])

# A landed snapshot document: playlist name -> response body.
SNAPSHOT_DOCUMENT = T.MapType(T.StringType(), RESPONSE_BODY)
