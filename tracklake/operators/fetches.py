"""Questions about raw playlist fetches: what is wrong with them, and how playlists rotate.

A fetch is one (snapshot_id, playlist_pos); rows that repeat it are re-deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.functions.dates import parse_added_at, parse_release_date
from tracklake.operators.normalize import extract_songs, parsed_items

FETCH = ["snapshot_id", "playlist_pos"]
#: Reasons in the fault log, and the columns that count them.
FAULTS = ["dropped_items", "repeated_items", "bad_added_at", "bad_release_date", "no_album_artist"]


def checked_fetches(responses: DataFrame) -> DataFrame:
    """One row per fetch with its deliveries, item counts and ``faults``.

    ``faults`` lists ``item_pos, reason`` for what the transform will drop or blank.
    Bodies are checked where they are read; only the findings are shuffled.
    """
    items, ids = F.col("body.items"), F.col("body.items.track.id")

    def reasons(item, pos):
        track = item["track"]
        found = {
            "repeated_items": F.array_position(ids, track["id"]) <= pos,
            "bad_added_at": parse_added_at(item["added_at"]).isNull(),
            "bad_release_date": parse_release_date(track["album"]["release_date"]).isNull(),
            "no_album_artist": F.coalesce(F.array_size(track["album"]["artists"]), F.lit(0)) == 0,
        }
        kept = F.array_compact(F.array(*[F.when(wrong, F.lit(reason)) for reason, wrong in found.items()]))
        listed = F.when(track["id"].isNull(), F.array(F.lit("dropped_items"))).otherwise(kept)
        return F.transform(listed, lambda reason: F.struct(pos.alias("item_pos"), reason.alias("reason")))

    count = F.coalesce(F.array_size(items), F.lit(0)).cast("long")
    missing = F.greatest(F.coalesce(F.col("body.total") - count, F.lit(0)), F.lit(0)).cast("long")
    findings = F.struct(count.alias("item_count"), missing.alias("unfetched_items"),
                        F.flatten(F.transform(items, reasons)).alias("faults"))
    return (responses.select(*FETCH, F.from_json("response", schemas.RESPONSE_BODY).alias("body"))
            .select(*FETCH, findings.alias("found"))
            .groupBy(*FETCH).agg(F.count("*").alias("deliveries"), F.first("found").alias("found"))
            .select(*FETCH, "deliveries", "found.*"))


def fault_log(checked: DataFrame) -> DataFrame:
    """``snapshot_id, playlist_pos, item_pos, reason`` of each fault of each item."""
    return checked.select(*FETCH, F.explode("faults").alias("fault")).select(*FETCH, "fault.*")


def fault_counts(checked: DataFrame) -> DataFrame:
    """The faults of each fetch by kind; a fetch without faults has zeros."""
    def count(reason: str):
        hits = F.filter("faults", lambda fault: fault["reason"] == reason)
        return F.coalesce(F.array_size(hits), F.lit(0)).cast("long").alias(reason)

    return checked.select(*FETCH, "deliveries", "item_count", "unfetched_items", *[count(reason) for reason in FAULTS])


def playlist_rotation(responses: DataFrame) -> DataFrame:
    """Per fetch, the songs added and removed since the playlist's fetch before.

    Each song of a fetch is sent to that fetch and to the playlist's next one, where
    the two lists meet song by song; no list is gathered in one place.
    """
    order = Window.partitionBy("playlist_url").orderBy(*FETCH)
    this = F.struct(*FETCH)
    fetches = (responses.groupBy(*FETCH).agg(F.min("playlist_url").alias("playlist_url"))
               .withColumn("previous_snapshot_id", F.lag("snapshot_id").over(order)).withColumn("next", F.lead(this).over(order)))
    scores = extract_songs(parsed_items(responses, dedupe=False)).groupBy(*FETCH, "song_id").agg(F.max("popularity").alias("score"))
    sent = scores.join(fetches.select(*FETCH, "next"), FETCH).select(
        "song_id", "score", F.posexplode(F.array(this, F.col("next"))).alias("late", "fetch")).where("fetch IS NOT NULL")
    here, before = F.col("late") == 0, F.col("late") == 1
    songs = sent.groupBy("fetch", "song_id").agg(
        F.bool_or(here).alias("here"), F.bool_or(before).alias("before"), F.max("score").alias("score"))
    added, removed = F.col("here") & ~F.col("before"), F.col("before") & ~F.col("here")
    totals = songs.groupBy("fetch").agg(
        F.count_if("here").alias("song_count"), F.count_if(added).alias("added_count"), F.count_if(removed).alias("removed_count"),
        F.avg(F.when(added, F.col("score"))).alias("added_popularity"),
        F.avg(F.when(removed, F.col("score"))).alias("removed_popularity")).select("fetch.*", "*").drop("fetch")
    known = F.col("previous_snapshot_id").isNotNull()
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return fetches.join(totals, FETCH, "left").select(
        *FETCH, "playlist_url", "previous_snapshot_id", count("song_count").alias("song_count"),
        *[F.when(known, count(c)).alias(c) for c in ("added_count", "removed_count")],
        *[F.when(known, F.col(c)).alias(c) for c in ("added_popularity", "removed_popularity")])
