"""Distinct-song counts estimated with mergeable sketches, for very large tables.

The exact distinct counts of the views shuffle every distinct
(group, song_id) pair.  These variants build an HLL sketch per group on the
map side instead, so only one small binary sketch per group and task crosses
the network, and sketches of ids that share a name are unioned after the join.
Sketches hold exact lists for small groups, so small counts come out exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators import views as V

# lgConfigK 14: relative standard error about 0.8%, so 5% is over six
# standard errors.  lgConfigK 16: about 0.4%, so 2% is five.
ARTIST_LG_K = 14
CATEGORY_LG_K = 16


def artist_contributions_approx(song: DataFrame, artist: DataFrame,
                                lg_k: int = ARTIST_LG_K) -> DataFrame:
    """Estimated distinct songs per artist name; the set of names is exact."""
    sketches = (song.where(F.col("artist_id").isNotNull())
                .groupBy("artist_id").agg(F.hll_sketch_agg("song_id", lg_k).alias("sk")))
    names = artist.where(F.col("artist_id").isNotNull()).select("artist_id", "artist_name").distinct()
    return (sketches.join(names, "artist_id")
            .groupBy("artist_name").agg(F.hll_union_agg("sk").alias("sk"))
            .select("artist_name",
                    F.greatest(F.hll_sketch_estimate("sk"), F.lit(1)).cast("bigint")
                    .alias("song_count"))
            .orderBy(F.col("song_count").desc(), F.col("artist_name").asc_nulls_last()))


def new_vs_old_songs_approx(song: DataFrame, as_of=None, days: int = V.NEW_SONG_DAYS,
                            lg_k: int = CATEGORY_LG_K) -> DataFrame:
    """New against old songs: exact average popularity, estimated distinct songs."""
    return (song.groupBy(V.recency_category(F.col("song_added"), as_of, days).alias("song_category"))
            .agg(F.avg("popularity").alias("avg_popularity"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("song_id", lg_k)).cast("bigint")
                 .alias("song_count"))
            .orderBy("song_category"))
