"""Publishing the ten analytical views for BI clients.

``bi_view_publish`` registers the views by name as session views.  They are kept as
SQL text, so each select reads the tables as they are then.
``dashboard_refresh`` materialises them as Parquet tables, each replaced on
every refresh and written in its view's order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.operators import views as V
from tracklake.plans.view_sql import VIEW_SQL
from tracklake.sources.warehouse import create_tables, dataset_query, quoted_path

VIEW_NAMES = (
    "top_5_artists_view", "bottom_5_artists_view", "album_performance_comparison",
    "album_release_periods", "listener_engagement_heatmap", "artist_contributions",
    "song_duration_analysis", "new_vs_old_songs_performance", "top_albums_by_total_tracks",
    "top_bottom_artists",
)


def view_builders(as_of=None) -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    """View name -> function of the table dict returning that view's DataFrame."""
    return {
        "top_5_artists_view": lambda t: V.top_5_artists_view(t["song"], t["artist"]),
        "bottom_5_artists_view": lambda t: V.bottom_5_artists_view(t["song"], t["artist"]),
        "album_performance_comparison": lambda t: V.album_performance_comparison(t["album"], t["song"]),
        "album_release_periods": lambda t: V.album_release_periods(t["album"], t["song"]),
        "listener_engagement_heatmap": lambda t: V.listener_engagement_heatmap(t["song"]),
        "artist_contributions": lambda t: V.artist_contributions(t["song"], t["artist"]),
        "song_duration_analysis": lambda t: V.song_duration_analysis(t["song"]),
        "new_vs_old_songs_performance":
            lambda t: V.new_vs_old_songs_performance(t["song"], as_of),
        "top_albums_by_total_tracks": lambda t: V.top_albums_by_total_tracks(t["album"]),
        "top_bottom_artists": lambda t: V.top_bottom_artists(t["song"], t["artist"], t["album"]),
    }


def _counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("view_name"), "row_count")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_queries(paths: dict[str, str]) -> dict[str, str]:
    """SQL that reads each table's Parquet files as they are when it is run."""
    return {table: f"SELECT * FROM parquet.{quoted_path(path)}" for table, path in paths.items()}


def warehouse_queries(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """SQL that reads each table of a warehouse with all loads finished when it is run."""
    create_tables(spark, warehouse)
    return {table: dataset_query(spark, warehouse, table) for table in schemas.TABLE_SCHEMAS}


def bi_view_publish(spark: SparkSession, tables: dict[str, str], as_of: str | None = None) -> DataFrame:
    """Register the ten views, and the ``song``, ``album`` and ``artist`` views below them.

    ``tables`` maps each table to a SQL statement that reads it.  Spark keeps views by
    their text and plans them anew for each select, so later loads show at once.
    ``as_of`` is an ISO date; by default new songs are counted from the current day.
    Returns each view's current row count.
    """
    day = "current_date()" if as_of is None else f"DATE '{dt.date.fromisoformat(as_of)}'"
    for name, query in (tables | VIEW_SQL).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query.replace('{as_of}', day)}")
    return _counts(spark, {view: spark.table(view) for view in VIEW_NAMES})


def dashboard_refresh(tables: dict[str, DataFrame], out_dir: str, as_of=None) -> DataFrame:
    """Write each view as the Parquet table ``out_dir/<view>``, replacing the last refresh.

    The folder is the dashboard's own output.  Rows are written in the view's
    order (range-partitioned, so no single task holds a large view).  Returns
    each written table's row count, read back from disk.
    """
    spark = next(iter(tables.values())).sparkSession
    written = {}
    for view, build in view_builders(as_of).items():
        path = f"{out_dir.rstrip('/')}/{view}"
        build(tables).write.mode("overwrite").parquet(path)
        written[view] = spark.read.parquet(path)
    return _counts(spark, written)
