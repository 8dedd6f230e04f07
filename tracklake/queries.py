"""Named jobs over a data folder: one function ``(spark, folder) -> DataFrame`` per query.

``folder`` holds the input tables as ``<folder>/<table>.parquet``.  Jobs that
write files (landed snapshots, staged CSV, warehouse appends, dashboards,
models) write into a new run folder under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import tables as TB
from tracklake.ml import features as FT
from tracklake.ml import forest as RF
from tracklake.operators import approx as AP
from tracklake.operators import drift as DR
from tracklake.operators import fetches as FE
from tracklake.operators import normalize as N
from tracklake.operators import quality as Q
from tracklake.plans import current as CU
from tracklake.plans import dashboard as DB
from tracklake.plans import history as HI
from tracklake.plans import popularity as POP
from tracklake.session import run_folder, work_root
from tracklake.sources import warehouse as WH

SLICER_FROM = "2025-01-01"
SLICER_TO = "2025-12-31"
MODEL_DEPTH = 6


def _tables(spark, folder):
    return TB.song(spark, folder), TB.album(spark, folder), TB.artist(spark, folder)


# ---- analytical views -------------------------------------------------------


# ---- quality and derived questions ------------------------------------------

def daily_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.daily_record_counts(TB.warehouse(spark, folder))


def consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.consistency_report(*_tables(spark, folder))


def orphan_song_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.orphan_song_rows(*_tables(spark, folder))


def load_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.load_batch_summary(*_tables(spark, folder))


def top_songs_by_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return Q.top_songs_by_popularity(TB.song(spark, folder))


def recent_vs_older_releases(spark: SparkSession, folder: str) -> DataFrame:
    s, a, _ = _tables(spark, folder)
    return Q.recent_vs_older_releases(s, a)


def slicer_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    s, _, r = _tables(spark, folder)
    return Q.slicer_top_artists(s, r, SLICER_FROM, SLICER_TO)


def artist_contributions_approx(spark: SparkSession, folder: str) -> DataFrame:
    s, _, r = _tables(spark, folder)
    return AP.artist_contributions_approx(s, r)


def new_vs_old_songs_approx(spark: SparkSession, folder: str) -> DataFrame:
    return AP.new_vs_old_songs_approx(TB.song(spark, folder))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return WH.table_counts(TB.warehouse(spark, folder))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    return WH.table_preview(TB.song(spark, folder))


# ---- normalisation ----------------------------------------------------------

def snapshot_assemble(spark: SparkSession, folder: str) -> DataFrame:
    return N.snapshot_assemble(TB.playlist_response(spark, folder))


def playlist_items(spark: SparkSession, folder: str) -> DataFrame:
    return N.playlist_items(TB.playlist_response(spark, folder))


def _items(spark, folder):
    return N.parsed_items(TB.playlist_response(spark, folder))


def extract_songs(spark: SparkSession, folder: str) -> DataFrame:
    return N.extract_songs(_items(spark, folder))


def extract_albums(spark: SparkSession, folder: str) -> DataFrame:
    return N.extract_albums(_items(spark, folder))


def extract_artists(spark: SparkSession, folder: str) -> DataFrame:
    return N.extract_artists(_items(spark, folder))


def dedupe_first(spark: SparkSession, folder: str) -> DataFrame:
    return N.dedupe_songs(N.extract_songs(_items(spark, folder)))


def normalize_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    return N.normalize_release_dates(N.extract_albums(_items(spark, folder)))


def normalize_added_at(spark: SparkSession, folder: str) -> DataFrame:
    return N.normalize_added_at(N.extract_songs(_items(spark, folder)))


def normalize_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return N.normalize_snapshots(TB.playlist_response(spark, folder)).songs


# ---- files: inbox, stage, warehouse -----------------------------------------


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return WH.load_rejects(TB.staged_line(spark, folder))


def bi_view_publish(spark: SparkSession, folder: str) -> DataFrame:
    return DB.bi_view_publish(spark, DB.file_queries(TB.warehouse_paths(folder)))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    out = f"{run_folder(spark, 'dashboard_refresh')}/dashboard"
    return DB.dashboard_refresh(TB.warehouse(spark, folder), out)


# ---- popularity model -------------------------------------------------------

def _model(spark: SparkSession, folder: str):
    version = POP.tables_version(spark, TB.warehouse_paths(folder))
    return POP.train(*_tables(spark, folder), max_depth=MODEL_DEPTH, registry=f"{work_root(spark)}/models", version=version)


def _filled(spark, folder):
    return FT.ml_fill_missing(FT.ml_drop_duplicates(FT.ml_training_frame(*_tables(spark, folder))))


def ml_training_frame(spark: SparkSession, folder: str) -> DataFrame:
    return FT.ml_training_frame(*_tables(spark, folder))


def ml_drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return FT.ml_drop_duplicates(FT.ml_training_frame(*_tables(spark, folder)))


def ml_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return FT.ml_null_profile(ml_drop_duplicates(spark, folder))


def ml_fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    return _filled(spark, folder)


def ml_derive_features(spark: SparkSession, folder: str) -> DataFrame:
    return FT.ml_derive_features(_filled(spark, folder))


def ml_minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    return FT.ml_minmax_scale(FT.ml_derive_features(_filled(spark, folder)))


def ml_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    coded = FT.ml_one_hot(ml_minmax_scale(spark, folder))
    return coded.select("song_id", "album_name", "album_code", "album_levels",
                        "artist_name", "artist_code", "artist_levels")


def ml_assemble(spark: SparkSession, folder: str) -> DataFrame:
    return FT.ml_assemble(FT.ml_one_hot(ml_minmax_scale(spark, folder)))


def ml_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return FT.ml_train_test_split(_filled(spark, folder))


def ml_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    model, rows = _model(spark, folder)
    return POP.forest_summary(model, rows)


def ml_predict(spark: SparkSession, folder: str) -> DataFrame:
    model, rows = _model(spark, folder)
    return POP.test_predictions(model, rows)


def ml_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    model, rows = _model(spark, folder)
    return RF.regression_metrics(POP.test_predictions(model, rows))


def ml_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = _model(spark, folder)
    return RF.feature_importance(model)


def ml_residuals(spark: SparkSession, folder: str) -> DataFrame:
    model, rows = _model(spark, folder)
    return POP.test_predictions(model, rows).select(
        "song_id", F.col("label").alias("actual"),
        (F.col("label") - F.col("prediction")).alias("residual"))


def ml_actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    model, rows = _model(spark, folder)
    return POP.test_predictions(model, rows).select(
        "song_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))


def popularity_model_training(spark: SparkSession, folder: str) -> DataFrame:
    model, rows = _model(spark, folder)
    return POP.training_report(model, rows)


def popularity_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = _model(spark, folder)
    return POP.score_pending(model, TB.playlist_response(spark, folder))


def popularity_model_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = _model(spark, folder)
    return POP.monitor_pending(model, TB.playlist_response(spark, folder))


def popularity_drift(spark: SparkSession, folder: str) -> DataFrame:
    return DR.popularity_drift(TB.song(spark, folder))


def stage_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    return DR.stage_duplicate_files(TB.staged_line(spark, folder))


def playlist_rotation(spark: SparkSession, folder: str) -> DataFrame:
    return FE.playlist_rotation(TB.playlist_response(spark, folder))


def raw_response_validation(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "raw_response_validation")
    FE.checked_fetches(TB.playlist_response(spark, folder)).write.parquet(f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    FE.fault_log(checked).write.parquet(f"{root}/faults")
    return FE.fault_counts(checked)


def warehouse_current_state(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "warehouse_current_state")
    CU.refresh_current_tables(TB.warehouse(spark, folder), root)
    return CU.read_current_table(spark, root, "song").drop("source_file", "loaded_at")


def warehouse_history(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "warehouse_history")
    HI.refresh_history(TB.warehouse(spark, folder), root)
    return HI.read_history(spark, root, "album")


def song_popularity_trend(spark: SparkSession, folder: str) -> DataFrame:
    return HI.song_popularity_trend(*_tables(spark, folder))
