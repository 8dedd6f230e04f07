"""Quality queries and model features against DuckDB; laws of the forest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from tracklake import tables
from tracklake.ml import features as FT
from tracklake.ml import forest as RF
from tracklake.operators import normalize as N
from tracklake.operators import quality as Q
from tracklake.plans import popularity as POP


def _t(spark, folder):
    return tables.song(spark, folder), tables.album(spark, folder), tables.artist(spark, folder)


CASES = {
    "daily": (lambda s, a, r: Q.daily_record_counts({"song": s, "album": a, "artist": r}),
              Q.DAILY_RECORD_COUNTS_SQL),
    "consistency": (lambda s, a, r: Q.consistency_report(s, a, r), Q.CONSISTENCY_REPORT_SQL),
    "orphans": (lambda s, a, r: Q.orphan_song_rows(s, a, r), Q.ORPHAN_SONG_ROWS_SQL),
    "batches": (lambda s, a, r: Q.load_batch_summary(s, a, r), Q.LOAD_BATCH_SUMMARY_SQL),
    "top_songs": (lambda s, a, r: Q.top_songs_by_popularity(s), Q.TOP_SONGS_SQL),
    "releases": (lambda s, a, r: Q.recent_vs_older_releases(s, a, "2025-06-01"),
                 Q.RECENT_VS_OLDER_SQL.format(as_of="2025-06-01")),
    "slicer": (lambda s, a, r: Q.slicer_top_artists(s, r, "2025-03-01", "2025-09-30"),
               Q.SLICER_TOP_ARTISTS_SQL.format(date_from="2025-03-01", date_to="2025-09-30")),
    "frame": (lambda s, a, r: FT.ml_training_frame(s, a, r), FT.TRAINING_FRAME_SQL),
    "nulls": (lambda s, a, r: FT.ml_null_profile(FT.ml_drop_duplicates(
        FT.ml_training_frame(s, a, r))), FT.NULL_PROFILE_SQL),
    "scale": (lambda s, a, r: FT.ml_minmax_scale(FT.ml_derive_features(FT.ml_fill_missing(
        FT.ml_drop_duplicates(FT.ml_training_frame(s, a, r))))), FT.MINMAX_SCALE_SQL),
    "one_hot": (lambda s, a, r: FT.ml_one_hot(FT.ml_fill_missing(FT.ml_drop_duplicates(
        FT.ml_training_frame(s, a, r)))).select(
        "song_id", "album_name", "album_code", "album_levels", "artist_name", "artist_code",
        "artist_levels"), FT.ONE_HOT_SQL),
    "split": (lambda s, a, r: FT.ml_train_test_split(FT.ml_fill_missing(FT.ml_drop_duplicates(
        FT.ml_training_frame(s, a, r)))), FT.TRAIN_TEST_SPLIT_SQL),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_duckdb_on_odd_rows(spark, data_root, case):
    folder = f"{data_root}/odd"
    build, sql = CASES[case]
    oracle.assert_same(build(*_t(spark, folder)), oracle.duck(folder), sql)


def test_large_frame_is_dealt_to_more_tasks(spark, data_root, monkeypatch):
    folder = f"{data_root}/odd"
    monkeypatch.setattr(FT, "ROWS_PER_TASK", tables.song(spark, folder).count() // 10)
    frame = FT.ml_training_frame(*_t(spark, folder))
    assert frame.rdd.getNumPartitions() > 8
    oracle.assert_same(frame, oracle.duck(folder), FT.TRAINING_FRAME_SQL)
    build, sql = CASES["one_hot"]
    coded = build(*_t(spark, folder))
    assert coded.rdd.getNumPartitions() > 8
    oracle.assert_same(coded, oracle.duck(folder), sql)


def test_rows_per_task_do_not_depend_on_shuffle_partitions(spark, data_root, monkeypatch):
    monkeypatch.setattr(FT, "ROWS_PER_TASK", tables.song(spark, f"{data_root}/odd").count() // 20)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert FT.ml_training_frame(*_t(spark, f"{data_root}/odd")).rdd.getNumPartitions() >= 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_assembled_vector_matches_encoder(spark, data_root):
    s, a, r = _t(spark, f"{data_root}/sf0.001")
    scaled = FT.ml_minmax_scale(FT.ml_derive_features(FT.ml_fill_missing(
        FT.ml_drop_duplicates(FT.ml_training_frame(s, a, r)))))
    sizes = FT.ml_assemble(FT.ml_one_hot(scaled)).select("size", "indices").collect()
    assert len({x.size for x in sizes}) == 1
    assert all(x.indices == sorted(x.indices) for x in sizes)


def test_forest_laws(spark, data_root):
    s, a, r = _t(spark, f"{data_root}/sf0.001")
    model, rows = POP.train(s, a, r, max_depth=4)
    report = POP.training_report(model, rows).first()
    assert report.test_r2 > 0 and report.test_mse < report.baseline_mse
    preds = POP.test_predictions(model, rows).agg(F.min("prediction"), F.max("prediction")).first()
    assert model.label_min <= preds[0] and preds[1] <= model.label_max
    imp = RF.feature_importance(model).collect()
    values = [x.importance for x in imp]
    assert values == sorted(values, reverse=True) and sum(values) <= 1 + 1e-9
    scored = POP.score_pending(model, tables.playlist_response(spark, f"{data_root}/sf0.001"))
    assert scored.count() == scored.select("song_id").distinct().count()


def _plain_levels(names):
    return {name: k for k, name in enumerate(sorted(names, key=str.encode))}


def test_names_are_numbered_in_order(spark):
    names = [f"{chr(97 + k * 7 % 26)}{k % 300}" for k in range(900)] + ["", " ", "É", "e\u0301", "0"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").repartition(5)
    assert {r.level: r.code for r in FT.name_levels(rows, "name").collect()} == _plain_levels(set(names))


def test_reports_do_not_join_the_training_rows_again(spark, data_root, capsys):
    _, rows = POP.train(*_t(spark, f"{data_root}/sf0.001"), max_depth=1)
    rows.explain()
    assert "Join" not in capsys.readouterr().out


def test_changed_tables_get_a_new_model(spark, data_root, scratch):
    for name, df in tables.warehouse(spark, f"{data_root}/sf0.001").items():
        df.write.parquet(f"{scratch}/{name}.parquet")

    def trained():
        version = POP.tables_version(spark, tables.warehouse_paths(scratch))
        return POP.train(*_t(spark, scratch), max_depth=2, registry=f"{scratch}/models", version=version)[0]

    first, again = trained(), trained()
    assert first.forest.uid == again.forest.uid
    # One snapshot's means and error from the predictions of its songs.
    responses = tables.playlist_response(spark, f"{data_root}/sf0.001")
    watched = {r.snapshot_id: r for r in POP.monitor_pending(again, responses).collect()}
    assert len(watched) == responses.select("snapshot_id").distinct().count()
    one = next(r for r in watched.values() if r.song_count)
    own = responses.where(F.col("snapshot_id") == one.snapshot_id)
    said = {r.song_id: r.popularity for r in N.normalize_snapshots(own).songs.collect() if r.popularity is not None}
    pairs = [(said[r.song_id], r.predicted_popularity) for r in POP.score_pending(again, own).collect() if r.song_id in said]
    assert one.song_count == len(pairs) and one.mse == pytest.approx(sum((a - b) ** 2 for a, b in pairs) / len(pairs))
    assert one.mean_prediction == pytest.approx(sum(b for _, b in pairs) / len(pairs))
    tables.song(spark, f"{data_root}/sf0.001").where("popularity > 50").write.mode("append").parquet(f"{scratch}/song.parquet")
    assert trained().forest.uid != first.forest.uid
