"""Popularity model jobs: train and report hold-out quality, score and watch pending songs.

``train`` fits the forest on the warehouse tables and saves it in a registry under the
tables' version, so the reporting steps (predictions, metrics, importances, residuals)
and later jobs use one fit, and changed tables get a new one.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Window, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.dates import parse_added_at, parse_release_date, utc_date
from tracklake.ml import features as FT
from tracklake.ml import forest as RF
from tracklake.operators.normalize import parsed_items
from tracklake.session import work_root
from tracklake.sources.files import create_marker, data_files, exists, read_marker


def tables_version(spark: SparkSession, paths: dict[str, str]) -> str:
    """A short name for the state of some Parquet tables: other files give another one."""
    files = [(name, *file) for name, path in sorted(paths.items()) for file in sorted(data_files(spark, path))]
    return hashlib.sha256(repr(files).encode()).hexdigest()[:24]


def train(song: DataFrame, album: DataFrame, artist: DataFrame, max_depth: int = RF.DEFAULT_MAX_DEPTH,
          registry: str | None = None, version: str | None = None):
    """Fit the forest for these tables; returns (model, split-tagged rows).

    With a ``registry`` folder the model is saved there for this ``version`` of the
    tables and depth, and the next call for the same ones loads it.
    """
    spark, rows = song.sparkSession, RF.prepare(song, album, artist)
    entry = f"{registry}/_models/{version}-depth-{max_depth}"
    if registry and exists(spark, entry):
        return RF.load(spark, read_marker(spark, entry)), rows
    # The fit and the reports all pass over the rows: a reliable checkpoint spares
    # them the joins and survives executor loss.
    work_root(spark)
    rows = rows.checkpoint()
    model = RF.fit(rows, max_depth=max_depth)
    if registry:
        path = f"{registry}/{uuid.uuid4().hex}"
        RF.save(model, path)
        if not exists(spark, entry):
            create_marker(spark, entry, path)
    return model, rows


def forest_summary(model: RF.PopularityModel, rows: DataFrame) -> DataFrame:
    """num_trees, num_features, train_rows and the forest's train mse."""
    scored = RF.predict(model, rows.where(F.col("split") == "train"))
    m = RF.regression_metrics(scored)
    return m.select(F.lit(len(model.forest.trees)).cast("int").alias("num_trees"),
                    F.lit(model.num_features).cast("int").alias("num_features"),
                    F.col("n").alias("train_rows"), F.col("mse").alias("train_mse"))


def test_predictions(model: RF.PopularityModel, rows: DataFrame) -> DataFrame:
    """song_id, label and prediction for every test row."""
    return RF.predict(model, rows.where(F.col("split") == "test")) \
        .select("song_id", "label", "prediction")


def training_report(model: RF.PopularityModel, rows: DataFrame) -> DataFrame:
    """Split sizes, vector size, test mse and R squared, and the mean-label baseline mse."""
    counts = rows.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                      F.count_if(F.col("split") == "test").alias("test_rows"),
                      F.avg(F.when(F.col("split") == "train", F.col("popularity")))
                      .alias("train_mean")).first()
    scored = RF.predict(model, rows.where(F.col("split") == "test"))
    base = F.col("label") - F.lit(float(counts["train_mean"] or 0.0))
    err = F.col("label") - F.col("prediction")
    agg = scored.agg(F.avg(err * err).alias("test_mse"), F.avg(base * base).alias("baseline_mse"),
                     F.sum(err * err).alias("sse"), F.sum("label").alias("sl"),
                     F.sum(F.col("label") * F.col("label")).alias("sll"),
                     F.count(F.lit(1)).alias("n"))
    sst = F.col("sll") - F.col("sl") * F.col("sl") / F.col("n")
    return agg.select(F.lit(counts["train_rows"]).cast("bigint").alias("train_rows"),
                      F.lit(counts["test_rows"]).cast("bigint").alias("test_rows"),
                      F.lit(model.num_features).cast("int").alias("num_features"),
                      "test_mse", (F.lit(1.0) - F.try_divide("sse", sst)).alias("test_r2"),
                      "baseline_mse")


def song_features(responses: DataFrame, *keys: str) -> DataFrame:
    """The first occurrence of each track within ``keys``, as a row of the training frame with its ``snapshot_id``."""
    items = parsed_items(responses, dedupe=False).where(F.col("item.track.id").isNotNull())
    t = F.col("item.track")
    first = Window.partitionBy(*keys, "song_id").orderBy("snapshot_id", "playlist_pos", "item_pos")
    return (items.select(
        "snapshot_id", "playlist_pos", "item_pos",
        t.getField("id").alias("song_id"), t.getField("name").alias("song_name"),
        t.getField("duration_ms").alias("duration_ms"),
        t.getField("popularity").alias("popularity"),
        utc_date(parse_added_at(F.col("item.added_at"))).alias("song_added"),
        t.getField("album").getField("name").alias("album_name"),
        parse_release_date(t.getField("album").getField("release_date")).alias("release_date"),
        t.getField("album").getField("total_tracks").alias("total_tracks"),
        F.get(t.getField("album").getField("artists"), 0).getField("name").alias("artist_name"))
        .withColumn("_rn", F.row_number().over(first)).where("_rn = 1").select("snapshot_id", *FT.FRAME_COLUMNS))


def score_pending(model: RF.PopularityModel, responses: DataFrame) -> DataFrame:
    """Predicted popularity of every distinct track in the pending responses."""
    return RF.predict(model, FT.ml_fill_missing(song_features(responses))) \
        .select("song_id", F.col("prediction").alias("predicted_popularity"))


def monitor_pending(model: RF.PopularityModel, responses: DataFrame) -> DataFrame:
    """How far the model is off the scores that each pending snapshot reports.

    Every snapshot has a row: its songs with a reported popularity, the means of that
    and of the predictions, and the mean squared error.  A growing error calls for a
    new model.
    """
    known = song_features(responses, "snapshot_id").where(F.col("popularity").isNotNull())
    scored = RF.predict(model, known.withColumns(FT.fill_missing_columns()))
    error = F.col("label") - F.col("prediction")
    found = scored.groupBy("snapshot_id").agg(
        F.count("*").alias("song_count"), F.avg("label").alias("mean_popularity"),
        F.avg("prediction").alias("mean_prediction"), F.avg(error * error).alias("mse"))
    return (responses.select("snapshot_id").distinct().join(found, "snapshot_id", "left")
            .withColumn("song_count", F.coalesce("song_count", F.lit(0).cast("bigint"))))


def load_model(spark: SparkSession, model_dir: str) -> RF.PopularityModel:
    return RF.load(spark, model_dir)
