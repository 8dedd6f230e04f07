"""The song popularity forest: fit, save, score and evaluate with MLlib.

Features follow ``tracklake.ml.features``: six numeric columns scaled with
bounds fitted on the whole frame, then one indicator per album name and per
artist name except the first level in sort order.  Name codes come from the
level tables (a join, so vocabularies stay distributed).  100 trees that consider
every feature at each split grow from these codes (``tracklake.ml.growth``), as
MLlib's own fit unfolds each row to all its features.  The result is an MLlib model:
``OneHotEncoder`` and ``VectorAssembler`` build the sparse vectors that it scores.
A fitted model is saved with its bounds and level tables so scoring new songs uses
exactly the training encoding.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window, SparkSession
from pyspark.sql import functions as F

from tracklake.ml import features as FT
from tracklake.ml import growth
from tracklake.session import run_folder, together, work_root

NUM_TREES = 100
SEED = 42
DEFAULT_MAX_DEPTH = 10
NODE = """struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
rawCount: bigint, gain: double, leftChild: int, rightChild: int,
split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass
class PopularityModel:
    """A fitted forest with everything needed to encode new rows the same way."""

    bounds: FT.ScaleBounds
    album_levels: DataFrame
    artist_levels: DataFrame
    n_album: int
    n_artist: int
    encoder: object
    forest: RandomForestRegressionModel
    label_min: float
    label_max: float
    train_rows: int
    extra: dict = field(default_factory=dict)

    @property
    def num_features(self) -> int:
        return 6 + max(self.n_album - 1, 0) + max(self.n_artist - 1, 0)


def _coded(rows: DataFrame, levels: DataFrame, column: str, prefix: str) -> DataFrame:
    """Join a name's level code; names absent from the levels get code 0 (the dropped level)."""
    lv = levels.select(F.col("level").alias(column), F.col("code").alias(f"{prefix}_code"))
    return (rows.join(lv, column, "left")
            .withColumn(f"{prefix}_code", F.coalesce(F.col(f"{prefix}_code"), F.lit(0))))


def _slots(df: DataFrame, n_album: int, n_artist: int) -> DataFrame:
    """Map code c > 0 to one-hot slot c - 1 and code 0 to the last slot, which is dropped."""
    def slot(code: str, n: int):
        return F.when(F.col(code) == 0, F.lit(max(n - 1, 0))).otherwise(F.col(code) - 1) \
            .cast("double")
    return df.withColumns({"album_slot": slot("album_code", n_album),
                           "artist_slot": slot("artist_code", n_artist)})


def encode(model_or_parts, scaled: DataFrame) -> DataFrame:
    """Scaled rows -> rows with the ``features`` vector and the ``label``."""
    m = model_or_parts
    coded = _coded(scaled, m.album_levels, "album_name", "album")
    coded = _coded(coded, m.artist_levels, "artist_name", "artist")
    coded = _slots(coded, m.n_album, m.n_artist)
    return m.encoder.transform(coded).withColumn("label", F.col("popularity").cast("double"))


def prepare(song: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """Filled, split-tagged training rows: ml_drop_duplicates -> fill -> split."""
    frame = FT.ml_drop_duplicates(FT.ml_training_frame(song, album, artist))
    return FT.ml_train_test_split(FT.ml_fill_missing(frame))


def _leaves(spark: SparkSession, path: str, num_trees: int, max_depth: int, seed: int) -> None:
    """Save a forest of single leaves, from which a grown one takes its settings and the names of its parts."""
    leaf = spark.range(0, 1, 1, 1).select(array_to_vector(F.array(F.lit(0.0))).alias("features"), F.lit(0.0).alias("label"))
    RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="all",
                          subsamplingRate=1.0).fit(leaf).save(f"{path}/leaves")


def _mllib_forest(spark: SparkSession, path: str, trees: list[growth.Tree], cuts: list[list[float]], num_features: int, n_album: int,
                  mean: float) -> RandomForestRegressionModel:
    """The grown trees as an MLlib model, by way of the format in which MLlib saves forests.

    ``path`` holds the saved forest of :func:`_leaves`.
    """
    about = json.loads(spark.read.text(f"{path}/leaves/metadata").first()[0]) | {"numFeatures": num_features}
    spark.range(0, 1, 1, 1).select(F.lit(json.dumps(about)).alias("value")).write.text(f"{path}/grown/metadata")
    spark.read.parquet(f"{path}/leaves/treesMetadata").write.parquet(f"{path}/grown/treesMetadata")

    def split(feature: int, value: int) -> tuple[int, float | None]:
        if feature < len(cuts):
            return feature, cuts[feature][value] if feature >= 0 else None
        return (5 if feature == len(cuts) else 4 + n_album) + value, 0.5

    nodes = [(k, i, *sums, gain, left, *split(feature, value)) for k, t in enumerate(trees)
             for i, (sums, gain, left, feature, value) in enumerate(zip(t.sums, t.gain, t.left, t.feature, t.value))]
    columns = ["treeID", "id", "n", "s", "ss", "gain", "left", "feature", "threshold"]
    # As an Arrow table the nodes pass through no Python worker.
    flat = spark.createDataFrame(pa.table({c: pa.array(x, pa.float64() if c in ("n", "s", "ss", "gain", "threshold") else pa.int32())
                                           for c, x in zip(columns, zip(*nodes))}))
    average, inner = F.when(F.col("n") != 0, F.try_divide("s", "n")).otherwise(F.lit(mean)), F.col("feature") >= 0
    impurity = F.when(F.col("n") != 0, F.greatest(F.try_divide("ss", "n") - average * average, F.lit(0.0))).otherwise(F.lit(0.0))
    node = F.struct("id", average, impurity, F.array("n", "s", "ss"), F.col("n").cast("bigint"), F.when(inner, F.col("gain")).otherwise(-1.0),
                    F.when(inner, F.col("left")).otherwise(-1), F.when(inner, F.col("left") + 1).otherwise(-1),
                    F.struct("feature", F.when(inner, F.array("threshold")).otherwise(F.array().cast("array<double>")), F.lit(-1)))
    flat.coalesce(1).select("treeID", node.cast(NODE).alias("nodeData")).write.parquet(f"{path}/grown/data")
    return RandomForestRegressionModel.load(f"{path}/grown")


def fit(rows: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH, num_trees: int = NUM_TREES,
        seed: int = SEED) -> PopularityModel:
    """Fit scaling, levels and the encoder on all rows, then the forest on train rows.

    This passes over ``rows`` several times, so they are best stored before.
    """
    spark = rows.sparkSession
    work_root(spark)  # where checkpoints go
    derived = FT.ml_derive_features(rows)
    bounds = FT.ScaleBounds.fit(derived)
    scaled = FT.ml_minmax_scale(derived, bounds)
    stats, path = rows.where(F.col("split") == "train").agg(
        F.count(F.lit(1)).alias("n"), F.min("popularity").cast("double").alias("lo"),
        F.max("popularity").cast("double").alias("hi"), F.avg("popularity").alias("mean")), run_folder(spark, "forest")

    def levels(name: str) -> tuple[DataFrame, int]:
        found = FT.name_levels(scaled, name)
        return found, found.count()

    # None of these short jobs needs another's result, so they run side by side.
    (album_levels, n_album), (artist_levels, n_artist), stats, _ = together(
        spark, lambda: levels("album_name"), lambda: levels("artist_name"), stats.first, lambda: _leaves(spark, path, num_trees, max_depth, seed))
    # The encoder learns its sizes from the last slots.
    last = spark.range(1).select(F.lit(0).alias("album_code"), F.lit(0).alias("artist_code"))
    one_hot = OneHotEncoder(inputCols=["album_slot", "artist_slot"], outputCols=["album_vec", "artist_vec"],
                            dropLast=True).fit(_slots(last, n_album, n_artist))
    assembler = VectorAssembler(inputCols=FT.NUMERIC_FEATURES + ["album_vec", "artist_vec"],
                                outputCol="features")
    encoder = PipelineModel(stages=[one_hot, assembler])
    parts = PopularityModel(bounds, album_levels, artist_levels, n_album, n_artist, encoder,
                            None, 0.0, 0.0, 0)
    train = _coded(_coded(scaled.where(F.col("split") == "train"), album_levels, "album_name", "album"),
                   artist_levels, "artist_name", "artist").withColumn("label", F.col("popularity").cast("double"))
    trees, cuts = growth.grow(train, FT.NUMERIC_FEATURES, ["album_code", "artist_code"], num_trees, max_depth, seed)
    parts.forest = _mllib_forest(spark, path, trees, cuts, parts.num_features, n_album, stats["mean"])
    parts.label_min, parts.label_max, parts.train_rows = stats["lo"], stats["hi"], stats["n"]
    return parts


def scaled_rows(model: PopularityModel, rows: DataFrame) -> DataFrame:
    return FT.ml_minmax_scale(FT.ml_derive_features(rows), model.bounds)


def predict(model: PopularityModel, rows: DataFrame) -> DataFrame:
    """Filled rows -> rows with ``label`` and ``prediction``."""
    return model.forest.transform(encode(model, scaled_rows(model, rows)))


def feature_names(model: PopularityModel) -> DataFrame:
    """(index, feature) for every position of the assembled vector."""
    spark = model.album_levels.sparkSession
    numeric = spark.createDataFrame(list(enumerate(FT.NUMERIC_FEATURES)), "index int, feature string")
    album = model.album_levels.where(F.col("code") > 0).select(
        (F.lit(5) + F.col("code")).cast("int").alias("index"),
        F.concat(F.lit("album_name_"), F.col("level")).alias("feature"))
    artist = model.artist_levels.where(F.col("code") > 0).select(
        (F.lit(4 + model.n_album) + F.col("code")).cast("int").alias("index"),
        F.concat(F.lit("artist_name_"), F.col("level")).alias("feature"))
    return numeric.unionByName(album).unionByName(artist)


def feature_importance(model: PopularityModel, n: int = 10) -> DataFrame:
    """The ``n`` most important features by name, ranked 1..n (ties by name)."""
    imp = model.forest.featureImportances
    spark = model.album_levels.sparkSession
    nonzero = [(int(i), float(v)) for i, v in zip(imp.indices, imp.values)] \
        if hasattr(imp, "indices") else [(i, float(v)) for i, v in enumerate(imp.toArray())]
    total = sum(v for _, v in nonzero) or 1.0
    weights = spark.createDataFrame([(i, v / total) for i, v in nonzero],
                                    "index int, importance double")
    named = feature_names(model).join(weights, "index", "left") \
        .withColumn("importance", F.coalesce("importance", F.lit(0.0)))
    top = named.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(n)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def regression_metrics(scored: DataFrame) -> DataFrame:
    """n, mean squared error and R squared of ``prediction`` against ``label``."""
    err = (F.col("label") - F.col("prediction"))
    s = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                   F.avg("label").alias("mean"), F.sum("label").alias("sl"),
                   F.sum(F.col("label") * F.col("label")).alias("sll"))
    sst = F.col("sll") - F.col("sl") * F.col("sl") / F.col("n")
    return s.select(F.col("n").cast("bigint"), (F.col("sse") / F.col("n")).alias("mse"),
                    (F.lit(1.0) - F.try_divide("sse", sst)).alias("r2"))


def save(model: PopularityModel, path: str) -> None:
    """Save the encoder, the forest, the level tables and the bounds under ``path``."""
    spark = model.album_levels.sparkSession
    meta = {"bounds": model.bounds.bounds, "n_album": model.n_album, "n_artist": model.n_artist,
            "label_min": model.label_min, "label_max": model.label_max,
            "train_rows": model.train_rows}
    about = spark.range(0, 1, 1, 1).select(F.lit(json.dumps(meta)).alias("meta"))
    together(spark, lambda: model.encoder.write().overwrite().save(f"{path}/encoder"),
             lambda: model.forest.write().overwrite().save(f"{path}/forest"),
             lambda: model.album_levels.write.mode("overwrite").parquet(f"{path}/album_levels"),
             lambda: model.artist_levels.write.mode("overwrite").parquet(f"{path}/artist_levels"),
             lambda: about.write.mode("overwrite").text(f"{path}/meta"))


def load(spark: SparkSession, path: str) -> PopularityModel:
    """Load a model saved by ``save``."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    bounds = FT.ScaleBounds({k: tuple(v) for k, v in meta["bounds"].items()})
    return PopularityModel(
        bounds, spark.read.parquet(f"{path}/album_levels"),
        spark.read.parquet(f"{path}/artist_levels"), meta["n_album"], meta["n_artist"],
        PipelineModel.load(f"{path}/encoder"), RandomForestRegressionModel.load(f"{path}/forest"),
        meta["label_min"], meta["label_max"], meta["train_rows"])
