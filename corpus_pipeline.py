"""Prepare a document corpus for training: five stages, each on what the one before kept.

Low-quality documents go first, then repeated lines, then near copies; the rest is
mixed to target shares of its sources and encoded.  Every stage writes its result
to the shared work folder, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import byte_bpe, line_dedup, mixing, quality_classifier, simhash
from tracklake.llm.common import documents, free_names, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects.

    Null and empty texts are judged as texts without words, and repeated rows
    alike; an empty table stays empty.
    """
    score, = free_names(docs, "quality_score")
    model = quality_classifier.fit(docs, quality_classifier.read_labels(spark, sf_dir))
    scored = quality_classifier.with_scores(docs, *model, score)
    return scored.where(F.col(score) >= quality_classifier.KEEP_SCORE).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each line only where it comes first in the corpus, and count characters anew.

    Documents that had words and have none left are copies of others, and go.
    """
    words, = free_names(docs, "_words")
    kept = line_dedup.without_repeated_lines(docs.withColumn(words, F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    emptied = F.coalesce(F.col(words), F.lit(False)) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return kept.where(~emptied).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near copies, the first by id and text.

    Ids can be missing or shared by different texts, so documents are numbered by
    id and text together.
    """
    name, = free_names(docs, "_key")
    keyed = docs.withColumn(name, F.xxhash64("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull()))
    groups = simhash.near_duplicate_groups(keyed.select(F.col(name).alias("doc_id"), "text"), simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE)
    member = groups.select(F.col("doc_id").alias(name), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(name).alias("key"))
    firsts = keyed.select(name, "doc_id").join(member, name).groupBy("component_id").agg(F.min(order).getField("key").alias(name))
    return keyed.join(firsts.select(name), name, "left_semi").dropDuplicates([name]).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares.

    A null source is a source of its own; texts without words follow their source's
    threshold; repeated rows are taken together; an empty table stays empty.
    """
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document, encoded and decoded again.

    Null texts count as empty ones, which have no tokens; every repeated row has a
    row of its own; an empty table gives none.
    """
    return byte_bpe.round_trip(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_copies),
    ("source mixing", mix_to_targets),
    ("byte-level bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
