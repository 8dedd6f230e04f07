"""Mix sources to target weights by hash thresholds.

Every document has a fixed pseudo-random position between 0 and 1, the hash of
its id.  A source's budget is met by taking the documents below a threshold, so
a larger budget takes a superset and a rerun takes the same documents.  The
threshold comes from a histogram of words by source and hash bucket: the bucket
in which the budget runs out is divided again, three more times, and only its
own documents are read for that.  Nothing is sorted, and a source that holds
most of the corpus costs as much as many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.common import WORD, documents, stored

MAX_REPEATS = 3
BUCKET_BITS = 12
LEVELS = 4


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: words of each text; a null text has none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, place % len(weights)))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share all words among the sources by weight, capped at a multiple of their size.

    ``sources`` has ``source, source_size, weight``.  Adds ``target``.  What a
    capped source leaves is shared again among the others by weight.  The sources
    that are capped are those with the smallest cap for their weight, so running
    sums in that order give the final level at once.
    """
    cap = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (total - capped) / open_weight
    with_level = sources.select("*", cap.alias("_cap"), level.alias("_level"))
    final = F.max(F.when(F.col("_level") * F.col("weight") <= F.col("_cap"), F.col("_level"))).over(everything)
    return (with_level.withColumn("target", F.least("_cap", F.coalesce(final * F.col("weight"), F.col("_cap"))))
            .drop("_cap", "_level"))


def _slice(level: int):
    """Bits of the hash that number a document's bucket at ``level``."""
    return F.shiftrightunsigned("_hash", 64 - BUCKET_BITS * (level + 1)).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def _prefix(level: int):
    """All bits of the hash down to ``level``: the bucket with its parents."""
    return F.shiftrightunsigned("_hash", 64 - BUCKET_BITS * (level + 1))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's hash threshold: one row per source.

    ``sized`` has ``doc_id, source, size`` and is read once for each level;
    ``targets`` has ``source, source_size, target``.  A document is taken
    ``_whole`` times, and once more if its hash lies below ``_below``.
    """
    hashed = sized.withColumn("_hash", F.xxhash64("doc_id"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    state = targets.select("source", "source_size", "target", whole.alias("_whole"),
                           (F.col("target") - whole * F.col("source_size")).alias("_rest"),
                           F.lit(0).cast("long").alias("_below"))
    for level in range(LEVELS):
        bounds = state.select(F.col("source").alias("_source"), "_below", "_rest")
        same_source = F.col("source").eqNullSafe(F.col("_source"))
        inside = hashed if level == 0 else hashed.join(
            bounds, same_source & (_prefix(level - 1) == F.col("_below")), "left_semi")
        buckets = inside.groupBy("source", _slice(level).alias("_bucket")).agg(F.sum("size").alias("_words"))
        upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_bucket"))
        # The last level cannot be divided further: its bucket is taken if most of it fits.
        part = 0.5 if level == LEVELS - 1 else 0.0
        cut = (buckets.withColumn("_upto", upto).join(bounds, same_source).groupBy("_source").agg(
            F.min(F.when(F.col("_upto") - F.col("_words") * part > F.col("_rest"), F.col("_bucket"))).alias("_cut"),
            F.max(F.when(F.col("_upto") - F.col("_words") * part <= F.col("_rest"), F.col("_upto"))).alias("_taken"),
            F.lit(1 << BUCKET_BITS).alias("_all")))
        state = stored(state.join(cut, same_source, "left").select(
            "source", "source_size", "target", "_whole",
            (F.col("_rest") - F.coalesce("_taken", F.lit(0))).alias("_rest"),
            (F.shiftleft("_below", BUCKET_BITS) + F.coalesce("_cut", "_all", F.lit(0))).alias("_below")), "mix-level")
    return state.drop("_rest")


def with_copies(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``source_size, target, copies`` to rows with ``doc_id`` and ``source``.

    Rows that repeat a ``doc_id`` share its hash and are taken together;
    documents without words follow the same rule; an empty table gives no rows.
    The taken words miss a target by half the words of one bucket of the last
    level at most, which is one document unless 48 bits of two hashes agree.
    """
    found = found.withColumnRenamed("source", "_source")
    extra = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BUCKET_BITS * LEVELS) < F.col("_below")
    return (docs.join(found, F.col("source").eqNullSafe(F.col("_source")))
            .select(*[docs[c] for c in docs.columns], "source_size", "target",
                    (F.col("_whole") + extra.cast("long")).alias("copies")))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0),
             max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Thresholds that spend as many words as ``sized`` has, with cyclic weights."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return thresholds(sized, source_targets(cyclic_weights(sources, weights), max_repeats))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0),
                    max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with each row left out, kept or repeated as the mix takes it.

    Null and empty texts have no words and follow their source's threshold; a null
    source is a source; repeated rows are taken together; an empty table gives no
    rows; other columns can have any name.
    """
    # All columns travel as one, so that none can share a name with those of the plan.
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    mix = with_copies(rows, plan_mix(stored(word_sizes(docs), "mix-sizes"), weights, max_repeats))
    times = F.sequence(F.lit(1).cast("long"), F.col("copies"))
    return mix.where(F.col("copies") > 0).select("row", F.explode(times)).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    sized = stored(word_sizes(documents(spark, folder)), "mix-sizes")
    mix = with_copies(sized, plan_mix(sized))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
