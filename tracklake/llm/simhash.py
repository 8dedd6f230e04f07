"""SimHash near-duplicates by meeting in the middle.

Two fingerprints that differ in at most ``2 * r`` bits have a third value within
``r`` bits of both.  So every distinct fingerprint is sent to all values within
``r`` bits of it, and whoever meets there is a candidate.  At most as many
distinct fingerprints as there are such values can meet in one place, so no
group grows with the corpus: copies were merged before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.common import connected_components, documents, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased.  A text with fewer words than a shingle is one shingle;
    a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - size] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp``: the fingerprint of each row's text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, fp long")


def close_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Link distinct fingerprints ``fp`` so that all within the distance are connected.

    ``max_distance`` must be even.  Those that meet at one value are all within
    the distance of each other, so linking each to the smallest of them loses
    none; every link's distance is checked.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even and not negative")
    masks = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    flips = F.explode(F.array(*[F.lit(m).cast("long") for m in signed])) if len(signed) <= 65 else F.explode(F.lit(signed))
    near = distinct.select("fp", flips.alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("middle"))
    met = near.withColumn("first", F.min("fp").over(Window.partitionBy("middle")))
    return (met.where(F.col("fp") != F.col("first")).select(F.col("first").alias("a"), F.col("fp").alias("b")).distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fp, component_id`` for each row of ``docs``.

    The component is the smallest ``doc_id`` reachable over links of at most
    ``max_distance`` bits.  Equal texts, and all texts without words, share a
    fingerprint and so a group.  An empty table gives no rows; repeated rows give
    repeated results.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = connected_components(close_fingerprints(firsts.select("fp"), max_distance))
    member = firsts.join(groups, firsts["fp"] == groups["node"], "left").select("fp", "first_id", F.coalesce("component", "fp").alias("root"))
    roots = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(member.join(roots, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the fingerprint in hexadecimal."""
    groups = near_duplicate_groups(documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
