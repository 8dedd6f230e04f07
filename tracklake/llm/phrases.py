"""Phrases whose words stand together more often than apart, counted exactly.

A phrase can only be frequent if its beginning and its end are.  So phrases grow by
one word at a time: a frequent phrase of n words has a number, and with the number of
the next word it packs into one whole number.  Each block counts these in a counting
quotient filter, ranges of quotients are shuffled, and the sorted filters of all
blocks merge to exact counts.  Frequent ones get a number and go back to the blocks
for the next word.  Scores and nesting are joins over the frequent phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.common import documents, join_frames, split_frames, stored
from tracklake.llm.quotient_filter import QuotientFilter, permute
from tracklake.llm.word_blocks import ROWS, Block, Corpus, number_words, pack, table_of, unpack

MIN_COUNT = 30
MAX_WORDS = 4
SCALE = 2_000_000
#: A phrase goes if a longer one around it has at least this share of its occurrences, in percent.
NESTED_PERCENT = 80
TOP = 2000
MARK = b","
_PIECES = bytes.maketrans(b".;:!?\n\x0b\x0c\r\t", b",,,,,,,,, ")


def cut(text: bytes) -> list[bytes]:
    """Lower-case words, with ``MARK`` at punctuation, line ends and the end of the text."""
    return text.lower().translate(_PIECES).replace(MARK, b" , ").split() + [MARK]


def _keys(nodes: np.ndarray, words: np.ndarray, n: int, bits: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Places where a phrase of n + 1 words can be frequent, and its permuted packed numbers."""
    both = np.flatnonzero((nodes[:-1] > 0) & (nodes[1:] > 0)) if len(nodes) else np.zeros(0, np.int64)
    packed = nodes[both].astype(np.uint64) << np.uint64(bits[1]) | words[both + n].astype(np.uint64)
    return both, permute(packed, sum(bits))


def _longer(blocks: DataFrame, n: int, bits: tuple[int, int], shards: int, least: int) -> tuple[DataFrame, DataFrame]:
    """From phrases of ``n`` words to ``n + 1``: the blocks with the new numbers, and ``id, node, word_id, f``.

    ``blocks`` holds in each row the numbers of the phrase and of the word at each place.
    """
    cuts = shards.bit_length() - 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                _, keys = _keys(*map(unpack, split_frames(data.as_py())), n, bits)
                parts = QuotientFilter.of(sum(bits), keys).shards(cuts)
                yield from table_of([(block, k, part.to_bytes()) for k, part in enumerate(parts) if len(part.keys)]).to_batches()

    def meet(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        filters = [QuotientFilter.from_bytes(data.as_py()) for data in table.column("data")]
        whole = QuotientFilter.merge(filters)
        often = np.flatnonzero(whole.counts >= least)
        numbers = np.zeros(len(whole.keys), np.int64)
        numbers[often] = 1 + shard + np.arange(len(often)) * shards
        rows = [(block, shard, pack(numbers[np.searchsorted(whole.keys, part.keys)])) for block, part in zip(table.column("block").to_pylist(), filters)]
        return table_of([*rows, ("", shard, QuotientFilter(whole.width, whole.keys[often], whole.counts[often]).to_bytes())])

    def assemble(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("shard").to_numpy())
        first, *answers = [table.column("data")[int(k)].as_py() for k in order]
        nodes, words = map(unpack, split_frames(first))
        places, keys = _keys(nodes, words, n, bits)
        _, own = np.unique(keys, return_inverse=True)
        longer = np.zeros(len(nodes), np.int64)
        if len(places):
            longer[places] = np.concatenate([unpack(a) for a in answers])[own]
        return table_of([(table.column("block")[0].as_py(), -1, join_frames([pack(longer), pack(words)]))])

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch.column("shard").to_pylist(), batch.column("data")):
                found = QuotientFilter.from_bytes(data.as_py())
                packed = permute(found.keys, found.width, back=True)
                columns = (1 + shard + np.arange(len(packed)) * shards, packed >> np.uint64(bits[1]), packed & np.uint64((1 << bits[1]) - 1), found.counts)
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["id", "node", "word_id", "f"])

    met = stored(blocks.mapInArrow(send, ROWS).groupBy("shard").applyInArrow(meet, ROWS), "phrase-counts")
    back = blocks.unionByName(met.where("block != ''")).groupBy("block").applyInArrow(assemble, ROWS)
    return back, met.where("block = ''").mapInArrow(phrases, "id long, node long, word_id long, f long")


def _bits(numbered: DataFrame, column: str) -> int:
    return int(numbered.agg(F.max(column)).first()[0] or 1).bit_length()


def frequent_phrases(corpus: Corpus, most: int = MAX_WORDS, least: int = MIN_COUNT) -> DataFrame:
    """``lang, words, f`` for all runs of up to ``most`` words that occur ``least`` times or more."""

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                block = Block.read(data.as_py())
                ids = pack(block.ids[block.flat])
                yield from table_of([(name, -1, join_frames([ids, ids]))]).to_batches()

    words = corpus.words.select("word_id", "lang", "word", "n")
    known = words.select(F.col("word_id").alias("id"), "lang", F.array("word").alias("words"), F.col("n").alias("f"))
    blocks, out, wide = corpus.blocks.mapInArrow(start, ROWS), known, _bits(words, "word_id")
    last = wide
    for n in range(1, most):
        if last + wide > 64:
            raise ValueError(f"{last} bits for phrases and {wide} for words do not fit into 64")
        blocks, found = _longer(blocks if n == 1 else stored(blocks, "phrase-blocks"), n, (last, wide), corpus.shards, least)
        last = _bits(found, "id")
        before = known.withColumnRenamed("id", "node").drop("f")
        known = stored(found.join(before, "node").join(words.select("word_id", "word"), "word_id").select(
            "id", "lang", F.concat("words", F.array("word")).alias("words"), "f"), "phrases")
        out = out.unionByName(known)
    return out.drop("id")


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each ``lang``: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where the phrase
    scores lowest, ``n`` all words of the language.  The score is ``SCALE * a / (l + r)``
    rounded down.  Phrases that mostly stand inside a longer one are left out.  A null
    ``lang`` is ``und``; null and empty texts have no words; repeated rows count each
    time; an empty table gives no rows.
    """
    keyed = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), F.lit(True).alias("counted"), "text")
    corpus = number_words(keyed, cut, MARK, least)
    found = stored(frequent_phrases(corpus, MAX_WORDS, least).select("lang", "words", F.array_join("words", " ").alias("phrase"), "f"), "frequent-phrases")
    longer = found.where(F.size("words") > 1).withColumnRenamed("f", "a")
    size = F.size("words")
    parts = longer.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice("words", F.lit(1), k), " ").alias("left"),
        F.array_join(F.slice("words", k + 1, size - k), " ").alias("right")))).alias("cut"))
    count = found.select("lang", "phrase", "f")
    scored = (parts.select("lang", "phrase", "a", "cut.*")
              .join(count.toDF("lang", "left", "l"), ["lang", "left"]).join(count.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.expr(f"cast(a as decimal(38, 0)) * {SCALE} div (cast(l as decimal(38, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("low")))
    inner = longer.where(size > 2).select("lang", "a", F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice("words", at, n), " "))))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    nested = F.coalesce(F.expr(f"100 * cast(around as decimal(38, 0)) >= {NESTED_PERCENT} * cast(a as decimal(38, 0))"), F.lit(False))
    order = Window.partitionBy("lang").orderBy(F.col("low.score").desc(), F.col("a").desc(), "phrase")
    best = (scored.join(around, ["lang", "phrase"], "left").where(~nested)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return best.join(corpus.sums.select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r", "n", F.col("low.score").alias("score"))


def mined_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language over all documents."""
    return collocations(documents(spark, folder))
