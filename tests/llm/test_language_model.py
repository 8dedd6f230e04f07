"""The n-gram model against plain counts; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklake.llm import language_model as lm
from tracklake.llm import ngram_trie, word_blocks


@pytest.mark.parametrize("largest", [1, 40, 10**6, 10**12])
def test_sorted_lists_read_back(largest):
    values = np.sort(np.random.default_rng(3).integers(0, largest, 3000))
    packed = ngram_trie.EliasFano(ngram_trie.EliasFano.pack(values))
    for a, b in ((0, 3000), (511, 513), (1024, 1030), (2999, 3000), (7, 7)):
        assert packed.read(a, b).tolist() == values[a:b].tolist()


def test_trie_finds_what_it_holds(monkeypatch):
    monkeypatch.setattr(ngram_trie, "STEP", 7)
    rng = random.Random(4)
    pairs = sorted({(rng.randrange(60), rng.randrange(50)) for _ in range(900)})
    context, word = map(np.array, zip(*pairs))
    trie = ngram_trie.TrieLevel(context, word, np.arange(len(pairs)) + 1, np.arange(len(pairs)) * 3)
    asked = [(c, w) for c in range(-1, 62) for w in range(52)]
    place, code, count = trie.find(*map(np.array, zip(*asked)))
    at = {pair: k for k, pair in enumerate(pairs)}
    assert place.tolist() == [at.get(p, -1) for p in asked]
    assert all((code[i], count[i]) == (at[p] + 1, at[p] * 3) for i, p in enumerate(asked) if p in at)


def plain(rows: list[tuple]) -> dict:
    tokens = [(i, zlib.crc32(str(i).encode()) % 7 == 2, ["".join(c.lower() if c < "\x80" else c for c in w) for w in (t or "").encode().decode().replace("\n", " ").split(" ") if w] + [None])
              for i, t in rows]
    count = [Counter(tuple(w[i : i + n]) for _, held, w in tokens if not held for i in range(len(w) - n + 1)) for n in (1, 2, 3)]
    total, distinct = sum(count[0].values()), len(count[0])

    def p(words: tuple) -> float:
        if len(words) == 1:
            return (count[0][words] + 1) / (total + distinct + 1)
        seen, prior = count[len(words) - 2][words[:-1]], lm.PRIOR[len(words) - 2]
        return (count[len(words) - 1][words] + prior * p(words[1:])) / (seen + prior) if min(seen, *[count[0][(w,)] for w in words]) >= lm.MIN_COUNT else p(words[1:])

    return {i: (held, len(w), sum(count[0][(x,)] > 0 for x in w), total, sum(math.log10(p((x,))) for x in w),
                sum(math.log10(p(tuple(w[max(0, k - 2) : k + 1]))) for k in range(len(w)))) for i, held, w in tokens}


@pytest.mark.parametrize("block", [word_blocks.BLOCK_BYTES, 400])
def test_scores_equal_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", block)
    rng = random.Random(6)
    words = ["The", "é", "of", "x\x85", "a", "cat,", "　z", *[f"w{k}" for k in range(12)]]
    rows = [(k, " ".join(rng.choice(words[: rng.randrange(2, 19)]) for _ in range(rng.randrange(50)))) for k in range(150)]
    rows += [(500, None), (501, ""), (502, " \n "), (503, "one two " * 2000), (504, "unheard-of " * 3)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in lm.score(docs, lm.held_out(F.col("doc_id"))).collect()}
    want = plain(rows)
    assert got.keys() == want.keys()
    for k, row in got.items():
        assert row[:4] == want[k][:4]
        assert row[4] == pytest.approx(want[k][4])
        assert row[5] == pytest.approx(want[k][5], abs=0.002 * row[1])


def test_shards_follow_the_text(spark, monkeypatch):
    monkeypatch.setattr(word_blocks, "SHARD_BYTES", 1000)
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.repeat(F.lit("éa "), F.lit(500)).alias("text")).coalesce(1)
    assert word_blocks.shards_for(docs.limit(1)) == 64
    assert word_blocks.shards_for(docs) == 256  # of 200,000 bytes


def test_tables_without_training_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score(none, F.lit(False)).count() == 0
    row = lm.score(spark.createDataFrame([(None, "a b")], none.schema), F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
