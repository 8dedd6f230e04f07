"""Scores of texts under an n-gram model that is learnt from the corpus itself.

Every n-gram of the training texts is counted, so the model grows with the corpus.
It lies in shards of a trie (``ngram_trie``) that are spread by hash over context and
word, so a word that follows or leads everything fills no shard.  Blocks of texts
send each distinct n-gram once, with its training count, and get its smoothed
probability back.  Smoothing adds ``PRIOR`` imagined occurrences, dealt out as the
model with a shorter context has them.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.common import documents, join_frames, split_frames, stored
from tracklake.llm.ngram_trie import TrieLevel, probability, quantised
from tracklake.llm.word_blocks import ROWS, Block, number_words, pack, table_of, unpack

#: Imagined occurrences after a context of one word, of two, and so on; there is a level for each.
PRIOR = (1000.0, 100.0)
#: Rarer words and contexts have no entries: the model with a shorter context speaks for them.
MIN_COUNT = 4
FOLDS, HELD_OUT = 7, 2
END = b" "


def cut(text: bytes) -> list[bytes]:
    """Lower-case words and the end of the text."""
    return text.lower().split() + [END]


def held_out(doc_id: Column) -> Column:
    """Whether the model never learns from a document; those without an id are held out too."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(True))


@dataclass
class Totals:
    """Training tokens, different ones among them, bits of a word's number, and shards."""

    tokens: int
    distinct: int
    word_bits: int
    shards: int


class Scoring:
    """A block's texts token by token: the probability so far, and the context for the next level."""

    def __init__(self, block: Block, about: Totals):
        self.block, self.about, flat = block, about, block.flat
        self.base = (block.totals[flat] + 1) / (about.tokens + about.distinct + 1)
        self.p, self.word, self.level = self.base, block.ids[flat], 0
        self.text = np.repeat(np.arange(len(block.counts)), block.counts)
        self.since = np.arange(len(flat)) - (np.cumsum(block.counts) - block.counts)[self.text]  # tokens before this one
        self.context = self._before(self.word)
        self.seen = self._before(block.totals[flat])

    def _before(self, values: np.ndarray) -> np.ndarray:
        """What the token before has; 0 where fewer tokens come before than the next level needs."""
        return np.where(self.since > self.level, np.concatenate(([0], values[:-1])), 0)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The tokens with a known context and word, the pair that each is, and of each
        distinct pair the first token and the shard, in order of shard, context and word.

        A context's words lie in one shard, those of a very frequent one in all.
        """
        at = np.flatnonzero((self.context > 0) & (self.word > 0))
        key = self.context[at].astype(np.uint64) << np.uint64(self.about.word_bits) | self.word[at].astype(np.uint64)
        order = np.argsort(key)
        new = np.concatenate(([True], np.diff(key[order]) != 0))[: len(at)]
        first = order[new]
        context = self.context[at[first]].astype(np.uint64)
        often = self.seen[at[first]] > self.about.tokens // (4 * self.about.shards)
        mixed = np.where(often, key[first], context) * np.uint64(0x9E3779B97F4A7C15)
        shard = ((mixed >> np.uint64(40)) % np.uint64(self.about.shards)).astype(np.int64)
        by_shard = np.argsort(shard, kind="stable")
        rank = np.empty(len(first), np.int64)
        rank[by_shard] = np.arange(len(first))
        pair = np.empty(len(at), np.int64)
        pair[order] = rank[np.cumsum(new) - 1]
        return at, pair, at[first][by_shard], shard[by_shard]

    def questions(self, name: str) -> list[tuple]:
        """One row for each shard that has pairs of this block."""
        at, pair, first, shard = self.pairs()
        trained = np.array([d[1] for d in self.block.docs])[self.text[at]]
        columns = self.word[first], np.bincount(pair, trained, len(first)).astype(np.int64), self.seen[first], quantised(self.p[first])
        ends = np.searchsorted(shard, np.arange(self.about.shards + 1))
        return [(name, k, join_frames([pack(np.diff(self.context[first[a:b]], prepend=0)), *[pack(c[a:b]) for c in columns]]))
                for k, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]

    def answer(self, codes: np.ndarray, nodes: np.ndarray, counts: np.ndarray) -> None:
        """Go on to the next level with what is known of each of :meth:`pairs`."""
        at, pair, _, _ = self.pairs()
        p, node, seen = self.p.copy(), np.zeros(len(self.p), np.int64), np.zeros(len(self.p), np.int64)
        p[at], node[at], seen[at] = probability(codes[pair]), nodes[pair], counts[pair]
        self.p, self.level = p, self.level + 1
        self.context, self.seen = self._before(node), self._before(seen)

    def rest(self, name: str) -> tuple:
        """What the last level's answers are added to: sums of each text without the tokens asked for, and their pairs."""
        at, pair, _, _ = self.pairs()
        logs, n = np.log10(self.p), len(self.block.counts)
        logs[at] = 0
        known = np.bincount(self.text, self.block.totals[self.block.flat] > 0, n).astype(np.int64)
        sums = [np.bincount(self.text, x, n).astype("<f8").tobytes() for x in (np.log10(self.base), logs)]
        numbers = [pack(x) for x in (self.block.counts, known, np.bincount(self.text[at], minlength=n), pair)]
        return name, -1 - zlib.crc32(name.encode()) % (1 << 20), join_frames([json.dumps(self.block.docs).encode(), *sums, *numbers])


def _ask(blocks: DataFrame, answers: list[DataFrame], about: Totals) -> DataFrame:
    """The questions of all blocks after the levels that are answered; with the last ones the rest of each block."""
    known = len(answers)

    def rows(name: str, state: Scoring) -> pa.Table:
        return table_of([*state.questions(name), *([state.rest(name)] if known == len(PRIOR) - 1 else [])])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                yield from rows(name, Scoring(Block.read(data.as_py()), about)).to_batches()

    def go_on(table: pa.Table) -> pa.Table:
        level = table.column("level").to_numpy()
        order = np.lexsort((table.column("shard").to_numpy(), level)).tolist()
        state = Scoring(Block.read(table.column("data")[order[0]].as_py()), about)
        for k in range(1, known + 1):
            own = [i for i in order if level[i] == k]
            codes, counts, _ = _columns([table.column("data")[i].as_py() for i in own], 3)
            nodes = np.zeros(len(codes), np.int64)
            nodes[counts > 0] = np.concatenate([np.zeros(0, np.int64), *[
                1 + table.column("shard")[i].as_py() + np.cumsum(unpack(split_frames(table.column("data")[i].as_py())[2])) * about.shards for i in own]])
            state.answer(codes, nodes, counts)
        return rows(table.column("block")[0].as_py(), state)

    if not answers:
        return blocks.mapInArrow(start, ROWS)
    union = blocks.withColumn("level", F.lit(0))
    for k, answer in enumerate(answers, 1):
        union = union.unionByName(answer.withColumn("level", F.lit(k)))
    return union.groupBy("block").applyInArrow(go_on, ROWS)


def _columns(rows: list[bytes], n: int) -> list[np.ndarray]:
    """The packed columns of several rows, each end to end."""
    frames = [split_frames(row) for row in rows]
    return [np.concatenate([np.zeros(0, np.int64), *[unpack(f[k]) for f in frames]]) for k in range(n)]


def _answer(asked: DataFrame, prior: float, about: Totals) -> DataFrame:
    """Codes, numbers and counts for the pairs of each block, from a level of the trie built of all their training counts."""

    def meet(table: pa.Table) -> pa.Table:
        shard, blocks = table.column("shard")[0].as_py(), []
        if shard < 0:
            return table
        for data in table.column("data"):
            context, *others = map(unpack, split_frames(data.as_py()))
            blocks.append([np.cumsum(context), *others])
        context, word, times, seen, lower = (np.concatenate([c[k][c[2] > 0] for c in blocks]) for k in range(5))
        order = np.argsort(context.astype(np.uint64) << np.uint64(about.word_bits) | word.astype(np.uint64), kind="stable")
        context, word = context[order], word[order]
        first = np.flatnonzero((np.diff(context, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0))
        count = np.add.reduceat(times[order], first) if len(first) else first
        p = (count + prior * probability(lower[order][first])) / (seen[order][first] + prior)
        trie, rows = TrieLevel(context[first], word[first], quantised(p), count), []
        if (len(first) + 1) * about.shards >> (64 - about.word_bits):
            raise ValueError("too many contexts for numbers of 64 bits")
        # All blocks are looked up together, so each part of the trie is read once.
        context, word, _, seen, lower = map(np.concatenate, zip(*blocks))
        order = np.argsort(context.astype(np.uint64) << np.uint64(about.word_bits) | word.astype(np.uint64), kind="stable")
        found = [np.empty_like(x) for x in (context, context, context)]
        for whole, part in zip(found, trie.find(context[order], word[order])):
            whole[order] = part
        place, code, known = found
        code = np.where(code > 0, code, quantised(prior * probability(lower) / (seen + prior)))
        known[known < MIN_COUNT] = 0
        ends = np.cumsum([len(b[0]) for b in blocks])
        for block, a, b in zip(table.column("block").to_pylist(), [0, *ends], ends):
            places = place[a:b][known[a:b] > 0]  # these rise
            rows.append((block, shard, join_frames([pack(code[a:b]), pack(known[a:b]), pack(np.diff(places, prepend=0))])))
        return table_of(rows)

    return asked.groupBy("shard").applyInArrow(meet, ROWS)


def score(docs: DataFrame, held: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row.

    The model learns from the rows where ``held`` is false.  Both scores are sums of
    base-10 logarithms over the words and the end of a text: ``base_score`` by word
    counts alone (one is added to each), ``score`` by the n-gram model.  A null or
    empty text is its end alone; repeated rows are learnt from and scored each time;
    without training rows all words are equally likely; an empty table gives no rows.
    """
    keyed = docs.select("doc_id", F.lit("").alias("lang"), (~held).alias("counted"), "text")
    corpus = number_words(keyed, cut, least=MIN_COUNT)
    sums, last = corpus.sums.first(), corpus.words.agg(F.max("word_id")).first()[0]
    about = Totals(*((sums["n"], sums["distinct"]) if sums else (0, 0)), (last or 1).bit_length(), corpus.shards)
    answers: list[DataFrame] = []
    for prior in PRIOR[:-1]:
        answers.append(stored(_answer(_ask(corpus.blocks, answers, about), prior, about), "ngram-answers"))

    def add(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("shard").to_numpy()).tolist()
        own, *found = [table.column("data")[i].as_py() for i in order]
        docs, base, partial, *numbers = split_frames(own)
        counts, known, asked, pair = map(unpack, numbers)
        docs, n = json.loads(docs), len(counts)
        codes, = _columns(found, 1)
        last = np.bincount(np.repeat(np.arange(n), asked), np.log10(probability(codes[pair])), n)
        columns = [d[0] for d in docs], [not d[1] for d in docs], counts, known, np.full(n, about.tokens), np.frombuffer(base), np.frombuffer(partial) + last
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2))],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _answer(_ask(corpus.blocks, answers, about), PRIOR[-1], about).groupBy("block").applyInArrow(
        add, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Both scores of all documents; a seventh of them is held out from learning."""
    return score(documents(spark, folder), held_out(F.col("doc_id")))
