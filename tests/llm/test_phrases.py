"""Phrases and the filter that counts them, against plain counts; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tracklake.llm import phrases, word_blocks
from tracklake.llm.quotient_filter import QuotientFilter, permute


@pytest.mark.parametrize("width", [1, 5, 17, 36, 63, 64])
def test_filter_keeps_every_key(width):
    rng = np.random.default_rng(width)
    keys = rng.integers(0, 1 << min(width, 12), 3000).astype(np.uint64) << np.uint64(max(0, width - 12))
    mixed = permute(keys, width)
    assert (permute(mixed, width, back=True) == keys).all()
    parts = [part for half in np.split(mixed, 2) for part in [QuotientFilter.of(width, half)]]
    whole = QuotientFilter.merge([QuotientFilter.from_bytes(p.to_bytes()) for p in parts])
    cut = [QuotientFilter.from_bytes(p.to_bytes()) for p in whole.shards(3)]
    got = {int(k): int(c) for p in cut for k, c in zip(permute(p.keys, width, back=True), p.counts)}
    assert got == Counter(keys.tolist())


def plain(rows: list[tuple], least: int, top: int) -> set[tuple]:
    f, total = Counter(), Counter()
    for _, lang, text in rows:
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            f.update((lang or "und", *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = set()
    for lang in total:
        known = {p[1:]: a for p, a in f.items() if p[0] == lang and len(p) > 2 and a >= least}
        inside = Counter()
        for p, a in known.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        rows = []
        for p, a in known.items():
            if 100 * inside[p] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k in range(1, len(p)) for l, r in [(f[(lang, *p[:k])], f[(lang, *p[k:])])])
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}
    return out


@pytest.mark.parametrize("block", [word_blocks.BLOCK_BYTES, 500])
def test_collocations_equal_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", block)
    rng = random.Random(1)
    words = ["New", "york", "é", "Stadt", "\x85x", "a　b", "the", "of", "z"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " \r\n"]
    rows = [(k, rng.choice(["en", "de", "x\ty\nz", None]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60)))) for k in range(120)]
    rows += [(200, "en", None), (201, "fr", ""), (202, None, " \n"), (203, "en", "in a row " * 3000), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, lang string, text string, shard string").repartition(3)
    got = [tuple(r) for r in phrases.collocations(docs, 5, 40).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 5, 40)


def test_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).count() == 0
