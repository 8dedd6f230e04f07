"""Corpus operators on small rows, against plain computations of the same result.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tracklake.llm import (byte_bpe, embedding_dedup, line_dedup, mixing, passage_dedup, quality_classifier,
                           quality_votes, simhash, token_files, warc)

DOCS = "doc_id long, text string, source string"


def texts() -> list[tuple]:
    """Repeated, null, empty, spaced and long texts with shared passages."""
    rng = random.Random(5)
    words = [f"w{k}é" for k in range(60)]
    shared = " ".join(rng.choice(words) for _ in range(50))
    rows = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 120))) for _ in range(30)]
    rows += [f"{rows[k]}\n{shared}  tail{k}" for k in range(8)] + [rows[0], rows[0], None, "", " \t\n", "Don't! 42  a　b", "one two " * 3000]
    return [(k, text, None if k % 7 == 0 else f"s{k % 3}") for k, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), DOCS).repartition(3)


def test_byte_bpe_equals_the_library_and_decodes_back(docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = byte_bpe.own_encoding(ranks)
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()}
    assert len(got) == len(texts())
    for k, text, _ in texts():
        assert list(got[k].ids) == library.encode_ordinary(text or "")
        assert bytes(got[k].decoded) == (text or "").encode()


def test_byte_bpe_decodes_where_it_puts_documents_together(docs, capsys):
    """A second Python worker for each task would take its memory on top."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    many = docs.selectExpr("*", "explode(sequence(0, 9)) AS n").selectExpr("doc_id + 100 * n AS doc_id", "text").coalesce(1)
    together = byte_bpe.encode(many, ranks, decoded=True)
    assert {r.doc_id: bytes(r.decoded) for r in together.collect()} == {100 * n + k: (text or "").encode() for k, text, _ in texts() for n in range(10)}
    byte_bpe.round_trip(docs).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1  # the one that cuts the texts


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, docs, scratch, bits):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    token_files.write_token_files(docs, scratch, model, bits=bits)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, scratch, token_files.ids_crc32).collect()}
    start, library = 0, Tokenizer.from_str(model)
    for k, text, _ in texts():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID], np.uint32)
        assert (got[k].start, got[k].n_tokens, got[k].digest) == (start, len(ids), token_files.ids_crc32(ids))
        start += len(ids)


def test_words_that_end_in_symbols_encode_as_in_the_library():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    library = Tokenizer.from_str(model)
    words = ["'hello',", "said”.", "wait…)", "»,", "😀!", "Dogs',", "It's.", "é),", "café,", "e\u0301.", "H\u0331,", "T\u0308", "?!", "A1...", "x\u3000y."]
    ids, counts = token_files.WordEncoder(model).encode([w.encode() for w in words])
    got = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_repeated_passages_equal_brute_force(docs):
    split = {k: (text or "").encode().split() for k, text, _ in texts()}
    n = passage_dedup.WINDOW
    times = Counter(tuple(w[i : i + n]) for w in split.values() for i in range(len(w) - n + 1))
    for row in passage_dedup.without_repeated_passages(docs).collect():
        words = split[row.doc_id]
        gone = {j for i in range(len(words) - n + 1) if times[tuple(words[i : i + n])] > 1 for j in range(i, i + n)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_simhash_groups_equal_all_pairs(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    root = {r.doc_id: r.doc_id for r in rows}
    prints = {r.doc_id: r.fp % (1 << 64) for r in rows}
    for _ in rows:
        for a in root:
            root[a] = min(root[b] for b in root if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows} == root


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_line_links_equal_all_pairs(spark, edits):
    rng = random.Random(2)
    lines = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(4, 9))) for _ in range(120)})
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    name = {r.line_id: r.line for r in line_dedup.corpus_lines(docs).collect()}
    got = {tuple(sorted((name[r.a], name[r.b]))) for r in line_dedup.line_links(docs, edits, 4).collect()}
    assert got == {(a, b) for i, a in enumerate(lines) for b in lines[i + 1 :] if _edits(a, b) <= edits}


def test_longer_lines_may_differ_by_more_edits(spark):
    rng = random.Random(3)
    lines = set()
    for length in (18, 20, 37, 39, 41, 78, 81, 127, 158, 161, 163, 300):
        base = [rng.choice("abcdé ") for _ in range(length - 2)]
        for edits in (0, 1, 1, 2, 2, 3, 3, 4, 4, 5):
            line = list(base)
            for _ in range(edits):
                at = rng.randrange(len(line))
                line[at : at + rng.randrange(2)] = rng.choice(["", "x", "é"])
            lines.add(f"<{''.join(line)}>")
    lines = sorted(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    name = {r.line_id: r.line for r in line_dedup.corpus_lines(docs).collect()}
    got = {tuple(sorted((name[r.a], name[r.b]))) for r in line_dedup.line_links(docs).collect()}

    def allowed(length: int) -> int:
        return 0 if length < 20 else 1 if length < 40 else 2 if length < 80 else 3 if length < 160 else 4

    assert got == {(a, b) for i, a in enumerate(lines) for b in lines[i + 1 :]
                   if abs(len(a) - len(b)) < 5 and _edits(a, b) <= allowed(min(len(a), len(b)))}


def test_each_line_counts_the_lines_near_it(spark):
    lines = ["a long line of the corpus", "a long line of the corpus!", "a long line of the corpus!!", "nothing like the other lines", "short"]
    docs = spark.createDataFrame(list(enumerate([*lines, lines[0]])), "doc_id long, text string")
    got = {r.doc_id: r.n_links for r in line_dedup.line_groups(docs, 1).collect()}
    assert got == {k: sum(0 < _edits(a, b) <= 1 for b in lines) for k, a in enumerate([*lines, lines[0]])}


def test_repeated_lines_stay_where_they_come_first(spark):
    rows = [(1, "a long line of the corpus\n\nonly here"), (2, "a long line of the corpus!\nnew"), (3, None), (4, "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert kept == {1: rows[0][1], 2: "new", 3: None, 4: ""}


def test_letter_counts_differ_by_as_many_bits(spark):
    lines = ["", "tee", "eeeeeeee", "eeeeeeeee", "été 100", "to"]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(
        "line", *[line_dedup.letter_counts(letters).alias(letters) for letters in line_dedup.COUNTED]).collect()
    for one in rows:
        for other in rows:
            bits = sum(((one[x] ^ other[x]) % (1 << 64)).bit_count() for x in line_dedup.COUNTED)
            apart = [abs(one.line.count(c) - other.line.count(c)) % 8 for x in line_dedup.COUNTED for c in x]
            assert bits == sum(min(d, 8 - d) for d in apart)


def test_a_long_text_loses_every_second_line(spark):
    lines = [f"line {k} of a text" for k in range(20_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines[::2])), (2, "\n".join(lines))], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs, min_chars=100).collect()}
    assert kept == {1: "\n".join(lines[::2]), 2: "\n".join(lines[1::2])}


CLASHING = ("target", "source_size", "copies", "row", "_source", "_copy", "quality_score", "_doc", "_marks", "_dropped", "places",
            "_words", "_key", "component_id", "line", "line_id", "n_links", "fp", "_hash", "size")


def test_other_columns_can_have_any_name(spark):
    rng = random.Random(6)
    rows = [(k, " ".join(f"w{rng.randrange(500)}" for _ in range(60)) + "\na line that they share", f"s{k % 2}", 7) for k in range(40)]
    plain = spark.createDataFrame([(*r[:3], 0) for r in rows], f"{DOCS}, n_chars int")
    wide = plain.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in CLASHING])
    labels = spark.createDataFrame([(k, 1) for k in range(40)], "doc_id long, quality int")
    model = quality_classifier.fit(plain, labels)
    steps = [line_dedup.without_repeated_lines, mixing.mixed_documents, lambda d: corpus_pipeline.drop_repeated_lines(spark, d, ""),
             lambda d: corpus_pipeline.keep_one_of_near_copies(spark, d, ""), lambda d: quality_classifier.with_scores(d, *model, "score")]
    for step in steps:
        got = step(wide)
        assert got.columns[: len(wide.columns)] == wide.columns
        found = got.collect()
        assert all(r[name] == f"{name}{r.doc_id}" for r in found for name in CLASHING)
        assert sorted(map(str, step(plain).collect())) == sorted(str(r) for r in got.drop(*CLASHING).collect())


def test_near_copies_leave_documents_without_an_id_of_their_own(spark):
    rng = random.Random(4)
    one, two, three, four = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(4))
    rows = [(None, one), (None, two), (7, three), (7, four), (9, three), (3, four), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([(None, one), (None, two), (7, three), (3, four)], docs.schema).collect()))


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(k, "word " * (k % 9), [None, "b", "a"][k % 3]) for k in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    runs = [mixing.with_copies(sized := mixing.word_sizes(docs), mixing.plan_mix(sized)).collect() for _ in range(2)]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        own = [r for r in runs[0] if r.source == source]
        assert own[0].target == pytest.approx(sum(r.size for r in runs[0]) * weight / 6)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 9
        assert max(r.copies for r in own) <= mixing.MAX_REPEATS


def test_quality_measures_and_votes(spark):
    good = [(k, " ".join(f"plain{(k * 31 + i * 7) % 997}".strip("0123456789") + chr(97 + (k + i * i) % 26) * 3 for i in range(120))) for k in range(40)]
    bad = [(100 + k, " ".join(f"{chr(97 + (k + i) % 26) * 5}&&&$$$" for i in range(90))) for k in range(5)]
    docs = spark.createDataFrame([*good, *bad, (200, None), (201, "a b c a b c\nx\nx")], "doc_id long, text string")
    got = {r.doc_id: r for r in quality_votes.judged(docs).collect()}
    assert got[201].asDict().items() >= {"n_words": 8, "word_chars": 8, "n_dup_lines": 1, "n_repeat_words": 6}.items()
    assert got[200].base_failed and not got[200].kept
    assert not any(got[k].kept for k, _ in bad)


def test_classifier_learns_and_handles_no_labels(spark):
    rows = [(k, ("calm words in a row here " if k % 2 else "BUY!! NOW!! $$$ ") * 20) for k in range(300)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k, _ in rows], "doc_id long, quality int")
    scored = quality_classifier.with_scores(docs, *quality_classifier.fit(docs, labels))
    unseen = scored.where(quality_classifier.held_out(F.col("doc_id")) & (F.col("doc_id") < 900)).collect()
    assert unseen and all((r.quality_score >= 0.5) == bool(r.doc_id % 2) for r in unseen)
    empty = quality_classifier.with_scores(docs, *quality_classifier.fit(docs, labels.limit(0)))
    assert {r.quality_score for r in empty.collect()} == {0.5}


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 16))
    points = np.concatenate([base, base[:60] + rng.normal(scale=0.08, size=(60, 16)), base[:5]]).astype(np.float32)
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    assert [got[k].n_links for k in range(len(points))] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    assert all(got[k].kept and got[k].n_links == 0 for k in (900, 901, 902))


def test_embeddings_that_the_search_misses_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_links", lambda *_: spark.createDataFrame([], "a long, b long"))
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 30)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    points = np.concatenate([base, base[:40] + rng.normal(scale=0.08, size=(40, 16))]).astype(np.float32)
    rows = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(rows).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    assert [got[k] for k in range(len(points))] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()


def test_arc_versions_and_damage():
    def archive(number: int, names: str, middle: str) -> bytes:
        about = f"{number} 0 test\n{names}\n"
        return (f"filedesc://x 0.0.0.0 20200101000000 text/plain{middle} {len(about)}\n{about}\n"
                f"http://a/b c 1.2.3.4 20200102030405 text/html{middle} 5\nhello\n").encode()

    one = archive(1, "URL IP-address Archive-date Content-type Archive-length", "")
    two = archive(2, "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length", " 200 - - 0 x")
    for raw in (one, two):
        record, = warc.arc_records(raw)
        assert (record.fields["url"], record.content) == ("http://a/b c", b"hello")
    with pytest.raises(ValueError):
        list(warc.arc_records(one[:-4]))
    assert warc.iso_date("20200102030405") == "2020-01-02T03:04:05Z"
    assert warc.sha1(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicate_groups(none).count() == 0
    assert passage_dedup.without_repeated_passages(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert quality_votes.judged(none).count() == 0
