"""Repeated passages against a search over all byte strings; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from weathervane.llm import queries, repeated_passages


def plain_kept(texts, length):
    """What is left of each text when every string is looked up among all strings."""
    texts = [(t or "").encode() for t in texts]
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = [len(s) for s in bytes(gone).decode().split("\0") if s]
        out.append((bytes(b for b, g in zip(t, gone) if not g), len(spans), sum(spans)))
    return out


def made_up_texts(rng, n, letters):
    """Texts with copies, near-copies and shared passages in random surroundings."""
    word = lambda k: "".join(rng.choices(letters, k=k))
    shared = [word(rng.randint(5, 60)) for _ in range(6)]
    texts = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.2:
            texts.append(rng.choice(texts))
        elif texts and kind < 0.5:
            t = rng.choice(texts)
            i = rng.randint(0, len(t))
            texts.append(t[:i] + word(rng.randint(0, 2)) + t[i + rng.randint(0, 3):])
        else:
            texts.append("".join(rng.choice(shared) if rng.random() < 0.4 else word(rng.randint(0, 30)) for _ in range(6)))
    return texts


@pytest.mark.parametrize("seed, letters, most, length", [
    (1, "ab", 10_000, 12), (2, "abcdefghé漢", 10_000, 20), (3, "abcd", 2, 21), (4, "abcdefgh", 3, 16)])
def test_kept_text_equals_the_plain_search(spark, monkeypatch, seed, letters, most, length):
    monkeypatch.setattr(repeated_passages, "MOST_CONTEXTS", most)
    monkeypatch.setattr(repeated_passages, "CONTEXTS_AT_ONCE", 50)
    rng = random.Random(seed)
    texts = made_up_texts(rng, 120, letters) + [None, "", "a" * (length - 1), "z" * 300, "zy" * 200]
    docs = spark.createDataFrame([(i, t, "extra", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, key string, n_bytes int")
    got = {r.doc_id: (bytes(r.kept), len(r.spans), sum(s.length for s in r.spans))
           for r in repeated_passages.remove_repeated(docs.repartition(3), length).collect()}
    assert [got[i] for i in range(len(texts))] == plain_kept(texts, length)


def test_long_texts_repeated_rows_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BYTES_AT_ONCE", 5_000)
    rng = random.Random(9)
    long_text = "".join(rng.choices("abcdefghij ", k=60_000))
    texts = [long_text, "x" + long_text[20_000:21_000] + "y", "short", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated(docs).collect()}
    assert [tuple(s) for s in rows[0].spans] == [(20_000, 1_000)] and rows[1].kept == b"xy" and rows[3].kept == b"short"
    twice = repeated_passages.remove_repeated(docs.where("doc_id = 0").union(docs.where("doc_id = 0"))).collect()
    assert [bytes(r.kept) for r in twice] == [b"", b""]
    assert repeated_passages.remove_repeated(docs.where("false")).collect() == []


def test_a_line_over_and_over_gives_few_contexts(spark):
    lines = ["same line\n" * 300, "start " + "same line\n" * 90 + "end", "ab" * 500, "x" + "long line " * 31 + "é", "ab" * 200]
    texts = lines + [lines[0] + "another end", "".join(f"row {i}\n" for i in range(200))]
    docs = spark.createDataFrame([(i, i, len(t.encode()), t.encode()) for i, t in enumerate(texts)],
                                 "doc_id long, text_key long, n_bytes int, text binary")
    contexts = repeated_passages._all_contexts(docs.where("doc_id < 3").coalesce(1), 100)
    assert contexts.count() < 20
    got = {r.doc_id: (bytes(r.kept), len(r.spans), sum(s.length for s in r.spans)) for r in
           repeated_passages.remove_repeated(docs.select("doc_id", docs.text.cast("string").alias("text")), 100).collect()}
    assert [got[i] for i in range(len(texts))] == plain_kept(texts, 100)


def test_query_returns_the_text_that_is_left(spark, tmp_path):
    rng = random.Random(3)
    shared = "".join(rng.choices("abcdefghij ", k=500))
    texts = ["before " + shared + "é", "漢" + shared + "\xa9 after", "alone", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in queries.repeated_passages_removed(spark, str(tmp_path)).collect()}
    assert [rows[i].text for i in range(4)] == ["before é", "漢© after", "alone", ""]
    assert [rows[i].n_removed for i in range(4)] == [500, 500, 0, 0]
