"""Ranked search against scoring every document; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings, strategies as st

from weathervane.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, k=10):
    """Score every document for every item."""
    words = [(i, WORD.findall((t or "").translate(SMALL))) for i, t in docs]
    words = [(i, Counter(w), len(w)) for i, w in words if w]
    n, total = len(words), sum(w[2] for w in words)
    df = Counter(t for _, held, _ in words for t in held)
    out = []
    for item, text in items:
        scores = []
        for doc_id, held, length in words:
            m = 100 - 75 + 75 * length * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1000000000 * held[t] // (1000 * held[t] + 8 * m))
                        for t in WORD.findall((text or "").translate(SMALL)))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.dictionaries(st.integers(0, 39), st.integers(0, 5)), min_size=1, max_size=5), st.integers(1, 4))
def test_best_documents_equal_full_sums(terms, k):
    lists = []
    for held in terms:
        pairs = sorted(held.items(), key=lambda p: -p[1])
        lists.append((np.array([d for d, _ in pairs], np.int64), np.array([i for _, i in pairs], np.int64)))
    sums = defaultdict(int)
    for held in terms:
        for d, i in held.items():
            sums[d] += i
    ranked_search.FIRST_DEPTH, before = 1, ranked_search.FIRST_DEPTH
    found = dict(zip(*(x.tolist() for x in ranked_search.best_documents(lists, 40, k))))
    ranked_search.FIRST_DEPTH = before
    best = sorted((s for s in sums.values() if s > 0), reverse=True)[:k]
    assert found == {d: s for d, s in sums.items() if best and s >= best[-1]} or not best and not found


def test_search_equals_scoring_all(spark):
    rng = random.Random(3)
    vocabulary = [a + b for a in "kmprst" for b in "aeiou"] + ["Été", "naïve", "X9"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 30, 200]))) for _ in range(700)]
    texts += [None, "", " \x1f-", texts[0], texts[0], "ka_KA,ka\x7fKa", "rare " + "ka " * 60_000]
    docs = list(enumerate(texts))
    items = [(1, "Ka me ka"), (2, "rare été"), (3, "unknown"), (4, None), (5, ""), (6, texts[2]), (7, "naÏve NAïVE x9 to")]
    frame = spark.createDataFrame([(*d, "extra", 1) for d in docs], "doc_id long, text string, terms string, n int")
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = sorted(tuple(r) for r in ranked_search.search(frame.repartition(4), asked).collect())
    assert got == plain_search(docs, items)
    ranked_search.ITEMS_AT_ONCE, before = 2, ranked_search.ITEMS_AT_ONCE
    assert sorted(tuple(r) for r in ranked_search.search(frame, asked).collect()) == got
    ranked_search.ITEMS_AT_ONCE = before


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(none, items).collect() == []
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (5, "a"), (5, "a"), (6, "c")], "doc_id long, text string")
    assert [r.doc_id for r in ranked_search.search(docs, items).orderBy("rank").collect()] == [5, 5, None, None]
    assert ranked_search.search(docs, items.where("false")).collect() == []
