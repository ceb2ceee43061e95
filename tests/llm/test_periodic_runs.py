"""Periodic runs against a search that tries every period; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings, strategies as st

from weathervane.llm import periodic_runs


def plain_runs(words, least=6, exponent=4):
    """Try every period from every word."""
    found = set()
    for q in range(1, len(words) // exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = words[i:j + q]
            if len(stretch) >= max(least, exponent * q) and not any(
                    stretch[r:] == stretch[:-r] for r in range(1, q)):
                found.add((i, len(stretch), q))
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 9)), max_size=6))
def test_runs_equal_the_plain_search(parts):
    words = [w for part, times in parts for w in part * times]
    assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_documents_keep_one_period_of_each_run(spark):
    texts = [None, "", " \n", "a b " * 4 + "c", "x", "x " * 5, "x " * 6, "x " * 6, "one  two\tthree", "été " * 7 + "漢 " * 6,
             "a a b " * 4, "loop the loop " * 30_000]
    docs = spark.createDataFrame([(None if i == 4 else i % 9, t, "extra", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, start int").repartition(3)
    rows = periodic_runs.collapse_runs(docs).collect()
    got = sorted((r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in rows)
    want = sorted((len(w), plain_runs(w), c) for t, c in zip(texts, (
        "", "", "", "a b c", "x", "x x x x x", "x", "x", "one two three", "été 漢", "a a b", "loop the loop"))
        for w in [(t or "").split() if len(t or "") < 1000 else []])
    long_row = got.pop()
    assert long_row == (90_000, [(0, 90_000, 3)], "loop the loop")
    want.remove((0, [], "loop the loop"))
    assert got == want
    digests = periodic_runs.run_digests(docs.where("text like 'a b%' or text is null")).collect()
    assert sorted((r.n_runs, r.start, r.exponent_milli) for r in digests if r.n_runs) == [(1, 0, 4000)]
    assert [r.start for r in digests if not r.n_runs] == [None]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_digests(docs).collect() == []
