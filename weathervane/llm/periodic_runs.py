"""Periodic runs: words repeated back to back, found by naming factors of doubling length.

A factor is a stretch of 1, 2, 4, ... words.  Equal factors of one text get
one name, and the names of one length are pairs of names of half that length.
Inside a run of period ``p`` every factor of length ``p`` to ``2 p`` comes
again exactly ``p`` words later, within twice its length, so its occurrences
form an arithmetic progression whose step proposes the period.  A stretch of
positions with one step, extended by the step and the factor, is the whole run;
each period belongs to one length, so no run is found twice.

Factors that occur once in their text are dropped before the next length, as
longer ones around them occur once too.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from weathervane.llm.workers import few_rows

WORDS_AT_ONCE = 1_000_000
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def find_runs(words: np.ndarray, min_length: int = 6, min_exponent: int = 4) -> np.ndarray:
    """Maximal runs as rows (start, length, period), by start and period.

    ``words`` holds numbers for words, at least 0.  A run has its smallest
    period, at least ``min_length`` words and ``min_exponent`` periods (at
    least 3, so that its factors come again within it).
    """
    at = np.arange(len(words))  # where the factors of the present length start
    name = np.asarray(words, np.int64)
    known = np.empty(len(words), np.int64)
    found = [np.empty((0, 3), np.int64)]
    size = 1
    while len(at):
        order = np.argsort(name, kind="stable")  # equal names in ascending places
        again = name[order][1:] == name[order][:-1]
        step = np.zeros(len(at), np.int64)
        step[order[:-1][again]] = np.diff(at[order])[again]
        near = np.flatnonzero((step > size // 2) & (step <= size))
        if len(near):
            breaks = (np.diff(at[near]) != 1) | (np.diff(step[near]) != 0)
            first, last = near[np.r_[True, breaks]], near[np.r_[breaks, True]]
            period = step[first]
            length = at[last] - at[first] + period + size
            enough = length >= np.maximum(min_length, min_exponent * period)
            found.append(np.column_stack([at[first], length, period])[enough])
        repeated = np.zeros(len(at), bool)
        repeated[order[:-1][again]] = repeated[order[1:][again]] = True
        numbers = np.empty(len(at), np.int64)
        numbers[order] = np.cumsum(np.r_[False, ~again])
        known.fill(-1)
        known[at[repeated]] = numbers[repeated]
        at = at[repeated]
        at = at[at + size < len(words)]
        at = at[known[at + size] >= 0]
        name = known[at] * len(words) + known[at + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _results(ids: list, texts: list[list[bytes]]) -> tuple[list, list, list, list]:
    """Ids, numbers of words, runs and collapsed texts of a few documents, whose words are handled as one array."""
    fresh = itertools.count()
    numbers = [list(map(defaultdict(fresh.__next__).__getitem__, words)) for words in texts]  # no word of two texts is equal
    lengths = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    found = find_runs(np.fromiter(itertools.chain.from_iterable(numbers), np.int64, int(lengths.sum())))
    owner = np.searchsorted(ends, found[:, 0], side="right")
    runs = [[] for _ in texts]
    for i, (start, length, period) in zip(owner.tolist(), found.tolist()):
        runs[i].append((start - int(starts[i]), length, period))
    collapsed = []
    for words, own in zip(texts, runs):
        if own:
            kept = bytearray(b"\1") * len(words)
            for start, length, period in own:
                kept[start + period:start + length] = bytes(length - period)
            words = list(itertools.compress(words, kept))
        collapsed.append(b" ".join(words))
    return ids, lengths.tolist(), runs, collapsed


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed_text`` of every document.

    Words are stretches without ASCII white space.  ``runs`` lists every run
    of at least six words and four periods (start counts words from 0);
    ``collapsed_text`` keeps of each only the first period, words joined by
    one space.  Null and empty texts have no runs and an empty text.  Repeated
    rows give a row each; a text of any length is read whole, in one task.
    """
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
    types = (pa.int64(), pa.int64(), kind, pa.string())
    names = ("doc_id", "n_words", "runs", "collapsed_text")

    def batch(ids: list, texts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(_results(ids, texts), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, n = [], [], 0
        for rows in few_rows(batches):
            for doc_id, text in zip(*(c.to_pylist() for c in rows.columns)):
                ids.append(doc_id), texts.append((text or b"").split())
                n += len(texts[-1])
                if n >= WORDS_AT_ONCE:
                    yield batch(ids, texts)
                    ids, texts, n = [], [], 0
        if ids:
            yield batch(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id long, n_words long, runs {RUNS}, collapsed_text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run and checksums of all runs and of the collapsed text, per document.

    Of equally long runs the first start, then the smaller period, is the longest; without runs it is null.
    """
    longest = F.get(F.array_sort("runs", lambda a, b: F.when(a.length != b.length, F.signum(b.length - a.length))
                                 .when(a.start != b.start, F.signum(a.start - b.start))
                                 .otherwise(F.signum(a.period - b.period)).cast("int")), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"))
