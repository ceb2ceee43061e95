"""Ranked word search without random access: lists are read from their highest impacts on.

Documents become rows of query terms with their frequencies, written once.
Each task then takes blocks of documents, sorts every term's list by impact and
reads all lists of an item side by side.  What has been read gives each document
a lower bound of its score; the next unread impacts give an upper bound.
Reading goes on until no document outside the best can reach them, no tie is
open and every score among the best is exact.  The best of all blocks are then
ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from weathervane.llm.workers import as_batch, map_texts
from weathervane.sources.tables import fresh_output

# Terms are stretches of ASCII letters and digits and of all characters beyond ASCII; only A-Z are made small.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
ITEMS_AT_ONCE = 1_000
DOCUMENTS_AT_ONCE = 20_000
FIRST_DEPTH = 256


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def _frequencies(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Documents with at least one term: its number of terms, and which of ``terms`` it holds how often."""
    def rows():
        def of(doc_id, text):
            words = terms_of(text)
            held = Counter(filter(terms.__contains__, words))
            return [(doc_id, len(words), [terms[t] for t in held], list(held.values()))] if words else []
        return of

    return map_texts(docs, "doc_id long, n long, terms array<int>, times array<int>", rows)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (by number) that hold the ``k`` highest positive sums, ties at the last place included, and their sums.

    ``lists`` has per term the documents and their impacts, highest first.
    """
    lower = np.zeros(n_docs, np.int64)
    read, depth = 0, FIRST_DEPTH
    while True:
        for docs, impacts in lists:
            lower[docs[read:depth]] += impacts[read:depth]
        following = [int(impacts[depth]) if depth < len(impacts) else 0 for _, impacts in lists]
        unread = sum(following)
        least = max(1, int(np.partition(lower, n_docs - k)[n_docs - k])) if n_docs > k else 1
        if not unread or least > unread:  # else a document that hasn't been met may still be among the best
            upper = lower + unread
            for (docs, _), bound in zip(lists, following):
                if bound:
                    upper[docs[:depth]] -= bound
            open_ = np.flatnonzero((upper >= least) & (upper > 0))
            if (lower[open_] == upper[open_]).all():
                return open_, lower[open_]
        read, depth = depth, 2 * depth


def _search_block(docs: DataFrame, items: list[tuple[object, Counter]], k: int) -> DataFrame:
    """The best ``k`` documents of every block of documents, for a bounded number of items."""
    spark = docs.sparkSession
    terms = {t: i for i, t in enumerate(sorted({t for _, held in items for t in held}))}
    path = fresh_output(spark, "search-terms")
    _frequencies(docs, terms).write.parquet(path)
    held = spark.read.parquet(path)
    n_docs, n_terms = held.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    in_docs = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row per query term
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * in_docs.get(i, 0) + 1))) for i in range(len(terms))]
    queries = [(item, [(terms[t], times) for t, times in words.items()]) for item, words in items]
    schema = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def ranked(batch: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch]:
        ids, n = batch.column("doc_id").to_pylist(), batch.column("n").to_numpy()
        m = 25 + 75 * n * n_docs // n_terms
        term_lists, times = batch.column("terms"), batch.column("times").values.to_numpy()
        doc = np.repeat(np.arange(len(n)), np.diff(term_lists.offsets.to_numpy()))
        term = term_lists.values.to_numpy()
        impact = 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 8 * m[doc])
        order = np.lexsort((-impact, term))
        term, doc, impact = term[order], doc[order], impact[order]
        borders = np.searchsorted(term, np.arange(len(weights) + 1))
        for number, (_, words) in enumerate(queries):
            lists = [(doc[borders[t]:borders[t + 1]], impact[borders[t]:borders[t + 1]] * (weights[t] * times_asked))
                     for t, times_asked in words]
            found, scores = best_documents(lists, len(n), k)
            rows = sorted((-s, ids[d] is None, ids[d] or 0, d) for d, s in zip(found.tolist(), scores.tolist()))[:k]
            if rows:
                yield as_batch([(number, ids[d], -s) for s, _, _, d in rows], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= DOCUMENTS_AT_ONCE:
                yield from ranked(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])
                waiting, n = [], 0
        if n:
            yield from ranked(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])

    found = held.mapInArrow(run, "item int, doc_id long, score long")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "item int, item_id long")
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term's weight falls with the documents that hold it, its impact grows
    with its frequency in a document and falls with the document's length; an
    item's terms count as often as it names them.  Equal scores rank by
    ascending ``doc_id``, null last.  Only scores above 0 are returned, so
    items without known terms, null texts among them, have no rows, and
    neither has an empty table of documents or items.  Different texts of one
    item id are searched as one text; equal rows of items count once.  Equal
    rows of documents are documents each.  Texts of any length are read whole.

    Items are taken in blocks of :data:`ITEMS_AT_ONCE`, so that what each
    task gets of them is bounded; the documents are read once a block.
    """
    texts = items.where("text is not null").groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " "))
    block, results = [], []
    for item_id, text in texts.toLocalIterator():
        block.append((item_id, Counter(terms_of(text))))
        if len(block) == ITEMS_AT_ONCE:
            results.append(_search_block(docs, block, k))
            block = []
    if block or not results:
        results.append(_search_block(docs, block, k))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found
