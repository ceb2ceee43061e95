"""Toxic passages: maximum-scoring segments of word log-odds.

Words get the log of how much likelier they are in toxic documents than in
others, with Dirichlet priors so that rare words stay near zero.  Ordinary
words cost a little, so the segments of a text with the highest sums are the
passages where toxic words gather.  Extreme-value statistics then say how
often a clean text of the same length would reach such sums by chance; that
calibrates texts of all lengths to one score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, functions as F

from weathervane.llm.language_id import words_of
from weathervane.llm.workers import map_texts

CALM = -0.5  # score of every word that isn't listed as toxic
SPECIFIC_PRIOR, EVEN_PRIOR = 0.0001, 0.5  # share of a word's own count, and count given to every word


def training_sample(docs: DataFrame, labels: DataFrame, is_training: Column, max_rows: int = 60_000) -> DataFrame:
    """``text`` and ``toxic`` of at most ``max_rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(is_training & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # The row limit bounds what is broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit_terms(sample: DataFrame) -> dict[bytes, float]:
    """Log-odds of all words that mark toxic documents.

    Words are counted once a document, over every document of ``sample``.  A
    word must be toxic beyond chance for a vocabulary of this size.
    """
    def rows():
        return lambda text, toxic: [(w, toxic) for w in set(words_of(text or ""))] + [(b"", toxic)]

    counts = (map_texts(sample, "word binary, toxic int", rows, ("text", "toxic"))
              .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("toxic").alias("n")))
    # The empty word stands for every document.
    documents = counts.where(F.length("word") == 0).first()
    if documents is None or not documents.bad:
        return {}
    bad, clean = documents.bad, max(1, documents.n - documents.bad)
    prior = F.col("n") * SPECIFIC_PRIOR + EVEN_PRIOR
    odds = F.log((F.col("bad") + prior) / bad) - F.log((F.col("n") - F.col("bad") + prior) / clean)
    expected = F.col("n") * bad / documents.n
    surprise = F.col("bad") * F.log(F.col("bad") / expected) - F.col("bad") + expected
    terms = (counts.where((F.length("word") > 0) & (F.col("bad") > expected))
             .select("word", odds.alias("odds"), surprise.alias("surprise"))
             .where((F.col("surprise") > 5) & (F.col("odds") > 1)))
    return {bytes(r.word): r.odds for r in terms.toLocalIterator()}


def top_segments(scores: Iterable[tuple[int, float]]) -> list[tuple[float, int, int]]:
    """All maximal segments as (sum, first place, last place), in one pass.

    ``scores`` are the places of positive words and their scores; every place
    between costs :data:`CALM`.  A segment can't be made better by growing or
    shrinking it, and segments don't overlap.
    """
    found: list[tuple[float, float, int, int]] = []  # running sum before and after, first and last place
    total, before = 0.0, -1
    for place, score in scores:
        total += CALM * (place - before - 1)
        left, total, first = total, total + score, place
        # Join earlier segments for as long as that makes the whole better than either end.
        at = len(found) - 1
        while at >= 0:
            if found[at][0] >= left:
                at -= 1
            elif found[at][1] >= total:
                break
            else:
                left, _, first, _ = found[at]
                del found[at:]
                at -= 1
        found.append((left, total, first, place))
        before = place
    return [(right - left, first, last) for left, right, first, last in found]


def chance_score(sums: list[float], n_words: int) -> float:
    """Probability that a clean text of ``n_words`` words has no such passages.

    The number of passages that reach a sum s by chance follows a Poisson law
    with mean n * exp(-s) at most; the best r passages count together.
    """
    fewest, log_mean = math.inf, 0.0
    for r, s in enumerate(sorted(sums, reverse=True), 1):
        log_mean += math.log(max(n_words, 1)) - s - math.log(r)
        fewest = min(fewest, log_mean)
    return math.exp(-math.exp(min(fewest, 50.0))) if sums else 0.0


def score_documents(docs: DataFrame, terms: dict[bytes, float]) -> DataFrame:
    """Per document ``score`` (0 to 1), ``predicted`` (1 from 0.5) and its ``passages``.

    ``passages`` hold the first and last word (from 0) of each passage that a
    clean text of that length would show less than every other time, with its
    sum.  Null and empty texts, and texts without a listed word, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # bounded by the training sample

    def rows() -> Callable:
        odds = shared.value

        def judge(doc_id, text):
            words = words_of(text) if text else []
            if odds.keys().isdisjoint(words):
                return [(doc_id, 0.0, 0, [])]
            segments = top_segments((i, odds[w]) for i, w in enumerate(words) if w in odds)
            score = chance_score([s[0] for s in segments], len(words))
            passages = [{"first": a, "last": b, "sum": s} for s, a, b in segments if chance_score([s], len(words)) > 0.5]
            return [(doc_id, score, int(score >= 0.5), passages)]
        return judge

    return map_texts(docs, "doc_id long, score double, predicted int, "
                           "passages array<struct<first:int,last:int,sum:double>>", rows)
