"""Language identification with interpolated Kneser-Ney character models.

Every language gets a model of the characters inside its words, the border of
a word counting as a character.  All models share one sorted array of n-gram
hashes per order, with a column of log probabilities per language, so one
search serves every language.  A text's language is the one whose model
needs the fewest nats per character; texts that even the best model finds
much stranger than its own training texts are rejected.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from weathervane.llm.workers import kept_in_worker, map_texts, rewrite_texts

UNDETERMINED = "und"
# ASCII capitals to small letters, every other ASCII character that is no letter to a space.
ASCII_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
ORDER = 4
DISCOUNT = 0.75
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Words in small letters without ASCII digits and punctuation, as UTF-8."""
    return text.encode().translate(ASCII_WORDS).split()


@dataclass
class Models:
    """Character models of several languages; see :func:`fit_models`.

    ``grams[n]`` are sorted hashes of the n-grams seen in any language and
    ``log_p[n]`` their log probabilities, a column per language;
    ``contexts[n]`` and ``log_back[n]`` hold the weight left to shorter
    contexts.  ``usual`` and ``spread`` are the mean and standard deviation
    of nats per character over the training words.
    """

    languages: list[str]
    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_back: list[np.ndarray]
    unseen: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    def losses(self, words: list[bytes]) -> np.ndarray:
        """Nats that each word costs under each language, its closing border included."""
        texts = [w.decode("utf-8", "replace").lower() for w in words]
        codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le"), "<u4").astype(np.uint64)
        ends = np.cumsum([len(t) + 2 for t in texts])
        starts = np.r_[0, ends[:-1]]
        place = np.arange(len(codes)) - np.repeat(starts, ends - starts)
        total = np.zeros((len(codes), len(self.languages)), np.float32)
        open_ = place > 0  # characters still without a probability; the opening border needs none
        hashes = rolling_hashes(codes, ORDER)
        for n in range(ORDER, 0, -1):
            todo = np.flatnonzero(open_ & (place >= n - 1))
            at, found = _find(self.grams[n], hashes[n][todo])
            total[todo[found]] += self.log_p[n][at[found]]
            open_[todo[found]] = False
            missed = todo[~found]
            if n > 1 and len(missed):
                # The context is the (n-1)-gram that ends one character earlier.
                at, found = _find(self.contexts[n - 1], hashes[n - 1][missed - 1])
                total[missed[found]] += self.log_back[n - 1][at[found]]
        total[open_] += self.unseen
        return -np.add.reduceat(total, starts, axis=0)


def rolling_hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 1..order, the hash of the n characters that end at each place (index 0 is unused)."""
    with np.errstate(over="ignore"):
        hashes = [codes, (codes + np.uint64(1)) * HASH_FACTOR]
        for _ in range(order - 1):
            before = np.r_[np.uint64(0), hashes[-1][:-1]]
            hashes.append(((before ^ (before >> np.uint64(29))) + codes + np.uint64(7)) * HASH_FACTOR)
    return hashes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def fit_models(word_counts: dict[str, Counter]) -> Models:
    """Interpolated Kneser-Ney models from each language's word counts.

    The longest n-grams are counted as they occur, shorter ones by how many
    different characters stand before them.
    """
    languages = sorted(word_counts)
    probabilities: list[list[dict]] = [[] for _ in range(ORDER + 1)]
    weights: list[list[dict]] = [[] for _ in range(ORDER + 1)]
    characters = {c for counts in word_counts.values() for word in counts for c in word} | {" "}
    even = 1 / (len(characters) + 1)
    unseen = []
    for language in languages:
        counts: list[Counter] = [Counter() for _ in range(ORDER + 1)]
        for word, times in word_counts[language].items():
            padded = f" {word} "
            for end in range(2, len(padded) + 1):
                # Near the start of a word the whole beginning is the longest n-gram there is.
                counts[min(end, ORDER)][padded[max(0, end - ORDER):end]] += times
        for n in range(ORDER, 1, -1):
            for gram in counts[n]:
                counts[n - 1][gram[1:]] += 1
        shorter: dict[str, float] = defaultdict(lambda: even)
        for n in range(1, ORDER + 1):
            totals, kinds = Counter(), Counter()
            for gram, c in counts[n].items():
                totals[gram[:-1]] += c
                kinds[gram[:-1]] += 1
            back = {h: DISCOUNT * kinds[h] / totals[h] for h in totals}
            if n == 1:
                lowest = back.get("", 1.0) * even
                own = {g: (c - DISCOUNT) / totals[""] + lowest for g, c in counts[1].items()}
                unseen.append(lowest)
                shorter = defaultdict(lambda lowest=lowest: lowest, own)
            else:
                own = {g: (c - DISCOUNT) / totals[g[:-1]] + back[g[:-1]] * shorter[g[1:]]
                       for g, c in counts[n].items()}
                weights[n - 1].append(back)
                longer = _Backing(own, back, shorter)
                shorter = longer
            probabilities[n].append(shorter)
    empty = np.empty(0)
    models = Models(languages, [empty], [empty], [empty], [empty], np.log(np.array(unseen, np.float32)), empty, empty)
    if not languages:
        return models
    for n in range(1, ORDER + 1):
        keys, values = _table(probabilities[n], lambda model, gram: model[gram])
        models.grams.append(keys)
        models.log_p.append(values)
        if n < ORDER:
            keys, values = _table(weights[n], lambda back, context: back.get(context, 1.0))
            models.contexts.append(keys)
            models.log_back.append(values)
    usual, spread = [], []
    for i, language in enumerate(languages):
        words, times = zip(*word_counts[language].items())
        lengths = np.array([len(w) + 1 for w in words])
        nats = models.losses([w.encode() for w in words])[:, i]
        times = np.array(times)
        mean = (nats * times).sum() / (lengths * times).sum()
        usual.append(mean)
        spread.append(np.sqrt(((nats - mean * lengths) ** 2 * times).sum() / (lengths * times).sum()))
    models.usual, models.spread = np.array(usual), np.array(spread)
    return models


class _Backing(dict):
    """Probabilities of one order that fall back to the order below for unseen n-grams."""

    def __init__(self, own: dict, back: dict, shorter: dict):
        super().__init__(own)
        self.back, self.shorter = back, shorter

    def __missing__(self, gram: str) -> float:
        return self.back.get(gram[:-1], 1.0) * self.shorter[gram[1:]]


def _table(columns: list[dict], value) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the n-grams in any column, and the log values of every column."""
    grams = sorted(set().union(*columns))
    n = len(grams[0])
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes = rolling_hashes(codes, n)[n][n - 1::n]
    order = np.argsort(hashes)
    values = np.array([[value(column, g) for column in columns] for g in grams], np.float32)
    return hashes[order], np.log(values[order])


def training_words(docs: DataFrame, is_training: Column, rows_per_language: int = 1000) -> DataFrame:
    """``lang``, ``word`` and ``times`` over a bounded sample of labelled documents.

    At most ``rows_per_language`` documents of each language, chosen by a hash
    of their id; documents without text, language or id are no labels.
    """
    labelled = docs.where(is_training & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Hashes are spread evenly, so those wanted lie in a share of their range known from the count; the rest needn't be ranked.
    # The counts have a row per language, far less than the models that the driver holds of each.
    counts = labelled.groupBy("lang").agg(F.count("lang").alias("documents"))
    share = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    low = labelled.select("doc_id", "lang").join(F.broadcast(counts), "lang").where(share * F.col("documents") <= 2 * rows_per_language)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (low.withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= rows_per_language).select("doc_id").distinct())
    sample = labelled.join(F.broadcast(chosen), "doc_id", "left_semi")  # bounded by the parameter

    def rows():
        return lambda lang, text: [(lang, w.decode("utf-8", "replace").lower(), n)
                                   for w, n in Counter(words_of(text)).items()]

    return (map_texts(sample, "lang string, word string, times long", rows, ("lang", "text"))
            .groupBy("lang", "word").agg(F.sum("times").alias("times")))


def train(docs: DataFrame, is_training: Column, rows_per_language: int = 1000) -> Models:
    """Fit a model per language on :func:`training_words`, which bounds what reaches the driver.

    Without a labelled text there are no languages, and every text is undetermined.
    """
    counts: dict[str, Counter] = defaultdict(Counter)
    for row in training_words(docs, is_training, rows_per_language).toLocalIterator():
        counts[row.lang][row.word] = row.times
    return fit_models(counts)


class _Judge:
    """Languages of texts; remembers the losses of words it has seen."""

    def __init__(self, models: Models, limit: int = 150_000):
        self.models, self.limit = models, limit
        self.losses = np.zeros((1024, len(models.languages)), np.float32)
        self.index: dict[bytes, int] = {}

    def total(self, words: list[bytes]) -> np.ndarray:
        if len(self.index) > self.limit:
            self.index.clear()
        index, known = self.index, len(self.index)
        places = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
        if len(index) > known:
            while len(index) > len(self.losses):
                self.losses = np.concatenate([self.losses, np.zeros_like(self.losses)])
            new = list(dict.fromkeys(w for w, i in zip(words, places.tolist()) if i >= known))
            self.losses[known:len(index)] = self.models.losses(new)
        return self.losses[places].sum(axis=0, dtype=np.float64)

    def language(self, text: str | None, tolerance: float) -> tuple[str, float, bool]:
        words = words_of(text) if self.models.languages and text and any(map(str.isalpha, text)) else []
        if not words:
            return UNDETERMINED, 0.0, False
        total, size = np.zeros(len(self.models.languages)), 0
        for at in range(0, len(words), 100_000):
            part = words[at:at + 100_000]
            total += self.total(part)
            size += len(part) + sum(map(len, part))
        rates = total / size
        best = int(rates.argmin())
        odds = np.exp(-np.minimum(total - total[best], 700) / max(1.0, size / 40))
        limit = self.models.usual[best] + tolerance + 4 * self.models.spread[best] / np.sqrt(size)
        return self.models.languages[best], float(1 / odds.sum()), bool(rates[best] <= limit)


def _shared_judge(docs: DataFrame, models: Models) -> Callable[[], _Judge]:
    """The judge of a worker, which keeps the losses of words from task to task."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(models))  # bounded by the training sample
    key = ("languages", uuid.uuid4().hex)
    return lambda: kept_in_worker(key, lambda: _Judge(Models(**shared.value)))


def identify(docs: DataFrame, models: Models, tolerance: float = 1.0) -> DataFrame:
    """Per document ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    A text without letters (digits, fractions and numerals such as ½ or Ⅷ are none), or a null one, is ``und`` with score 0 and not
    accepted.  ``accepted`` is false as well where the best model needs over
    ``tolerance`` nats per character more than on its training words, short
    texts being allowed their wider spread.  Equal texts get equal results.
    Models without languages leave every text ``und`` and not accepted.
    """
    judge_of_worker = _shared_judge(docs, models)

    def rows():
        judge = judge_of_worker()
        return lambda doc_id, text: [(doc_id, *judge.language(text, tolerance))]

    return map_texts(docs, "doc_id long, lang_pred string, score double, accepted boolean", rows)


def keep_identified(docs: DataFrame, models: Models, tolerance: float = 1.0) -> DataFrame:
    """The documents whose language :func:`identify` accepts, with all their columns; none for models without languages."""
    judge_of_worker = _shared_judge(docs, models)

    def rewrite():
        judge = judge_of_worker()
        return lambda text: text if judge.language(text, tolerance)[2] else None

    return rewrite_texts(docs, rewrite)
