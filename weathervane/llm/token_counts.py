"""Token counts without tokenizing every word: two tiers of known word lengths.

A SentencePiece model in which white space only begins pieces encodes each
space-separated word on its own, so a text has as many tokens as its words
have together.  The first tier, sent to every task, holds the lengths of the
words most frequent in a bounded sample of the documents.  Other words are
encoded once and kept in a bounded cache of the worker.  The sample decides
only how often a word must be encoded, never a count, and apart from it no
word leaves its task.
"""

from __future__ import annotations

import re

import sentencepiece
from pyspark.sql import DataFrame, functions as F

from weathervane.llm.chunks import Recent
from weathervane.llm.workers import kept_in_worker, map_texts, tokenizer_file

SPACE = "▁"  # how the model writes a space
MOST_CHARS = 40  # of a word in the first tier, which bounds its size
WORD_AND_SPACES = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class _DoubleSpace(Exception):
    """An empty word: several spaces in a row, which belong to the word behind them."""


class WordLengths:
    """Token counts of texts: the first tier of word lengths, then a cache of encoded words."""

    def __init__(self, frequent: dict[str, int], model: sentencepiece.SentencePieceProcessor, limit: int = 400_000):
        self.model = model
        self.words = Recent(self._encode, limit, always=frequent)

    def _encode(self, word: str) -> int:
        if not word:
            raise _DoubleSpace
        return len(self.model.encode(word))

    def of(self, text: str | None) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        try:
            return sum(map(self.words.__getitem__, text.split(" ")))
        except _DoubleSpace:
            # The model puts one space before a text; each word keeps all but the first of its spaces.
            words = WORD_AND_SPACES.findall(SPACE + text.replace(" ", SPACE))
            return sum(self.words[word[1:]] if len(word) > 1 else 1 for word in words)


def frequent_word_lengths(docs: DataFrame, model: sentencepiece.SentencePieceProcessor, words: int = 20_000,
                          sample_rows: int = 2_000) -> dict[str, int]:
    """First tier: the most frequent words of ``sample_rows`` documents and their numbers of tokens."""
    sample = docs.where(F.col("text").isNotNull()).select("text").limit(sample_rows)
    counts = (sample.select(F.explode(F.split(F.translate("text", SPACE, " "), " ")).alias("word"))
              .where(F.char_length("word").between(1, MOST_CHARS)).groupBy("word").agg(F.count("word").alias("n")))
    frequent = [r.word for r in counts.where("n > 1").orderBy(F.desc("n"), "word").limit(words).collect()]
    return dict(zip(frequent, map(len, model.encode(frequent)))) if frequent else {}


def count_tokens(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = 4096) -> DataFrame:
    """Per document ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``max_tokens``).

    ``tokenizer`` is a SentencePiece model file, by default
    ``piece_bpe_32k.model`` in TOKENIZER_DIR.  Null texts count as empty: no
    bytes, no tokens.  Texts of any length are counted whole, repeated rows
    each.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer or tokenizer_file("piece_bpe_32k.model"))
    if any(SPACE in p.lstrip(SPACE) for p in map(model.id_to_piece, range(model.get_piece_size()))):
        raise ValueError("a piece of this model spans a space, so words can't be counted on their own")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_word_lengths(docs, model))

    def rows():
        path = tokenizer or tokenizer_file("piece_bpe_32k.model")
        lengths = kept_in_worker(("word_lengths", path), lambda: WordLengths(
            frequent.value, sentencepiece.SentencePieceProcessor(model_file=path)))
        return lambda doc_id, text: [(doc_id, len(text.encode()) if text else 0, lengths.of(text))]

    return (map_texts(docs, "doc_id long, n_bytes long, n_tokens long", rows)
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))
