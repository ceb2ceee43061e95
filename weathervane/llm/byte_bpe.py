"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Greedy merging gives every prefix of a word one encoding, and that encoding
ends in one certain token.  So the encoder walks the word once: an automaton
over the vocabulary lists the tokens that end at each byte, and the one that
may stand behind the last token of the prefix before it is stored.  Following
the stored tokens back from the end gives the ids.  Time is linear in the
length of the word, however long it is.
"""

from __future__ import annotations

import hashlib
import json
from array import array

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from weathervane.llm.chunks import ChunkIds, Recent
from weathervane.llm.workers import kept_in_worker, map_texts, tokenizer_file

# Splits text into the words that are encoded on their own (the vocabulary's published pattern).
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NEVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else 256 upwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in spec["model"]["vocab"]}
        ids = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.end_of_text = special["<|endoftext|>"]
        self.bytes_of = [b""] * (1 + max(*ids.values(), *special.values()))
        for token, i in ids.items():
            self.bytes_of[i] = raw[token]
        for token, i in special.items():
            self.bytes_of[i] = token.encode()
        # For each token the merge that makes it; single bytes are there from the start.
        self.made = [-1] * len(self.bytes_of)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.merge_rank[pair] = rank
            if whole not in self.halves:
                self.halves[whole], self.made[whole] = pair, rank
        self.endings = ahocorasick.Automaton()
        for token, i in ids.items():
            self.endings.add_word(raw[token].decode("latin-1"), i)
        self.endings.make_automaton()
        self.lengths = [len(b) for b in self.bytes_of]
        self.words = regex.compile(WORDS)
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known = Recent(lambda word: array("I", self.encode_word(word.encode())).tobytes(), 500_000)

    def may_follow(self, a: int, b: int) -> bool:
        """Whether greedy merging leaves token ``b`` standing right behind token ``a``.

        Undoes the merges inside both tokens, latest first, and looks at the
        two pieces that touch: had their own merge come before the next one
        that was made, the tokens would have grown together.
        """
        absorbed_a = absorbed_b = NEVER
        while True:
            rank = self.merge_rank.get((a, b), NEVER)
            # Of equal merges the leftmost goes first.
            if rank < absorbed_a and rank <= absorbed_b and rank != NEVER:
                return False
            if self.made[a] < 0 and self.made[b] < 0:
                return True
            if self.made[a] > self.made[b]:
                absorbed_a, a = self.made[a], self.halves[a][1]
            else:
                absorbed_b, b = self.made[b], self.halves[b][0]

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word: the last token of every prefix, then back from the end."""
        last = [-1] * (len(word) + 1)
        lengths, compatible = self.lengths, self.compatible
        for end, token in self.endings.iter(word.decode("latin-1")):
            end += 1
            if last[end] >= 0:
                continue
            start = end - lengths[token]
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = (before, token)
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) >= 500_000:
                        compatible.clear()
                    fits = compatible[pair] = self.may_follow(before, token)
                if not fits:
                    continue
            last[end] = token
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= lengths[last[at]]
        ids.reverse()
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of text without special tokens."""
        if text[-1:] in (".", ",") and text[1:-1].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self.known[text[:-1]] + self.known[text[-1]]
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self.known[text]
        return b"".join(map(self.known.__getitem__, self.words.findall(text)))

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``, special tokens included; broken characters become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and the ``ids`` (array of int) of each text.

    ``tokenizer`` is the vocabulary file, by default ``byte_bpe_50k.json`` in
    TOKENIZER_DIR.  Null and empty texts have no ids; repeated rows stay.
    """
    def rows():
        cache, _ = _encoder(tokenizer)
        return lambda doc_id, text: [(doc_id, np.frombuffer(cache.of(text), "<i4"))]

    return map_texts(docs, "doc_id long, ids array<int>", rows)


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of the ids that :func:`encode_documents` gives; null ids give an empty text."""
    def rows():
        _, bpe = _encoder(tokenizer)
        return lambda doc_id, ids: [(doc_id, bpe.decode(ids or []))]

    return map_texts(encoded, "doc_id long, text string", rows, ("doc_id", "ids"))


def encoding_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document the number of ids, and SHA-256 of the ids and of the text decoded from them.

    ``ids_sha256`` is taken over the decimal ids joined by commas.  Encoding
    and decoding in one task spares writing the ids of the corpus where only
    a check of the round trip is wanted.
    """
    def rows():
        cache, bpe = _encoder(tokenizer)
        decimals = [str(i).encode() for i in range(len(bpe.bytes_of))]

        def digest(doc_id, text):
            ids = np.frombuffer(cache.of(text), "<u4").tolist()
            joined = b",".join(map(decimals.__getitem__, ids))
            decoded = bpe.decode(ids).encode()
            return [(doc_id, len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(decoded).hexdigest())]
        return digest

    return map_texts(docs, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", rows)


def _encoder(path: str | None) -> tuple[ChunkIds, ByteBpe]:
    path = path or tokenizer_file("byte_bpe_50k.json")

    def make():
        bpe = ByteBpe(path)
        return ChunkIds(bpe.encode, bpe.end_of_text), bpe

    return kept_in_worker(("byte_bpe", path), make)
