"""Packing documents into training sequences by reciprocal size classes.

A sequence holds ``capacity`` tokens.  Class ``k`` takes pieces that fit into
``capacity // k`` tokens, and exactly ``k`` of them fill one of its sequences,
so a task packs what it reads by counting, without looking at other pieces or
other tasks.  A remainder that would leave much of its slot empty is cut at
the next smaller slot first.  The few sequences that are unfinished when a
task ends are merged afterwards.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from weathervane.llm.byte_bpe import WORDS
from weathervane.llm.chunks import ChunkIds
from weathervane.llm.workers import kept_in_worker, map_texts, tokenizer_file
from weathervane.sources.tables import ensure_checkpoint_dir

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
TASKS_PER_MERGE = 64


def cut_lengths(n: int, capacity: int, waste: float = 0.02) -> Iterator[tuple[int, int]]:
    """Cut ``n`` tokens into (length, class) pieces.

    Full sequences first; then the remainder stays whole if its slot leaves at
    most ``waste`` of it empty (or two tokens), else a full slot of the next
    class is cut off.
    """
    while n:
        k = max(1, capacity // n)
        slot = capacity // k
        length = n if n <= slot <= n + max(2, waste * n) else slot if n > slot else capacity // (k + 1)
        yield length, capacity // max(length, 1) if length == n else capacity // length
        n -= length


def pack_documents(docs: DataFrame, ranks: str | None = None, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize, cut and pack every document; one row per piece.

    ``start`` is the piece's place in its document, ``doc_tokens`` the
    document's length with the closing ``end_id``, ``sequence_id`` and
    ``offset`` its place in the packed output, ``ids_crc32`` the checksum of
    its ids as little-endian 32-bit numbers.  Null and empty texts are
    documents of ``end_id`` alone; repeated rows are packed each.  ``ranks``
    is a tiktoken rank file, by default ``byte_bpe_50k.tiktoken`` in
    TOKENIZER_DIR.
    """
    def rows():
        path = ranks or tokenizer_file("byte_bpe_50k.tiktoken")
        ids_of = kept_in_worker(("ranks", path), lambda: _library_ids(path)).of
        closing = end_id.to_bytes(4, "little")
        task = TaskContext.get().partitionId() << 33
        opened = 0
        filling: dict[int, list[int]] = {}  # class -> sequence, pieces and tokens so far

        def pack(doc_id, text):
            nonlocal opened
            ids = memoryview(ids_of(text) + closing)
            total, start = len(ids) // 4, 0
            for length, k in cut_lengths(total, capacity):
                if k not in filling:
                    filling[k] = [task + opened, 0, 0]
                    opened += 1
                sequence, pieces, offset = filling[k]
                yield (doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total, sequence, offset)
                if pieces + 1 == k:
                    del filling[k]
                else:
                    filling[k] = [sequence, pieces + 1, offset + length]
                start += length
        return pack

    ensure_checkpoint_dir(docs.sparkSession)
    return merge_unfinished(map_texts(docs, PIECES, rows).checkpoint(), capacity)


def merge_unfinished(pieces: DataFrame, capacity: int) -> DataFrame:
    """Move the pieces of sequences that are at most three quarters full into shared ones.

    A task leaves at most one unfinished sequence per class, and the
    sequences of 64 tasks at a time are merged together, so a group is bounded
    by the capacity whatever the size of the corpus.
    """
    unfinished = (pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"))
                  .where(F.col("tokens") <= capacity * 3 // 4)
                  .withColumn("tasks", F.shiftright("sequence_id", 33) / F.lit(TASKS_PER_MERGE)))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        moves, shared = [], []  # shared: sequence that takes others in, tokens in it
        for sequence, tokens in group.sort_values(["tokens", "sequence_id"], ascending=False)[
                ["sequence_id", "tokens"]].itertuples(index=False):
            home = next((s for s in shared if s[1] + tokens <= capacity), None)
            if home is None:
                shared.append([sequence, tokens])
            else:
                moves.append((sequence, home[0], home[1]))
                home[1] += tokens
        return pd.DataFrame(moves, columns=["sequence_id", "home", "shift"])

    moves = (unfinished.withColumn("tasks", F.floor("tasks")).groupBy("tasks")
             .applyInPandas(merge, "sequence_id long, home long, shift long"))
    return (pieces.join(moves, "sequence_id", "left")
            .withColumn("sequence_id", F.coalesce("home", "sequence_id"))
            .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def _library_ids(path: str) -> ChunkIds:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encoding = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        return array("I", encoding.encode_ordinary(text)).tobytes()

    # The end-of-text mark has the first id after the ranks.
    return ChunkIds(encode, len(ranks), limit=100_000)
