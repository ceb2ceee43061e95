"""Removing every passage that occurs more than once, however its documents are cut or aligned.

A passage is a string of a fixed number of bytes (400).  Equal passages hold
the same *core*, the half-length string in them with the smallest hash, at the
same place, so only passages around equal cores need comparing.

1. Each document is read once.  Neighbouring passages with one core make one
   *context*: the core with the bytes around it that they cover.
2. Cores that occur once are dropped.  Contexts found twice hold only
   repeated passages; that settles exact copies by counting.
3. The other contexts of a core are sorted column by column, as in the
   construction of a Burrows-Wheeler transform of many texts: from the last
   column to the first, one byte per context is inserted each round, which
   updates the sorted order and the lengths of common prefixes.  A passage
   is repeated where its prefix in common with a neighbour is long enough.
   Contexts are aligned at their core, so a round sorts one suffix of each,
   and the files it reads and writes in sequence are Spark's.
4. Cores with very many different contexts are narrowed first: half of their
   passages share a longer core to the left, the others one to the right.

Documents are known by hash and length of their text, so equal texts share
their result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from weathervane.llm.workers import few_rows
from weathervane.sources.tables import ensure_checkpoint_dir, fresh_output

BYTES_AT_ONCE = 1 << 20
CONTEXTS_AT_ONCE = 20_000
MOST_CONTEXTS = 10_000  # of one core that are sorted in one task
TEXT = ("text_key", "n_bytes")
ROWS = ("key long, context long, text_key long, n_bytes int, core int, size int, first int, last int, "
        "more int, times int")
FACTOR = 0x9E3779B97F4A7C15 | 1
MASK = 2 ** 64 - 1


def _hashing(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the powers of a factor and of its inverse, modulo 2^64."""
    powers = lambda factor: np.cumprod(np.r_[np.uint64(1), np.full(n, factor, np.uint64)])
    values = np.random.default_rng(1).integers(1, MASK, 256, np.uint64)
    return values, powers(FACTOR), powers(pow(FACTOR, -1, 2 ** 64))


def contexts_of(data: np.ndarray, borders: np.ndarray, length: int, core: int, hashing) -> tuple[np.ndarray, ...]:
    """Contexts of texts that lie one after the other in ``data`` and end at ``borders``.

    Gives key (hash of the core), hash of the context, and places of the core
    and of the first and last passage.  Equal contexts that overlap, as in a
    text of one line over and over, are repeated without a gap: only the first
    is given, and ``more`` is how far on the last of them begins.
    """
    values, powers, inverse = hashing
    n = len(data)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:n])])
    hashes = (sums[core:] - sums[:-core]) * inverse[:n - core + 1]
    # The smallest hash in each passage, the first of equal ones, by minima of blocks from both sides.
    width = length - core + 1
    ranked = (hashes * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // width) * width, MASK, np.uint64)
    blocks[:len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    cores = (np.minimum(behind[:n - length + 1], ahead[width - 1:n - core + 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Passages that cross a border aren't any text's.
    crossing = np.zeros(n + 1, np.int32)
    np.add.at(crossing, np.maximum(borders[:-1] - length + 1, 0), 1)
    np.add.at(crossing, borders[:-1], -1)
    starts = np.flatnonzero(np.cumsum(crossing[:n - length + 1]) == 0)
    if not len(starts):
        return tuple(np.empty(0, np.int64) for _ in range(6))
    at = cores[starts]
    new = np.r_[True, (at[1:] != at[:-1]) | (np.diff(starts) != 1)]
    first, last, at = starts[new], starts[np.r_[new[1:], True]], at[new]
    context = (sums[last + length] - sums[first]) * inverse[first]
    context = (context ^ (context >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    context += ((at - first) * 1024 + last - first).astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    key, context = hashes[at].view(np.int64), context.view(np.int64)
    order = np.argsort(context, kind="stable")
    begin = first[order]
    again = (np.diff(context[order]) == 0) & (np.diff(key[order]) == 0) & (begin[1:] < last[order][:-1] + length)
    heads = np.flatnonzero(np.r_[True, ~again])
    more = np.full(len(key), -1)
    more[order[heads]] = begin[np.r_[heads[1:], len(key)] - 1] - begin[heads]
    kept = np.flatnonzero(more >= 0)
    more = more[kept]
    return key[kept], context[kept], at[kept], first[kept], last[kept], more


def _all_contexts(texts: DataFrame, length: int) -> DataFrame:
    """Every context of every text; texts are read in overlapping pieces, many short ones at once."""
    core = length // 2
    types = [pa.int64()] * 3 + [pa.int32()] * 7
    names = ("key", "context", "text_key", "n_bytes", "core", "size", "first", "last", "more", "times")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = _hashing(2 * BYTES_AT_ONCE + length)

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            data = np.frombuffer(b"".join(p[3] for p in pieces), np.uint8)
            ends = np.cumsum([len(p[3]) for p in pieces])
            key, context, at, first, last, more = contexts_of(data, ends, length, core, hashing)
            piece = np.searchsorted(ends, first, side="right")
            keys, sizes, offsets = (np.array(c, np.int64) for c in list(zip(*pieces))[:3])
            shift = (offsets - np.r_[0, ends[:-1]])[piece]
            columns = (key, context, keys[piece], sizes[piece], at + shift, np.full(len(key), core), first + shift,
                       last + shift, more, np.where(more > 0, 2, 1))
            return pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types)], names=names)

        pieces, waiting = [], 0
        seen: dict[tuple, int] = {}  # copies of a text in this task: two already show that all its passages repeat
        for batch in few_rows(batches):
            for key, size, text in zip(*(c.to_pylist() for c in batch.columns)):
                copies = seen.get((key, size), 0)
                if copies == 2:
                    continue
                if copies or len(seen) < 100_000:
                    seen[key, size] = copies + 1
                for offset in range(0, size - length + 1, BYTES_AT_ONCE):
                    pieces.append((key, size, offset, text[offset:offset + BYTES_AT_ONCE + length - 1]))
                    waiting += len(pieces[-1][3])
                    if waiting >= BYTES_AT_ONCE:
                        yield rows(pieces)
                        pieces, waiting = [], 0
        if pieces:
            yield rows(pieces)

    return texts.where(F.col("n_bytes") >= length).select(*TEXT, "text").mapInArrow(run, ROWS)


def _with_texts(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Texts with the list of their ``contexts``; a text has a bounded number for its length."""
    listed = contexts.groupBy(*TEXT).agg(F.collect_list(F.struct(
        "key", "open", "core", "size", "first", "last")).alias("contexts"))
    return texts.select(*TEXT, "text").join(listed, list(TEXT)).select(*TEXT, "text", "contexts")


def _narrowed(found: DataFrame, length: int) -> DataFrame:
    """Contexts cut in two, each half with a longer core that all its passages share."""
    schema = pa.schema(list(zip(("key", "context", "text_key", "n_bytes", "core", "size", "first", "last", "more", "times"),
                                [pa.int64()] * 3 + [pa.int32()] * 7)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = lambda data, seed: xxhash.xxh3_64_intdigest(data, seed & MASK) - 2 ** 63
        for batch in few_rows(batches):
            for text_key, n_bytes, text, contexts in zip(*(c.to_pylist() for c in batch.columns)):
                out = []
                for c in contexts:
                    core, size, first, last = c["core"], c["size"], c["first"], c["last"]
                    half = (length - size + 1) // 2
                    for at, longer, begin, end in (
                            (core - half, size + half, first, min(last, core - half)),
                            (core, length - half + 1, max(first, core - half + 1), last)):
                        if begin <= end:
                            out.append((signed(text[at:at + longer], c["key"] + (at == core)),
                                        signed(text[begin:end + length], at - begin), text_key, n_bytes, at, longer,
                                        begin, end, 0, 1 if c["open"] else 2))
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)

    return found.mapInArrow(run, ROWS)


def repeated_starts(groups: np.ndarray, contexts: list[bytes], before: np.ndarray, length: int, core: int) -> np.ndarray:
    """Which passages of aligned contexts also start in another context of their group.

    ``groups`` is sorted; ``before`` counts each context's bytes before its
    core.  The result has a row per context and a column per passage, the
    last one starting at the core.
    """
    n, margin = len(contexts), length - core
    begin = margin - before
    end = begin + np.array([len(c) for c in contexts])
    table = np.zeros((n, 2 * margin + core), np.int16)  # 0 where a context has no byte
    for row, at, context in zip(table, begin.tolist(), contexts):
        row[at:at + len(context)] = np.frombuffer(context, np.uint8)
        row[at:at + len(context)] += 1
    table = np.ascontiguousarray(table.T)
    repeated = np.zeros((margin + 1, n), bool)
    order = np.arange(n)
    common = np.zeros(n + 1, np.int64)  # prefix that each suffix shares with the one before it in the order
    same_group = np.r_[False, groups[1:] == groups[:-1]]
    column = len(table)
    while column:
        column -= 1
        if column == margin + core - 1:  # all contexts of a group share their core
            common[:n] = np.where(same_group, common[:n] + core, 0)
            column = margin
        else:
            symbol = table[column][order]
            key = groups * 512 + symbol
            if (key[1:] < key[:-1]).any():
                place = np.argsort(key, kind="stable")
                least = np.minimum.reduceat(common, np.column_stack([place[:-1] + 1, place[1:] + 1]).ravel())[::2]
                common[1:n] = np.where(place[:-1] < place[1:], least, 0)
                order, key, symbol = order[place], key[place], symbol[place]
            common[1:n] = np.where((key[1:] == key[:-1]) & (symbol[1:] > 0), common[1:n] + 1, 0)
        if column <= margin:
            long_enough = common >= length
            repeated[column, order] = long_enough[:-1] | long_enough[1:]
    return repeated.T


def _sorted_contexts(found: DataFrame, length: int) -> DataFrame:
    """Repeated passages among the contexts of each core, as ranges of their starts."""
    fields = "key long, open boolean, size int, before int, text_key long, n_bytes int, first int, context binary"
    names = [f.split()[0] for f in fields.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        seen = set()  # copies of a text hold the same contexts; the first of this task will do
        for batch in few_rows(batches):
            for text_key, n_bytes, text, contexts in zip(*(c.to_pylist() for c in batch.columns)):
                if (text_key, n_bytes) in seen:
                    continue
                if len(seen) < 100_000:
                    seen.add((text_key, n_bytes))
                rows = [(c["key"], c["open"], c["size"], c["core"] - c["first"], text_key, n_bytes, c["first"],
                         text[c["first"]:c["last"] + length]) for c in contexts]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    def spans(rows: pa.Table) -> pa.RecordBatch:
        columns = {n: rows.column(n).to_numpy() for n in names if n != "context"}
        core = int(columns["size"][0])
        groups = np.cumsum(np.r_[0, columns["key"][1:] != columns["key"][:-1]])
        starts = repeated_starts(groups, rows.column("context").to_pylist(), columns["before"], length, core)
        starts &= columns["open"][:, None]
        edges = np.diff(np.pad(starts, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        shift = columns["first"][row] - (length - core - columns["before"][row])
        out = (columns["text_key"][row], columns["n_bytes"][row], begin + shift, end - 1 + shift)
        return pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(
            out, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))], names=("text_key", "n_bytes", "first", "last"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            waiting = pa.concat_tables([waiting, pa.Table.from_batches([batch])]) if waiting else pa.Table.from_batches([batch])
            if len(waiting) >= CONTEXTS_AT_ONCE:
                size, key = waiting.column("size").to_numpy(), waiting.column("key").to_numpy()
                # Go as far as the last whole group; groups with cores of one length are sorted together.
                for begin, end in _stretches(size, key, whole=False):
                    yield spans(waiting.slice(begin, end - begin))
                    rest = end
                if len(key) and (key != key[0]).any():
                    waiting = waiting.slice(rest)
        if waiting and len(waiting):
            for begin, end in _stretches(waiting.column("size").to_numpy(), waiting.column("key").to_numpy(), whole=True):
                yield spans(waiting.slice(begin, end - begin))

    dealt = found.mapInArrow(cut, fields).repartition("size", "key").sortWithinPartitions("size", "key")
    return dealt.mapInArrow(run, "text_key long, n_bytes int, first int, last int")


def _stretches(size: np.ndarray, key: np.ndarray, whole: bool) -> list[tuple[int, int]]:
    """Ranges of rows with one core length; the last group is left out unless it is ``whole``."""
    end = len(key)
    if not whole:
        other = np.flatnonzero((key != key[-1]) | (size != size[-1]))
        end = int(other[-1]) + 1 if len(other) else 0
    borders = [0, *(np.flatnonzero(np.diff(size[:end])) + 1).tolist(), end]
    return [(a, b) for a, b in zip(borders, borders[1:]) if a < b]


def _repeated(texts: DataFrame, length: int) -> DataFrame:
    """Ranges ``first`` to ``last`` of starts, by text; repeated passages cover all bytes of the passages there."""
    # What is counted by core is cut off with a checkpoint before it is joined: only then can a join split the rows
    # of a core that very many texts share.
    spark = texts.sparkSession
    rows, spans = _all_contexts(texts, length), []
    while True:
        path = fresh_output(spark, "passage-contexts")
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
        cores = (rows.groupBy("key").agg(F.sum("times").alias("total"), F.min("context").alias("a"), F.max("context").alias("b"))
                 .where("total > 1").select("key", (F.col("a") != F.col("b")).alias("mixed")).checkpoint())
        path = fresh_output(spark, "passage-repeats")
        rows.join(cores, "key").write.parquet(path)
        shared = spark.read.parquet(path)
        starts = (*TEXT, "first", (F.col("last") + F.col("more")).alias("last"))
        spans.append(shared.where("not mixed").select(*starts))
        mixed = shared.where("mixed")
        # Rows of one context are equal but for their place, and `first` takes all values from one row.
        counted = mixed.groupBy("key", "context").agg(F.sum("times").alias("n"), *[
            F.first(c).alias(c) for c in (*TEXT, "core", "size", "first", "last")]).checkpoint()
        spans.append(mixed.join(counted.where("n > 1").select("key", "context"), ["key", "context"]).select(*starts))
        groups = counted.groupBy("key").agg(F.count("n").alias("contexts"), F.min("n").alias("least"))
        groups = groups.where("least = 1").checkpoint()
        undecided = counted.withColumn("open", F.col("n") == 1).join(groups, "key").checkpoint()
        spans.append(_sorted_contexts(_with_texts(texts, undecided.where(F.col("contexts") <= MOST_CONTEXTS)), length))
        crowded = undecided.where(F.col("contexts") > MOST_CONTEXTS)
        if crowded.isEmpty():
            break
        rows = _narrowed(_with_texts(texts, crowded), length)
    found = spans[0]
    for more in spans[1:]:
        found = found.union(more)
    return found.distinct()


def remove_repeated(docs: DataFrame, length: int = 400) -> DataFrame:
    """Documents without any byte of a ``length``-byte string that starts at more than one place in all of them.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``spans`` (array of removed
    ``start`` and ``length``, in order, apart from each other) and ``kept``,
    the other bytes; a span may begin or end within a character.  Strings may
    overlap and are judged on the input.  Null and empty texts have no spans.
    Repeated rows repeat their texts, so from ``length`` bytes on nothing is
    left of them.  Texts of any length are read whole.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"),
                        F.octet_length(text).alias("n_bytes"), text.cast("binary").alias("text"))
    starts = _repeated(texts, length).groupBy(*TEXT).agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            ids, sizes, kept, removed = batch.column(0), batch.column(1).cast(pa.int64()), [], []
            for text, found in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                merged, parts, at = [], [], 0
                for first, last in sorted((s["first"], s["last"] + length) for s in found or ()):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], last)
                    else:
                        merged.append([first, last])
                for first, last in merged:
                    parts.append(text[at:first])
                    at = last
                kept.append(b"".join(parts) + text[at:])
                removed.append([(first, last - first) for first, last in merged])
            yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(removed, spans), pa.array(kept, pa.binary())],
                                             names=("doc_id", "n_bytes", "spans", "kept"))

    return texts.join(starts, list(TEXT), "left").select("doc_id", "n_bytes", "text", "starts").mapInArrow(
        run, "doc_id long, n_bytes long, spans array<struct<start: bigint, length: bigint>>, kept binary")
