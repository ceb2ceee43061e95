"""Near-duplicate documents: an exact Jaccard join on word shingles.

Documents with the same set of shingles (so the same prefix and size) form one
group and are compared as one.  Two similar sets share a shingle among the
first of each, in any order that both follow; the order here puts shingles
found in many groups last, since they say little.

1. Groups meet at the shingles in the lowest third of the hash range.  Short
   lists give candidate pairs with the number of shingles they share, which
   bounds the overlap that the rest can add, so few pairs are left to verify.
2. Groups with too few rare shingles in that range (short documents, or parts
   of large families of copies) meet again over all their shingles.
3. Groups still made of frequent shingles belong to large families of copies.
   Members of one size whose rarest shingles are the same form one prefix
   group, and prefix groups that share such a shingle are one family.  Each
   member is first compared with the most typical ones it may be similar to,
   which joins most of a family in one pass.  Only those left out are compared
   with all others, block by block, and each task returns only links that join
   something new, never all pairs.

Every link is verified on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from weathervane.llm.chunks import Recent
from weathervane.llm.components import MOST_BROADCAST_ROWS, connected_components
from weathervane.llm.workers import few_rows, kept_in_worker, map_texts
from weathervane.sources.tables import ensure_checkpoint_dir, fresh_output

SHINGLE_WORDS = 5
FREQUENT = 16  # a shingle in more groups than this is frequent
DOCUMENT, SHINGLE, IN_RANGE, FREQUENT_SHINGLES, PAIR = range(5)
BLOCK, BLOCK_SHINGLES = 512, 250_000  # most texts and shingles of a block, on average
SHARES = 16
DOCUMENTS_AT_ONCE, PAIRS_AT_ONCE = 2_000, 400_000  # what a worker holds as arrays before it passes them on
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles (ASCII capitals made small).

    Fewer words are one shingle; without words the set is empty.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hash_of = kept_in_worker("word_hashes", lambda: Recent(xxhash.xxh3_64_intdigest, 50_000)).__getitem__
    h = np.fromiter(map(hash_of, words), np.uint64, len(words))
    n = len(h) - SHINGLE_WORDS + 1
    mixed = h[:n].copy()
    for k in range(1, SHINGLE_WORDS):
        mixed ^= mixed >> np.uint64(31)
        mixed *= MIX
        mixed += h[k:n + k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX
    mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


def group_of(shingles: np.ndarray) -> int:
    """Identity of a set: documents with equal sets are one group."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def prefix_length(n: Column | int):
    """So many of the first shingles of a set must hold one that a similar set has among its own first."""
    return n // 4 + 1 if isinstance(n, int) else F.floor(n / 4) + 1


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal values in a sorted array."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return starts, np.diff(np.r_[starts, len(keys)])


def _shingle_rows(docs: DataFrame, share: float) -> DataFrame:
    """A row per document, and one per group and shingle in the lowest ``share`` of the hash range.

    What a batch shows to be frequent is counted on the spot; only enough rows
    for the shingle to be known as frequent elsewhere are passed on.
    """
    schema = pa.schema([("kind", pa.int8()), ("token", pa.int64()), ("a", pa.int64()), ("n", pa.int32()),
                        ("value", pa.int64())])
    limit = np.uint64(min(share * 2.0 ** 64, 2 ** 64 - 2048))

    def table(kind, token, a, n, value):
        arrays = [np.full(len(a), kind, np.int8), token, a, n, value]
        return pa.RecordBatch.from_arrays([pa.array(x, f.type, from_pandas=False) for x, f in zip(arrays, schema)],
                                          schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, DOCUMENTS_AT_ONCE):
            ids, groups, sizes, found = [], [], [], {}
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                shingles = shingle_set(text)
                group = group_of(shingles)
                low = shingles[:np.searchsorted(shingles, limit)]
                found.setdefault(group, (low, len(shingles)))
                ids.append(doc_id), groups.append(group), sizes.append(len(shingles))
            spread = np.array([hash((g, i)) for i, g in enumerate(groups)], np.int64)
            yield table(DOCUMENT, spread, np.array(groups, np.int64), np.array(sizes, np.int32), ids)
            lows = [low for low, _ in found.values()]
            lengths = np.array([len(low) for low in lows], np.int64)
            members = np.array(list(found), np.int64)
            yield table(IN_RANGE, members, members, np.zeros(len(members), np.int32), lengths)
            tokens = np.concatenate(lows).view(np.int64)
            owners = np.repeat(members, lengths)
            n = np.repeat(np.array([size for _, size in found.values()], np.int32), lengths)
            order = np.argsort(tokens, kind="stable")
            tokens, owners, n = tokens[order], owners[order], n[order]
            starts, runs = _runs(tokens)
            place = np.arange(len(tokens)) - np.repeat(starts, runs)
            passed = place <= FREQUENT
            yield table(SHINGLE, tokens[passed], owners[passed], n[passed], np.zeros(passed.sum(), np.int64))
            often, times = np.unique(owners[~passed], return_counts=True)
            yield table(FREQUENT_SHINGLES, often, often, np.zeros(len(often), np.int32), times)

    return docs.select("doc_id", "text").mapInArrow(
        run, "kind byte, token long, a long, n int, value long")


def _meet(docs: DataFrame, share: float) -> DataFrame:
    """Bring groups together at their shingles.

    Rows by ``kind``: documents (group ``a``, size ``n``, id ``value``), the
    numbers (``value``) of a group's shingles in range and of the frequent ones
    among them, and pairs ``a``, ``b`` with the number of rare ones they share.
    """
    schema = pa.schema([("kind", pa.int8()), ("a", pa.int64()), ("b", pa.int64()), ("n", pa.int32()),
                        ("m", pa.int32()), ("value", pa.int64())])

    def table(kind, a, b, n, m, value):
        arrays = [np.full(len(a), kind, np.int8), a, b, n, m, value]
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(arrays, schema)], schema=schema)

    def counted(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        pairs = np.concatenate(parts)
        order = np.lexsort((pairs[:, 1], pairs[:, 0]))
        pairs = pairs[order]
        starts = np.flatnonzero(np.r_[True, (pairs[1:, :2] != pairs[:-1, :2]).any(axis=1)])
        times = np.diff(np.r_[starts, len(pairs)])
        one = pairs[starts]
        yield table(PAIR, one[:, 0], one[:, 1], one[:, 2].astype(np.int32), one[:, 3].astype(np.int32), times)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: list[np.ndarray] = []
        kept = [np.empty(0, t) for t in (np.int64, np.int64, np.int32)]  # the shingle that may go on
        known_frequent = None
        batches = iter(batches)
        last = False
        while not last:
            batch = next(batches, None)
            last = batch is None
            if batch is not None:
                kind = batch.column(0).to_numpy()
                for k in (DOCUMENT, IN_RANGE, FREQUENT_SHINGLES):
                    rows = batch.filter(pa.array(kind == k))
                    if rows.num_rows:
                        empty = pa.nulls(rows.num_rows)
                        yield pa.RecordBatch.from_arrays(
                            [rows.column(0), rows.column(2), empty.cast(pa.int64()), rows.column(3),
                             empty.cast(pa.int32()), rows.column(4)], schema=schema)
                here = batch.filter(pa.array(kind == SHINGLE))
                kept = [np.concatenate([old, here.column(i).to_numpy()]) for old, i in zip(kept, (1, 2, 3))]
            tokens, owners, n = kept
            if not len(tokens):
                continue
            end = len(tokens) if last else int(np.searchsorted(tokens, tokens[-1]))
            if end == 0 and len(tokens) > 100_000:
                known_frequent, end = tokens[0], len(tokens)
            kept = [x[end:] for x in kept]
            # The same group may come from several tasks.
            order = np.lexsort((owners[:end], tokens[:end]))
            tokens, owners, n = tokens[order], owners[order], n[order]
            new = np.r_[True, (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])][:len(tokens)]
            tokens, owners, n = tokens[new], owners[new], n[new]
            starts, runs = _runs(tokens)
            frequent = runs > FREQUENT
            if known_frequent is not None:
                frequent |= tokens[starts] == known_frequent
            often, times = np.unique(owners[np.repeat(frequent, runs)], return_counts=True)
            if len(often):
                yield table(FREQUENT_SHINGLES, often, often, np.zeros(len(often), np.int32),
                            np.zeros(len(often), np.int32), times)
            for length in range(2, FREQUENT + 1):
                at = starts[(runs == length) & ~frequent]
                for i, j in zip(*np.triu_indices(length, 1)) if len(at) else ():
                    x, y = at + i, at + j  # groups are in ascending order within a list
                    close = 4 * np.minimum(n[x], n[y]) >= 3 * np.maximum(n[x], n[y])
                    x, y = x[close], y[close]
                    if len(x):
                        pairs.append(np.column_stack([owners[x], owners[y], n[x], n[y]]))
            if sum(map(len, pairs)) > PAIRS_AT_ONCE:
                yield from counted(pairs)
                pairs = []
        if pairs:
            yield from counted(pairs)

    return (_shingle_rows(docs, share).repartition("token").sortWithinPartitions("token")
            .mapInArrow(run, "kind byte, a long, b long, n int, m int, value long").checkpoint())


def _groups(met: DataFrame) -> DataFrame:
    """Per group its size, smallest document id, shingles in range, and at most how many of those are frequent."""
    of = lambda kind, column="value": F.when(F.col("kind") == kind, F.col(column))
    return met.where(F.col("kind") != PAIR).groupBy("a").agg(
        F.max(of(DOCUMENT, "n")).alias("n"), F.min(of(DOCUMENT)).alias("doc_id"),
        F.max(of(IN_RANGE)).alias("in_range"), F.coalesce(F.sum(of(FREQUENT_SHINGLES)), F.lit(0)).alias("frequent"))


def _likely_pairs(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that may still be similar if they share every shingle they weren't compared on.

    ``doc_a`` and ``doc_b`` are the ids of a document of each.
    """
    pairs = met.where(F.col("kind") == PAIR).groupBy("a", "b").agg(F.sum("value").alias("shared"))
    sizes = groups.select("a", "n", (F.col("n") - F.col("in_range")).alias("beyond"), "frequent", F.col("doc_id").alias("doc_a"))
    other = sizes.toDF("b", "m", "beyond_b", "frequent_b", "doc_b")
    most = F.col("shared") + F.least("frequent", "frequent_b") + F.least("beyond", "beyond_b")
    # 75 % of the union is 3/7 of both sizes together.
    return (pairs.join(sizes, "a").join(other, "b").where(7 * most >= 3 * (F.col("n") + F.col("m")))
            .select("a", "b", "doc_a", "doc_b"))


def _unsettled(groups: DataFrame) -> DataFrame:
    """Groups whose first shingles aren't all rare, so that a similar group may not have been met."""
    return groups.where((F.col("n") > 0) & (F.col("in_range") - F.col("frequent") < prefix_length(F.col("n"))))


def _documents_of(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One document of each group, by its id."""
    return docs.select("doc_id", "text").join(_broadcast_if_small(groups.select("doc_id")), "doc_id", "left_semi")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least 0.75."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= 75 * (len(both) - common)


def verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of groups that are similar, by their whole shingle sets."""
    pairs = pairs.checkpoint()
    members = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct()
    texts = map_texts(_documents_of(docs, members), "a long, text string",
                      lambda: lambda doc_id, text: [(group_of(shingle_set(text)), text)]).dropDuplicates(["a"])

    return _similar_pairs(pairs.join(texts, "a").join(texts.toDF("b", "other"), "b"))


def _similar_pairs(both: DataFrame) -> DataFrame:
    """Those rows of ``a``, ``b`` whose texts ``text`` and ``other`` are similar."""
    def rows():
        sets = Recent(shingle_set, 8)
        sets_of = lambda text: sets[text] if len(text) < 100_000 else shingle_set(text)
        return lambda a, b, text, other: [(a, b)] if similar(sets_of(text), sets_of(other)) else []

    return map_texts(both, "a long, b long", rows, ("a", "b", "text", "other"))


def _prefix_groups(texts: DataFrame) -> DataFrame:
    """Per text ``a`` its size ``n``, ``prefix``, ``prefix_group`` and how ``common`` its shingles are.

    The prefix is what other texts share of the rarest quarter of its shingles;
    texts of one size with the same prefix are one group.  ``texts`` has one
    text of each set: repeats would take several places in the quarter.
    """
    shingles = map_texts(texts, "token long, a long, n int", lambda: lambda a, text: [
        (t, a, len(s)) for s in [shingle_set(text)] for t in s.view(np.int64).tolist()], ("a", "text")).checkpoint()
    rarity = shingles.groupBy("token").agg(F.count("a").alias("groups"))
    own = Window.partitionBy("a")
    return (shingles.join(rarity, "token").withColumn("place", F.row_number().over(own.orderBy("groups", "token")))
            .withColumn("common", F.avg("groups").over(own))
            .where((F.col("place") <= prefix_length(F.col("n"))) & (F.col("groups") > 1))
            .groupBy("a", "n", "common").agg(F.sort_array(F.collect_list("token")).alias("prefix"))
            .withColumn("prefix_group", F.xxhash64("n", "prefix")).checkpoint())


def _families(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``family`` of each prefix group that meets others, and the ``leader`` texts of all groups.

    Leaders are the most typical texts that those of a group may be similar to.
    """
    groups = members.groupBy("prefix_group").agg(
        F.max(F.struct("common", "a")).alias("typical"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    # Sizes within a third of each other have one of two neighbouring bands in common.
    keys = groups.select("prefix_group", "typical", _band().alias("band"), F.explode("prefix").alias("token")).select(
        "prefix_group", "typical",
        F.explode(F.array(F.xxhash64("token", "band"), F.xxhash64("token", F.col("band") + 1))).alias("key")).checkpoint()
    at_key = keys.groupBy("key").agg(F.min("prefix_group").alias("hub"), F.max("typical").alias("leader"))
    met = keys.join(at_key, "key").select(
        "prefix_group", "hub", F.explode(F.array("leader.a", "typical.a")).alias("leader")).distinct().checkpoint()
    joined = connected_components(met.select(F.col("prefix_group").alias("a"), F.col("hub").alias("b")))
    return joined.toDF("prefix_group", "family"), met.select("prefix_group", "leader").distinct()


def _band() -> Column:
    return F.floor(F.log("n") / F.log(F.lit(4 / 3)))


def _family_links(docs: DataFrame) -> DataFrame:
    """Links that connect the similar ones among groups that share even their rarest shingles with many others."""
    texts = map_texts(docs, "a long, text string", lambda: lambda _, text: [(group_of(shingle_set(text)), text)])
    texts = texts.dropDuplicates(["a"]).checkpoint()
    members = _prefix_groups(texts)
    families, leaders = _families(members)

    # A leader may have a large part of all rows as its partners, so its text goes to several places.
    share = F.pmod(F.xxhash64("a"), F.lit(SHARES)).cast("int")
    stars = (members.select("a", "prefix_group").join(leaders, "prefix_group").where("a <> leader")
             .select("a", F.col("leader").alias("b"), share.alias("share")).distinct())
    other = texts.join(leaders.select(F.col("leader").alias("a")).distinct(), "a").select(
        F.col("a").alias("b"), F.col("text").alias("other"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    links = _similar_pairs(stars.join(texts, "a").join(other, ["b", "share"])).checkpoint()

    joined = connected_components(links).withColumnRenamed("node", "a")
    placed = (members.select("a", "n", _band().alias("band"), "prefix_group").join(families, "prefix_group", "left")
              .withColumn("family", F.coalesce("family", "prefix_group"))
              .join(joined, "a", "left").withColumn("component", F.coalesce("component", "a"))
              .drop("prefix_group").checkpoint())
    return links.union(_links_of_the_rest(placed, texts))


def _links_of_the_rest(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between members of a family that are in different components, as far as they join something new.

    One of two such members is outside the family's largest component.  Those
    outside are cut into blocks, as are all others, and blocks of near sizes
    meet in a task of their own.
    """
    sizes = placed.groupBy("family", "component").agg(F.count("a").alias("members"))
    largest = sizes.groupBy("family").agg(F.max(F.struct("members", "component")).alias("largest"),
                                          F.count("component").alias("components")).where("components > 1").checkpoint()
    open_ones = (placed.join(_broadcast_if_small(largest), "family")
                 .withColumn("outside", F.col("component") != F.col("largest.component"))
                 .select("a", "n", "band", "family", "component", "outside").checkpoint())
    cell = ["family", "band", "outside"]
    counts = open_ones.groupBy(*cell).agg(
        F.ceil(F.greatest(F.count("a") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).alias("blocks")).checkpoint()
    blocks = counts.select(*cell, F.explode(F.sequence(F.lit(1).cast("long"), "blocks")).alias("number"))
    blocks = blocks.select("family", "band", F.struct("outside", "band", "number").alias("block"))
    others = blocks.toDF("family", "other_band", "other")
    meetings = (blocks.where("block.outside").join(others, "family").where("abs(band - other_band) <= 1")
                .where("not other.outside or block <= other")
                .select("family", F.struct("block", "other").alias("meeting"),
                        F.explode(F.array_distinct(F.array("block", "other"))).alias("block")))
    number = F.pmod(F.xxhash64("a"), F.col("blocks")) + 1
    return (open_ones.join(_broadcast_if_small(counts), cell)
            .withColumn("block", F.struct("outside", "band", number.alias("number")))
            .join(meetings, ["family", "block"]).join(texts, "a")
            .select("family", "meeting", "a", "component", "outside", "text")
            .groupBy("family", "meeting").applyInPandas(_joining_links, "a long, b long"))


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= MOST_BROADCAST_ROWS else table


def _joining_links(members: pd.DataFrame) -> pd.DataFrame:
    """Similarity links from sets that are ``outside`` to any, as far as they join two components."""
    names = members["a"].to_numpy()
    sets = [shingle_set(text) for text in members["text"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    inside = np.zeros(codes.max() + 1, bool)
    component = members["component"].to_numpy().copy()
    links = []
    for i in np.flatnonzero(members["outside"].to_numpy()):
        own = codes[starts[i]:starts[i] + sizes[i]]
        inside[own] = True
        common = np.add.reduceat(inside[codes], starts, dtype=np.int64)
        inside[own] = False
        for j in np.flatnonzero(100 * common >= 75 * (sizes + sizes[i] - common)):
            if component[j] != component[i]:
                component[component == component[j]] = component[i]
                links.append((names[i], names[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def similar_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents with their group, the groups, and links that connect all similar groups."""
    ensure_checkpoint_dir(docs.sparkSession)
    met = _meet(docs, 1 / 3)
    groups = _groups(met).checkpoint()
    links = verified(docs, _likely_pairs(met, groups)).checkpoint()
    rest = _unsettled(groups).checkpoint()
    if not rest.isEmpty():
        few = _documents_of(docs, rest)
        again = _meet(few, 1.0)
        regrouped = _groups(again).checkpoint()
        links = links.union(verified(few, _likely_pairs(again, regrouped))).checkpoint()
        families = _unsettled(regrouped).checkpoint()
        if not families.isEmpty():
            links = links.union(_family_links(_documents_of(docs, families))).checkpoint()
    members = met.where(F.col("kind") == DOCUMENT).select(F.col("value").alias("doc_id"), "a", "n")
    return members, groups, links


def _with_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups with the ``component`` that links put them in, or else their own."""
    components = connected_components(links).withColumnRenamed("node", "a")
    return groups.join(components, "a", "left").withColumn("component", F.coalesce("component", "a"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents are linked from a Jaccard similarity of 0.75 of their
    five-word shingles.  Documents without words, null texts among them, are
    linked with nothing and have their own id.  Repeated rows stay, in one
    component; a row without id gets that of its equals, or null.
    """
    members, groups, links = similar_groups(docs)
    smallest = _with_components(groups, links)
    ids = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_group = smallest.where("n > 0").select("a", "component").join(ids, "component").select("a", "component_id")
    return members.join(of_group, "a", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each component that :func:`near_duplicates` links.

    That is the row with the smallest id, or one of them if the id is repeated;
    rows without id come last.  Every row without words stays.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = max(docs.columns, key=len) + "_row"  # longer than any column, so none has this name
    path = fresh_output(docs.sparkSession, "keyed-documents")  # written, so that later reads find the same numbers
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    keyed = docs.sparkSession.read.parquet(path)
    members, groups, links = similar_groups(keyed.select(F.col(key).alias("doc_id"), "text"))
    component_of = _with_components(groups, links).select("a", "component")
    linked = members.where("n > 0").join(component_of, "a").select(F.col("doc_id").alias(key), "component")
    linked = linked.join(keyed.select(key, "doc_id"), key).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", key))
    kept = linked.groupBy("component").agg(first.alias("first")).select(F.col("first")[key].alias(key))
    copies = linked.select(key).join(kept, key, "left_anti").checkpoint()
    return keyed.join(_broadcast_if_small(copies), key, "left_anti").select(docs.columns)
