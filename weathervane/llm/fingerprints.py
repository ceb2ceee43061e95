"""Bottom-k fingerprints: the k smallest hashes of a text's word shingles.

The smallest hashes of two texts together are a random sample of all their
shingles, and the share of that sample which both have estimates how much the
texts resemble each other.  Fingerprints of parts merge into that of the
whole.  Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
ROWS_PER_BUCKET = 1_000
MOST_BUCKETS = 4_000
SHARES = 64  # in which the hashes of a large group are merged first


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The ``k`` smallest distinct hashes of the text's five-word shingles, ascending.

    A text of fewer words is one shingle; without words, or null, the sketch
    is empty.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x09-\x0D ]+"), "")

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - SHINGLE_WORDS + 1)
        full = F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + (j - 1)) for j in range(SHINGLE_WORDS))))
        return (F.when(F.size(w) >= SHINGLE_WORDS, full)
                .when(F.size(w) > 0, F.array(F.xxhash64(w)))
                .otherwise(F.array().cast("array<long>")))

    return F.slice(F.sort_array(F.array_distinct(_let(words, shingles))), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of two sketched sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two texts without words are alike."""
    return _let(merged(a, b, k), lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else from the k-th smallest hash."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has, 0 to 1; an empty ``a`` is contained."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as a string: base64 of its hashes, eight bytes each."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def sketch_groups(sketched: DataFrame, by: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One merged sketch per value of ``by``, from rows with a ``sketch``.

    Rows of a group are first merged in many shares, each of which passes on
    its ``k`` smallest hashes, so a group may hold any share of the rows.
    """
    hashes = sketched.select(by, F.explode("sketch").alias("hash")).distinct()

    def smallest(of: DataFrame, *keys: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
        return of.withColumn("place", place).where(F.col("place") <= k)

    shares = smallest(hashes.withColumn("share", F.pmod("hash", F.lit(SHARES))), by, "share")
    return smallest(shares, by).groupBy(by).agg(F.sort_array(F.collect_list("hash")).alias("sketch"))


def fingerprint_edits(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint every document, and an edited text made from it and the next document.

    The edited text has the last half of its characters replaced by the first
    as many of the document with the next id (after the last: the first).
    ``near_edited`` and ``near_next`` are the estimated resemblances to the
    edited text and to the next document.  Null texts are empty; rows with one
    id follow each other in the order of their texts.

    Documents meet in buckets of neighbouring ids, which is the one shuffle of
    texts; the last of a bucket finds its neighbour through a small table.
    Quantiles of the ids bound the buckets, however the ids are spread.
    """
    docs = docs.select("doc_id", "text").withColumn("bucket", _bucket(docs))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "bucket")
    in_order = Window.partitionBy("bucket").orderBy("doc_id", "text")
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    edits = (rows.withColumn("next_text", F.lead("text").over(in_order))
             .join(_first_of_next_bucket(docs, k), "bucket", "left")
             .withColumn("next_text", F.coalesce("next_text", "border_text", F.lit("")))
             .select("bucket", "doc_id", "text", "border_sketch", edited.alias("edited_text")))
    sketched = (edits.withColumn("own", sketch(F.col("text"), k)).withColumn("edited", sketch(F.col("edited_text"), k))
                .withColumn("next", F.coalesce(F.lead("own").over(in_order), "border_sketch")))
    return sketched.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("edited"), k).alias("near_edited"),
        resemblance(F.col("own"), F.col("next"), k).alias("near_next"),
        distinct_shingles(F.col("own"), k).alias("n_shingles"))


def _bucket(docs: DataFrame) -> Column:
    """Number of the bucket that an id lies in: buckets hold about as many rows each, those without id lie in the first."""
    n = docs.select(F.count("doc_id")).first()[0]
    buckets = min(MOST_BUCKETS, n // ROWS_PER_BUCKET + 1)
    if buckets == 1:
        return F.lit(0)
    shares = F.array(*(F.lit(i / buckets) for i in range(1, buckets)))
    bounds = docs.select(F.array_distinct(F.percentile_approx("doc_id", shares, 10 * buckets))).first()[0]
    return F.coalesce(F.size(F.filter(F.lit(bounds), lambda bound: bound <= F.col("doc_id"))), F.lit(0))


def _first_of_next_bucket(docs: DataFrame, k: int) -> DataFrame:
    """Per bucket the text that follows its last document, with its sketch."""
    without_id = F.count_if(F.col("doc_id").isNull()) > 0  # null comes first
    first_ids = docs.groupBy("bucket").agg(F.when(~without_id, F.min("doc_id")).alias("first_id"))
    text = F.coalesce("text", F.lit(""))
    firsts = (docs.join(F.broadcast(first_ids), "bucket")  # a row per bucket
              .where(F.col("doc_id").eqNullSafe(F.col("first_id")))
              .groupBy("bucket").agg(F.min(text).alias("border_text")))
    in_order = Window.orderBy("bucket")  # at most MOST_BUCKETS rows
    return (firsts.withColumn("border_text", F.coalesce(F.lead("border_text").over(in_order),
                                                        F.first("border_text").over(in_order)))
            .withColumn("border_sketch", sketch(F.col("border_text"), k)))
