"""Near-duplicate documents by MinHash.

A document's set holds the hashes of its distinct word shingles.  One
permutation hashing splits the range of hashes into bins and keeps the smallest
hash of each; an empty bin borrows from a filled one, chosen by an order of its
own (optimal densification).  The bins make bands, and sets that agree in a band
share a bucket, which sets of the wanted similarity miss with a chance of one in
a hundred million.

A bucket makes not all pairs but a star: each member is compared with one hub, on
the full sets.  (Where only a few lie outside a bucket's largest group, each of them is a hub.)  The hub is a set that
shares most buckets with others, so the original of many near copies is found
before its copies; buckets whose members meet elsewhere too have one hub in common.  Two members that both link with the hub are in one group.  A
member that doesn't may still link with another one, but only if the two differ
from the hub in the same shingle; so members with a differing shingle in common
make new buckets, until every bucket is in one group or has been compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlytics.llm.components import connected_components
from custlytics.llm.frames import broadcast_if_small, read_text_table, store

SHINGLE_WORDS = 5
MIN_PERCENT = 85
BANDS, BAND_BINS = 42, 6
BINS = BANDS * BAND_BINS
SEED = 42
#: Members outside a bucket's largest group, up to which each of them is a hub in
#: the first turn.  It doubles with each turn, so the turns are few.
FEW = 32

UPPER_TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


class WordHashes(dict):
    """Hash of each word seen so far."""

    MOST = 1 << 20

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) >= self.MOST:
            self.clear()
        self[word] = found = xxh64_intdigest(word, SEED)
        return found


@cache
def odd_factors(n: int) -> np.ndarray:
    return np.random.default_rng(SEED).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, shingle_words: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of the distinct shingles of a whole text, in order."""
    words = (text or b"").translate(UPPER_TO_LOWER).split()
    of_words = np.fromiter((hashes[word] for word in words), np.uint64, len(words))
    n = len(words) - shingle_words + 1
    factors = odd_factors(shingle_words)
    if n < 1:
        return np.array([(of_words * factors[: len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))])[: len(words)]
    found = np.zeros(n, np.uint64)
    for i, factor in enumerate(factors):
        found += of_words[i : i + n] * factor
    return np.unique(found)


@cache
def borrowing_ranks() -> np.ndarray:
    """Row by row, the order in which an empty bin tries the others."""
    rng = np.random.default_rng(SEED + 1)
    return rng.permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band for a set in ascending order; none for an empty set."""
    if not len(shingles):
        return np.empty(0, np.int64)
    bins = (shingles % np.uint64(BINS)).astype(np.int64)
    smallest = np.zeros(BINS, np.uint64)
    smallest[bins[::-1]] = shingles[::-1]
    filled = np.zeros(BINS, dtype=bool)
    filled[bins] = True
    if not filled.all():
        lenders = np.flatnonzero(filled)
        chosen = lenders[borrowing_ranks()[~filled][:, lenders].argmin(axis=1)]
        smallest[~filled] = smallest[chosen]
    mixed = smallest.reshape(BANDS, BAND_BINS) * odd_factors(BAND_BINS)
    return (mixed.sum(axis=1, dtype=np.uint64) + odd_factors(BANDS)).view(np.int64)


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_id (equal for equal sets) and bands of each document."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        hashes = WordHashes()
        for batch in batches:
            sizes, ids, bands = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words, hashes)
                sizes.append(len(shingles))
                ids.append(xxh64_intdigest(shingles.tobytes(), SEED))
                bands.append(band_keys(shingles))
            columns = [pa.array(sizes, pa.int64()), pa.array(np.array(ids, np.uint64).view(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), *columns, pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "set_id", "bands"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash long, n_shingles long, set_id long, bands array<long>"
    return as_bytes(docs).mapInArrow(sketched, schema)


def as_bytes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))


def full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """set_id and shingles of the sets in ``wanted`` (set_id, first), made again
    from the text of the document that ``first`` (doc_id, text_hash) names."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            shingles = [shingle_set(t.as_py(), shingle_words, hashes).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), pa.array(shingles, pa.list_(pa.int64()))], ["set_id", "shingles"]
            )

    texts = as_bytes(docs)
    wanted = broadcast_if_small(store(wanted))
    is_first = (texts["text_hash"] == wanted["first.text_hash"]) & texts["doc_id"].eqNullSafe(wanted["first.doc_id"])
    found = texts.join(wanted, is_first).select("set_id", "text")
    return store(found.mapInArrow(made, "set_id long, shingles array<long>").dropDuplicates(["set_id"]))


def ranked(members: DataFrame) -> DataFrame:
    """``members`` (bucket, set_id) with a rank for each set, unlike any other's:
    how many others it shares buckets with, then its id."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    shared = members.join(sizes, "bucket").groupBy("set_id").agg(F.sum("size").alias("shared"))
    return members.join(shared.select("set_id", F.struct("shared", "set_id").alias("rank")), "set_id")


def with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (hub, set_id) with both sets of shingles."""
    of_hub = sets.select(F.col("set_id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    return pairs.join(of_hub, "hub").join(sets, "set_id")


def sets_named(sets: DataFrame, stars: DataFrame) -> DataFrame:
    """Those of ``sets`` that ``stars`` (hub, set_id) name."""
    named = stars.select("set_id").union(stars.select("hub")).distinct()
    return sets.join(broadcast_if_small(store(named)), "set_id", "left_semi")


def similar(one: Column, other: Column, min_percent: int) -> Column:
    both = F.size(F.array_intersect(one, other)).cast("long")
    return both * 100 >= (F.size(one) + F.size(other) - both) * min_percent


def components_of(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """set_id and root of all ``nodes``; those without a link are their own root."""
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    return nodes.join(roots, "set_id", "left").select("set_id", F.coalesce("root", "set_id").alias("root"))


def only_open(members: DataFrame) -> DataFrame:
    """The buckets of ``members`` (bucket, set_id, root) that several groups share,
    each choice of members once."""
    several = members.groupBy("bucket").agg(
        F.min("root").alias("low"),
        F.max("root").alias("high"),
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("set_id")).alias("content"),
    )
    once = several.where("low < high").groupBy("n", "content").agg(F.min("bucket").alias("bucket"))
    return members.join(once.select("bucket"), "bucket", "left_semi")


def differing_shingles(stars: DataFrame, min_percent: int) -> DataFrame:
    """New buckets for sets that were compared with one hub: a bucket holds those
    that differ from the hub in one shingle, which only one of the two has.

    Let a set lack a of the hub's h shingles and have b others, at a cost of
    100 a + P b for the wanted percentage P.  It is similar to the hub if the cost
    is (100 - P) h at most.  Two sets are similar if their costs add up to no more,
    less 100 + P for each shingle in which both differ from the hub.  The other
    set's cost is at least that of the shared shingles, so what a set's cost is
    above (100 - P) h must be made up by P for each shingle that both lack and 100
    for each that both add.  A set that is similar to the hub only looks for sets
    that aren't, so its whole cost must be made up by 100 + P for each.  Either way
    a set's commonest shingles may not be enough, and then a rarer one is shared too.
    """
    lacks, adds = F.array_except("hub_shingles", "shingles"), F.array_except("shingles", "hub_shingles")
    excess = F.col("cost") - F.size("hub_shingles") * (100 - min_percent)
    apart = (
        stars.select("hub", "set_id", "rank", "root", "hub_shingles", lacks.alias("lacks"), adds.alias("adds"))
        .withColumn("cost", F.size("lacks") * 100 + F.size("adds") * min_percent)
        .withColumn("excess", excess)
        .select("*", F.posexplode(F.concat("lacks", "adds")).alias("place", "shingle"))
        .withColumn("saves", F.when(F.col("place") < F.size("lacks"), min_percent).otherwise(100))
        .select("hub", "set_id", "rank", "root", "cost", "excess", "shingle", "saves")
    )
    # Shingles of one group only link nothing.
    counts = apart.groupBy("hub", "shingle").agg(
        F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    useful = apart.join(counts.where("low < high").select("hub", "shingle", "n"), ["hub", "shingle"])
    this_and_commoner = (
        Window.partitionBy("hub", "set_id")
        .orderBy(F.desc("n"), F.desc("shingle"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    made_up = F.when(F.col("excess") > 0, F.col("saved") >= F.col("excess")).otherwise(
        F.col("shared") * (100 + min_percent) > F.col("cost")
    )
    return (
        useful.withColumn("saved", F.sum("saves").over(this_and_commoner))
        .withColumn("shared", F.count("*").over(this_and_commoner))
        .where(made_up)
        .select(F.xxhash64("hub", "shingle").alias("bucket"), "set_id", "rank", "root")
    )


def with_common_hubs(members: DataFrame) -> DataFrame:
    """hub (a rank) and set_id, rank of the sets to compare with it, for ``members``
    (bucket, set_id, rank, first: the bucket's highest rank).

    Near copies of one text share many buckets, each with a first of its own.  So
    that a set isn't compared with all of these, a bucket takes the hub that most
    of its members meet in one bucket or another.
    """
    members = store(members)
    highest = members.groupBy("set_id").agg(F.max("first").alias("hub"))
    votes = members.join(highest, "set_id").groupBy("bucket", "hub").agg(F.count("*").alias("n"))
    chosen = store(votes.groupBy("bucket").agg(F.max(F.struct("n", "hub"))["hub"].alias("hub")))
    stars = members.join(broadcast_if_small(chosen), "bucket").where(F.col("rank") < F.col("hub"))
    return stars.select("hub", "set_id", "rank").distinct()


def similar_sets(members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """set_id and root (one per group) of all ``sets``; groups are linked by pairs
    of similar sets that share a bucket of ``members`` (bucket, set_id)."""
    links, most_hubs, nodes = None, FEW, sets.select("set_id")
    members = store(ranked(members).withColumn("root", F.col("set_id")))
    while True:
        parts = members.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.max("rank").alias("first"))
        hubs = parts.groupBy("bucket").agg(
            (F.sum("n") - F.max("n")).alias("outside"),
            F.max(F.struct("n", "root"))["root"].alias("main"),
            F.max("first").alias("first"),
        )
        inside = members.join(hubs, "bucket")
        few = inside.where(F.col("outside") <= most_hubs)
        outside = few.where("root != main").select("bucket", F.col("set_id").alias("hub"), F.col("root").alias("hub_root"))
        pairs = (
            few.select("bucket", "set_id", "root", "main")
            .join(outside, "bucket")
            .where("hub_root != root and (root = main or hub < set_id)")
            .select(F.least("hub", "set_id").alias("hub"), F.greatest("hub", "set_id").alias("set_id"))
        )
        # What one hub is compared with makes one bucket from now on.  All of it
        # ranks below the hub, so the hubs to come rank below the highest one of
        # this turn, and the turns end.
        many = inside.where(F.col("outside") > most_hubs).select("bucket", "set_id", "rank", "first")
        stars = store(with_common_hubs(many).withColumn("hub", F.col("hub.set_id")))
        pairs = with_sets(pairs.union(stars.select("hub", "set_id")).distinct(), sets)
        found = pairs.where(similar(F.col("hub_shingles"), F.col("shingles"), min_percent)).select("hub", "set_id")
        links = store((found if links is None else links.union(found)).toDF("a", "b"))
        roots = store(components_of(links, nodes))
        left = store(only_open(stars.withColumn("bucket", F.col("hub")).join(roots, "set_id")))
        if left.isEmpty():
            return roots
        most_hubs *= 2
        # Only these meet again: the others' shingles needn't be shuffled in each turn.
        sets = store(sets_named(sets, left))
        members = store(only_open(differing_shingles(with_sets(left, sets), min_percent)))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Group documents that share ``min_percent`` of their word shingles (of all
    that either has), over any number of steps.

    Reads doc_id and text; other columns may have any name.  Returns doc_id,
    n_shingles (size of the document's set) and component_id, the smallest doc_id
    of the group, one row per row of ``docs``.  A text of fewer words than a
    shingle is one shingle; null texts and texts without words have none and are
    a group each.  Rows that repeat are in one group; a null doc_id never names a
    group unless all of its ids are null; an empty table gives no rows.
    """
    sketches = store(sketch_documents(docs, shingle_words))
    with_words = sketches.where("n_shingles > 0")
    distinct = store(
        with_words.groupBy("set_id").agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct("doc_id", "text_hash")).alias("first"),
            F.first("bands").alias("bands"),
        )
    )
    banded = distinct.select("set_id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = store(banded.join(shared, "bucket").select("bucket", "set_id"))
    wanted = distinct.join(members.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "first")
    roots = similar_sets(members, full_sets(docs, wanted, shingle_words), min_percent)

    rooted = distinct.join(roots, "set_id", "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(groups, "root").select("set_id", "component_id")
    found = with_words.join(classes, "set_id").select("doc_id", "n_shingles", "component_id")
    return found.unionByName(
        sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of all documents, and whether each names its group."""
    found = near_duplicates(read_text_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
