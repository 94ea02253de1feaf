"""Finding benchmark passages in documents.

A benchmark item is cut into windows of consecutive words, and a window into
shingles of three.  A window can only occur in a document that has all of its
shingles, so the prefix that the join needs is its rarest one: documents are
joined on that shingle, the window is laid over the document at the matching
place, and the words under it are compared in full.

Shingles are ranked by how often they occur in all documents, which keeps the
candidates few even where every word is frequent.  Only benchmark data is ever
broadcast, in blocks of a fixed number of windows; more windows mean more blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlytics.llm.frames import checkpoint, let, lower_ascii, read_text_table, split_words

#: ASCII characters that separate words, listed one by one: Java matches a
#: list of characters several times faster than ranges.
SEPARATOR = "[" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
BLOCK_WINDOWS = 200_000


def pieces_of(text: Column) -> Column:
    """Lower-case words of ``text``, with an empty piece before a leading and
    after a trailing separator."""
    return F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATOR, -1)


def words_of(text: Column) -> Column:
    """Lower-case words of ``text``; none for null."""
    return split_words(lower_ascii(text), SEPARATOR)


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Every distinct window of ``length`` words with the items that have it.

    An item with fewer words is one window; an item without words has none.
    """
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (
        words.select("item_id", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), length).alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def shingles(words: Column, length: int) -> Column:
    """Hash of the ``length`` words from each word on; the last ones are shorter."""

    def hashed(every: Column) -> Column:
        following = lambda i: [F.get(every, i + k) for k in range(1, length)]
        return F.transform(every, lambda word, i: F.xxhash64(word, *following(i)))

    return let(words, hashed)


def shingle_ranks(docs: DataFrame, vocabulary: DataFrame, length: int) -> DataFrame:
    """How often each shingle of ``vocabulary`` occurs in all documents."""
    seen = (
        docs.select(F.explode(shingles(pieces_of(F.col("text")), length)).alias("shingle"))
        .join(F.broadcast(vocabulary), "shingle")
        .groupBy("shingle")
        .count()
    )
    return vocabulary.join(seen, "shingle", "left").na.fill(0, ["count"])


def with_rarest_shingle(docs: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Add to each window its rarest shingle and that shingle's place in it."""
    places = (
        windows.select(
            "window_id",
            F.size("window").alias("n"),
            F.posexplode(shingles(F.col("window"), length)).alias("place", "shingle"),
        )
        .where(F.col("place") + length <= F.col("n"))
        .drop("n")
    )
    ranks = shingle_ranks(docs, places.select("shingle").distinct(), length)
    rarest = (
        places.join(ranks, "shingle")
        .groupBy("window_id")
        .agg(F.min(F.struct("count", "shingle", "place")).alias("rarest"))
    )
    return windows.join(rarest, "window_id").select(
        "window_id", "window", "rarest.shingle", "rarest.place"
    )


def window_hits(docs: DataFrame, windows: DataFrame, shingle_words: int) -> DataFrame:
    """Where the windows occur: doc_id, text_hash, start, length, window_id.

    Shingles travel alone to the join; the document's text comes back only for
    candidates, from which the words under each window are cut and compared.
    """
    text_hash = F.xxhash64("text").alias("text_hash")

    def placed(hashes: Column) -> Column:
        place = lambda shingle, at: F.struct(
            shingle.alias("shingle"), at.alias("at"), F.size(hashes).alias("n")
        )
        return F.transform(hashes, place)

    # Unpacked from the expression itself: given a column, Spark would also test
    # whether it is empty, and compute it twice.
    places = docs.select("doc_id", text_hash, "text").select(
        "doc_id", "text_hash", F.inline(let(shingles(pieces_of(F.col("text")), shingle_words), placed))
    )
    start, length = F.col("at") - F.col("place"), F.size("window")
    candidates = (
        places.join(F.broadcast(windows), "shingle")
        .where((start >= 0) & (start + length <= F.col("n")))
        .groupBy(F.col("doc_id").alias("in_id"), F.col("text_hash").alias("in_hash"))
        .agg(
            F.collect_set(
                F.struct(start.alias("start"), length.alias("length"), "window_id")
            ).alias("candidates")
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("in_id")) & (F.col("text_hash") == F.col("in_hash"))
    laid = let(
        pieces_of(F.col("text")),
        lambda w: F.transform(
            "candidates",
            lambda c: F.struct(
                c.alias("at"), F.slice(w, c["start"] + 1, c["length"]).alias("under")
            ),
        ),
    )
    return (
        docs.select("doc_id", text_hash, "text")
        .join(candidates, same)
        .select("doc_id", "text_hash", F.explode(laid).alias("found"))
        .select("doc_id", "text_hash", "found.at.*", "found.under")
        .join(F.broadcast(windows.select("window_id", "window")), "window_id")
        .where("under = window")
        .select("doc_id", "text_hash", "start", "length", "window_id")
    )


def covered_words(hits: DataFrame) -> DataFrame:
    """Words inside any hit, per document; overlapping hits count once."""
    document = ["doc_id", "text_hash"]
    longest = hits.groupBy(*document, "start").agg(F.max("length").alias("length"))
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy(*document).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    return (
        longest.select(*document, F.greatest(end - reached, F.lit(0)).alias("new"))
        .groupBy(*document)
        .agg(F.sum("new").alias("n_hit"))
    )


def benchmark_overlap(
    docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS, block: int = BLOCK_WINDOWS
) -> DataFrame:
    """How much of each document is benchmark text.

    Reads doc_id and text of ``docs``, item_id and text of ``items``; returns
    doc_id, text_hash, n_hit (words inside an item's window) and items (sorted
    ids, as strings) for the documents that have any.  Null and empty texts
    have no words and no hits.  Rows that repeat both doc_id and text give one
    row; items that repeat count by id, and those without an id give hits alone.
    """
    windows = checkpoint(
        item_windows(items, length).withColumn("window_id", F.xxhash64("window"))
    )
    # Windows of fewer words than a shingle are shingles of their own length.
    shingle_words = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    found = []
    for n_words, n_windows in windows.groupBy(shingle_words).count().collect() or [(1, 1)]:
        n_blocks = -(-n_windows // block)
        for i in range(n_blocks):
            part = windows.where((shingle_words == n_words) & (F.pmod("window_id", F.lit(n_blocks)) == i))
            chosen = checkpoint(with_rarest_shingle(docs, part.drop("items"), n_words))
            found.append(window_hits(docs, chosen, n_words))
    hits = checkpoint(reduce(DataFrame.unionByName, found))
    # Many documents share a passage that many items have: items are listed once
    # for each choice of windows, not for each document.
    in_documents = checkpoint(
        hits.groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("window_id")).alias("window_ids"))
        .withColumn("choice", F.md5(F.array_join(F.col("window_ids").cast("array<string>"), ",")))
    )
    lists = (
        in_documents.groupBy("choice")
        .agg(F.any_value("window_ids").alias("window_ids"))
        .select("choice", F.explode("window_ids").alias("window_id"))
        .join(windows.select("window_id", F.explode("items").alias("item_id")), "window_id")
        .groupBy("choice")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    items_found = in_documents.select("doc_id", "text_hash", "choice").join(lists, "choice")
    other = items_found.select(
        F.col("doc_id").alias("other_id"), F.col("text_hash").alias("other_hash"), "items"
    )
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_hash") == F.col("other_hash"))
    return covered_words(hits).join(other, same, "left").select("doc_id", "text_hash", "n_hit", "items")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Judge every document: contaminated if a twentieth of its words, and at
    least one, is benchmark text.

    Returns one row per row of ``docs``: doc_id, text_hash, n_words, n_hit,
    items and contaminated.
    """
    counted = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.size(split_words(F.col("text"), SEPARATOR)).cast("long").alias("n_words"),
    )
    overlap = benchmark_overlap(docs, items).select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "n_hit", "items"
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(overlap, same, "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, all columns unchanged."""
    judged = contamination(docs, items).where("contaminated").select("doc_id", "text_hash")
    bad = checkpoint(judged.distinct().toDF("bad_id", "bad_hash"))
    same = docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_hash"])
    return docs.join(bad, same, "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its benchmark words, items and verdict."""
    judged = contamination(
        read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark")
    )
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
