"""Near-duplicate documents by SimHash.

A fingerprint has one bit for each bit of a 64-bit hash: set if more than half
of the document's word shingles have it set.  Fingerprints that differ in a few
bits link their documents.

Every pair of distinct fingerprints within reach is compared, in tiles.  Two
fingerprints that differ in at most r bits have population counts at most r
apart, so tiles hold fingerprints of one population count and only tiles up to
r apart meet.  A tile has a bounded size, and a pair of tiles reports no pairs
but a spanning forest of the links it found, so a group of copies costs no more
than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.llm.components import connected_components
from custlytics.llm.frames import checkpoint, read_text_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
TILE_ROWS = 1 << 16
#: Pairs that numpy compares at a time, and shingles whose bits it adds up.
BLOCK_PAIRS, BLOCK_SHINGLES = 1 << 18, 1 << 15

UPPER_TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a whole text as an unsigned number; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").translate(UPPER_TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    ones = np.zeros(64, dtype=np.int64)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    for at in range(0, n, BLOCK_SHINGLES):
        part = hashes[at : at + BLOCK_SHINGLES].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > n).tolist())


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of ``text`` as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def computed(texts: pd.Series) -> pd.Series:
        prints = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return computed(text)


def quarter_counts(values: np.ndarray) -> np.ndarray:
    """Population counts of the four quarters of each fingerprint."""
    return np.bitwise_count(values.astype("<u8").view("<u2").reshape(-1, 4)).astype(np.int8)


def near_pairs(one: np.ndarray, other: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``one`` and ``other`` of fingerprints up to ``max_bits`` apart, in batches.

    Inside a tile the population counts of the fingerprints' quarters make
    smaller tiles.  Two of them are skipped if their counts differ by more than
    ``max_bits`` in all, as each differing bit changes one count by one.
    """
    cells, cell = np.unique(quarter_counts(one), axis=0, return_inverse=True)
    other_cells, other_cell = np.unique(quarter_counts(other), axis=0, return_inverse=True)
    in_order = np.argsort(cell, kind="stable")
    for counts, rows in zip(cells, np.split(in_order, np.cumsum(np.bincount(cell))[:-1])):
        near = np.abs(other_cells - counts).sum(axis=1) <= max_bits
        columns = np.flatnonzero(near[other_cell])
        step = max(1, BLOCK_PAIRS // max(1, len(columns)))
        for at in range(0, len(rows), step):
            block = one[rows[at : at + step], None] ^ other[columns]
            a, b = np.nonzero(np.bitwise_count(block) <= max_bits)
            yield rows[a + at], columns[b]


def tile_links(one: np.ndarray, other: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link what differs in ``max_bits`` at most between two tiles.

    Returns a spanning forest: fingerprints and, for each, the smallest one
    that it is linked with, directly or not.
    """
    nodes = np.concatenate([one, other])
    root = np.arange(len(nodes))
    for a, b in near_pairs(one, other, max_bits):
        b = b + len(one)
        while True:
            a_root, b_root = root[a], root[b]
            apart = a_root != b_root
            if not apart.any():
                break
            a, b, a_root, b_root = a[apart], b[apart], a_root[apart], b_root[apart]
            np.minimum.at(root, np.maximum(a_root, b_root), np.minimum(a_root, b_root))
            while not np.array_equal(root, higher := root[root]):
                root = higher
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def near_links(prints: DataFrame, max_bits: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links a, b that connect all of the distinct ``fingerprint`` values at
    most ``max_bits`` apart."""
    counted = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    # One row for each of the 65 population counts.
    sizes = checkpoint(
        counted.groupBy("ones").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    )
    other = sizes.select(F.col("ones").alias("other_ones"), F.col("tiles").alias("other_tiles"))
    in_reach = F.abs(F.col("ones") - F.col("other_ones")) <= max_bits
    near = (
        sizes.join(F.broadcast(other), in_reach)
        .groupBy("ones", "tiles")
        .agg(F.collect_list(F.struct("other_ones", "other_tiles")).alias("near"))
    )
    # Each fingerprint works out from those counts which tiles its own one meets.
    own_tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiled = (
        counted.join(F.broadcast(near), "ones")
        .select("fingerprint", F.struct("ones", own_tile.alias("tile")).alias("own"), "near")
        .select("fingerprint", "own", F.inline("near"))
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1)))
        .withColumn("met", F.struct(F.col("other_ones").alias("ones"), F.col("tile").alias("tile")))
        .select(
            "fingerprint",
            F.struct(F.least("own", "met").alias("one"), F.greatest("own", "met").alias("other")).alias("pair"),
            (F.col("own") > F.col("met")).alias("is_other"),
        )
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values, is_other = rows["fingerprint"].to_numpy(np.int64).view(np.uint64), rows["is_other"].to_numpy()
        one = values[~is_other]
        # A tile that meets itself has one side only.
        a, b = tile_links(one, values[is_other] if is_other.any() else one, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tiled.groupBy("pair").applyInPandas(compare, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, *more: Column) -> DataFrame:
    """doc_id, the columns ``more``, fingerprint, root and component_id of each
    row; root is a fingerprint that only one group has."""
    prints = checkpoint(
        docs.select("doc_id", *more, fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    )
    distinct = checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct, max_bits))
    rooted = distinct.join(
        roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(groups, "root").select("fingerprint", "root", "component_id")
    return prints.join(classes, "fingerprint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose fingerprints are linked, over any number of steps.

    Reads doc_id and text; returns doc_id, fingerprint (long) and component_id,
    the smallest doc_id of the group, one row per row of ``docs``.  Null texts
    and texts without words have fingerprint 0 and are linked like any other.
    Rows that repeat are in one group; a null doc_id never names a group unless
    all of its ids are null; an empty table gives no rows.
    """
    return _grouped(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def one_of_each_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one
    with the smallest doc_id.  No column changes.

    Ids may be null or repeat: a group without ids keeps a document too, and
    different texts of one id stay if they are in different groups.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    found = checkpoint(
        _grouped(docs, shingle_words, max_bits, text_hash).select("doc_id", "text_hash", "root", "component_id")
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    goes = found.where(~is_first).select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"))
    # Groups in which several rows have the smallest id: the text with the smallest hash stays, once.
    shared = checkpoint(
        found.where(is_first)
        .groupBy("root")
        .agg(F.count("*").alias("n"), F.min("text_hash").alias("kept_hash"))
        .where("n > 1")
        .select(F.col("root").alias("shared_root"), "kept_hash")
    )
    any_shared = not shared.isEmpty()
    if any_shared:
        rivals = checkpoint(
            found.where(is_first)
            .join(shared, F.col("root") == F.col("shared_root"))
            .select("doc_id", "text_hash", (F.col("text_hash") == F.col("kept_hash")).alias("stays"))
            .distinct()
        )
        goes = goes.union(rivals.where("not stays").select("doc_id", "text_hash"))
    is_gone = docs["doc_id"].eqNullSafe(goes["gone_id"]) & (F.xxhash64(docs["text"]) == goes["gone_hash"])
    left = docs.join(goes, is_gone, "left_anti")
    if not any_shared:
        return left
    repeated = rivals.where("stays").select(
        F.col("doc_id").alias("repeated_id"), F.col("text_hash").alias("repeated_hash")
    )
    is_repeated = left["doc_id"].eqNullSafe(repeated["repeated_id"]) & (
        F.xxhash64(left["text"]) == repeated["repeated_hash"]
    )
    return left.join(repeated, is_repeated, "left_anti").unionByName(
        left.join(repeated, is_repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents."""
    found = near_duplicates(read_text_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
