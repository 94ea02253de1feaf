"""Mixing sources to target weights.

Each source gets a budget of words.  Whole epochs of a source come first; what
is left of its budget is filled by weighted sampling without replacement
(Efraimidis and Spirakis): every document draws an exponential key scaled by
its quality weight, and the documents with the smallest keys are taken until
their sizes add up to the rest.

The sum over sorted keys never sorts a source in one task.  Keys are summed in
256 ranges per source, then again inside the range where the budget ends, and
only the few keys left in that range are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlytics.llm.frames import WORD, broadcast_if_small, checkpoint, read_text_table

SOURCE_WEIGHTS = (5, 2, 1)
KEY_BITS = 48
RANGE_BITS = 8
SYMBOLS = r"[#*$%&|<>{}^~=_\\]"


def word_count(text: Column) -> Column:
    """Words of ``text`` between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Quality weight from 0.1 to 1: it falls as symbols take the place of prose."""
    symbols = F.regexp_count(text, F.lit(SYMBOLS)) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(1 - 5 * symbols, F.lit(0.1)), F.lit(0.1))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """The document's exponential key as a whole number of KEY_BITS bits.

    With u uniform from a hash of the id, x = -ln(u) / weight is exponential.
    x / (1 + x) keeps the order and spreads the keys of small and large weights
    alike: for weights from 0.1 to 1 no part of the range has more than about
    six times its share.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 1) / float(1 << 53)
    x = -F.ln(u) / weight
    return F.floor(x / (1 + x) * float((1 << KEY_BITS) - 1)).cast("long")


def cycled_weight(weights: Sequence[float]) -> Column:
    """``weights`` given to the sources in code point order, again and again."""
    place = (F.col("source_rank") - 1) % len(weights) + 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int"))


def source_targets(
    sizes: DataFrame, weight: Column, budget_share: float, most_epochs: float
) -> DataFrame:
    """Share ``budget_share`` times all words among the sources.

    ``sizes`` has one row per source: source, source_size.  Targets are
    proportional to ``weight`` (which may use source, source_size and
    source_rank), but stop at ``most_epochs`` times the source; what is over
    goes to the others by weight.  That is one water level: a source takes
    level * weight unless it is full before.  The windows see one row per
    source, never documents.
    """
    ranked = sizes.withColumn(
        "source_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    )
    full = ranked.select(
        "source",
        "source_size",
        weight.alias("weight"),
        (F.col("source_size") * most_epochs).alias("most"),
    ).withColumn("full_at", F.col("most") / F.col("weight"))
    every = Window.partitionBy()
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(every) * budget_share - F.coalesce(
        F.sum("most").over(before), F.lit(0.0)
    )
    weights_left = F.sum("weight").over(every) - F.coalesce(
        F.sum("weight").over(before), F.lit(0.0)
    )
    levels = full.withColumn("level", left / weights_left)
    reached = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))
    level = F.min(reached).over(every)["level"]
    return levels.select(
        "source",
        "source_size",
        F.coalesce(F.least("most", level * F.col("weight")), F.col("most")).alias("target"),
    )


def _running(sums: DataFrame) -> DataFrame:
    """Add what lies before each key range of a source."""
    before = (
        Window.partitionBy("source")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return sums.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))


def _inside(sized: DataFrame, cuts: DataFrame, bits: int) -> DataFrame:
    """Documents in the key range where their source's budget ends."""
    cuts = cuts.select(F.col("source").alias("cut_source"), F.col("part").alias("inside"), "room")
    return sized.join(
        cuts,
        F.col("source").eqNullSafe(F.col("cut_source"))
        & (F.shiftright("key", KEY_BITS - bits) == F.col("inside")),
    )


def sampling_cuts(sized: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per source the largest key that is still taken.

    ``sized``: source, key, size.  ``rooms``: source, room (words to take, less
    than the source has).  The document on which the budget ends is taken if
    at least half of it fits.  Sources without room have no row.
    """
    cuts = rooms.where("room > 0").withColumn("part", F.lit(0).cast("long"))
    for bits in (0, RANGE_BITS):
        part = F.shiftright("key", KEY_BITS - RANGE_BITS - bits)
        sums = (
            _inside(sized, cuts, bits)
            .groupBy("source", part.alias("part"))
            .agg(F.sum("size").alias("size"), F.first("room").alias("room"))
        )
        cuts = (
            _running(sums)
            .where("before < room and before + size >= room")
            .select("source", "part", (F.col("room") - F.col("before")).alias("room"))
        )
    last = 2 * RANGE_BITS
    keys = (
        _inside(sized, cuts, last)
        .groupBy("source", F.col("key").alias("part"))
        .agg(
            F.sum("size").alias("size"),
            F.first("room").alias("room"),
            F.first("inside").alias("inside"),
        )
    )
    fits = F.col("before") + F.col("size") / 2 <= F.col("room")
    below = F.shiftleft("inside", KEY_BITS - last) - 1
    return (
        _running(keys)
        .groupBy("source")
        .agg(F.coalesce(F.max(F.when(fits, F.col("part"))), F.first(below)).alias("last_key"))
    )


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        sampling_key(F.col("doc_id"), prose_weight(F.col("text")), seed).alias("key"),
    )


def mixing_plan(
    sized: DataFrame, weight: Column | None, budget_share: float, most_epochs: float
) -> DataFrame:
    """One row per source: of, source_size, target, epochs and last_key.

    Every document of the source is taken ``epochs`` times, those with a key up
    to ``last_key`` once more.
    """
    weight = cycled_weight(SOURCE_WEIGHTS) if weight is None else weight
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = checkpoint(source_targets(sizes, weight, budget_share, most_epochs))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    targets = targets.withColumn("epochs", F.coalesce(epochs, F.lit(0)))
    rooms = targets.select(
        "source", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("room")
    )
    cuts = sampling_cuts(sized.select("source", "key", "size"), rooms)
    return checkpoint(
        targets.alias("t")
        .join(cuts.alias("c"), F.expr("t.source <=> c.source"), "left")
        .select(F.col("t.source").alias("of"), "source_size", "target", "epochs", "last_key")
    )


def mix_sources(
    docs: DataFrame,
    weight: Column | None = None,
    budget_share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Reads doc_id, text and source; returns doc_id, source, size, source_size,
    target, copies and taken (copies * size) with one row per input row.  Runs
    over the same rows agree.  A null source is a source of its own; a null or
    empty text has size 0; rows that repeat a doc_id share its key and are
    taken together; an empty table gives an empty mix.
    """
    sized = checkpoint(_sized(docs, seed))
    plan = broadcast_if_small(mixing_plan(sized, weight, budget_share, most_epochs))
    once_more = F.coalesce((F.col("key") <= F.col("last_key")).cast("int"), F.lit(0))
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", (F.col("epochs") + once_more).cast("int"))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed_documents(
    docs: DataFrame,
    weight: Column | None = None,
    budget_share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """The documents that the mix of :func:`mix_sources` takes, whole, with the
    number of their ``copies`` as last column (a column of that name is replaced)."""
    sized = checkpoint(_sized(docs, seed))
    plan = mixing_plan(sized, weight, budget_share, most_epochs)
    plan = broadcast_if_small(plan.select("of", "epochs", "last_key"))
    key = sampling_key(docs["doc_id"], prose_weight(docs["text"]), seed)
    copies = plan["epochs"] + F.coalesce((key <= plan["last_key"]).cast("int"), F.lit(0))
    kept = [docs[name] for name in docs.columns if name != "copies"]
    return (
        docs.join(plan, docs["source"].eqNullSafe(plan["of"]))
        .select(*kept, copies.cast("int").alias("copies"))
        .where("copies > 0")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2 and 1 in turn and fill 1.5 times
    the corpus, no source more than twice."""
    return mix_sources(read_text_table(spark, data_dir, "documents"))
