"""Rule-based quality verdicts on documents.

Two plain rules come first: a document needs a few words, and its five-word
windows must not repeat too much.  Then its histograms of character classes and
of its language's most frequent words are held against those of all documents in
that language.  Text is unlike its language when the Jensen-Shannon distance
between them is large; short documents have histograms too rough to judge and pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlytics.llm.frames import (
    SPACE,
    broadcast_if_small,
    checkpoint,
    let,
    read_text_table,
    split_words,
)

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

MIN_CHARS_JUDGED = 200
MAX_CLASS_DISTANCE = 0.3
MIN_WORDS_JUDGED = 100
MAX_WORD_DISTANCE = 0.3

SYMBOLS = r"[#*$%&|<>]"
#: Character classes counted apart; all other characters make one more class.
CLASSES = (SPACE, SYMBOLS, "[A-Z]", "[0-9]", r"[!\"'(),\-./:;?\[\]_{}=+~^@\\`]")

#: Most frequent words that are counted apart, in languages with so many words of text.
COMMON_WORDS, MIN_LANGUAGE_WORDS = 20, 1000


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The most frequent words of each language with enough text, by all documents.

    Only these few words per language reach the driver.
    """
    words = docs.where("lang is not null").select(
        "lang", F.explode(split_words(F.col("text"), SPACE + "+")).alias("word")
    )
    counts = checkpoint(words.groupBy("lang", "word").agg(F.count("*").alias("n")))
    enough = counts.groupBy("lang").agg(F.sum("n").alias("all")).where(F.col("all") >= MIN_LANGUAGE_WORDS)
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= COMMON_WORDS)
    found: dict[str, list[str]] = {}
    for row in top.join(enough, "lang").orderBy("lang", "place").collect():
        found.setdefault(row.lang, []).append(row.word)
    return found


def repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice."""

    def windows(codes: Column) -> Column:
        last = F.greatest(F.size(codes) - WINDOW_WORDS + 1, F.lit(0))
        following = lambda i: [F.get(codes, i + k) for k in range(1, WINDOW_WORDS)]
        return F.transform(F.slice(codes, 1, last), lambda c, i: F.xxhash64(c, *following(i)))

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))

        def repeated(by_key: Column) -> Column:
            same = lambda w, j: F.coalesce(F.get(by_key, j)["key"] == w["key"], F.lit(False))
            return F.filter(by_key, lambda w, j: same(w, j - 1) | same(w, j + 1))

        starts = F.sort_array(F.transform(let(placed, repeated), lambda w: w["at"]))

        def add(state: Column, start: Column) -> Column:
            end = start + WINDOW_WORDS
            new = end - F.greatest(start, state["end"])
            return F.struct((state["n"] + new).alias("n"), end.alias("end"))

        nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, nothing, add, lambda state: state["n"])

    any_repeat = lambda keys: F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)
    ).otherwise(0)
    codes = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(codes, windows), any_repeat).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE[1:]}"))
    return let(lines, lambda n: F.size(n) - F.size(F.array_distinct(n))).cast("long")


def common_word_counts(words: Column, lang: Column, common_of: dict[str, list[str]]) -> Column:
    """How often each common word of ``lang`` occurs, then all other words;
    null for a language without a list."""
    if not common_of:
        return F.lit(None).cast("array<long>")
    every = sorted({word for listed in common_of.values() for word in listed})
    lists = F.create_map(
        *[x for k, listed in common_of.items() for x in (F.lit(k), F.array(*map(F.lit, listed)))]
    )

    def counted(common: Column) -> Column:
        return F.transform(lists[lang], lambda c: F.size(F.filter(common, lambda w: w == c)))

    counts = let(F.filter(words, lambda w: w.isin(every)), counted)
    rest = lambda n: F.concat(
        n, F.array(F.size(words) - F.aggregate(n, F.lit(0), lambda a, b: a + b))
    )
    return let(counts, rest).cast("array<long>")


def text_features(docs: DataFrame) -> DataFrame:
    """Counts per document that the verdict rests on."""
    common_of = common_words(docs)
    text = F.coalesce("text", F.lit(""))
    classes = [F.regexp_count(text, F.lit(c)).cast("long") for c in CLASSES]

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).alias("n_repeat_words"),
            common_word_counts(words, F.col("lang"), common_of).alias("words"),
        )

    return docs.select(
        "doc_id",
        "lang",
        F.length(text).cast("long").alias("n_chars"),
        F.array(*classes).alias("listed"),
        repeated_lines(text).alias("n_dup_lines"),
        let(split_words(text, SPACE + "+"), of_words).alias("of"),
    ).select(
        "doc_id",
        "lang",
        "n_chars",
        "n_dup_lines",
        "of.*",
        (F.col("n_chars") - F.col("listed")[0]).alias("word_chars"),
        F.col("listed")[1].alias("n_symbols"),
        F.concat(
            "listed",
            F.array(F.col("n_chars") - F.aggregate("listed", F.lit(0).cast("long"), lambda a, b: a + b)),
        ).alias("classes"),
    )


def language_histograms(features: DataFrame, counts: str) -> DataFrame:
    """The histogram ``counts`` summed over all documents of each language."""
    return (
        features.select("lang", F.posexplode(counts).alias("bin", "n"))
        .groupBy("lang", "bin")
        .agg(F.sum("n").alias("n"))
        .groupBy(F.col("lang").alias("of_lang"))
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("bin", "n"))), lambda b: b["n"]).alias(f"all_{counts}"))
    )


def js_distance(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, between two histograms of counts; null
    if one of them is null or has no counts."""
    total = lambda n: F.aggregate(n, F.lit(0).cast("double"), lambda a, b: a + b)
    share = lambda n: let(total(n), lambda t: F.transform(n, lambda x: F.when(t > 0, x / t)))

    def term(p: Column, q: Column) -> Column:
        part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(x)
        return (part(p) + part(q)) / 2

    terms = F.zip_with(share(one), share(other), term)
    # Rounding may leave equal histograms a little below 0.
    return let(total(terms), lambda t: F.when(t <= 0, 0.0).otherwise(F.sqrt(t)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One verdict per row of ``docs``.

    Reads doc_id, text and lang; returns doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, class_distance, word_distance,
    base_failed and kept.  A null or empty text has no words and fails; a null
    lang is a language of its own, judged by characters alone, as is a language
    with little text; repeated rows get
    equal verdicts; an empty table gives none.
    """
    features = checkpoint(text_features(docs))
    references = language_histograms(features, "classes").alias("c").join(
        language_histograms(features, "words").alias("w"), F.expr("c.of_lang <=> w.of_lang"), "left"
    ).select("c.of_lang", "all_classes", "all_words")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    unlike = (
        (F.col("n_chars") >= MIN_CHARS_JUDGED) & (F.col("class_distance") > MAX_CLASS_DISTANCE)
    ) | ((F.col("n_words") >= MIN_WORDS_JUDGED) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    return (
        features.join(
            broadcast_if_small(checkpoint(references)), F.col("lang").eqNullSafe(F.col("of_lang")), "left"
        )
        .withColumn("class_distance", js_distance(F.col("classes"), F.col("all_classes")))
        .withColumn("word_distance", js_distance(F.col("words"), F.col("all_words")))
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "class_distance",
            "word_distance",
            base_failed.alias("base_failed"),
            (~base_failed & ~F.coalesce(unlike, F.lit(False))).alias("kept"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return judge_quality(read_text_table(spark, data_dir, "documents"))
