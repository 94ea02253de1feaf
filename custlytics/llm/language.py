"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector by multiplying theirs, each permuted by its place, and a
text's vector is the sum over all its letter triples.  A language's prototype
is the sum over its labelled documents.  A document speaks the language whose
prototype has the largest cosine with it.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.llm.frames import read_text_table

DIMENSIONS = 1024
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: A text of this many characters is in no learned language if its cosine is lower.
MIN_CHARS_JUDGED, MIN_COSINE = 200, 0.3
LANGUAGES_SETTING = "spark.custlytics.languages"
#: Characters, and documents, that are turned into vectors at a time.
CHUNK_CHARS, CHUNK_DOCS = 1 << 20, 256


def letter_vector(code: int) -> np.ndarray:
    """The letter's random vector at each of the three places of a triple."""
    vector = np.random.default_rng(code).choice(np.array([-1, 1], dtype=np.int8), DIMENSIONS)
    return np.stack([np.roll(vector, 2), np.roll(vector, 1), vector])


def letter_triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter triples of ``text``, three 21-bit codes in one number,
    and how often each occurs.  All between two words counts as one space."""
    letters = NOT_LETTERS.sub(" ", f" {text.lower()} ")
    every = np.frombuffer(letters.encode("utf-32-le", "replace"), dtype=np.uint32)
    found, counts = [], []
    for at in range(0, max(len(every) - 2, 1), CHUNK_CHARS):
        codes = every[at : at + CHUNK_CHARS + 2].astype(np.int64)
        triples = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
        one, n = np.unique(triples, return_counts=True)
        found.append(one)
        counts.append(n)
    if len(found) == 1:
        return found[0], counts[0]
    triples, place = np.unique(np.concatenate(found), return_inverse=True)
    return triples, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def triple_vectors(triples: np.ndarray) -> np.ndarray:
    """The bound vector of each triple, as a row of +1 and -1."""
    bound = np.ones((len(triples), DIMENSIONS), dtype=np.int8)
    for place, shift in enumerate((42, 21, 0)):
        codes, which = np.unique(triples >> shift & 0x1FFFFF, return_inverse=True)
        bound *= np.stack([letter_vector(int(code))[place] for code in codes])[which]
    return bound


def text_vectors(texts: list[str]) -> np.ndarray:
    """One row per text: the sum of its triples' vectors."""
    found = [letter_triples(text) for text in texts]
    triples, place = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t, _ in found])
    counts = np.zeros((len(texts), len(triples)), dtype=np.float32)
    counts[rows, place] = np.concatenate([n for _, n in found])
    return counts @ triple_vectors(triples).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """One vector per value of lang, summed over all documents that have it.

    Reads text and lang; rows without either, or without a letter, teach
    nothing.  What reaches the driver is one vector for each language.
    """

    def bundle(batches):
        for batch in batches:
            for lang, texts in batch[batch["text"].map(has_letter)].groupby("lang")["text"]:
                for at in range(0, len(texts), CHUNK_DOCS):
                    vectors = text_vectors(texts.iloc[at : at + CHUNK_DOCS].tolist())
                    # A long text must not outweigh the rest, and whole numbers add up alike in any order.
                    sizes = np.linalg.norm(vectors, axis=1, keepdims=True)
                    total = np.rint(vectors / np.maximum(sizes, 1) * 1e6).astype(np.int64).sum(axis=0)
                    yield pd.DataFrame({"lang": [lang], "vector": [total]})

    sums = (
        docs.select("lang", "text")
        .where("lang is not null and text is not null")
        .mapInPandas(bundle, "lang string, vector array<long>")
        .select("lang", F.posexplode("vector").alias("at", "x"))
        .groupBy("lang", "at")
        .agg(F.sum("x").alias("x"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("at", "x")))["x"].alias("vector"))
    )
    return {row.lang: np.array(row.vector, dtype=np.float64) for row in sums.collect()}


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of the likeliest language and its cosine, from 0 to 1.

    Null texts and texts without a letter are ``und`` with 0, as is every text
    when nothing was learned.
    """
    names = sorted(prototypes)
    learned = np.array([prototypes[n] / max(np.linalg.norm(prototypes[n]), 1e-9) for n in names])

    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=range(len(texts)))
        known = [i for i, text in enumerate(texts) if names and has_letter(text)]
        for at in range(0, len(known), CHUNK_DOCS):
            rows = known[at : at + CHUNK_DOCS]
            vectors = text_vectors([texts.iloc[i] for i in rows])
            sizes = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
            cosines = vectors @ learned.T / sizes[:, None]
            best = cosines.argmax(axis=1)
            out.loc[rows, "lang"] = [names[k] for k in best]
            out.loc[rows, "score"] = np.clip(cosines[np.arange(len(rows)), best], 0, 1)
        return out

    # Else a filter on the result would make Spark compute it a second time.
    return identified.asNondeterministic()(text)


def wanted_languages(spark: SparkSession) -> list[str] | None:
    """The languages that the session's setting ``spark.custlytics.languages``
    lists, separated by commas; None, for all, without it."""
    listed = spark.conf.get(LANGUAGES_SETTING, None)
    return None if listed is None else [name.strip() for name in listed.split(",")]


def keep_languages(docs: DataFrame, wanted: Collection[str] | None = None) -> DataFrame:
    """``docs`` in one of the languages ``wanted``, with missing labels filled in.

    The labelled documents teach the languages; by default all of them are
    wanted.  A text goes if it is likest to another language, or if it is long
    enough to judge and like none of them.  Null texts and texts without a letter
    go too.  A label is filled in where the text is like its language; no other
    value changes.  If no document is labelled, there are no languages to tell
    apart, and all texts with a letter stay.  Rows that repeat share their fate;
    an empty table stays empty.
    """
    prototypes = learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    judged = docs.select(row.alias("row"), language_of(F.col("text"), prototypes).alias("found"))
    is_like = F.col("found.score") >= MIN_COSINE
    stays = F.col("found.lang").isin(list(prototypes if wanted is None else set(wanted) - {UNKNOWN})) & (
        is_like | (F.length("row.text") < MIN_CHARS_JUDGED)
    )
    label = F.coalesce("row.lang", F.when(is_like, F.col("found.lang"))).alias("lang")
    return judged.where(stays).select(
        *[label if name == "lang" else F.col(f"row.`{name}`") for name in docs.columns]
    )


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that language profiles never learn from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out and predict all.

    Reads doc_id, text and lang; returns doc_id, held_out, lang_pred and score,
    one row per row of ``docs``.  Null texts and texts without a letter are
    ``und``; so are all if nothing is labelled.  Of languages equally near, the
    first by name is taken.  A null doc_id is not held out; rows that repeat get
    equal answers; texts of any length count whole; an empty table gives no rows.
    """
    lesson = F.coalesce(~held_out(F.col("doc_id")), F.lit(True))
    prototypes = learn_prototypes(docs.where(lesson))
    return docs.select(
        "doc_id",
        (~lesson).alias("held_out"),
        language_of(F.col("text"), prototypes).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of all documents."""
    return identify_languages(read_text_table(spark, data_dir, "documents"))
