import os

import numpy as np
from pyspark.sql import functions as F

from custlytics.llm import language
from custlytics.llm.language import identify_languages, keep_languages, learn_prototypes, letter_triples
from tests.conftest import data_root
from tests.llm.helpers import PROSE, no_documents, odd_documents, rows


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    found = identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.98


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = identify_languages(docs).collect()
    assert len(found) == docs.count()
    assert all(0 <= r.score <= 1 and r.lang_pred in ("en", "fr", "und") for r in found)
    nothing = {r.doc_id for r in found if r.lang_pred == "und"}
    assert {4, 5, 6} <= nothing and 1 not in nothing
    assert identify_languages(no_documents(spark)).count() == 0
    assert learn_prototypes(no_documents(spark)) == {}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in identify_languages(unlabelled).collect()} == {"und"}


FRENCH = "Le vieux moulin au bord de la rivière fut vendu au printemps et la roue tourne encore depuis des années."
GREEK = "Ο παλιός μύλος δίπλα στο ποτάμι πουλήθηκε την άνοιξη και ο νέος ιδιοκτήτης κράτησε τον τροχό για χρόνια."


def test_other_languages_go_and_missing_labels_are_filled(spark):
    docs = spark.createDataFrame(
        [
            (1, PROSE, "en", "a"),
            (2, FRENCH, "fr", "a"),
            (3, f"{PROSE} {PROSE}", None, "a"),
            (4, f"{GREEK} {GREEK}", None, "a"),
            (5, "12 34", "en", "a"),
            (6, f"{FRENCH} {FRENCH}", None, "a"),
        ],
        "doc_id long, text string, lang string, source string",
    ).selectExpr("*", "'x' as found", "'y' as `row`", "'z' as `a.b`")
    kept = keep_languages(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "fr", 3: "en", 6: "fr"}
    assert {r.doc_id for r in keep_languages(docs, ["fr", "es"]).collect()} == {2, 6}


def test_documents_without_labels_stay(spark):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    assert rows(keep_languages(docs)) == rows(docs.where("trim(BOTH ' \t\n' FROM text) != ''"))
    assert keep_languages(no_documents(spark)).count() == 0


def test_long_texts_have_the_triples_of_the_whole(monkeypatch):
    whole = letter_triples(FRENCH)
    monkeypatch.setattr(language, "CHUNK_CHARS", 7)
    assert [part.tolist() for part in letter_triples(FRENCH)] == [part.tolist() for part in whole]


def test_cosines_equal_a_plain_computation(spark):
    texts = [(PROSE, "en"), (f"{PROSE} 1984: {FRENCH}", "en"), (FRENCH, "fr"), (GREEK, "el"), ("ab", None)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    prototypes = learn_prototypes(docs)

    def vector(text):
        letters = "".join(c if c.isalpha() else " " for c in text.lower())
        letters = f" {' '.join(letters.split())} "
        total = np.zeros(language.DIMENSIONS)
        for a, b, c in zip(letters, letters[1:], letters[2:]):
            one, two, three = (language.letter_vector(ord(x))[i].astype(int) for i, x in enumerate((a, b, c)))
            total += one * two * three
        return total

    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    found = docs.select("text", language.language_of(F.col("text"), prototypes).alias("of")).collect()
    for text, of in found:
        want = {lang: cosine(vector(text), learned) for lang, learned in prototypes.items()}
        assert of.lang == max(want, key=want.get)
        assert abs(of.score - want[of.lang]) < 1e-4
