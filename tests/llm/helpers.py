"""Odd documents, made up for the tests, and small reference forms."""

import re

DOCUMENTS = "doc_id long, text string, lang string, source string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

LONG = " ".join(f"word{i % 977} of{i % 13}" for i in range(20_000))
PROSE = "The old mill by the river was sold in the spring and the new owner kept the wheel turning for years."
ODD_ROWS = [
    (1, PROSE, "en", "a"),
    (2, PROSE, "en", "a"),
    (3, PROSE + " Still.", "en", "b"),
    (4, None, "en", "a"),
    (5, "", None, None),
    (6, " \t\n", "en", None),
    (7, LONG, "en", "b"),
    (8, "ÉTÉ İstanbul ½ \u2028 x", "fr", "b"),
    (8, "ÉTÉ İstanbul ½ \u2028 x", "fr", "b"),
    (8, "another text of the same id", "en", "c"),
    (None, "no id at all", "en", "c"),
    (None, None, None, None),
]
#: Names that operators use for columns of their own.
CLASHES = ("size", "key", "words", "word", "start", "fingerprint", "component_id", "target", "copies", "n", "of", "part")


def odd_documents(spark):
    """The odd rows with extra columns whose names clash."""
    docs = spark.createDataFrame(ODD_ROWS, DOCUMENTS)
    return docs.selectExpr("*", *[f"'x' as {name}" for name in CLASHES])


def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
