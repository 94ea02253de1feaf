"""From raw documents to a training mix.

Each stage takes the documents that the one before kept, as a table, and does
one thing to them: drop what is in no wanted language, keep one of each group of
near-duplicates, drop what holds benchmark passages, replace personal data by
pseudonyms, and mix the sources to their target weights.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from custlytics.llm.decontamination import without_benchmark
from custlytics.llm.frames import read_text_table
from custlytics.llm.language import keep_languages, wanted_languages
from custlytics.llm.mixing import mixed_documents
from custlytics.llm.pseudonyms import pseudonym_key, pseudonymise
from custlytics.llm.simhash import one_of_each_group
from custlytics.sources.warehouse import shared_root

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in other languages than the wanted ones, and label the rest."""
    return keep_languages(docs, wanted_languages(spark))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return without_benchmark(docs, read_text_table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal numbers, dates and addresses."""
    return pseudonymise(docs, pseudonym_key(spark))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share, with the number of copies per document."""
    return mixed_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language identification", keep_wanted_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("pseudonyms", replace_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents in ``data_dir``.

    Each stage's documents are stored in a new folder of this run under the
    cluster's shared folder; the last table is returned.
    """
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_text_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{re.sub('[^a-z]+', '-', name)}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
