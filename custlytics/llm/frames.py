"""Small helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.sources.tables import table_path
from custlytics.sources.warehouse import shared_root

#: A run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[ \t\n\x0B\f\r]"


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with the schema of its files."""
    return spark.read.parquet(table_path(data_dir, name))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case."""
    all_ascii = F.length(text) == F.octet_length(text)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, upper, lower))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once.

    Inside a lambda Spark would otherwise compute an outer expression again
    for every element.
    """
    return F.transform(F.array(value), body)[0]


def split_words(text: Column, separator: str) -> Column:
    """The parts of ``text`` between runs of ``separator``; none for null."""

    def trimmed(parts: Column) -> Column:
        empty = lambda part: F.when(part == "", 1).otherwise(0)
        after = F.when(F.size(parts) > 1, empty(F.element_at(parts, -1))).otherwise(0)
        before = empty(parts[0])
        return F.slice(parts, before + 1, F.size(parts) - before - after)

    return let(F.split(F.coalesce(text, F.lit("")), separator, -1), trimmed)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared folder, so that lost executors cost
    no recomputation."""
    root, sc = shared_root(df.sparkSession), df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, for joins in a loop: a table read from files has
    a known size, where a checkpoint has an estimate that such joins multiply."""
    path = f"{shared_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Mark a materialised ``df`` for broadcasting if it has ``most_rows`` at
    most; a larger one is left to a shuffle join."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
