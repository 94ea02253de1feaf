"""Batch and streaming readers for the source tables.

A data folder holds one Parquet file (or folder of files) per table, named
``<table>.parquet``.  Paths are plain strings, so any Hadoop file system URI
works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlytics.sources.schemas import SCHEMAS


#: Files that one micro-batch of a stream takes at most.
FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream: every file, and every file of a folder, named
    ``<name>*.parquet`` in ``data_dir``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds the size of
    one micro-batch, so a backlog is worked off in several.
    """
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("latestFirst", "false")
        .option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
        .parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")
    )
