"""Writing checked tables: clean rows and quarantined rows in one pass.

A checked table is one Parquet folder partitioned by ``status``
(``clean`` or ``quarantined``).  Both partitions come out of a single job,
so the source is scanned once; every stored row keeps its ``reason`` (null
when clean) and, where repeats are folded, the number of input rows it
stands for (``copies``), so clean plus quarantined rows always account for
the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlytics.operators.quality import CLEAN, QUARANTINED, with_status


def stored_schema(columns: T.StructType) -> T.StructType:
    """Schema of a checked table: the data columns, reason, copies, status."""
    return T.StructType(
        [
            *columns.fields,
            T.StructField("reason", T.StringType(), True),
            T.StructField("copies", T.LongType(), True),
            T.StructField("status", T.StringType(), True),
        ]
    )


def write_checked(
    checked: DataFrame, columns: Sequence[str], target: str, fold_repeats: bool
) -> None:
    """Write rows annotated with ``reason`` to ``target``, replacing what was there.

    With ``fold_repeats`` identical rows are stored once with their count; the
    fold is a partially aggregated ``groupBy``, so even a single row repeated
    a billion times is reduced before it is shuffled.
    """
    if fold_repeats:
        rows = checked.groupBy(*columns, "reason").agg(F.count(F.lit(1)).alias("copies"))
    else:
        rows = checked.select(*columns, "reason", F.lit(1).cast("long").alias("copies"))
    with_status(rows).write.mode("overwrite").partitionBy("status").parquet(target)


def _read(spark: SparkSession, target: str, columns: T.StructType) -> DataFrame:
    return spark.read.schema(stored_schema(columns)).parquet(target)


def read_clean(spark: SparkSession, target: str, columns: T.StructType) -> DataFrame:
    """The clean rows of a checked table, with just the data columns."""
    return _read(spark, target, columns).where(F.col("status") == CLEAN).select(*columns.names)


def read_quarantine(spark: SparkSession, target: str, columns: T.StructType) -> DataFrame:
    """The quarantined rows of a checked table with their reason and copies."""
    return (
        _read(spark, target, columns)
        .where(F.col("status") == QUARANTINED)
        .select(*columns.names, "reason", "copies")
    )
