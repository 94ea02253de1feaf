"""Where the jobs write their tables.

Written tables and streaming checkpoints go under the shared folder the
cluster names in ``spark.checkpoint.dir`` (read from the session), in a
sub-folder per source location, so two jobs over different inputs never
overwrite each other and a rerun over the same input replaces its own output.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import is_remote


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session.

    Read from the session's configuration, which also works over Spark
    Connect; a folder set at run time with ``SparkContext.setCheckpointDir``
    is used when the configuration has none.  Only a session that runs in one
    process may leave both out: its tables then go to a new temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not is_remote():
        sc = spark.sparkContext
        if not sc.getCheckpointDir() and re.fullmatch(r"local(\[.*\])?", sc.master):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="custlytics-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def source_key(source_dir: str) -> str:
    """A short stable name for a source location."""
    return hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]


def output_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Default location of table ``name`` written from the data in ``source_dir``."""
    return f"{shared_root(spark)}/custlytics/{source_key(source_dir)}/{name}"


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table a job wrote, with its known ``schema``.

    A table with no rows, or not written yet, reads as empty.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
