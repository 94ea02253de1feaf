"""How many tasks share a table's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Events that one task groups or sorts.
ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks to shuffle ``rows`` into, so that none needs more memory in a larger table.

    Give a table as it is read: Parquet files know their number of rows.
    """
    return rows.count() // ROWS_PER_TASK + 1
