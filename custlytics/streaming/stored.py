"""Event tables with a part per day that streams add to."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from custlytics.operators.tasks import tasks_for
from custlytics.sources.warehouse import read_written

EVENT_KEY = ["visit_id", "sequence_number"]


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query with an ``availableNow`` trigger; raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def each_once(events: DataFrame) -> DataFrame:
    """``events`` without copies.

    They are shuffled first: hardly any event has a copy in its own file, and folding
    there would hold every event of a file's part in memory.
    """
    return events.repartition(tasks_for(events), *EVENT_KEY).distinct()


def event_days(events: DataFrame) -> list[dt.date]:
    """The days of ``events``: at most one per calendar day, however many events."""
    return [row.event_date for row in events.select("event_date").distinct().collect()]


def on_days(days: Iterable[dt.date | None]) -> Column:
    """Rows of these days only; prunes a table with a part per day."""
    day = F.col("event_date")
    known = day.isin([d for d in days if d is not None])
    return known | day.isNull() if None in days else known


def unseen_events(events: DataFrame, target: str, schema: T.StructType, days: list[dt.date]) -> DataFrame:
    """``events`` that the table at ``target`` doesn't hold, looking at ``days`` only."""
    key = ["event_date", *EVENT_KEY]
    stored = read_written(events.sparkSession, target, schema).where(on_days(days))
    if stored.isEmpty():
        return events  # saves the join's shuffle
    # Small files may hold many events, so they are never broadcast.
    seen = stored.select(*[F.col(c).alias(f"seen_{c}") for c in key]).hint("merge")
    date, visit, number = (F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in key)
    return events.join(seen, date & visit & number, "left_anti")


def write_by_day(rows: DataFrame, target: str, by: tuple[str, ...] = (), replace: bool = False) -> None:
    """Add ``rows`` to the table at ``target``, or replace the days they have.

    Rebalancing brings a day's rows together, joins small days in one task and
    splits large ones, so there are a few files of a good size per day.
    """
    parts = [*by, "event_date"]
    writer = rows.hint("rebalance", *[F.col(c) for c in parts]).write.partitionBy(*parts)
    if replace:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    else:
        writer.mode("append").parquet(target)
