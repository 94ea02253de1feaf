"""Results kept up to date over the event stream, a day at a time.

Events may arrive late by any delay, so no result is ever final and no watermark
can close it.  Instead, each job keeps the events it needs, each once, in a table
with a part per event day, and beside it a table of partial results per day.  A
micro-batch adds its new events and rewrites the partial results of the days
they touch; all other days stay as they are.  Partial results merge, so what a
job returns is put together from them without reading the events again.

A batch that runs again after a failure finds its events stored, adds none, and
rewrites the same days with the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from custlytics.functions.codes import AD_CLICK, CART_ADD, PAGE_VIEW, PURCHASE_EVENT
from custlytics.plans.clickstream import merge_visit_parts, visit_parts, with_visit_owner
from custlytics.sources.schemas import SCHEMAS
from custlytics.sources.tables import read_stream, read_table
from custlytics.sources.warehouse import output_path, read_written
from custlytics.streaming.stored import each_once, event_days, on_days, run_to_end, unseen_events, write_by_day

SESSION_GAP = "INTERVAL 30 MINUTES"
CONVERSION_DAYS = 7


@dataclass(frozen=True)
class DailyResult:
    """A result with mergeable partial rows per event day."""

    name: str
    #: The events that the result needs, with the columns it reads.
    events: Callable[[DataFrame], DataFrame]
    #: Partial rows, each with the event_date it belongs to.
    parts: Callable[[DataFrame], DataFrame]
    #: Days after its own whose events a partial row depends on.
    looks_ahead: int = 0


def _schema(spark: SparkSession, step: Callable[[DataFrame], DataFrame], schema: T.StructType) -> T.StructType:
    return step(spark.createDataFrame([], schema)).schema


def _with_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("event_time"))


def daily_writer(
    spark: SparkSession,
    data_dir: str,
    result: DailyResult,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataStreamWriter, str, T.StructType]:
    """The query that keeps ``result`` up to date, ready to start, with the
    location and schema of its partial rows."""
    target = target or output_path(spark, data_dir, result.name)
    checkpoint = checkpoint or output_path(spark, data_dir, f"_checkpoints/{result.name}")
    kept_path, parts_path = f"{target}/events", f"{target}/parts"
    kept_schema = _schema(spark, lambda df: _with_date(result.events(df)), SCHEMAS["web_events"])
    parts_schema = _schema(spark, result.parts, kept_schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        events = _with_date(result.events(batch))
        days = event_days(events)
        if not days:
            return
        write_by_day(unseen_events(each_once(events), kept_path, kept_schema, days), kept_path)
        back = [dt.timedelta(days=n) for n in range(result.looks_ahead + 1)]
        changed = {day - n for day in days for n in back}
        read = {day + n for day in changed for n in back}
        stored = read_written(session, kept_path, kept_schema).where(on_days(read))
        write_by_day(result.parts(stored).where(on_days(changed)), parts_path, replace=True)

    stream = read_stream(spark, data_dir, "web_events", max_files_per_trigger)
    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), parts_path, parts_schema


def stream_daily(spark: SparkSession, data_dir: str, result: DailyResult, *args, **kwargs) -> DataFrame:
    """Bring ``result`` up to date with every event file in ``data_dir``, stop,
    and return its partial rows.  Other arguments are those of :func:`daily_writer`."""
    writer, path, schema = daily_writer(spark, data_dir, result, *args, **kwargs)
    run_to_end(writer.trigger(availableNow=True).start())
    return read_written(spark, path, schema)


def start_daily(
    spark: SparkSession, data_dir: str, result: DailyResult, every: str = "1 minute", **kwargs
) -> StreamingQuery:
    """Keep ``result`` up to date continuously, one micro-batch ``every`` interval."""
    writer, _, _ = daily_writer(spark, data_dir, result, **kwargs)
    return writer.trigger(processingTime=every).start()


# ---------------------------------------------------------------- visits

VISITS = DailyResult(
    "visit_parts",
    lambda events: events.select("visit_id", "sequence_number", "cookie_id", "event_type", "event_time"),
    lambda events: visit_parts(events, "event_date"),
)


def web_visit_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit over the event stream: user, time span, counts, purchase flag.

    A visit has one partial row per day and cookie, of which a batch rewrites only
    those of the days it touches.
    """
    parts = stream_daily(spark, data_dir, VISITS)
    return with_visit_owner(merge_visit_parts(parts), read_table(spark, data_dir, "users"))


# ---------------------------------------------------------------- sessions


def _numbered(rows: DataFrame, start: str, end: str, by: list[str]) -> DataFrame:
    """``rows`` with a number that grows wherever 30 minutes or more passed since the last one."""
    in_order = Window.partitionBy(*by).orderBy(start)
    goes_on = F.col(start) - F.lag(end).over(in_order) < F.expr(SESSION_GAP)
    return rows.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn(
        "session", F.sum("starts").over(in_order)
    )


def session_parts(events: DataFrame) -> DataFrame:
    """Each cookie's sessions within a day, from distinct events with their event_date."""
    t = F.col("event_type")
    return (
        _numbered(events, "event_time", "event_time", ["cookie_id", "event_date"])
        .groupBy("cookie_id", "event_date", "session")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(t == PAGE_VIEW).alias("page_views"),
            F.count_if(t == CART_ADD).alias("cart_adds"),
            F.count_if(t == PURCHASE_EVENT).alias("purchases"),
            F.collect_set("visit_id").alias("visits"),
        )
        .drop("session")
    )


def merge_session_parts(parts: DataFrame) -> DataFrame:
    """Whole sessions: those that go on past midnight are joined."""
    return (
        _numbered(parts, "session_start", "session_end", ["cookie_id"])
        .groupBy("cookie_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.size(F.array_distinct(F.flatten(F.collect_list("visits")))).cast("long").alias("visits"),
            F.sum("page_views").alias("page_views"),
            F.sum("cart_adds").alias("cart_adds"),
            (F.sum("purchases") > 0).alias("purchase"),
        )
        .drop("session")
    )


SESSIONS = DailyResult(
    "session_parts",
    lambda events: events.where("cookie_id is not null").select(
        "visit_id", "sequence_number", "cookie_id", "event_type", "event_time"
    ),
    session_parts,
)


def web_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor sessions over the event stream: a cookie's activity, split where it
    rests for 30 minutes, whatever its visit ids."""
    return merge_session_parts(stream_daily(spark, data_dir, SESSIONS))


# ---------------------------------------------------------------- ad conversions


def ad_conversions(events: DataFrame) -> DataFrame:
    """Each ad click with every purchase of its cookie in the seven days after it,
    or with none, from distinct events; event_date is the click's."""
    side = lambda kind, name, *more: events.where(F.col("event_type") == kind).select(
        F.col("visit_id").alias(f"{name}_visit_id"),
        F.col("sequence_number").alias(f"{name}_sequence_number"),
        F.col("event_time").alias(f"{name}_time"),
        *more,
    )
    clicks = side(AD_CLICK, "click", "cookie_id", "page_id", "event_date")
    purchases = side(PURCHASE_EVENT, "purchase", F.col("cookie_id").alias("buyer"))
    waited = F.col("purchase_time") - F.col("click_time")
    follows = (F.col("cookie_id") == F.col("buyer")) & waited.between(
        F.expr("INTERVAL 0 DAYS"), F.expr(f"INTERVAL {CONVERSION_DAYS} DAYS")
    )
    return clicks.join(purchases, follows, "left").select(
        "click_visit_id",
        "click_sequence_number",
        "purchase_visit_id",
        "purchase_sequence_number",
        "cookie_id",
        "page_id",
        "click_time",
        "purchase_time",
        "event_date",
    )


CONVERSIONS = DailyResult(
    "ad_conversions",
    lambda events: events.where(F.col("cookie_id").isNotNull() & F.col("event_type").isin(AD_CLICK, PURCHASE_EVENT)),
    ad_conversions,
    looks_ahead=CONVERSION_DAYS,
)


def web_ad_conversions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad clicks over the event stream, each with the purchases that follow within seven days."""
    return stream_daily(spark, data_dir, CONVERSIONS).drop("event_date")
