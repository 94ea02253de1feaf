"""Streaming clickstream jobs: ingestion with quarantine, running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from custlytics.operators.quality import CLEAN, missing_from, with_reason, with_status
from custlytics.sources.schemas import SCHEMAS
from custlytics.sources.tables import read_stream, read_table
from custlytics.sources.warehouse import output_path, read_written
from custlytics.streaming.stored import EVENT_KEY, each_once, event_days, run_to_end, unseen_events, write_by_day

# Version of the streaming logic.  Checkpoints and file-sink logs belong to
# one version of a query, so both live under a folder named with it; a change
# to a query's logic bumps this and starts fresh state instead of resuming
# from state the new query cannot read.
LOGIC_VERSION = 2

EVENT_COLUMNS = ("visit_id", "sequence_number", "cookie_id", "page_id", "event_type", "event_time")


def _locations(
    spark: SparkSession, data_dir: str, name: str, target: str | None, checkpoint: str | None
) -> tuple[str, str]:
    """Output table and checkpoint of a streaming job, defaulting to versioned
    folders for this source under the shared checkpoint folder."""
    versioned = f"{name}-v{LOGIC_VERSION}"
    target = target or output_path(spark, data_dir, versioned)
    checkpoint = checkpoint or output_path(spark, data_dir, f"_checkpoints/{versioned}")
    return target, checkpoint


def checked_events(events: DataFrame, pages: DataFrame, event_names: DataFrame) -> DataFrame:
    """Events annotated with ``reason`` (unknown page or unknown event type) and ``status``.

    ``events`` may be a stream; the dimensions are small static tables joined
    to every micro-batch.
    """
    known_pages = pages.select(F.col("page_id").alias("known_page")).distinct()
    known_types = event_names.select(F.col("event_type").alias("known_type")).distinct()
    joined = events.join(known_pages, F.col("page_id") == F.col("known_page"), "left").join(
        known_types, F.col("event_type") == F.col("known_type"), "left"
    )
    reasoned = with_reason(
        joined,
        [
            ("unknown_page", F.col("page_id").isNull() | missing_from(F.col("page_id"), F.col("known_page"))),
            (
                "unknown_event_type",
                F.col("event_type").isNull() | missing_from(F.col("event_type"), F.col("known_type")),
            ),
        ],
    )
    return with_status(reasoned.select(*EVENT_COLUMNS, "reason"))


def checked_events_writer(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataStreamWriter, str]:
    """The events ingestion query, ready to start, and its ``target``.

    One streaming query: de-duplicate on the event key, check against the
    page and event-type dimensions, and append to a Parquet table partitioned
    by status.  The file sink commits each micro-batch in its own log, which
    together with the checkpoint gives exactly-once output across restarts.
    """
    target, checkpoint = _locations(spark, data_dir, "web_events", target, checkpoint)
    stream = read_stream(spark, data_dir, "web_events", max_files_per_trigger)
    checked = checked_events(
        stream.dropDuplicates(EVENT_KEY),
        read_table(spark, data_dir, "page_hierarchy"),
        read_table(spark, data_dir, "event_identifier"),
    )
    writer = (
        checked.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer, target


def _append_unseen(target: str, pages: DataFrame, event_names: DataFrame):
    """The micro-batch writer of table-backed de-duplication."""

    def write(batch: DataFrame, batch_id: int) -> None:
        declared = SCHEMAS["web_events"]
        typed = batch.select(*[F.col(c).cast(declared[c].dataType).alias(c) for c in EVENT_COLUMNS])
        events = typed.withColumn("event_date", F.to_date("event_time"))
        fresh = unseen_events(each_once(events), target, _table_schema(), event_days(events))
        checked = checked_events(fresh.drop("event_date"), pages, event_names)
        write_by_day(checked.withColumn("event_date", F.to_date("event_time")), target, by=("status",))

    return write


def _table_schema() -> T.StructType:
    return T.StructType(
        [
            *[SCHEMAS["web_events"][c] for c in EVENT_COLUMNS],
            T.StructField("reason", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("event_date", T.DateType()),
        ]
    )


def table_checked_events_writer(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataStreamWriter, str]:
    """The events ingestion with the stored table as its de-duplication state.

    Each micro-batch folds its own copies, drops events already stored (an
    anti-join against the table's partitions for the batch's event days) and
    appends the rest, partitioned by status and event day.  No streaming
    state grows with the history.  A batch that is run again after a failure finds its own rows
    already stored and adds nothing, so the table stays free of duplicates
    across restarts.  The cost moves to reading the key columns of the days a
    batch touches, which grows with how far back late rows reach.
    """
    target, checkpoint = _locations(spark, data_dir, "web_events-table", target, checkpoint)
    stream = read_stream(spark, data_dir, "web_events", max_files_per_trigger)
    pages = read_table(spark, data_dir, "page_hierarchy")
    event_names = read_table(spark, data_dir, "event_identifier")
    writer = stream.writeStream.foreachBatch(_append_unseen(target, pages, event_names)).option(
        "checkpointLocation", checkpoint
    )
    return writer, target


_INGEST_WRITERS = {"state": checked_events_writer, "table": table_checked_events_writer}


def stream_checked_events(spark: SparkSession, data_dir: str, *args, dedup: str = "state", **kwargs) -> str:
    """Ingest every event file present in ``data_dir`` and stop; returns the table's path.

    ``dedup="state"`` (the default) keeps seen event keys in streaming state,
    see :func:`checked_events_writer`; ``dedup="table"`` uses the stored table
    instead, see :func:`table_checked_events_writer`.  Each mode has its own
    table and checkpoint.  Other arguments are those of the writers.
    """
    writer, target = _INGEST_WRITERS[dedup](spark, data_dir, *args, **kwargs)
    run_to_end(writer.trigger(availableNow=True).start())
    return target


def start_checked_events(
    spark: SparkSession, data_dir: str, every: str = "1 minute", dedup: str = "state", **kwargs
) -> StreamingQuery:
    """Start the ingestion continuously, one micro-batch ``every`` interval.

    Shares checkpoint and table with :func:`stream_checked_events` in the same
    ``dedup`` mode, so the two can take turns on the same stream.
    """
    writer, _ = _INGEST_WRITERS[dedup](spark, data_dir, **kwargs)
    return writer.trigger(processingTime=every).start()


def _event_schema() -> T.StructType:
    return T.StructType([SCHEMAS["web_events"][c] for c in EVENT_COLUMNS])


def read_ingested_events(spark: SparkSession, target: str, status: str = CLEAN) -> DataFrame:
    """Rows of the ingested events table with the given status."""
    schema = T.StructType(
        [*_event_schema().fields, T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())]
    )
    keep = read_written(spark, target, schema).where(F.col("status") == status)
    return keep.select(*EVENT_COLUMNS) if status == CLEAN else keep.select(*EVENT_COLUMNS, "reason")


def read_table_ingested_events(spark: SparkSession, target: str, status: str = CLEAN) -> DataFrame:
    """Rows with the given status of an events table ingested with ``dedup="table"``."""
    keep = read_written(spark, target, _table_schema()).where(F.col("status") == status)
    return keep.select(*EVENT_COLUMNS) if status == CLEAN else keep.select(*EVENT_COLUMNS, "reason")


def _overwrite(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def running_counts_writer(counts: DataFrame, target: str, checkpoint: str) -> DataStreamWriter:
    """Keep the complete result of a streaming aggregation in a table at ``target``.

    Each micro-batch replaces the table with the complete, updated result,
    which is small (one row per group); the aggregation state itself lives in
    the checkpoint.
    """
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite(target))
        .option("checkpointLocation", checkpoint)
    )


def _event_type_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataStreamWriter, str]:
    target, checkpoint = _locations(spark, data_dir, "events_by_type", target, checkpoint)
    stream = read_stream(spark, data_dir, "web_events", max_files_per_trigger)
    counts = stream.dropDuplicates(EVENT_KEY).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    return running_counts_writer(counts, target, checkpoint), target


def _month_visit_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataStreamWriter, str]:
    target, checkpoint = _locations(spark, data_dir, "visits_by_month", target, checkpoint)
    stream = read_stream(spark, data_dir, "web_events", max_files_per_trigger)
    pairs = stream.select(F.month("event_time").alias("month_number"), "visit_id").dropDuplicates()
    counts = pairs.groupBy("month_number").agg(F.count(F.lit(1)).alias("visits"))
    return running_counts_writer(counts, target, checkpoint), target


def events_by_type_stream(spark: SparkSession, data_dir: str, *args, **kwargs) -> str:
    """Bring the running count of distinct events per event type up to date
    with every file present, and stop; returns the result table's path."""
    writer, target = _event_type_counts(spark, data_dir, *args, **kwargs)
    run_to_end(writer.trigger(availableNow=True).start())
    return target


def start_events_by_type(spark: SparkSession, data_dir: str, every: str = "1 minute", **kwargs) -> StreamingQuery:
    """Keep the running event-type count up to date continuously."""
    writer, _ = _event_type_counts(spark, data_dir, **kwargs)
    return writer.trigger(processingTime=every).start()


def visits_by_month_stream(spark: SparkSession, data_dir: str, *args, **kwargs) -> str:
    """Bring the running count of distinct visits per month of year up to date
    with every file present, and stop; returns the result table's path."""
    writer, target = _month_visit_counts(spark, data_dir, *args, **kwargs)
    run_to_end(writer.trigger(availableNow=True).start())
    return target


def start_visits_by_month(spark: SparkSession, data_dir: str, every: str = "1 minute", **kwargs) -> StreamingQuery:
    """Keep the running visits-per-month count up to date continuously."""
    writer, _ = _month_visit_counts(spark, data_dir, **kwargs)
    return writer.trigger(processingTime=every).start()


# ---------------------------------------------------------------- jobs


def _ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the events ingestion to the end of its input; return all stored events.

    The table is its own de-duplication state, so no streaming state grows
    with the number of events.
    """
    target = stream_checked_events(spark, data_dir, dedup="table")
    return spark.read.schema(_table_schema()).parquet(target)


def ingest_web_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the events ingestion stream to the end of its input; return the clean events."""
    return _ingested(spark, data_dir).where(F.col("status") == CLEAN).select(*EVENT_COLUMNS)


def web_events_by_type_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the events ingestion to the end of its input and count what it has
    stored, quarantined events included, per event type."""
    return _ingested(spark, data_dir).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


def web_visits_by_month_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the running visits-per-month count to the end of its input; return the counts."""
    schema = T.StructType(
        [T.StructField("month_number", T.IntegerType()), T.StructField("visits", T.LongType())]
    )
    out = spark.read.schema(schema).parquet(visits_by_month_stream(spark, data_dir))
    return out.select("month_number", "visits").orderBy(F.asc_nulls_last("month_number"))
