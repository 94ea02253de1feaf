"""Streaming jobs: copies count once, late rows count, and a restart picks
up where the last run stopped."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest

from custlytics.plans import clickstream, report_sql
from custlytics.sources.schemas import SCHEMAS
from custlytics.sources.tables import read_table
from custlytics.streaming import clickstream as streams
from custlytics.streaming import daily
from tests.compare import assert_matches
from tests.conftest import data_root

SOURCE = os.path.join(data_root(), "odd")


def _landing(scratch_dir):
    """A landing folder with the dimensions and the events split in two
    arrivals; the second repeats part of the first (redelivery) and holds
    the oldest events (late rows)."""
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for dim in ("page_hierarchy", "event_identifier", "users"):
        shutil.copy(os.path.join(SOURCE, f"{dim}.parquet"), landing)
    events = pq.read_table(os.path.join(SOURCE, "web_events.parquet")).sort_by("event_time")
    n = events.num_rows
    late, first = events.slice(0, n // 3), events.slice(n // 3)
    second = pa_concat(late, first.slice(0, n // 10))
    return landing, first, second


def pa_concat(a, b):
    import pyarrow as pa

    return pa.concat_tables([a, b])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


READERS = {"state": streams.read_ingested_events, "table": streams.read_table_ingested_events}


@pytest.mark.parametrize("dedup", ["state", "table"])
def test_ingest_resumes_without_loss_or_duplicates(spark, scratch_dir, dedup):
    landing, first, second = _landing(scratch_dir)
    target, cp = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "cp")
    read = READERS[dedup]
    pq.write_table(first, os.path.join(landing, "web_events-1.parquet"))
    streams.stream_checked_events(spark, landing, target, cp, dedup=dedup)
    partial = read(spark, target).count()
    pq.write_table(second, os.path.join(landing, "web_events-2.parquet"))
    streams.stream_checked_events(spark, landing, target, cp, dedup=dedup)
    streams.stream_checked_events(spark, landing, target, cp, dedup=dedup)
    got = read(spark, target)
    events = read_table(spark, SOURCE, "web_events")
    pages = read_table(spark, SOURCE, "page_hierarchy").select("page_id")
    types = read_table(spark, SOURCE, "event_identifier").select("event_type")
    want = events.join(pages, "page_id", "left_semi").join(types, "event_type", "left_semi").distinct()
    assert partial < got.count()
    assert got.count() == got.select("visit_id", "sequence_number").distinct().count()
    assert _rows(got) == _rows(want.select(*got.columns))


def test_running_counts_match_batch_after_restart(spark, scratch_dir):
    landing, first, second = _landing(scratch_dir)
    pq.write_table(first, os.path.join(landing, "web_events-1.parquet"))
    by_type = (os.path.join(scratch_dir, "by_type"), os.path.join(scratch_dir, "cp_type"))
    by_month = (os.path.join(scratch_dir, "by_month"), os.path.join(scratch_dir, "cp_month"))
    streams.events_by_type_stream(spark, landing, *by_type)
    streams.visits_by_month_stream(spark, landing, *by_month)
    pq.write_table(second, os.path.join(landing, "web_events-2.parquet"))
    streams.events_by_type_stream(spark, landing, *by_type)
    streams.visits_by_month_stream(spark, landing, *by_month)
    events = read_table(spark, SOURCE, "web_events")
    want_types = events.dropDuplicates(["visit_id", "sequence_number"]).groupBy("event_type").count()
    assert _rows(spark.read.parquet(by_type[0])) == _rows(want_types)
    assert _rows(spark.read.parquet(by_month[0])) == _rows(clickstream.visits_by_month(events))


def test_continuous_run_and_catch_up_share_state(spark, scratch_dir):
    landing, first, second = _landing(scratch_dir)
    target, cp = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "cp")
    pq.write_table(first, os.path.join(landing, "web_events-1.parquet"))
    query = streams.start_checked_events(spark, landing, every="1 second", target=target, checkpoint=cp)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    pq.write_table(second, os.path.join(landing, "web_events-2.parquet"))
    streams.stream_checked_events(spark, landing, target, cp)
    got = streams.read_ingested_events(spark, target)
    assert got.count() == got.select("visit_id", "sequence_number").distinct().count()
    events = read_table(spark, SOURCE, "web_events")
    pages = read_table(spark, SOURCE, "page_hierarchy").select("page_id")
    types = read_table(spark, SOURCE, "event_identifier").select("event_type")
    want = events.join(pages, "page_id", "left_semi").join(types, "event_type", "left_semi").distinct()
    assert _rows(got) == _rows(want.select(*got.columns))


def test_running_counts_continuous_then_catch_up(spark, scratch_dir):
    landing, first, second = _landing(scratch_dir)
    pq.write_table(first, os.path.join(landing, "web_events-1.parquet"))
    by_type = {"target": os.path.join(scratch_dir, "t"), "checkpoint": os.path.join(scratch_dir, "cp_t")}
    by_month = {"target": os.path.join(scratch_dir, "m"), "checkpoint": os.path.join(scratch_dir, "cp_m")}
    for start in (streams.start_events_by_type(spark, landing, every="1 second", **by_type),
                  streams.start_visits_by_month(spark, landing, every="1 second", **by_month)):
        try:
            start.processAllAvailable()
        finally:
            start.stop()
    pq.write_table(second, os.path.join(landing, "web_events-2.parquet"))
    streams.events_by_type_stream(spark, landing, **by_type)
    streams.visits_by_month_stream(spark, landing, **by_month)
    events = read_table(spark, SOURCE, "web_events")
    want_types = events.dropDuplicates(["visit_id", "sequence_number"]).groupBy("event_type").count()
    assert _rows(spark.read.parquet(by_type["target"])) == _rows(want_types)
    assert _rows(spark.read.parquet(by_month["target"])) == _rows(clickstream.visits_by_month(events))


def test_table_mode_replayed_batch_adds_nothing(spark, scratch_dir):
    """A micro-batch run twice, as after a failure between writing and
    committing, leaves the table unchanged."""
    landing, first, _ = _landing(scratch_dir)
    target = os.path.join(scratch_dir, "events")
    pages = read_table(spark, SOURCE, "page_hierarchy")
    names = read_table(spark, SOURCE, "event_identifier")
    write = streams._append_unseen(target, pages, names)
    pq.write_table(first, os.path.join(landing, "web_events-1.parquet"))
    batch = spark.read.schema(SCHEMAS["web_events"]).parquet(os.path.join(landing, "web_events-1.parquet"))
    write(batch, 0)
    once = _rows(streams.read_table_ingested_events(spark, target))
    write(batch, 0)
    assert _rows(streams.read_table_ingested_events(spark, target)) == once


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_table_mode_matches_sql(spark, scratch_dir, dataset):
    data_dir = os.path.join(data_root(), dataset)
    target = streams.stream_checked_events(
        spark, data_dir, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "cp"), dedup="table"
    )
    got = streams.read_table_ingested_events(spark, target)
    assert_matches(got, data_dir, report_sql("ingest_web_events_stream"))


def test_table_stored_as_folder(spark, scratch_dir):
    """A table that is a folder of part files streams like a single file, also
    when more files arrive beside it."""
    landing, first, second = _landing(scratch_dir)
    folder = os.path.join(landing, "web_events.parquet")
    os.makedirs(folder)
    half = first.num_rows // 2
    pq.write_table(first.slice(0, half), os.path.join(folder, "part-00000.parquet"))
    pq.write_table(first.slice(half), os.path.join(folder, "part-00001.parquet"))
    for arrived in (None, second):
        if arrived is not None:
            pq.write_table(arrived, os.path.join(folder, "part-00002.parquet"))
        events = spark.read.schema(SCHEMAS["web_events"]).parquet(folder)
        distinct = events.dropDuplicates(["visit_id", "sequence_number"])
        by_type = streams.web_events_by_type_stream(spark, landing)
        assert _rows(by_type) == _rows(distinct.groupBy("event_type").count())
        by_month = streams.web_visits_by_month_stream(spark, landing)
        assert _rows(by_month) == _rows(clickstream.visits_by_month(events))
        summary = daily.web_visit_summary_stream(spark, landing)
        assert _rows(summary) == _rows(clickstream.visit_summary(events, read_table(spark, landing, "users")))
        clean = streams.ingest_web_events_stream(spark, landing)
        assert 0 < clean.count() <= distinct.count()


@pytest.mark.parametrize("name", ["web_sessions_stream", "web_ad_conversions_stream"])
def test_late_events_revise_earlier_results(spark, scratch_dir, name):
    """After each arrival, late and redelivered events included, the result is that
    of all events at rest; a run without new files changes nothing."""
    landing, first, second = _landing(scratch_dir)
    pq.write_table(first, os.path.join(landing, "web_events-1.parquet"))
    everything = os.path.join(scratch_dir, "all")
    os.makedirs(everything)
    for arrived in (first, pa_concat(first, second)):
        if arrived is not first:
            pq.write_table(second, os.path.join(landing, "web_events-2.parquet"))
        pq.write_table(arrived, os.path.join(everything, "web_events.parquet"))
        for _ in range(2):
            assert_matches(getattr(daily, name)(spark, landing), everything, report_sql(name))


def test_sessions_join_over_midnight_and_late_events(spark, scratch_dir):
    """Events made up for the test: a late one closes the gap between two sessions."""
    at = lambda day, time: dt.datetime.fromisoformat(f"2020-01-0{day}T{time}")
    row = lambda visit, number, kind, time: (visit, "c1", 1, kind, number, time)
    early = [row("a", 1, 1, at(1, "23:40")), row("a", 2, 2, at(2, "00:09")), row("b", 1, 3, at(2, "01:00"))]
    late = [row("b", 0, 1, at(2, "00:38")), early[0]]
    for number, rows in enumerate((early, late)):
        spark.createDataFrame(rows, SCHEMAS["web_events"]).coalesce(1).write.parquet(f"{scratch_dir}/web_events-{number}.parquet")
        found = [tuple(r)[1:] for r in daily.web_sessions_stream(spark, scratch_dir).orderBy("session_start").collect()]
        if number == 0:
            assert [r[:4] for r in found] == [(at(1, "23:40"), at(2, "00:09"), 2, 1), (at(2, "01:00"), at(2, "01:00"), 1, 1)]
    assert found == [(at(1, "23:40"), at(2, "01:00"), 4, 2, 2, 1, True)]


def test_ingestion_writes_few_files(spark, scratch_dir):
    """A day gets a few files at most, however many tasks the batch had."""
    target = os.path.join(scratch_dir, "events")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        streams.stream_checked_events(spark, SOURCE, target, os.path.join(scratch_dir, "cp"), dedup="table")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    per_folder = [sum(f.endswith(".parquet") for f in files) for _, _, files in os.walk(target)]
    assert 0 < max(per_folder) <= 2
