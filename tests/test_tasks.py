"""Larger tables are dealt over more tasks, so a task's memory stays the same."""

import os
import re

import pytest

from custlytics.operators import tasks
from custlytics.plans.clickstream import page_flow
from custlytics.sources.tables import read_table
from custlytics.streaming.stored import each_once
from tests.conftest import data_root

DATA = os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def events(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)
    return read_table(spark, DATA, "web_events")


def test_page_flow_tasks_grow_with_events(spark, events):
    plan = page_flow(events, read_table(spark, DATA, "page_hierarchy"))._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"hashpartitioning\(visit_id[^)]*, (\d+)\), REPARTITION_BY_NUM", plan)
    assert shuffles and set(shuffles) == {str(events.count() // 100 + 1)}


def test_batch_tasks_grow_with_events(events):
    twice = events.union(events)
    once = each_once(twice)
    assert once.rdd.getNumPartitions() == twice.count() // 100 + 1
    assert once.count() == events.distinct().count()
