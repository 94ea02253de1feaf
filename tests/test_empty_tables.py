"""Every report over empty tables agrees with its DuckDB statement: global
counts give one row of zeros or nulls, grouped reports give no rows."""

import os

import pyarrow.parquet as pq
import pytest

from custlytics.plans import all_report_sql
from tests.compare import TABLES, assert_matches
from tests.conftest import data_root
from tests.jobs import job

SQL = all_report_sql()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        schema = pq.read_schema(os.path.join(data_root(), "odd", f"{t}.parquet"))
        pq.write_table(schema.empty_table(), os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_on_empty_tables(spark, empty_dir, name):
    assert_matches(job(name)(spark, empty_dir), empty_dir, SQL[name])
