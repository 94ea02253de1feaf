"""Every report agrees with the DuckDB statement shipped beside it, on the
regular tables and on the odd tables (nulls, repeats, unknown keys)."""

import os

import pytest

from custlytics.plans import all_report_sql
from tests.compare import assert_matches
from tests.conftest import data_root
from tests.jobs import job

SQL = all_report_sql()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, name, dataset):
    data_dir = os.path.join(data_root(), dataset)
    assert_matches(job(name)(spark, data_dir), data_dir, SQL[name])


def test_every_sql_has_a_report():
    for name in SQL:
        assert callable(job(name))
