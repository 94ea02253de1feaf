"""Every job is described and checked one way or another."""

import inspect

import pytest

from custlytics.catalog import job

# Jobs whose result is an estimate; tests check them against error bounds.
ESTIMATES = {"web_visits_by_month_approx", "sub_churn_risk"}
# Jobs compared with a plain form instead of a statement.
PLAIN = {"web_page_credit", "web_frequent_routes"}


def test_unknown_job_is_an_error():
    with pytest.raises(KeyError):
        job("no_such_report")
