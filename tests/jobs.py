"""Lookup of report jobs by name, for the tests."""

from custlytics.catalog import job, jobs

__all__ = ["job", "jobs"]
