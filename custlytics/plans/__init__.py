"""Ready-made reports and jobs, one sub-package per business domain.

Each report exists twice: as a function of DataFrames (for composition and
tests) and as a job of ``(spark, data_dir)`` that reads the source tables
from ``data_dir``.  Beside each report lies an independent DuckDB query of
the same name (``<name>.sql``) that states what the report returns; the
tests compare the two.
"""

from __future__ import annotations

from importlib import resources

# Packages whose reports carry a DuckDB statement beside them.
PACKAGES = (
    "custlytics.plans.subscriptions",
    "custlytics.plans.banking",
    "custlytics.plans.sales",
    "custlytics.plans.clickstream",
    "custlytics.plans.ingest",
    "custlytics.streaming",
)


def report_sql(name: str) -> str | None:
    """The DuckDB statement beside report ``name``, or None if it has none."""
    for package in PACKAGES:
        res = resources.files(package).joinpath(f"{name}.sql")
        if res.is_file():
            return res.read_text()
    return None


def all_report_sql() -> dict[str, str]:
    """Every DuckDB statement shipped beside a report, by report name."""
    out = {}
    for package in PACKAGES:
        for res in resources.files(package).iterdir():
            if res.name.endswith(".sql"):
                out[res.name[: -len(".sql")]] = res.read_text()
    return out
