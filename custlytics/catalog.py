"""Find report jobs by name.

Every job is a function of ``(spark, data_dir)`` whose name starts with its
domain: ``sub_``, ``bank_``, ``sales_``, ``web_``, ``ingest_`` or ``upsert_``.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = (
    "custlytics.plans.subscriptions",
    "custlytics.plans.banking",
    "custlytics.plans.sales",
    "custlytics.plans.clickstream",
    "custlytics.plans.ingest",
    "custlytics.streaming.clickstream",
    "custlytics.streaming.daily",
)
PREFIXES = ("sub_", "bank_", "sales_", "web_", "ingest_", "upsert_")

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job, by name."""
    out: dict[str, Job] = {}
    for module in JOB_MODULES:
        mod = importlib.import_module(module)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith(PREFIXES) and fn.__module__ == module:
                out[name] = fn
    return out


def job(name: str) -> Job:
    """The job called ``name``."""
    found = jobs()
    if name not in found:
        raise KeyError(f"no job named {name!r}")
    return found[name]
