"""Averages over entities and over rows, with exact half-away-from-zero rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlytics.functions.numeric import round_ratio, truncated_ratio


def per_entity_average(
    df: DataFrame, entity: str, measures: dict[str, Column], scale: int = 0
) -> DataFrame:
    """Aggregate ``measures`` per entity, then average each over the entities.

    ``measures`` maps a name to an aggregate Column whose per-entity value is
    a whole number (a count, or an already rounded mean); the result has one
    row with ``avg_<name>`` = the mean over entities with a non-null value,
    rounded half away from zero to ``scale`` places.  Two partially
    aggregated steps: one shuffle on the entity, one single-row merge.
    """
    per_entity = df.groupBy(entity).agg(*[agg.alias(name) for name, agg in measures.items()])
    return per_entity.agg(
        *[round_ratio(F.sum(name), F.count(name), scale).alias(f"avg_{name}") for name in measures]
    )


def compare_averages(
    df: DataFrame,
    by: Sequence[str],
    row_ratio: str,
    numerator: str,
    denominator: str,
    ratio_scale: int = 2,
) -> DataFrame:
    """Two averages per ``by``: the mean of the per-row ratios against the
    ratio of the totals.

    ``mean_of_ratios`` averages ``row_ratio`` (a decimal with ``ratio_scale``
    places, null rows skipped) and rounds to a whole number;
    ``ratio_of_sums`` divides the total ``numerator`` by the total
    ``denominator`` and truncates toward zero (null for a zero total).
    """
    units = (F.col(row_ratio) * 10**ratio_scale).cast("long")
    return df.groupBy(*by).agg(
        round_ratio(F.sum(units), F.count(units) * 10**ratio_scale, 0).alias("mean_of_ratios"),
        truncated_ratio(F.sum(numerator), F.sum(denominator)).alias("ratio_of_sums"),
    )
