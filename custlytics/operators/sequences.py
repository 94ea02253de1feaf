"""Ordered per-entity histories: steps, successors, states in force, paths.

Histories are ordered within each entity (a customer), which needs a window
partitioned by the entity.  Exact repeats of a row are first collapsed into a
single state with a ``copies`` count, using a partially aggregated ``groupBy``,
so however many copies of a row there are they never reach the window sort as
separate rows.  What one window partition then sorts is a customer's distinct
(date, plan) pairs: at most the number of days in the history times the
number of plans, whatever the row count.  Repeats are put back only where the
output has one row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collapse_copies(df: DataFrame, cols: Sequence[str], copies: str = "copies") -> DataFrame:
    """Distinct rows over ``cols`` with the number of input rows behind each."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))


def _order(cols: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(c) for c in cols]


def ordered_states(
    df: DataFrame,
    entity: str,
    order: Sequence[str],
    carry: Sequence[str] = (),
    copies: str = "copies",
) -> DataFrame:
    """Distinct states of each entity in order, ascending with nulls last.

    Adds ``copies`` (rows behind the state), ``first_step`` (1-based position
    of its first copy in the entity's full history), ``prev_<c>`` and
    ``next_<c>`` for every column of ``order`` and ``carry`` (the neighbouring
    distinct state, null at either end).  States equal in ``order`` are
    ordered by ``carry``, so the result never depends on task order.
    """
    cols = [*order, *carry]
    states = collapse_copies(df, [entity, *cols], copies)
    w = Window.partitionBy(entity).orderBy(*_order(cols))
    before = F.sum(copies).over(w.rowsBetween(Window.unboundedPreceding, -1))
    out = states.withColumn("first_step", F.coalesce(before, F.lit(0)) + 1)
    for c in cols:
        out = out.withColumn(f"next_{c}", F.lead(c).over(w)).withColumn(
            f"prev_{c}", F.lag(c).over(w)
        )
    return out


def expand_copies(
    states: DataFrame,
    key: Sequence[str],
    copies: str = "copies",
    chunk_rows: int = 1 << 20,
    partitions: int | None = None,
) -> DataFrame:
    """One row per copy of each state, numbered ``copy`` = 1 .. ``copies``.

    Each state is cut into chunks of at most ``chunk_rows`` copies (one chunk
    for almost every state) and the chunk rows are hash-partitioned on
    ``key`` and the chunk number over ``partitions`` tasks (the session's
    shuffle partitions by default) before they are expanded.  A state that
    stands for a third of all rows is therefore rebuilt by many tasks, none
    holding more than ``chunk_rows`` copies at once.  The price is one
    shuffle of the compact state rows; expanding only the oversized states
    on a separate branch measured slower, because the ordering window then
    runs once per branch.
    """
    if partitions is None:
        partitions = int(states.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = F.col(copies)
    chunks = states.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk_rows)))
    ).repartition(partitions, *key, "chunk")
    first = F.col("chunk") * chunk_rows + 1
    last = F.least((F.col("chunk") + 1) * chunk_rows, n)
    return chunks.withColumn("copy", F.explode(F.sequence(first, last))).drop("chunk")


def transitions(
    df: DataFrame,
    entity: str,
    order: Sequence[str],
    carry: Sequence[str] = (),
    follow: Sequence[str] | None = None,
) -> DataFrame:
    """One row per input row with its ``step`` in the entity's history and the
    values of ``follow`` (default: ``order``) on the following row as ``next_<c>``.

    Identical rows take adjacent steps; the successor of all but the last copy
    is the row itself.
    """
    follow = list(order if follow is None else follow)
    states = ordered_states(df, entity, order, carry)
    expanded = expand_copies(states, [entity, *order])
    last_copy = F.col("copy") == F.col("copies")
    return expanded.select(
        entity,
        (F.col("first_step") + F.col("copy") - 1).cast("int").alias("step"),
        *order,
        *carry,
        *[F.when(last_copy, F.col(f"next_{c}")).otherwise(F.col(c)).alias(f"next_{c}") for c in follow],
    )


def date_rank_key(date: Column, tie: Column) -> Column:
    """A BIGINT that orders rows by ``date``, then by the integer ``tie``.

    Used with ``max`` to pick the latest row: unlike ``max`` of a struct it
    keeps a fixed-width aggregation buffer, so Spark can aggregate by hash
    instead of sorting.
    """
    return F.unix_date(date).cast("long") * (1 << 32) + (tie.cast("long") + (1 << 31))


def key_date(key: Column) -> Column:
    """The date packed by :func:`date_rank_key`."""
    return F.date_from_unix_date(F.floor(key / (1 << 32)).cast("int"))


def key_tie(key: Column) -> Column:
    """The tie value packed by :func:`date_rank_key`."""
    return (F.pmod(key, F.lit(1 << 32)) - (1 << 31)).cast("int")


def latest_state(
    df: DataFrame, entity: str, date: str, tie: str, cutoff: Column | None = None
) -> DataFrame:
    """Per entity, the row with the latest ``date`` (on or before ``cutoff``),
    the largest ``tie`` winning among rows on that date.

    A plain aggregation, so it combines map-side and a busy entity costs no
    more than a quiet one.
    """
    rows = df.where(F.col(date).isNotNull() & F.col(tie).isNotNull())
    if cutoff is not None:
        rows = rows.where(F.col(date) <= cutoff)
    latest = rows.groupBy(entity).agg(F.max(date_rank_key(F.col(date), F.col(tie))).alias("k"))
    return latest.select(entity, key_date(F.col("k")).alias(date), key_tie(F.col("k")).alias(tie))


def pair_gap_mean_parts(
    df: DataFrame, entity: str, state: str, date: str, start_state: int, end_state: int
) -> DataFrame:
    """Numerator and denominator of the mean day gap over all (start, end) row pairs.

    Every row in ``start_state`` is paired with every row in ``end_state`` of
    the same entity, repeats included.  The pairs are never built: for an
    entity with ``ns`` start rows summing to ``Ss`` days and ``ne`` end rows
    summing to ``Se`` days, the gaps sum to ``ns * Se - ne * Ss`` over
    ``ns * ne`` pairs.  Returns one row with ``gap_days`` and ``pairs``.
    """
    day = F.unix_date(F.col(date)).cast("long")
    is_start = (F.col(state) == start_state) & F.col(date).isNotNull()
    is_end = (F.col(state) == end_state) & F.col(date).isNotNull()
    per_entity = df.groupBy(entity).agg(
        F.count_if(is_start).alias("ns"),
        F.coalesce(F.sum(F.when(is_start, day)), F.lit(0)).alias("ss"),
        F.count_if(is_end).alias("ne"),
        F.coalesce(F.sum(F.when(is_end, day)), F.lit(0)).alias("se"),
    )
    whole = "decimal(38,0)"
    ns, ne = F.col("ns").cast(whole), F.col("ne").cast(whole)
    return per_entity.agg(
        F.sum(ns * F.col("se") - ne * F.col("ss")).alias("gap_days"),
        F.sum(ns * ne).alias("pairs"),
    )


def state_paths(
    df: DataFrame, entity: str, order: Sequence[str], state: str, label: str, sep: str = " > "
) -> DataFrame:
    """Per entity, the labels of its states in order joined by ``sep``, with
    consecutive rows of the same ``state`` collapsed into one.

    Exact repeats are folded first; each entity's distinct states are then
    collected, sorted (ascending, nulls last) and cleaned of consecutive
    repeats inside the array, so no window is needed.  One entity's array
    holds its distinct states, not its rows.
    """
    cols = list(dict.fromkeys([*order, state, label]))
    states = collapse_copies(df, [entity, *cols])
    sort_key = [f for c in order for f in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c))]
    extra = [F.col(c).alias(c) for c in cols if c not in order]
    history = F.array_sort(F.collect_list(F.struct(*sort_key, *extra)))
    per_entity = states.groupBy(entity).agg(history.alias("history"))
    h = F.col("history")
    changes = F.filter(h, lambda x, i: (i == 0) | ~x[state].eqNullSafe(h[i - 1][state]))
    return per_entity.select(entity, F.array_join(F.transform(changes, lambda x: x[label]), sep).alias("path"))
