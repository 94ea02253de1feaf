"""Operators against brute-force Python on small rows the tests build,
odd rows (nulls, repeats, ties) included."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from custlytics.functions.numeric import round_ratio, truncated_ratio
from custlytics.operators.ledger import closing_balances, signed_amount
from custlytics.operators.sequences import latest_state, pair_gap_mean_parts, transitions


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rng = random.Random(7)
    pairs = [(n, d) for n in range(-300, 301, 7) for d in (1, 2, 3, 7, 8, 200, 400, -3)]
    pairs += [(rng.randint(-10**15, 10**15), rng.randint(1, 10**9)) for _ in range(300)]
    pairs += [(5, 0), (None, 4), (4, None)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        "n", "d", round_ratio(F.col("n"), F.col("d"), 2).alias("r2"),
        round_ratio(F.col("n"), F.col("d"), 0).alias("r0"), truncated_ratio(F.col("n"), F.col("d")).alias("t"),
    ).collect()
    for row in got:
        if row.n is None or row.d is None or row.d == 0:
            assert row.r2 is None and row.r0 is None and row.t is None
            continue
        exact = Decimal(row.n) / Decimal(row.d)
        assert row.r2 == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert row.r0 == float(exact.quantize(Decimal("1"), rounding=ROUND_HALF_UP))
        assert row.t == int(exact)


def _history_rows(rng):
    rows = []
    for c in range(1, 40):
        for _ in range(rng.randint(1, 6)):
            d = None if rng.random() < 0.1 else dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 20))
            p = None if rng.random() < 0.05 else rng.randint(0, 4)
            rows.append((c, p, d))
            if rng.random() < 0.3:
                rows.append((c, p, d))  # an exact repeat
    return rows


def _sort_key(r):
    _, p, d = r
    return (d is None, d or dt.date.min, p is None, -1 if p is None else p)


def test_transitions_against_brute_force(spark):
    rows = _history_rows(random.Random(3))
    df = spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date")
    got = sorted(
        tuple(r)
        for r in transitions(df, "customer_id", ["start_date", "plan_id"]).select(
            "customer_id", "step", "plan_id", "start_date", "next_plan_id", "next_start_date"
        ).collect()
    )
    want = []
    for c in sorted({r[0] for r in rows}):
        hist = sorted([r for r in rows if r[0] == c], key=_sort_key)
        for i, (_, p, d) in enumerate(hist):
            nxt = hist[i + 1] if i + 1 < len(hist) else (None, None, None)
            want.append((c, i + 1, p, d, nxt[1], nxt[2]))
    assert got == sorted(want, key=repr) or sorted(got, key=repr) == sorted(want, key=repr)


def test_pair_gap_mean_against_all_pairs(spark):
    rows = _history_rows(random.Random(11))
    df = spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date")
    part = pair_gap_mean_parts(df, "customer_id", "plan_id", "start_date", 0, 3).first()
    gaps = [
        (a[2] - t[2]).days
        for t in rows for a in rows
        if t[0] == a[0] and t[1] == 0 and a[1] == 3 and t[2] is not None and a[2] is not None
    ]
    assert part.pairs == len(gaps)
    assert part.gap_days == sum(gaps)


def test_latest_state_breaks_ties_by_larger_plan(spark):
    rows = [(1, 1, dt.date(2020, 5, 1)), (1, 3, dt.date(2020, 5, 1)), (1, 4, dt.date(2021, 1, 1)),
            (2, 2, None), (2, 0, dt.date(2020, 1, 1))]
    df = spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date")
    got = sorted(tuple(r) for r in latest_state(df, "customer_id", "start_date", "plan_id",
                                                  F.lit(dt.date(2020, 12, 31))).collect())
    assert got == [(1, dt.date(2020, 5, 1), 3), (2, dt.date(2020, 1, 1), 0)]


def test_closing_balances_laws(spark):
    rng = random.Random(5)
    rows = []
    for c in range(1, 30):
        for _ in range(rng.randint(1, 8)):
            d = dt.date(2019, 12, 1) + dt.timedelta(days=rng.randint(0, 170))
            t = rng.choice(["deposit", "purchase", "withdrawal", None, " Deposit"])
            a = None if rng.random() < 0.1 else rng.randint(1, 999)
            rows.append((c, d, t, a))
    df = spark.createDataFrame(rows, "customer_id long, txn_date date, txn_type string, txn_amount long")
    ends = [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31), dt.date(2020, 4, 30)]
    out = closing_balances(df, "customer_id", "txn_date", signed_amount(F.col("txn_type"), F.col("txn_amount")), ends)
    got = {(r.customer_id, r.month_end): (r.net_change, r.closing_balance) for r in out.collect()}
    assert len(got) == 29 * 4
    for c in range(1, 30):
        for m in ends:
            signed = [
                (-a if t in ("purchase", "withdrawal") else a) if a is not None else 0
                for cc, d, t, a in rows if cc == c and d <= m
            ]
            month = [
                (-a if t in ("purchase", "withdrawal") else a) if a is not None else 0
                for cc, d, t, a in rows if cc == c and (d.year, d.month) == (m.year, m.month)
            ]
            assert got[(c, m)] == (sum(month), sum(signed))


def test_expand_copies_in_chunks(spark):
    from custlytics.operators.sequences import expand_copies

    states = spark.createDataFrame([(1, 7), (2, 1), (3, 25)], "k long, copies long")
    out = expand_copies(states, ["k"], chunk_rows=4, partitions=5)
    got = sorted((r.k, r.copy) for r in out.collect())
    assert got == sorted([(1, c) for c in range(1, 8)] + [(2, 1)] + [(3, c) for c in range(1, 26)])


def test_oversized_copy_groups_spread_over_tasks(spark):
    from custlytics.operators.sequences import expand_copies

    states = spark.createDataFrame([(1, 3), (2, 400)], "k long, copies long")
    out = expand_copies(states, ["k"], chunk_rows=10, partitions=8).withColumn("task", F.spark_partition_id())
    tasks = {r.task for r in out.where("k = 2").select("task").distinct().collect()}
    assert len(tasks) > 1
    assert out.where("k = 2").count() == 400 and out.where("k = 1").count() == 3


def test_before_after_against_brute_force(spark):
    from custlytics.operators.periods import before_after

    rng = random.Random(9)
    rows = [(rng.choice([2019, 2020, None]), rng.choice([None] + list(range(10, 40))),
             None if rng.random() < 0.1 else rng.randint(0, 500)) for _ in range(400)]
    df = spark.createDataFrame(rows, "y int, w int, s long")
    got = {r.y: (r.sales_change, r.change_pct) for r in before_after(df, "w", "s", (13, 24), (25, 36), by=["y"]).collect()}
    want = {}
    for y in {r[0] for r in rows if r[1] is not None and 13 <= r[1] <= 36}:
        b = [s for yy, w, s in rows if yy == y and w is not None and 13 <= w <= 24 and s is not None]
        a = [s for yy, w, s in rows if yy == y and w is not None and 25 <= w <= 36 and s is not None]
        has_b = any(yy == y and w is not None and 13 <= w <= 24 for yy, w, _ in rows)
        has_a = any(yy == y and w is not None and 25 <= w <= 36 for yy, w, _ in rows)
        before = sum(b) if b else None
        after = sum(a) if a else None
        if not has_b:
            before = None
        if not has_a:
            after = None
        if before is None or after is None:
            want[y] = (None, None)
            continue
        pct = None if before == 0 else float(
            (Decimal(100 * (after - before)) / Decimal(before)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        )
        want[y] = (after - before, pct)
    assert got == want
    one = before_after(df.where("y = 2020"), "w", "s", (21, 24), (25, 28)).collect()
    assert len(one) == 1


def test_missing_periods(spark):
    import pytest

    from custlytics.operators.periods import missing_periods

    df = spark.createDataFrame([(1,), (3,), (None,), (60,)], "w int")
    assert sorted(r.w for r in missing_periods(spark, df, "w", 1, 5).collect()) == [2, 4, 5]
    with pytest.raises(ValueError):
        missing_periods(spark, df, "w", 5, 1)


def test_closing_balances_with_month_gaps(spark):
    rows = [(1, dt.date(2020, 1, 10), "deposit", 10), (1, dt.date(2020, 2, 10), "deposit", 20),
            (1, dt.date(2020, 3, 10), "purchase", 5), (2, dt.date(2020, 4, 1), None, 7)]
    df = spark.createDataFrame(rows, "customer_id long, txn_date date, txn_type string, txn_amount long")
    ends = [dt.date(2020, 1, 31), dt.date(2020, 3, 31)]
    out = closing_balances(df, "customer_id", "txn_date", signed_amount(F.col("txn_type"), F.col("txn_amount")), ends)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, ends[0], 10, 10), (1, ends[1], -5, 25), (2, ends[0], 0, 0), (2, ends[1], 0, 0)]
