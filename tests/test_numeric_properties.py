"""Property tests of the exact rounding helpers against Python's Decimal."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custlytics.functions.numeric import percent, round_percent, round_ratio, round_ratio_decimal

WHOLE = st.integers(min_value=-(10**15), max_value=10**15)
DIVISOR = st.integers(min_value=-(10**9), max_value=10**9)


def _quantize(value: Decimal, scale: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


@settings(max_examples=15, deadline=None)
@example(pairs=[(72_057_594_037_929, 1), (2_882_303_761_519, 1)], scale=3)
@given(pairs=st.lists(st.tuples(WHOLE, DIVISOR), min_size=1, max_size=40), scale=st.integers(0, 4))
def test_rounding_matches_decimal(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        "n", "d",
        round_ratio(F.col("n"), F.col("d"), scale).alias("r"),
        round_ratio_decimal(F.col("n"), F.col("d"), scale, 38).alias("rd"),
        round_percent(F.col("n"), F.col("d"), scale).alias("p"),
        percent(F.col("n"), F.col("d")).alias("u"),
    ).collect()
    for row in got:
        if row.d == 0:
            assert row.r is None and row.rd is None and row.p is None and row.u is None
            continue
        exact = Decimal(row.n) / Decimal(row.d)
        assert row.rd == _quantize(exact, scale)
        assert row.r == float(_quantize(exact, scale))
        assert row.p == float(_quantize(exact * 100, scale))
        assert row.u == float(row.n * 100) / float(row.d)


def test_null_ratio_is_null(spark):
    row = spark.createDataFrame([(None, 1), (1, None), (1, 0)], "n long, d long")
    assert [r.r for r in row.select(round_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()] == [None] * 3
