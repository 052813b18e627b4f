"""The exact order statistic against a brute-force sort."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.operators.quantiles import exact_quantile_by


def target_rank(p, n):
    return max(1, math.ceil(Decimal(str(p)) * n))


def _brute(values, p):
    ordered = sorted(values, key=lambda x: (math.isnan(x), x))
    k = target_rank(p, len(ordered))
    return ordered[k - 1]


def test_positions_are_exact_decimals(spark):
    for p, n, k in ((0.997, 1000, 997), (0.997, 2000, 1994), (0.2, 10, 2), (0.2, 11, 3)):
        row = exact_quantile_by(spark.range(n), "id", p).first()
        assert (row.k, row.cutoff, row.n_below) == (k, k - 1, k - 1)


def test_exact_quantile_over_the_whole_range_of_numbers(spark):
    pick = random.Random(3)
    longs = [pick.choice([1, -1]) * pick.getrandbits(pick.randint(1, 63)) for _ in range(2000)] + [-(1 << 63), (1 << 63) - 1]
    doubles = [x * 10.0 ** pick.randint(-300, 280) for x in longs[:1500]] + [0.0, -0.0, math.inf, -math.inf, 5e-324]
    for values, kind in ((longs, "bigint"), (doubles, "double")):
        df = spark.createDataFrame([(v,) for v in values], f"v {kind}").repartition(3)
        for p in (0.0001, 0.1, 0.5, 0.83, 1.0):
            row = exact_quantile_by(df, "v", p).first()
            want = sorted(values)[target_rank(p, len(values)) - 1]
            assert row.cutoff == want and row.n_below == sum(v < want for v in values)


def test_exact_quantile_with_groups_nans_and_ties(spark):
    random.seed(7)
    rows = [("a", float(random.randint(0, 40))) for _ in range(3000)]
    rows += [("b", random.random()) for _ in range(500)] + [("b", float("nan"))] * 20
    rows += [("c", 1.0)] * 3
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantile_by(df, "v", 0.997, ["g"]).collect()}
    for g in "abc":
        values = [v for k, v in rows if k == g]
        expected = _brute(values, 0.997)
        cutoff = got[g].cutoff
        assert (math.isnan(expected) and math.isnan(cutoff)) or cutoff == expected
        assert got[g].n_rows == len(values)


def test_exact_quantile_on_longs(spark):
    values = list(range(-500, 500))
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    row = exact_quantile_by(df, "v", 0.2).collect()[0]
    assert row.cutoff == sorted(values)[target_rank(0.2, 1000) - 1]
    assert row.n_below == 199 and row.n_equal == 1


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=300))
def test_exact_quantile_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    got = exact_quantile_by(df, "v", 0.997).collect()[0]
    assert got.cutoff == _brute(values, 0.997)


def test_buckets_are_never_null_so_that_joins_add_no_filter_on_them(spark):
    from meterline.operators.quantiles import _bucket

    values = spark.createDataFrame([(1.5, 2), (None, None)], "v double, n bigint")
    assert not any(f.nullable for f in values.select(_bucket(values.v, True), _bucket(values.n, False)).schema)
