"""The cleaning predicates against a plain-Python statement of the rules, on random rows."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.operators import cleaning as ops
from tests.helpers import START, trip, trips_df

NAN = float("nan")
# Values on and around every bound, plus nulls and NaN.
AMOUNTS = st.sampled_from([None, NAN, -15.0, 0.0, 0.1, 0.11, 1.0, 2.0, 2.5, 2.51, 5.0, 10.0, 25.0, 50.0, 50.01, 70.0, 149.99, 150.0, 499.99, 500.0, 900.0])
RATES = st.sampled_from([None, 1.0, 1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 99.0])
MINUTES = st.sampled_from([None, -5, 0, 10])


def _gt(a, b):
    """SQL ``a > b`` where NaN is larger than every number and null is unknown (None)."""
    if a is None or b is None:
        return None
    if math.isnan(a):
        return not math.isnan(b)
    if math.isnan(b):
        return False
    return a > b


def _lt(a, b):
    return _gt(b, a)


def _and(*xs):
    if any(x is False for x in xs):
        return False
    if any(x is None for x in xs):
        return None
    return True


def _or(*xs):
    if any(x is True for x in xs):
        return True
    if any(x is None for x in xs):
        return None
    return False


def expected_outcome(distance, total, passengers, minutes, rate):
    pickup = START
    dropoff = None if minutes is None else START + dt.timedelta(minutes=minutes)
    time_ok = None if dropoff is None else dropoff > pickup
    valid = _and(_gt(distance, 0.1), _gt(total, 2.5), _gt(passengers, 0.0), time_ok)
    if valid is not True:
        return "invalid"
    ppm = None if distance == 0 else total / distance if not (math.isnan(total) or math.isnan(distance)) else NAN
    ruled = _or(
        _and(rate == 1.0 if rate is not None else None, _gt(ppm, 2.0), _lt(ppm, 25.0)),
        _and(rate == 2.0 if rate is not None else None, _gt(total, 50.0), _lt(total, 150.0)),
        _and(rate in (3.0, 4.0, 5.0) if rate is not None else None, _lt(total, 500.0)),
    )
    return "keep" if ruled is True else "rate_rule"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS, AMOUNTS, MINUTES, RATES), min_size=1, max_size=60))
def test_rules_match_plain_python(spark, rows):
    frames = [
        trip(
            trip_distance=d,
            total_amount=t,
            passenger_count=p,
            tpep_dropoff_datetime=None if m is None else START + dt.timedelta(minutes=m),
            RatecodeID=r,
            fare_amount=float(i),
        )
        for i, (d, t, p, m, r) in enumerate(rows)
    ]
    df = trips_df(spark, frames)
    valid = {r.fare_amount for r in ops.filter_valid_trips(df).select("fare_amount").collect()}
    kept = {r.fare_amount for r in ops.rate_ruled_trips(df).select("fare_amount").collect()}
    for i, row in enumerate(rows):
        got = "keep" if float(i) in kept else ("rate_rule" if float(i) in valid else "invalid")
        assert got == expected_outcome(*row), (row, got)
