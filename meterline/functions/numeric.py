"""Numeric expressions: price per mile and integer conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_per_mile(total: Column | str = "total_amount", distance: Column | str = "trip_distance") -> Column:
    """``total / distance``, unrounded; null for a zero or null distance.

    ``try_divide`` keeps the job alive under ANSI mode, where ``x / 0``
    raises.  Catalyst may merge filters, so no earlier filter can be relied on
    to remove zero distances first.
    """
    t = F.col(total) if isinstance(total, str) else total
    d = F.col(distance) if isinstance(distance, str) else distance
    return F.try_divide(t.cast("double"), d.cast("double"))


def round_to_int(value: Column | str) -> Column:
    """Round half to even and convert to a 32-bit int; null when not representable.

    NaN, infinities and values outside the int range become null instead of
    failing the job; ``conform_fact_types`` reports them separately.  ``rint``
    gives what ``bround`` does without going through decimals for each value.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.rint(v.cast("double")).try_cast("int")
