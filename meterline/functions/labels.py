"""Display labels of the zone and route reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def location_label(zone: Column | str, borough: Column | str) -> Column:
    """``<zone> (<borough>)``; null when either part is null (``concat`` keeps nulls)."""
    z = F.col(zone) if isinstance(zone, str) else zone
    b = F.col(borough) if isinstance(borough, str) else borough
    return F.concat(z, F.lit(" ("), b, F.lit(")"))


def route_label(pickup: Column | str, dropoff: Column | str) -> Column:
    """``<pickup> to <dropoff>``; null when either name is null."""
    p = F.col(pickup) if isinstance(pickup, str) else pickup
    d = F.col(dropoff) if isinstance(dropoff, str) else dropoff
    return F.concat(p, F.lit(" to "), d)
