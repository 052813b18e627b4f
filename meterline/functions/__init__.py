"""Column expressions shared by the jobs; all are built-in Spark functions."""

from meterline.functions.labels import location_label, route_label
from meterline.functions.numeric import price_per_mile, round_to_int
from meterline.functions.time import (
    calendar_parts,
    day_name,
    hour_floor,
    hour_key,
    is_weekend,
    wall_clock_micros,
    wall_clock_minutes_between,
    weekday_monday0,
    weekday_sunday0,
    weekday_sunday1,
    year_month,
)

__all__ = [
    "calendar_parts",
    "day_name",
    "hour_floor",
    "hour_key",
    "is_weekend",
    "location_label",
    "price_per_mile",
    "round_to_int",
    "route_label",
    "wall_clock_micros",
    "wall_clock_minutes_between",
    "weekday_monday0",
    "weekday_sunday0",
    "weekday_sunday1",
    "year_month",
]
