"""Trip cleaning: validity rules, price per mile, rate rules and the distance cutoff.

Each rule is a native Catalyst predicate, so constant bounds reach the Parquet
scan as pushed filters and the whole chain runs inside one code-generated
stage.  A null in a compared column drops the row; NaN sorts above every
number, as Spark compares doubles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.numeric import price_per_mile
from meterline.operators.quantiles import approx_quantile_by, exact_quantile_by
from meterline.schemas import DROPOFF, PICKUP


@dataclass(frozen=True)
class ValidityRules:
    """Strict lower bounds a trip must exceed to be valid."""

    min_distance: float = 0.1
    min_total: float = 2.5
    min_passengers: float = 0.0


@dataclass(frozen=True)
class RateRules:
    """Plausible prices per tariff; any other rate code is dropped.

    * ``standard_codes``: ``ppm_low < price_per_mile < ppm_high``
    * ``flat_codes``: ``flat_low < total_amount < flat_high``
    * ``capped_codes``: ``total_amount < cap``
    """

    standard_codes: tuple[int, ...] = (1,)
    ppm_low: float = 2.0
    ppm_high: float = 25.0
    flat_codes: tuple[int, ...] = (2,)
    flat_low: float = 50.0
    flat_high: float = 150.0
    capped_codes: tuple[int, ...] = (3, 4, 5)
    cap: float = 500.0


@dataclass(frozen=True)
class OutlierRule:
    """Trips at or above the ``quantile`` of their month's distances are dropped."""

    quantile: float = 0.997
    relative_error: float = 0.001


def validity_condition(rules: ValidityRules = ValidityRules()) -> Column:
    """The predicate of :func:`filter_valid_trips`."""
    return (
        (F.col("trip_distance") > F.lit(rules.min_distance))
        & (F.col("total_amount") > F.lit(rules.min_total))
        & (F.col("passenger_count") > F.lit(rules.min_passengers))
        & (F.col(DROPOFF) > F.col(PICKUP))
    )


def rate_rule_condition(rules: RateRules = RateRules(), ppm_column: str = "price_per_mile") -> Column:
    """The predicate of :func:`filter_rate_rules`, reading the price per mile from ``ppm_column``.

    Codes compare by numeric value, so 1.0 matches code 1 and 1.5 matches none.
    """
    code = F.col("RatecodeID")
    ppm = F.col(ppm_column)
    total = F.col("total_amount")
    return (
        (code.isin(*rules.standard_codes) & (ppm > F.lit(rules.ppm_low)) & (ppm < F.lit(rules.ppm_high)))
        | (code.isin(*rules.flat_codes) & (total > F.lit(rules.flat_low)) & (total < F.lit(rules.flat_high)))
        | (code.isin(*rules.capped_codes) & (total < F.lit(rules.cap)))
    )


def filter_valid_trips(trips: DataFrame, rules: ValidityRules = ValidityRules()) -> DataFrame:
    """Keep trips with distance, total and passengers above their bounds and a positive duration."""
    return trips.filter(validity_condition(rules))


def with_price_per_mile(trips: DataFrame) -> DataFrame:
    """Add ``price_per_mile = total_amount / trip_distance`` (null for a zero distance)."""
    return trips.withColumn("price_per_mile", price_per_mile())


def filter_rate_rules(valid_trips: DataFrame, rules: RateRules = RateRules()) -> DataFrame:
    """Keep valid trips, with ``price_per_mile``, whose price fits their rate code."""
    return valid_trips.filter(rate_rule_condition(rules))


def rate_ruled_trips(
    raw: DataFrame, validity: ValidityRules = ValidityRules(), rates: RateRules = RateRules()
) -> DataFrame:
    """Raw trips through the validity rules, price per mile and the rate rules."""
    return filter_rate_rules(with_price_per_mile(filter_valid_trips(raw, validity)), rates)


def distance_cutoffs(
    rate_ruled: DataFrame, rule: OutlierRule = OutlierRule(), exact: bool = False
) -> DataFrame:
    """One row per source month: ``source_month, n_rows, cutoff``.

    ``exact=False`` gives Spark's approximate quantile with the rule's
    relative error (lazy, one pass).  ``exact=True`` gives the value at
    position ``ceil(q * n)`` of the sorted distances (two passes, see
    :func:`exact_quantile_by`).
    """
    if exact:
        q = exact_quantile_by(rate_ruled, "trip_distance", rule.quantile, ["source_month"])
        return q.select("source_month", "n_rows", "cutoff")
    accuracy = max(1, int(round(1.0 / rule.relative_error)))
    return approx_quantile_by(rate_ruled, "trip_distance", rule.quantile, ["source_month"], accuracy)


def trim_distance_outliers(rate_ruled: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Keep rate-ruled trips strictly below their own month's cutoff.

    The cutoff table has one row per source month, a size fixed by the
    calendar rather than the trip count, so it is broadcast and the trips
    are never shuffled.
    """
    cut = F.broadcast(cutoffs.select("source_month", F.col("cutoff").alias("_cutoff")))
    return (
        rate_ruled.join(cut, "source_month", "inner")
        .filter(F.col("trip_distance") < F.col("_cutoff"))
        .select(*rate_ruled.columns)
    )


def clean_trips(
    raw: DataFrame,
    validity: ValidityRules = ValidityRules(),
    rates: RateRules = RateRules(),
    outliers: OutlierRule = OutlierRule(),
    exact: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Clean raw trips month by month; returns ``(clean_trips, cutoffs)``.

    Each source month gets its own cutoff, so cleaning several months together
    equals cleaning each alone.
    """
    ruled = rate_ruled_trips(raw, validity, rates)
    cutoffs = distance_cutoffs(ruled, outliers, exact=exact)
    clean = trim_distance_outliers(ruled, cutoffs)
    return clean, cutoffs


REASON_INVALID = "invalid"
REASON_RATE_RULE = "rate_rule"
REASON_DISTANCE = "distance_outlier"
REASON_KEPT = "kept"


def classify_rows(
    raw: DataFrame,
    cutoffs: DataFrame,
    validity: ValidityRules = ValidityRules(),
    rates: RateRules = RateRules(),
) -> DataFrame:
    """Raw rows with ``reason``: the first cleaning stage that drops the row, or 'kept'.

    One pass over the raw rows; the per-month cutoffs are a broadcast lookup.
    """
    cut = F.broadcast(cutoffs.select("source_month", F.col("cutoff").alias("_cutoff")))
    with_ppm = raw.withColumn("_ppm", price_per_mile())
    valid = F.coalesce(validity_condition(validity), F.lit(False))
    ruled = F.coalesce(rate_rule_condition(rates, "_ppm"), F.lit(False))
    below = F.coalesce(F.col("trip_distance") < F.col("_cutoff"), F.lit(False))
    reason = (
        F.when(~valid, F.lit(REASON_INVALID))
        .when(~ruled, F.lit(REASON_RATE_RULE))
        .when(~below, F.lit(REASON_DISTANCE))
        .otherwise(F.lit(REASON_KEPT))
    )
    return (
        with_ppm.join(cut, "source_month", "left")
        .withColumn("reason", reason)
        .select(*raw.columns, "_ppm", "reason")
    )


__all__ = [
    "OutlierRule",
    "RateRules",
    "ValidityRules",
    "REASON_DISTANCE",
    "REASON_INVALID",
    "REASON_KEPT",
    "REASON_RATE_RULE",
    "classify_rows",
    "clean_trips",
    "distance_cutoffs",
    "filter_rate_rules",
    "filter_valid_trips",
    "rate_rule_condition",
    "rate_ruled_trips",
    "trim_distance_outliers",
    "validity_condition",
    "with_price_per_mile",
]
