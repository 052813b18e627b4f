"""Jobs for planning and finance: fleet size, demand, quotes, shared rides, revenue, refunds, and the fare model over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import backtest, fleet, forecast, patterns, revenue
from meterline.operators.cleaning import filter_valid_trips
from meterline.operators.model import monthly_features
from meterline.plans.cleaning import exact_clean_trips
from meterline.plans.inputs import raw_trips, zone_lookup


def daily_peak_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the most clean trips under way at one moment, and the first such moment."""
    return fleet.daily_peak_fleet(exact_clean_trips(spark, tables_dir))


def shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, how many cab rides trips starting within ten minutes could save by sharing."""
    return fleet.shareable_trips(exact_clean_trips(spark, tables_dir))


def forecast_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly pickups per zone in the latest month's last week, forecast from the four weeks before it."""
    return forecast.forecast_zone_demand(exact_clean_trips(spark, tables_dir), zone_lookup(spark, tables_dir))


def quote_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and total quoted for each trip of the latest month, learned from the months before."""
    return forecast.quote_trips(exact_clean_trips(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges less refunds by month, vendor and pickup borough, with subtotals."""
    return revenue.monthly_revenue(raw_trips(spark, tables_dir), zone_lookup(spark, tables_dir))


def match_refunds_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each refund with the earlier trip, at most an hour before, that it pays back."""
    return revenue.match_refunds(raw_trips(spark, tables_dir))


def backtest_fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each month, the error of a fare model trained on all earlier months."""
    return backtest.backtest_fare_model(monthly_features(exact_clean_trips(spark, tables_dir)))


def fare_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each month and fare model column, the largest gap to the month before between shares of values."""
    return backtest.feature_drift(monthly_features(exact_clean_trips(spark, tables_dir)))


def frequent_trip_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones, hours, rate codes and payment types that at least one in a thousand clean trips combine."""
    return patterns.frequent_patterns(exact_clean_trips(spark, tables_dir))


def score_odd_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid trip with a score of how unlike the others it is."""
    return patterns.odd_scores(filter_valid_trips(raw_trips(spark, tables_dir)))


def airport_fare_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and quantiles of fares and distances per airport zone and rate code."""
    return patterns.airport_fares(exact_clean_trips(spark, tables_dir), zone_lookup(spark, tables_dir))
