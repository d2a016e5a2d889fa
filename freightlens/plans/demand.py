"""Demand jobs: daily demand, forecasting features, calendars and weather context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import calendars, demand, weather
from freightlens.sources.tables import read_table


def _demand(spark: SparkSession, base: str) -> DataFrame:
    return demand.daily_demand(read_table(spark, base, "order_feed"))


def daily_demand(spark: SparkSession, base: str) -> DataFrame:
    """Ordered quantity per product and day, observed pairs only."""
    return _demand(spark, base).select("demand_date", "product_id", "quantity")


def demand_lags(spark: SparkSession, base: str) -> DataFrame:
    """Daily demand per product with lagged quantities."""
    return demand.demand_lags(_demand(spark, base))


def demand_rolling_mean(spark: SparkSession, base: str) -> DataFrame:
    """Daily demand per product with rolling means of earlier rows."""
    return demand.demand_rolling_mean(_demand(spark, base))


def demand_rolling_std(spark: SparkSession, base: str) -> DataFrame:
    """Daily demand per product with rolling sample deviations of earlier rows."""
    return demand.demand_rolling_std(_demand(spark, base))


def demand_features(spark: SparkSession, base: str) -> DataFrame:
    """Daily demand with lags, rolling statistics, calendar and holiday features."""
    return demand.demand_features(_demand(spark, base))


def _order_dates(spark: SparkSession, base: str) -> DataFrame:
    return calendars.distinct_dates(read_table(spark, base, "order_feed"), "order_date")


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Weekday, month, weekend flag and quarter of each order date."""
    return calendars.calendar_features(_order_dates(spark, base), "date")


def holiday_flag(spark: SparkSession, base: str) -> DataFrame:
    """US federal holiday flag (observed days included) of each order date."""
    return calendars.holiday_flag(_order_dates(spark, base), "date")


def dim_time_build(spark: SparkSession, base: str) -> DataFrame:
    """The date dimension spanning the order and delivery dates."""
    return calendars.dim_time(read_table(spark, base, "order_feed"))


def _snapshots(spark: SparkSession, base: str) -> DataFrame:
    return weather.weather_json_flatten(read_table(spark, base, "weather_responses"))


def weather_json_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Accepted weather responses as typed snapshots in metric units."""
    return _snapshots(spark, base)


def weather_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily weather per location: snapshots, mean temperature, total rain, peak wind."""
    return weather.weather_daily_summary(_snapshots(spark, base))


def _warehouse_demand(spark: SparkSession, base: str) -> DataFrame:
    return demand.warehouse_daily_demand(read_table(spark, base, "order_feed"), read_table(spark, base, "warehouse_sites"))


def weather_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Demand per product and warehouse with every same-day weather snapshot there."""
    return demand.weather_enrich(_warehouse_demand(spark, base), _snapshots(spark, base))


def demand_weather_features(spark: SparkSession, base: str) -> DataFrame:
    """Demand per product and warehouse with that day's summarised weather there."""
    return demand.weather_enrich(_warehouse_demand(spark, base), _snapshots(spark, base), daily=True)
