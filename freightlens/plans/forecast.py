"""The demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import conform, demand, forecast
from freightlens.sources.tables import read_table


def demand_forecast_model(spark: SparkSession, base: str, horizon: int = forecast.HORIZON) -> DataFrame:
    """The coming days' demand per product, from a model fitted to each product's history."""
    orders = conform.latest_valid_orders(read_table(spark, base, "order_feed"))
    return forecast.demand_forecast(demand.daily_demand(orders), horizon)
