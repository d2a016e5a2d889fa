"""Calendar features, the US federal holiday flag and the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import day_of_week, us_federal_holiday


def calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``dow`` (Monday 0), ``month``, ``is_weekend`` (0/1) and ``quarter`` as INT."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "dow": day_of_week(d).cast("int"),
            "month": F.month(d).cast("int"),
            "is_weekend": F.when(day_of_week(d).isin(5, 6), 1).otherwise(0).cast("int"),
            "quarter": F.quarter(d).cast("int"),
        }
    )


def holiday_flag(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``is_holiday`` (0/1) for US federal holidays, observed days included."""
    return df.withColumn("is_holiday", F.when(us_federal_holiday(date_col), 1).otherwise(0).cast("int"))


def distinct_dates(df: DataFrame, col: str, alias: str = "date") -> DataFrame:
    """The distinct non-null values of ``col`` as one date column."""
    return df.where(F.col(col).isNotNull()).select(F.col(col).alias(alias)).distinct()


def dim_time(orders: DataFrame) -> DataFrame:
    """One row per day from the earliest order date to the latest order or delivery date.

    The span is found by one global aggregate (a single row), and the days
    are generated from it; the output grows with the calendar span, not
    with the number of orders.
    """
    bounds = orders.agg(
        F.min("order_date").alias("lo"),
        F.greatest(F.max("order_date"), F.max("requested_delivery"), F.max("actual_delivery")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
    d = F.col("date_key")
    return days.select(
        "date_key",
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        day_of_week(d).cast("bigint").alias("day_of_week"),
        day_of_week(d).isin(5, 6).alias("is_weekend"),
        us_federal_holiday(d).alias("is_holiday"),
    )
