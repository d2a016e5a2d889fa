"""Long-range fleet figures from stored daily summaries.

A day's summary holds its exact number of readings and two sketches, of its
devices and of its temperatures.  Sketches merge, so the figures of any span
of days come from a few kilobytes a day and never from the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import utc_date
from freightlens.functions.numeric import valid_double

#: 2^14 registers: a standard error under 1 % of the devices, none for small fleets.
DEVICE_SKETCH = 14
#: Keeps ranks within about a quarter of a percent.
TEMPERATURE_SKETCH = 1600


def daily_summaries(readings: DataFrame) -> DataFrame:
    """One row per UTC day: day, readings, devices and temperatures (sketches)."""
    return readings.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("device_id", DEVICE_SKETCH).alias("devices"),
        F.kll_sketch_agg_double(valid_double("temperature_c"), TEMPERATURE_SKETCH).alias("temperatures"))


def rolling_figures(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per day with readings the figures of the ``days`` calendar days that end with it.

    day, readings (exact), active_devices, and p50, p95 and p99 of the
    temperature, values that were measured.
    """
    spread = summaries.withColumnRenamed("day", "of").withColumn("day", F.explode(F.sequence("of", F.date_add("of", days - 1))))
    merged = spread.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(
        F.sum("readings").alias("readings"), F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("active_devices"),
        F.kll_merge_agg_double("temperatures", TEMPERATURE_SKETCH).alias("temperatures"))
    some = F.kll_sketch_get_n_double("temperatures") > 0
    quantile = lambda q: F.when(some, F.kll_sketch_get_quantile_double("temperatures", F.lit(q)))
    return merged.select("day", "readings", "active_devices", quantile(0.5).alias("p50"), quantile(0.95).alias("p95"), quantile(0.99).alias("p99"))
