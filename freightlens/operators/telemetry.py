"""Sensor telemetry: cold-chain checks, windowed aggregates, anomalies and device state.

Design notes for scale:

* Per-device statistics are aggregates (partial on the map side) joined back
  by key; AQE turns the join into a broadcast when the statistics are small
  and splits a skewed device otherwise.  Pooled statistics are a scalar
  subquery, never an empty ``partitionBy()``.
* Sequential logic (excursion runs, time outside a range) works on (device,
  hour), never on a whole device, so a gateway holding a third of all readings
  is spread over as many tasks as it has hours.  What crosses an hour is
  stitched on an hourly summary that grows with the calendar, not with the
  readings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import MICROS_PER_DAY, utc_date, utc_instant
from freightlens.functions.numeric import pct, valid_double

COLD_CHAIN_MIN = 2.0
COLD_CHAIN_MAX = 8.0
ZSCORE_THRESHOLD = 2.5
ZSCORE_MIN_VALUES = 5
MICROS_PER_HOUR = 3_600_000_000
ALERT_COLUMNS = ["device_id", "shipment_id", "timestamp", "metric", "value", "min_allowed", "max_allowed", "severity"]


def breach_condition(value: Column, lo: float = COLD_CHAIN_MIN, hi: float = COLD_CHAIN_MAX) -> Column:
    """Strictly outside [lo, hi]; null and NaN are never a breach (false, not null)."""
    v = valid_double(value)
    return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))


def cold_chain_alerts(readings: DataFrame, lo: float = COLD_CHAIN_MIN, hi: float = COLD_CHAIN_MAX,
                      metric: str = "temperature_c") -> DataFrame:
    """One CRITICAL alert per reading outside the range; works on streams unchanged."""
    return readings.where(breach_condition(F.col(metric), lo, hi)).select(
        "device_id", "shipment_id", "timestamp",
        F.lit(metric).alias("metric"),
        F.col(metric).cast("double").alias("value"),
        F.lit(float(lo)).alias("min_allowed"),
        F.lit(float(hi)).alias("max_allowed"),
        F.lit("CRITICAL").alias("severity"),
    )


def cold_chain_breach_count(readings: DataFrame, lo: float = COLD_CHAIN_MIN, hi: float = COLD_CHAIN_MAX) -> DataFrame:
    """One row: the number of readings outside the range (each repeat counts)."""
    return readings.agg(F.count_if(breach_condition(F.col("temperature_c"), lo, hi)).alias("breach_count"))


def distinct_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """The given columns (all by default) of one reading per (device_id, timestamp).

    Repeated deliveries are identical, so a plain ``distinct`` finds them; it
    can hash, where keeping the first text value of a key would have to sort.
    ``columns`` must include both key columns.
    """
    return readings.select(*columns or "*").distinct()


WINDOW_METRICS = ["temperature_c", "humidity_pct"]


WINDOW_OUTPUT = ["device_id", "timestamp"] + [f"{m}_{s}" for m in WINDOW_METRICS for s in ("mean", "min", "max")] + ["shock_g_max"]
SECONDS_PER_DAY = 86_400
GAP_CHUNK = 10_000


def _floor(value: Column, step: int) -> Column:
    return value - F.pmod(value, F.lit(step))


def _slots(readings: DataFrame, slot: int) -> DataFrame:
    """Mergeable statistics per device and slot of ``slot`` microseconds since the epoch."""
    aggs = []
    for m in WINDOW_METRICS:
        v = valid_double(F.col(m))
        aggs += [F.sum(v).alias(f"{m}_sum"), F.count(v).alias(f"{m}_n"), F.min(v).alias(f"{m}_min"), F.max(v).alias(f"{m}_max")]
    valid = readings.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    start = _floor(F.unix_micros("timestamp"), slot).alias("start")
    return valid.groupBy("device_id", start).agg(*aggs, F.max(valid_double(F.col("shock_g"))).alias("shock_g_max"))


def _merge_slots(slots: DataFrame, width: int) -> DataFrame:
    """Slots merged into windows that follow one another from midnight on the day of each device's first slot."""
    day = _floor(F.min("start").over(Window.partitionBy("device_id")), MICROS_PER_DAY)
    merge = {"sum": F.sum, "n": F.sum, "min": F.min, "max": F.max}
    placed = slots.withColumn("start", F.col("start") - F.pmod(F.col("start") - day, F.lit(width)))
    return placed.groupBy("device_id", "start").agg(*[merge[c.rsplit("_", 1)[1]](c).alias(c) for c in slots.columns[2:]])


def telemetry_window_agg(readings: DataFrame, width_seconds: int = 300, fill_gaps: bool = True) -> DataFrame:
    """Per device and tumbling window: mean/min/max temperature and humidity, peak shock.

    The width is any number of whole seconds.  A device's windows follow one
    another without restart from midnight UTC on the day of its first
    reading; with a width that divides a day they are the same for all
    devices.  Values that are null or NaN are skipped.  With ``fill_gaps``
    every window between a device's first and last reading is emitted, empty
    ones with null metrics.

    The readings are read and reduced once, to slots that fit both the width
    and a day.  All later steps work on those, so a device that sends many
    readings a second weighs no more than others.
    """
    if width_seconds < 1:
        raise ValueError("a window is at least one second wide")
    width, slot = width_seconds * 1_000_000, math.gcd(width_seconds, SECONDS_PER_DAY) * 1_000_000
    windows = _slots(readings, slot)
    if slot != width:
        windows = _merge_slots(windows, width)
    metrics = [F.try_divide(f"{c[:-5]}_sum", f"{c[:-5]}_n").alias(c) if c.endswith("_mean") else F.col(c) for c in WINDOW_OUTPUT[2:]]
    if not fill_gaps:
        return windows.select("device_id", F.timestamp_micros("start").alias("timestamp"), *metrics)
    # Each window also emits the empty ones up to the next, in chunks, so that a long gap never becomes one array.
    following = F.lead("start").over(Window.partitionBy("device_id").orderBy("start"))
    count = F.coalesce(((following - F.col("start")) / F.lit(width)).cast("long"), F.lit(1))
    rows = windows.select("device_id", "start", *metrics, count.alias("n"))
    rows = rows.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(GAP_CHUNK).cast("long"))))
    rows = rows.withColumn("k", F.explode(F.sequence("first", F.least(F.col("n"), F.col("first") + GAP_CHUNK) - 1)))
    return rows.select("device_id", F.timestamp_micros(F.col("start") + F.col("k") * width).alias("timestamp"),
                       *[F.when(F.col("k") == 0, F.col(c)).alias(c) for c in WINDOW_OUTPUT[2:]])


def count_windows(readings: DataFrame, width_seconds: int = 300) -> DataFrame:
    """One row, ``windows``: how many rows ``telemetry_window_agg`` gives, from each device's first and last reading."""
    spans = readings.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.unix_micros(F.min("timestamp")).alias("first"), F.unix_micros(F.max("timestamp")).alias("last"))
    number = lambda at: F.floor((F.col(at) - _floor(F.col("first"), MICROS_PER_DAY)) / F.lit(width_seconds * 1_000_000))
    return spans.agg(F.coalesce(F.sum(number("last") - number("first") + 1), F.lit(0)).alias("windows"))


def _zscore_rows(values: DataFrame, mean: Column, std: Column, n: Column, threshold: float) -> DataFrame:
    z = (F.col("value") - mean) / std
    return values.where((n >= ZSCORE_MIN_VALUES) & (std != 0) & (F.abs(z) >= F.lit(threshold))).select(
        "device_id", "timestamp", F.lit("temperature_c").alias("metric"), "value",
        F.round(F.abs(z), 2).alias("z_score"),
    )


def _anomaly_values(readings: DataFrame, metric: str) -> DataFrame:
    return readings.select("device_id", "timestamp", valid_double(F.col(metric)).alias("value")).where(
        F.col("value").isNotNull()
    )


def zscore_anomalies(readings: DataFrame, metric: str = "temperature_c", threshold: float = ZSCORE_THRESHOLD) -> DataFrame:
    """Readings whose |z| against statistics pooled over all readings reaches ``threshold``.

    The pooled count, mean and population deviation are scalar subqueries:
    one small global aggregate evaluated once, with no join at all.
    """
    values = _anomaly_values(readings, metric)
    stats = values.agg(F.struct(F.count("value").alias("n"), F.avg("value").alias("mu"),
                                F.stddev_pop("value").alias("sd")).alias("s")).scalar()
    return _zscore_rows(values, stats["mu"], stats["sd"], stats["n"], threshold).withColumn("metric", F.lit(metric))


def zscore_anomalies_by_device(readings: DataFrame, metric: str = "temperature_c",
                               threshold: float = ZSCORE_THRESHOLD) -> DataFrame:
    """As ``zscore_anomalies`` with each device scored against its own statistics."""
    values = _anomaly_values(readings, metric)
    stats = values.groupBy("device_id").agg(
        F.count("value").alias("n"), F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd")
    )
    joined = values.join(stats, "device_id")
    return _zscore_rows(joined, F.col("mu"), F.col("sd"), F.col("n"), threshold).withColumn("metric", F.lit(metric))


def hour_number(ts: Column | str) -> Column:
    """Whole hours from the epoch to ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))


def cold_chain_excursions(readings: DataFrame, lo: float = COLD_CHAIN_MIN, hi: float = COLD_CHAIN_MAX) -> DataFrame:
    """Maximal runs of consecutive out-of-range readings per device.

    A breach reading belongs to the run anchored at the latest in-range
    reading before it.  The anchor is found inside each (device, hour);
    readings with no in-range reading earlier in that hour take the last
    in-range time of an earlier one, carried forward over an hourly summary.
    """
    # One exchange on (device, hour) serves the dedupe, the in-hour window, the
    # hourly summary and the join back: all are clustered on those keys.
    valid = readings.select("device_id", "timestamp", valid_double(F.col("temperature_c")).alias("t")).where(
        F.col("t").isNotNull()
    ).withColumn("hour", hour_number("timestamp"))
    v = (
        valid.repartition("device_id", "hour")
        .groupBy("device_id", "hour", "timestamp")
        .agg(F.first("t").alias("t"))
        .withColumn("breach", (F.col("t") < lo) | (F.col("t") > hi))
    )
    ok_ts = F.when(~F.col("breach"), F.col("timestamp"))
    in_hour = Window.partitionBy("device_id", "hour").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    anchored = v.withColumn("anchor", F.last(ok_ts, ignorenulls=True).over(in_hour))
    hourly = anchored.groupBy("device_id", "hour").agg(F.max(ok_ts).alias("last_ok"))
    carried = hourly.select(
        "device_id", "hour",
        F.last("last_ok", ignorenulls=True).over(
            Window.partitionBy("device_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("prior_ok"),
    )
    breaches = anchored.where("breach").join(carried, ["device_id", "hour"], "left")
    # Runs that start before any in-range reading share the sentinel anchor.
    anchor = F.coalesce("anchor", "prior_ok", utc_instant("0001-01-01 00:00:00"))
    return breaches.groupBy("device_id", anchor.alias("anchor")).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("readings"),
        F.min("t").alias("min_temperature"),
        F.max("t").alias("max_temperature"),
    ).drop("anchor")


def shipment_cold_chain_exposure(readings: DataFrame, lo: float = COLD_CHAIN_MIN, hi: float = COLD_CHAIN_MAX) -> DataFrame:
    """Per shipment: readings, valid readings, breaches and their share, extremes and span."""
    known = readings.where(F.col("shipment_id").isNotNull())
    r = distinct_readings(known, "device_id", "timestamp", "shipment_id", "temperature_c").withColumn("t", valid_double(F.col("temperature_c")))
    agg = r.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("t").alias("valid_readings"),
        F.count_if((F.col("t") < lo) | (F.col("t") > hi)).alias("breaches"),
        F.min("t").alias("min_temperature"),
        F.max("t").alias("max_temperature"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )
    return agg.select(
        "shipment_id", "readings", "valid_readings", "breaches",
        pct(F.col("breaches"), F.col("valid_readings")).alias("breach_pct"),
        "min_temperature", "max_temperature", "first_reading", "last_reading",
    )


def cold_chain_compliance(shipments: DataFrame, readings: DataFrame) -> DataFrame:
    """Judge shipments against their own range: readings, breaches, minutes outside, extremes and verdict.

    ``shipments`` has one row per shipment_id with min_allowed and
    max_allowed, both still allowed; all its columns stay.  A breach lasts
    until the same device's next reading of the shipment, a device's last one
    no time.  Without readings the verdict is null.

    Readings are summed up per (shipment, device, hour) first.  What lies
    between two hours is added from those sums, so a shipment with very many
    readings is never worked through in one task.
    """
    limits = shipments.select("shipment_id", F.col("min_allowed").cast("double").alias("lo"), F.col("max_allowed").cast("double").alias("hi"))
    valid = readings.select("shipment_id", "device_id", F.unix_micros("timestamp").alias("at"), valid_double("temperature_c").alias("t"))
    hour = ["shipment_id", "device_id", "hour"]
    known = valid.where(F.col("t").isNotNull()).join(limits, "shipment_id").withColumn("hour", F.floor(F.col("at") / F.lit(MICROS_PER_HOUR)))
    # One exchange serves the distinct, the order in the hour and the hourly sums.
    marked = known.repartition(*hour).distinct().withColumn("outside", (F.col("t") < F.col("lo")) | (F.col("t") > F.col("hi")))
    until = F.lead("at").over(Window.partitionBy(*hour).orderBy("at")) - F.col("at")
    hours = marked.withColumn("lasts", F.when(F.col("outside"), until)).groupBy(*hour).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("outside").alias("breaches"), F.sum("lasts").alias("lasts"),
        F.min("t").alias("low"), F.max("t").alias("high"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.max_by("outside", "at").alias("ends_outside"))
    next_hour = F.lead("first").over(Window.partitionBy("shipment_id", "device_id").orderBy("hour")) - F.col("last")
    total = hours.withColumn("crosses", F.when(F.col("ends_outside"), next_hour)).groupBy("shipment_id").agg(
        F.sum("readings").alias("readings"), F.sum("breaches").alias("breaches"),
        (F.coalesce(F.sum("lasts"), F.lit(0)) + F.coalesce(F.sum("crosses"), F.lit(0))).alias("micros"),
        F.min("low").alias("min_temperature"), F.max("high").alias("max_temperature"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return shipments.join(total, "shipment_id", "left").select(
        *shipments.columns, zero("readings"), zero("breaches"), (F.coalesce("micros", F.lit(0)) / F.lit(60_000_000.0)).alias("minutes_outside"),
        "min_temperature", "max_temperature", (F.col("breaches") == 0).alias("compliant"))


def device_latest_status(readings: DataFrame) -> DataFrame:
    """Each device's reading count, last reading time and the state it reported then."""
    state = F.struct(
        "shipment_id",
        valid_double(F.col("battery_pct")).alias("battery_pct"),
        valid_double(F.col("latitude")).alias("latitude"),
        valid_double(F.col("longitude")).alias("longitude"),
        valid_double(F.col("temperature_c")).alias("temperature_c"),
    )
    columns = ["device_id", "timestamp", "shipment_id", "battery_pct", "latitude", "longitude", "temperature_c"]
    agg = distinct_readings(readings, *columns).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("timestamp").alias("last_seen"),
        F.max_by(state, F.col("timestamp")).alias("s"),
    )
    return agg.select("device_id", "readings", "last_seen", *[F.col("s")[c].alias(c) for c in
                      ["shipment_id", "battery_pct", "latitude", "longitude", "temperature_c"]])


def temperature_quantiles_by_device(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 temperature per device, with the exact value count.

    The sketch merges partially, so a hot device costs no more than others.
    """
    v = readings.select("device_id", valid_double(F.col("temperature_c")).alias("t")).where(F.col("t").isNotNull())
    agg = v.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("valid_readings"), F.percentile_approx("t", [0.5, 0.95, 0.99], accuracy).alias("q")
    )
    return agg.select("device_id", "valid_readings", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def daily_active_devices(readings: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct reporting devices per UTC day.

    ``exact`` first reduces rows to distinct (day, device) pairs, combined on
    the map side, then counts them: the shuffle is bounded by days × devices,
    never by readings, and small days are exact.  ``sketch`` uses a
    HyperLogLog++ estimate with relative error ``rsd`` for very wide fleets.
    """
    days = readings.select(utc_date("timestamp").alias("day"), "device_id").where(F.col("device_id").isNotNull())
    if method == "sketch":
        return days.groupBy("day").agg(F.approx_count_distinct("device_id", rsd).cast("bigint").alias("active_devices"))
    return days.distinct().groupBy("day").agg(F.count(F.lit(1)).alias("active_devices"))


def battery_low_alerts(readings: DataFrame, reports: DataFrame, state: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Devices whose latest battery reading is below ``threshold`` percent while their shipment is on its way.

    ``readings`` and ``reports`` both name their time ``reading_time``.  Of
    several readings at the latest time the lowest counts.
    """
    columns = ["device_id", "shipment_id", "reading_time", "battery_pct"]
    known = readings.select(*columns).unionByName(reports.select(*columns)).where(valid_double("battery_pct").isNotNull())
    order = F.struct((-F.unix_micros("reading_time")).alias("age"), "battery_pct", F.col("shipment_id").isNull().alias("none"), "shipment_id", "reading_time")
    latest = known.groupBy("device_id").agg(F.min(order).alias("last")).select("device_id", "last.shipment_id", "last.reading_time", "last.battery_pct")
    active = state.where(F.col("actual_delivery").isNull()).select("shipment_id", "carrier_id", "expected_delivery")
    return latest.where(F.col("battery_pct") < threshold).join(active, "shipment_id").select(*columns, "carrier_id", "expected_delivery")
