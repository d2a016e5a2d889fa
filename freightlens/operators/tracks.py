"""Where vehicles are and stop: visits to sites and standstills from GPS positions.

Positions are put in order per device and hour.  Each knows the one before
it, the first of an hour from an hourly summary.  Runs of positions are built
inside the hour in the same way, and only those at an hour's edge are joined
across hours.  So a device with very many positions spreads over as many tasks
as it has hours.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.operators.dimensions import latest_by
from freightlens.operators.telemetry import hour_number

EARTH_RADIUS_KM = 6371.0


def on_earth(latitude: str, longitude: str) -> Column:
    """Whether both coordinates are within their limits; null and NaN are not."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def distance_km(a: tuple[Column | str, Column | str], b: tuple[Column | str, Column | str]) -> Column:
    """Great-circle distance of two points (latitude, longitude) in degrees on a sphere."""
    (lat1, lon1), (lat2, lon2) = [[F.radians(c) for c in point] for point in (a, b)]
    half = lambda x, y: F.pow(F.sin((x - y) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half(lat1, lat2) + F.cos(lat1) * F.cos(lat2) * half(lon1, lon2))))


def ordered_positions(readings: DataFrame) -> DataFrame:
    """One row per device and time with a position: device_id, hour, here and previous, structs of time and place."""
    here = F.struct("timestamp", "latitude", "longitude").alias("here")
    # One exchange serves the distinct, the order in the hour, the hourly summary and the join back.
    positions = readings.where(on_earth("latitude", "longitude")).select("device_id", hour_number("timestamp").alias("hour"), here)
    positions = positions.repartition("device_id", "hour").distinct()
    in_hour = F.lag("here").over(Window.partitionBy("device_id", "hour").orderBy("here.timestamp"))
    last = positions.groupBy("device_id", "hour").agg(F.max("here").alias("last"))
    earlier = last.select("device_id", "hour", F.lag("last").over(Window.partitionBy("device_id").orderBy("hour")).alias("earlier"))
    return positions.withColumn("previous", in_hour).join(earlier, ["device_id", "hour"]).select(
        "device_id", "hour", "here", F.coalesce("previous", "earlier").alias("previous"))


def runs(rows: DataFrame, keys: list[str], merged: dict[str, Callable]) -> DataFrame:
    """Join rows that follow one another without a gap; one row per run: ``keys`` and the ``merged`` columns.

    ``rows`` are some of :func:`ordered_positions`.  A row continues a run if
    the device's previous position is the row before it with the same
    ``keys``.  ``merged`` names columns and how their values are combined.
    """
    in_hour = Window.partitionBy(*keys, "hour").orderBy("here.timestamp")
    breaks = lambda last, before, order: F.when(F.lag(last).over(order) == F.col(before), 0).otherwise(1)
    numbered = rows.withColumn("_breaks", breaks("here.timestamp", "previous.timestamp", in_hour)).withColumn("_run", F.sum("_breaks").over(in_hour))
    combined = [merge(column).alias(column) for column, merge in merged.items()]
    short = numbered.groupBy(*keys, "hour", "_run").agg(
        F.min("here.timestamp").alias("_first"), F.max("here.timestamp").alias("_last"),
        F.min_by("previous.timestamp", "here.timestamp").alias("_before"), *combined)
    # Only an hour's first and last run can go on in another hour; the others stay where they are.
    hour = Window.partitionBy(*keys, "hour")
    inner = (F.col("_run") > F.min("_run").over(hour)) & (F.col("_run") < F.max("_run").over(hour))
    placed = short.withColumn("_stays", F.when(inner, F.col("hour")))
    across = Window.partitionBy(*keys, "_stays").orderBy("_first")
    joined = placed.withColumn("_breaks", breaks("_last", "_before", across)).withColumn("_run", F.sum("_breaks").over(across))
    return joined.groupBy(*keys, "_stays", "_run").agg(*combined).drop("_stays", "_run")


def _grid(latitude: str, longitude: str, edge: float) -> list[Column]:
    """The cube that a point falls in, in a grid through the unit sphere: no date line, no poles."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    return [F.floor(value / F.lit(edge)).alias(name) for name, value in axes.items()]


def warehouse_arrivals(readings: DataFrame, sites: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Every stay of a device within ``radius_km`` of a warehouse: arrival, departure, positions and nearest distance.

    A warehouse counts with its latest registration.  It is put into its own
    cube of a grid and the 26 around it, a position into its own only; with
    cubes as wide as the radius they meet wherever they can be near enough.
    """
    edge = max(2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)), 1e-7) * 1.001
    located = latest_by(sites.select("warehouse_id", "updated_at", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon")),
                        "warehouse_id", "updated_at").where(on_earth("lat", "lon"))
    cells = located.select("warehouse_id", "lat", "lon", *_grid("lat", "lon", edge))
    for axis in ("_x", "_y", "_z"):
        cells = cells.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    km = distance_km(("here.latitude", "here.longitude"), ("lat", "lon"))
    near = ordered_positions(readings).select("*", *_grid("here.latitude", "here.longitude", edge)).join(cells, ["_x", "_y", "_z"])
    near = near.withColumn("nearest_km", km).where(F.col("nearest_km") <= radius_km)
    time = F.col("here.timestamp")
    stays = runs(near.withColumns({"arrived_at": time, "left_at": time, "positions": F.lit(1).cast("long")}), ["device_id", "warehouse_id"],
                 {"arrived_at": F.min, "left_at": F.max, "positions": F.sum, "nearest_km": F.min})
    return stays.select("device_id", "warehouse_id", "arrived_at", "left_at", "positions", "nearest_km")


def route_stops(readings: DataFrame, max_kmh: float = 1.0, min_minutes: float = 30) -> DataFrame:
    """Where and how long each device stood still: legs slower than ``max_kmh`` in a row that last ``min_minutes`` or more."""
    place = lambda name: (f"{name}.latitude", f"{name}.longitude")
    hours = (F.unix_micros("here.timestamp") - F.unix_micros("previous.timestamp")) / F.lit(3_600_000_000.0)
    still = ordered_positions(readings).where(distance_km(place("previous"), place("here")) / hours < max_kmh)
    stops = runs(still.withColumns({"start": F.col("previous"), "ended_at": F.col("here.timestamp"), "legs": F.lit(1).cast("long")}), ["device_id"],
                 {"start": F.min, "ended_at": F.max, "legs": F.sum})
    minutes = (F.unix_micros("ended_at") - F.unix_micros("start.timestamp")) / F.lit(60_000_000.0)
    return stops.select("device_id", F.col("start.timestamp").alias("started_at"), "ended_at", minutes.alias("minutes"),
                        (F.col("legs") + 1).alias("positions"), "start.latitude", "start.longitude").where(F.col("minutes") >= min_minutes)
