"""Current-weather calls for warehouse locations, made on the executors.

Locations are spread over tasks and each task calls the service for its
rows with ``mapInPandas``; the transport is injectable, so tests (and
offline runs) replace the network.  Each call is tried up to ``attempts``
times on HTTP or network errors, waiting exponentially between tries with a
cap, and every try has a timeout.  The raw responses are landed before any
reuse, because recomputing the DataFrame would repeat the requests.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "location_id STRING, fetched_at TIMESTAMP, http_status INT, body STRING, error STRING, attempts INT"

# A transport takes (lat, lon, location_id, timeout) and returns (status, body).
Transport = Callable[[float, float, str, float], tuple[int, str]]


def http_transport(base_url: str, api_key: str) -> Transport:
    """A transport calling ``base_url`` with metric units over HTTP."""
    def call(lat: float, lon: float, location_id: str, timeout: float) -> tuple[int, str]:
        query = urllib.parse.urlencode({"lat": lat, "lon": lon, "appid": api_key, "units": "metric"})
        try:
            with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
    return call


def call_with_retries(transport: Transport, lat: float, lon: float, location_id: str, attempts: int = 3,
                      timeout: float = 30.0, max_wait: float = 30.0, sleep=time.sleep) -> dict:
    """One location's call: retried on errors, exponential wait capped at ``max_wait``."""
    status, body, error = None, None, None
    for attempt in range(1, attempts + 1):
        try:
            status, body = transport(lat, lon, location_id, timeout)
            error = None if status == 200 else f"http status {status}"
        except (OSError, TimeoutError, ValueError) as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if error is None:
            break
        if attempt < attempts:
            sleep(min(2 ** (attempt - 1), max_wait))
    return {"location_id": location_id, "fetched_at": dt.datetime.now(dt.timezone.utc), "http_status": status,
            "body": body, "error": error, "attempts": attempt}


def fetch_weather(locations: DataFrame, transport: Transport, attempts: int = 3, timeout: float = 30.0,
                  max_wait: float = 30.0, tasks: int = 16) -> DataFrame:
    """Call the service once per ``(location_id, lat, lon)`` row, spread over ``tasks``; one response row each."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [call_with_retries(transport, float(r.lat), float(r.lon), r.location_id, attempts, timeout, max_wait)
                    for r in batch.itertuples(index=False)]
            out = pd.DataFrame(rows, columns=["location_id", "fetched_at", "http_status", "body", "error", "attempts"])
            out["http_status"] = out["http_status"].astype("Int32")
            out["attempts"] = out["attempts"].astype("Int32")
            yield out
    return locations.select("location_id", F.col("lat").cast("double"), F.col("lon").cast("double")).repartition(tasks).mapInPandas(run, RESPONSE_SCHEMA)


def warehouse_locations(sites: DataFrame) -> DataFrame:
    """One location per postal code, at the latest registered warehouse coordinates."""
    latest = sites.groupBy("warehouse_id").agg(F.max_by(F.struct("postal_code", "lat", "lon"), "updated_at").alias("s"))
    return latest.select(F.col("s.postal_code").alias("location_id"), F.col("s.lat").alias("lat"), F.col("s.lon").alias("lon")).where(
        F.col("location_id").isNotNull()).dropDuplicates(["location_id"])


def land_weather(locations: DataFrame, transport: Transport, path: str, **retry) -> DataFrame:
    """Fetch and land the raw responses under ``path``; returns the landed rows."""
    fetch_weather(locations, transport, **retry).write.mode("append").parquet(path)
    return locations.sparkSession.read.parquet(path)
