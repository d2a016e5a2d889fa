import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from freightlens.operators import telemetry

SCHEMA = ("device_id STRING, shipment_id STRING, timestamp TIMESTAMP, temperature_c DOUBLE, humidity_pct DOUBLE, "
          "latitude DOUBLE, longitude DOUBLE, shock_g DOUBLE, battery_pct DOUBLE")
T0 = dt.datetime(2026, 5, 4, 8, 0)


def readings(spark, rows):
    full = [(dev, "S1", ts, t, 50.0, 1.0, 2.0, 0.1, 90.0) for dev, ts, t in rows]
    return spark.createDataFrame(full, SCHEMA)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("value,alerts", [(15.0, 1), (-2.0, 1), (5.0, 0), (2.0, 0), (8.0, 0), (None, 0), (float("nan"), 0)])
def test_cold_chain_single_reading(spark, value, alerts):
    out = telemetry.cold_chain_alerts(readings(spark, [("D", at(0), value)])).collect()
    assert len(out) == alerts
    if alerts:
        assert out[0].severity == "CRITICAL" and out[0].min_allowed == 2.0 and out[0].max_allowed == 8.0


def test_zscore_ten_normal_one_outlier(spark):
    rows = [("D", at(i), 5.0) for i in range(10)] + [("D", at(10), 50.0)]
    out = telemetry.zscore_anomalies(readings(spark, rows)).collect()
    assert len(out) == 1 and out[0].value == 50.0 and out[0].z_score == pytest.approx(round(math.sqrt(10), 2))


@pytest.mark.parametrize("values", [[1.0, 2.0, 3.0, 50.0], [5.0] * 10])
def test_zscore_too_few_or_flat_gives_nothing(spark, values):
    rows = [("D", at(i), v) for i, v in enumerate(values)]
    assert telemetry.zscore_anomalies(readings(spark, rows)).count() == 0
    assert telemetry.zscore_anomalies_by_device(readings(spark, rows)).count() == 0


def test_gap_filled_windows(spark):
    out = telemetry.telemetry_window_agg(readings(spark, [("D", at(0), 4.0), ("D", at(15), 6.0)]), 300).orderBy("timestamp").collect()
    assert [r.timestamp for r in out] == [at(0), at(5), at(10), at(15)]
    assert [r.temperature_c_mean for r in out] == [4.0, None, None, 6.0]


def test_window_skips_nan(spark):
    out = telemetry.telemetry_window_agg(readings(spark, [("D", at(0), 4.0), ("D", at(1), float("nan"))]), 300).collect()
    assert out[0].temperature_c_max == 4.0


def brute_force_runs(rows, lo=2.0, hi=8.0):
    """Runs of consecutive breaching readings, per device in time order, computed directly."""
    runs, by_dev = [], {}
    for dev, ts, t in sorted(set(rows), key=lambda r: (r[0], r[1])):
        if t is None or math.isnan(t):
            continue
        by_dev.setdefault(dev, []).append((ts, t))
    for dev, seq in by_dev.items():
        cur = None
        for ts, t in seq:
            if t < lo or t > hi:
                cur = cur or [dev, ts, ts, 0, t, t]
                cur[2], cur[3], cur[4], cur[5] = ts, cur[3] + 1, min(cur[4], t), max(cur[5], t)
            elif cur:
                runs.append(tuple(cur))
                cur = None
        if cur:
            runs.append(tuple(cur))
    return sorted(runs)


def test_excursions_match_brute_force_across_midnights(spark):
    rng = random.Random(7)
    rows = []
    for dev in ("A", "B"):
        ts = dt.datetime(2026, 5, 1, 20, 0)
        for _ in range(400):
            ts += dt.timedelta(minutes=rng.choice([5, 5, 5, 90, 400]))
            rows.append((dev, ts, rng.choice([5.0, 9.5, 1.0, 12.0, None, float("nan"), 3.0])))
    rows += rows[:20]  # repeated deliveries of identical readings
    out = telemetry.cold_chain_excursions(readings(spark, rows)).collect()
    got = sorted((r.device_id, r.started_at, r.ended_at, r.readings, r.min_temperature, r.max_temperature) for r in out)
    assert got == brute_force_runs(rows)


def test_device_latest_status_reports_nan_as_null(spark):
    out = telemetry.device_latest_status(readings(spark, [("D", at(0), 4.0), ("D", at(5), float("nan")), ("D", at(5), float("nan"))])).first()
    assert out.readings == 2 and out.last_seen == at(5) and out.temperature_c is None


def test_quantiles_within_rank_error(spark):
    values = [float(i) for i in range(1, 1001)]
    rows = [("D", at(i), v) for i, v in enumerate(values)]
    out = telemetry.temperature_quantiles_by_device(readings(spark, rows)).first()
    for q, got in ((0.5, out.p50), (0.95, out.p95), (0.99, out.p99)):
        exact = values[math.ceil(q * 1000) - 1]
        assert abs(got - exact) <= max(1, 0.01 * 1000)


def test_daily_active_devices_exact_for_small_days(spark):
    rows = [(f"D{i}", at(i), 5.0) for i in range(19)] + [("D0", at(100), 5.0)]
    out = telemetry.daily_active_devices(readings(spark, rows)).collect()
    assert [(r.day, r.active_devices) for r in out] == [(dt.date(2026, 5, 4), 19)]


@pytest.mark.parametrize("width", [1, 7, 420, 3000, 86_400, 100_000])
def test_windows_of_any_width_match_a_plain_loop(spark, width):
    """Made-up readings of two devices, one of which starts at night and pauses for more than a day."""
    start = dt.datetime(2026, 3, 1, 23, 59, 30, tzinfo=dt.timezone.utc)
    seconds = {"A": [0, 5, 29, 30, 600], "B": [40, 41, 90_000, 90_007]} if width > 7 else {"A": [0, 5, 29, 30], "B": [40, 41, 95]}
    rows = [(d, start + dt.timedelta(seconds=s), float(i)) for d, at in seconds.items() for i, s in enumerate(at)]
    want = {}
    for device in seconds:
        own = [(at, t) for d, at, t in rows if d == device]
        midnight = min(at for at, _ in own).replace(hour=0, minute=0, second=0)
        placed = [(int((at - midnight).total_seconds()) // width, t) for at, t in own]
        for n in range(min(placed)[0], max(placed)[0] + 1):
            values = [t for k, t in placed if k == n]
            want[device, int(midnight.timestamp()) + n * width] = sum(values) / len(values) if values else None
    table = readings(spark, rows)
    found = telemetry.telemetry_window_agg(table, width).select("device_id", F.unix_seconds("timestamp"), "temperature_c_mean").collect()
    assert len(found) == len(want) == telemetry.count_windows(table, width).first()[0]
    assert {(d, at): mean for d, at, mean in found} == want
