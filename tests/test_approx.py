"""Approximate answers stay within their stated rank error of the exact ones."""

import math

from freightlens.plans import fulfilment, telemetry
from oracle import duck_connection

# Sorted values per group, from DuckDB, to place each returned value in its group's order.
TEMPS = """SELECT device_id, list(temperature_c ORDER BY temperature_c) FROM sensor_readings
           WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c) GROUP BY device_id"""
LEADS = """SELECT warehouse_id, list(actual_delivery - order_date ORDER BY actual_delivery - order_date) FROM order_feed
           WHERE actual_delivery IS NOT NULL AND order_date IS NOT NULL GROUP BY warehouse_id"""


def within_rank_error(sorted_values, q, got):
    n = len(sorted_values)
    exact_pos = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == got]
    return positions and min(abs(p - exact_pos) for p in positions) <= slack


def test_temperature_quantiles(spark, sf001):
    exact = dict(duck_connection(sf001).execute(TEMPS).fetchall())
    rows = telemetry.temperature_quantiles_by_device(spark, sf001).collect()
    assert {r.device_id for r in rows} == set(exact)
    for r in rows:
        vals = exact[r.device_id]
        assert r.valid_readings == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert within_rank_error(vals, q, got), (r.device_id, q, got)


def test_lead_time_percentiles(spark, sf001):
    exact = dict(duck_connection(sf001).execute(LEADS).fetchall())
    rows = fulfilment.lead_time_percentiles(spark, sf001).collect()
    assert {r.warehouse_id for r in rows} == set(exact)
    for r in rows:
        vals = exact[r.warehouse_id]
        assert r.deliveries == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert within_rank_error(vals, q, got), (r.warehouse_id, q, got)
