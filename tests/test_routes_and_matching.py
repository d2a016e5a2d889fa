"""Tracks, as-of weather, stock allocation, duplicates, forecasts and fleet figures on rows made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightlens.operators import asof, demand, dimensions as dims, duplicates, fleet, forecast, tracks
from freightlens.plans import fleet as fleet_plans
from freightlens.plans import publish
from freightlens.schemas import SUPPLIER_VERSIONS
from freightlens.sources.tables import read_table

START = dt.datetime(2026, 3, 1, 22, 0, tzinfo=dt.timezone.utc)
READINGS = "device_id string, timestamp timestamp, latitude double, longitude double"


def track(device, points, minutes=20):
    return [(device, START + dt.timedelta(minutes=minutes * i), *point) for i, point in enumerate(points)]


def test_visits_across_midnight_the_date_line_and_a_pole(spark):
    near, away = (10.0, 179.9), (12.0, 179.9)
    rows = track("a", [away, near, near, (None, 0.0), near, away, *[near] * 9]) + track("b", [(89.9, 10.0), (89.9, -170.0), (float("nan"), 1.0)])
    sites = spark.createDataFrame([("line", 10.0, -179.9, START), ("pole", 90.0, 0.0, START), ("pole", 0.0, 0.0, START - dt.timedelta(1))], "warehouse_id string, lat double, lon double, updated_at timestamp")
    found = tracks.warehouse_arrivals(spark.createDataFrame(rows + rows[:3], READINGS), sites.withColumns({c: F.col(c).cast("decimal(9,6)") for c in ("lat", "lon")}))
    at = lambda i: (START + dt.timedelta(minutes=20 * i)).timestamp()
    got = sorted((r.device_id, r.warehouse_id, r.arrived_at.timestamp(), r.left_at.timestamp(), r.positions) for r in found.collect())
    assert got == [("a", "line", at(1), at(4), 3), ("a", "line", at(6), at(14), 9), ("b", "pole", at(0), at(1), 2)]


def test_site_on_a_cell_border_is_found_from_all_sides(spark):
    # A position one kilometre inside the radius, in each of 24 directions around sites all over the earth.
    rng, rows, sites = random.Random(2), [], []
    for i in range(40):
        lat, lon = rng.uniform(-80, 80), rng.uniform(-179, 179)
        sites.append((f"w{i}", lat, lon, START))
        for k in range(24):
            north, east = 49 / 111.2 * math.cos(k * math.pi / 12), 49 / 111.2 * math.sin(k * math.pi / 12)
            rows.append((f"d{i}-{k}", START, lat + north, lon + east / math.cos(math.radians(lat + north / 2))))
    sites = spark.createDataFrame(sites, "warehouse_id string, lat double, lon double, updated_at timestamp")
    found = tracks.warehouse_arrivals(spark.createDataFrame(rows, READINGS), sites).collect()
    assert len({r.device_id for r in found if r.warehouse_id == "w" + r.device_id[1:].split("-")[0]}) == 960


def test_stops_join_over_hours(spark):
    still, moving = (50.0, 8.0), [(50.0 + i / 10, 9.0) for i in range(1, 4)]
    rows = track("a", [*[still] * 10, *moving, still, still]) + track("b", [still, (51.0, 8.0)]) + track("c", [still] * 2, minutes=6000)
    stops = {(r.device_id, r.positions, r.minutes) for r in tracks.route_stops(spark.createDataFrame(rows, READINGS)).collect()}
    assert stops == {("a", 10, 180.0), ("c", 2, 6000.0)}


def test_latest_state_within_its_age(spark):
    at = lambda m: START + dt.timedelta(minutes=m)
    states = spark.createDataFrame([("k", at(0), 1), ("k", at(50), 2), ("k", at(200), 3), (None, at(0), 4)], "key string, seen timestamp, value int")
    rows = spark.createDataFrame([(m, "k", at(m)) for m in (-1, 0, 49, 50, 110, 111, 199, 200)] + [(500, None, at(1)), (501, "x", at(1))], "id int, key string, at timestamp")
    found = asof.with_latest(rows, "at", states, "seen", "key", 3600)
    assert {r.id: r.state and r.state.value for r in found.collect()} == {-1: None, 0: 1, 49: 1, 50: 2, 110: 2, 111: None, 199: None, 200: 3, 500: None, 501: None}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def edits(a, b):
    """Insertions, deletions and replacements between two names."""
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_supplier_groups_equal_comparing_all_names(spark, most):
    rng = random.Random(most)
    names = ["Kelmar Trading", "kelmar  trading", "Kelmar Tradin", "Kelmer Tradin", "Żelmar Trading", "Ab", "A", "", " \t", None]
    names += ["".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(120)]
    rows = [(f"S{i:03}", name, rng.choice(["US", "DE"]), START) for i, name in enumerate(names)] + [("S000", "older name", "US", START - dt.timedelta(1))]
    plain = {r[0]: (r[2], " ".join((r[1] or "").lower().split())) for r in rows[:len(names)]}
    group = {s: s for s, (_, name) in plain.items() if name}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if group[a] < group[b] and plain[a][0] == plain[b][0] and edits(plain[a][1], plain[b][1]) <= most:
                    group[b], changed = group[a], True
                elif group[b] < group[a] and plain[a][0] == plain[b][0] and edits(plain[a][1], plain[b][1]) <= most:
                    group[a], changed = group[b], True
    sizes = defaultdict(int)
    for root in group.values():
        sizes[root] += 1
    found = duplicates.supplier_duplicates(spark.createDataFrame(rows, "supplier_id string, name string, country string, updated_at timestamp"), most)
    assert {r.supplier_id: (r.group_id, r.group_size) for r in found.collect()} == {s: (g, sizes[g]) for s, g in group.items() if sizes[g] > 1}


def test_forecast_beats_last_week_and_equals_plain_least_squares(spark, sf001):
    from freightlens.operators.conform import latest_valid_orders

    daily = demand.daily_demand(latest_valid_orders(read_table(spark, sf001, "order_feed")))
    rows = forecast.demand_forecast(daily).collect()
    models = {r.product_id: r for r in rows if r.held_out_days}
    error = lambda name: sum(r[name] ** 2 * r.held_out_days for r in models.values())
    assert error("model_rmse") < 0.8 * error("last_week_rmse") and all(r.quantity >= 0 for r in rows)
    assert {sum(r.product_id == p for r in rows) for p in models} == {forecast.HORIZON}
    days = forecast.with_features(forecast.calendar_demand(daily.where("product_id = 'PRD-0000001'"))).where("x IS NOT NULL").orderBy("day").collect()
    known = [r for r in days if r.quantity is not None]
    x, y = np.array([r.x for r in known]), np.array([r.quantity for r in known])
    pull = np.maximum((x ** 2).sum(0) / len(x), 1e-6) * forecast.RIDGE
    pull[0] = 1e-6
    plain = np.linalg.solve(x.T @ x + np.diag(pull), x.T @ y)
    expected = [max(0, np.dot(r.x, plain)) for r in days if r.quantity is None]
    alone = forecast.demand_forecast(daily.where("product_id = 'PRD-0000001'")).orderBy("forecast_date").collect()
    assert np.allclose([r.quantity for r in alone], expected)


def test_backdated_changes_in_any_order(spark, scratch):
    day = lambda d: dt.datetime(2025, 1, d)
    row = lambda sk, start, end, tier: (sk, "S1", "n", "US", None, tier, 30, start, end, end is None)
    stored = spark.createDataFrame([row(1, day(1), day(10), "A"), row(2, day(15), None, "B")], SUPPLIER_VERSIONS)
    change = lambda start, tier: ("S1", "n", "US", None, tier, 60, start)
    changes = [change(day(5), "C"), change(day(3), "A"), change(day(12), "C"), change(day(15), "D"), change(day(20), "D"), change(day(2), "X")]
    expected = [(1, "A", 2), (2, "X", 3), (3, "A", 5), (5, "C", 10), (12, "C", 15), (15, "D", None)]
    schema = "supplier_id string, name string, country string, city string, quality_tier string, contract_terms_days long, effective_from timestamp_ntz"
    for n, order in enumerate((changes, changes[::-1])):
        found = publish.enter_backdated_changes(spark, spark.createDataFrame(order, schema), f"{scratch}/{n}", seed=stored)
        got = sorted((r.effective_from.day, r.quality_tier, r.effective_to and r.effective_to.day) for r in found.collect())
        assert got == expected
    with pytest.raises(ValueError, match="two versions in force"):
        dims.assert_one_in_force(stored.unionByName(stored.withColumn("effective_from", F.expr("effective_from + INTERVAL 1 DAY"))), "supplier_id")


def test_rolling_figures_within_their_errors_and_from_new_days_only(spark, sf001, scratch):
    readings = read_table(spark, sf001, "sensor_readings")
    early = readings.where("timestamp < '2026-06-01'")
    fleet_plans.refresh_summaries(spark, early, f"{scratch}/s")
    # Readings of stored days would change them if they were read again.
    fleet_plans.refresh_summaries(spark, readings.where("timestamp >= '2026-06-01'").union(early), f"{scratch}/s")
    rows = [(r.timestamp.date(), r.device_id, r.temperature_c) for r in readings.select("timestamp", "device_id", "temperature_c").collect()]
    found = fleet.rolling_figures(spark.read.parquet(f"{scratch}/s")).collect()
    assert len(found) == len({day for day, _, _ in rows})
    for r in found[::9]:
        span = [x for x in rows if r.day - dt.timedelta(29) <= x[0] <= r.day]
        values = np.sort([t for _, _, t in span if t is not None and t == t])
        assert r.readings == len(span) and abs(r.active_devices - len({d for _, d, _ in span})) <= 0.05 * len({d for _, d, _ in span})
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            place, slack = np.ceil(q * len(values)), max(1, 0.01 * len(values))
            assert low <= high and low - slack <= place <= high + slack


def test_published_otif_stays_as_first_published(spark, scratch):
    at = lambda d: dt.datetime(2026, 1, d, 12, tzinfo=dt.timezone.utc)
    schema = "order_id string, extracted_at timestamp, quantity_ordered long, quantity_shipped long, requested_delivery date, actual_delivery date"
    on = dt.date(2026, 1, 5)
    first = [("a", at(5), 10, 10, on, on), ("b", at(6), 10, 4, on, on)]
    publish.refresh_otif(spark, spark.createDataFrame(first, schema), scratch)
    late = [*first, ("b", at(9), 10, 10, on, on), ("c", at(6), 10, 10, on, on)]
    assert [tuple(r)[1:] for r in publish.refresh_otif(spark, spark.createDataFrame(late, schema), scratch).collect()] == [(2, 50.0, 3, 100.0)]
