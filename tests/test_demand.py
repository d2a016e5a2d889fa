import datetime as dt

import pytest

from freightlens.operators import calendars, demand


def test_rolling_features_need_full_frames(spark):
    rows = [(p, dt.date(2026, 1, 1) + dt.timedelta(days=2 * i), q) for p in ("P1", "P2") for i, q in enumerate(range(1, 9))]
    df = spark.createDataFrame(rows, "product_id STRING, demand_date DATE, quantity BIGINT")
    out = demand.demand_features(df).orderBy("product_id", "demand_date").collect()
    for p in ("P1", "P2"):
        prod = [r for r in out if r.product_id == p]
        assert [r.qty_rolling_mean_7 for r in prod[:7]] == [None] * 7
        assert prod[7].qty_rolling_mean_7 == pytest.approx(4.0)
        assert prod[7].qty_rolling_std_7 == pytest.approx(2.1602, abs=1e-4)
        assert prod[7].qty_lag_7 == 1 and prod[0].qty_lag_1 is None
    assert len(out[0]) == 18


@pytest.mark.parametrize("day,flag", [("2026-07-03", 1), ("2026-07-04", 1), ("2021-12-31", 1), ("2020-06-19", 0),
                                      ("2021-06-18", 1), ("2026-01-19", 1), ("2026-05-25", 1), ("2026-11-26", 1),
                                      ("2026-11-27", 0), ("2026-07-06", 0)])
def test_holidays(spark, day, flag):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "date DATE")
    assert calendars.holiday_flag(df).first().is_holiday == flag


def test_calendar_features_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2026, 5, 4),), (dt.date(2026, 5, 9),)], "date DATE")
    rows = calendars.calendar_features(df).orderBy("date").collect()
    assert [(r.dow, r.is_weekend, r.quarter) for r in rows] == [(0, 0, 2), (5, 1, 2)]


def test_weather_join_fans_out_or_summarises(spark):
    dem = spark.createDataFrame([(dt.date(2026, 5, 4), "P", "W", "10001", 3)],
                                "demand_date DATE, product_id STRING, warehouse_id STRING, warehouse_postal_code STRING, quantity BIGINT")
    snaps = spark.createDataFrame(
        [("10001", dt.datetime(2026, 5, 4, 9), 10.0, 50.0, 5.0, "Rain", 1.0),
         ("10001", dt.datetime(2026, 5, 4, 10), 12.0, 50.0, 7.0, "Rain", 2.0)],
        "location_id STRING, timestamp TIMESTAMP, temp_c DOUBLE, humidity_pct DOUBLE, wind_kmh DOUBLE, condition STRING, precip_mm DOUBLE")
    assert demand.weather_enrich(dem, snaps).count() == 2
    one = demand.weather_enrich(dem, snaps, daily=True).collect()
    assert len(one) == 1 and one[0].temp_c_mean == 11.0 and one[0].precip_mm_sum == 3.0 and one[0].wind_kmh_max == 7.0
