import datetime as dt

import pytest

from freightlens.operators import kpi

SCHEMA = ("order_id STRING, quantity_ordered BIGINT, quantity_shipped BIGINT, order_date DATE, "
          "requested_delivery DATE, actual_delivery DATE")


def d(s):
    return dt.date.fromisoformat(s) if s else None


def orders(spark, rows):
    return spark.createDataFrame([(o, q, s, d(a), d(b), d(c)) for o, q, s, a, b, c in rows], SCHEMA)


@pytest.fixture()
def four(spark):
    return orders(spark, [
        ("A", 100, 100, "2026-05-01", "2026-05-05", "2026-05-04"),
        ("B", 100, 100, "2026-05-01", "2026-05-05", "2026-05-06"),
        ("C", 100, 50, "2026-05-02", "2026-05-05", "2026-05-05"),
        ("D", 100, 100, "2026-05-02", "2026-05-05", None),
    ])


def test_four_order_cases(four):
    row = kpi.kpi_summary(four).first()
    assert row.otif_pct == pytest.approx(100 / 3)
    assert row.fill_rate_pct == pytest.approx(87.5)
    assert row.avg_lead_time_days == pytest.approx(11 / 3)
    assert row.backorder_rate_pct == 25.0
    assert row.as_of == dt.date(2026, 7, 1)


def test_no_rows_gives_zeros(spark):
    row = kpi.kpi_summary(orders(spark, [])).first()
    assert (row.otif_pct, row.fill_rate_pct, row.avg_lead_time_days, row.backorder_rate_pct) == (0.0, 0.0, 0.0, 0.0)


def test_null_requested_date_is_not_on_time(spark):
    row = kpi.kpi_summary(orders(spark, [("A", 1, 1, "2026-05-01", None, "2026-05-02")])).first()
    assert row.otif_pct == 0.0


def test_over_shipped_counts_in_full_and_fill_rate_not_capped(spark):
    row = kpi.kpi_summary(orders(spark, [("A", 10, 12, "2026-05-01", "2026-05-05", "2026-05-02")])).first()
    assert row.fill_rate_pct == pytest.approx(120.0)
    assert row.otif_pct == 100.0


def test_lead_time_null_when_delivered_rows_lack_order_date(spark):
    row = kpi.kpi_summary(orders(spark, [("A", 1, 1, None, "2026-05-05", "2026-05-02")])).first()
    assert row.avg_lead_time_days is None


def test_grouped_kpis_match_whole_table_per_group(spark, four):
    by = kpi.fulfilment_kpis(four, by=["order_date"]).orderBy("order_date").collect()
    assert [r.orders for r in by] == [2, 2]
    assert by[1].backorder_rate_pct == 50.0


def test_top_products_ties_broken_by_id(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), (None, 100)], "product_id STRING, quantity_ordered BIGINT")
    rows = kpi.top_products_by_demand(df, 10).orderBy("rank").collect()
    assert [(r["rank"], r.product_id) for r in rows] == [(1, "c"), (2, "a"), (3, "b")]


def test_summary_is_one_scan(spark, four):
    plan = kpi.kpi_summary(four)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") <= 1
