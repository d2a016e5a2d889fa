"""Properties over generated inputs (small row counts, since each example runs Spark jobs)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freightlens.operators import conform, demand
from freightlens.operators import dimensions as dims

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
DIM = ("supplier_sk BIGINT, supplier_id STRING, name STRING, country STRING, city STRING, quality_tier STRING, "
       "contract_terms_days BIGINT, effective_from TIMESTAMP_NTZ, effective_to TIMESTAMP_NTZ, is_current BOOLEAN")
MASTER = ("supplier_id STRING, name STRING, country STRING, city STRING, quality_tier STRING, contract_terms_days BIGINT, "
          "updated_at TIMESTAMP, source_system STRING")
small = st.sampled_from(["A", "B", None])
supplier_rows = st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3", "S4"]), small, small, st.integers(0, 3)), max_size=8)


@SETTINGS
@given(current=supplier_rows, incoming=supplier_rows)
def test_scd2_apply_is_idempotent_and_keeps_one_current_version(spark, current, incoming):
    t0 = dt.datetime(2026, 1, 1)
    seen, dim_rows = set(), []
    for i, (sid, name, city, _) in enumerate(current):
        if sid not in seen:
            seen.add(sid)
            dim_rows.append((i + 1, sid, name, "US", city, "GOLD", 30, t0, None, True))
    master = [(sid, name, "US", city, "GOLD", terms, dt.datetime(2026, 6, 1, 0, 0, i), "ERP")
              for i, (sid, name, city, terms) in enumerate(incoming)]
    dim = spark.createDataFrame(dim_rows, DIM)
    inc = dims.supplier_incoming(spark.createDataFrame(master, MASTER))
    once = spark.createDataFrame(dims.scd2_apply(inc, dim).collect(), DIM)
    twice = dims.scd2_apply(inc, once)
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
    assert once.where("is_current").groupBy("supplier_id").count().where("count > 1").count() == 0
    # Versions of one supplier never overlap: each closed version ends where a later one starts.
    rows = once.orderBy("supplier_id", "effective_from").collect()
    for a, b in zip(rows, rows[1:]):
        if a.supplier_id == b.supplier_id:
            assert a.effective_to is not None and a.effective_to <= b.effective_from


text = st.one_of(st.none(), st.sampled_from(["", " x ", "\tORD-1", "A" * 70, "ok"]))
ORDER = ("order_id STRING, customer_id STRING, supplier_id STRING, warehouse_id STRING, product_id STRING, "
         "quantity_ordered BIGINT, quantity_shipped BIGINT, unit_price DECIMAL(18,4), currency STRING, order_date DATE, "
         "requested_delivery DATE, actual_delivery DATE, status STRING, source_system STRING, extracted_at TIMESTAMP")


@SETTINGS
@given(st.lists(st.tuples(text, text, st.one_of(st.none(), st.integers(-2, 5)), st.one_of(st.none(), st.integers(-1, 5)),
                          st.sampled_from([None, "usd", "EURO", "USD"]), st.sampled_from([None, "pending", "SHIPPED", "X"])),
                max_size=10))
def test_valid_plus_rejected_is_the_input(spark, rows):
    data = [(o, c, "S", "W", "P", q, s, None, cur, dt.date(2026, 1, 1), dt.date(2026, 1, 5), None, stat, "ERP",
             dt.datetime(2026, 1, 1)) for o, c, q, s, cur, stat in rows]
    checked = conform.order_validate(spark.createDataFrame(data, ORDER))
    valid = checked.where("is_valid").count()
    rejected = checked.where("NOT is_valid").count()
    assert valid + rejected == len(rows)
    for r in checked.collect():
        assert r.is_valid == (len(r.errors) == 0) and r.errors == sorted(r.errors)


@SETTINGS
@given(st.lists(st.integers(0, 50), min_size=1, max_size=40))
def test_features_never_see_the_current_or_a_later_row(spark, quantities):
    rows = [("P", dt.date(2026, 1, 1) + dt.timedelta(days=i), q) for i, q in enumerate(quantities)]
    df = spark.createDataFrame(rows, "product_id STRING, demand_date DATE, quantity BIGINT")
    base = demand.demand_features(df).orderBy("demand_date").collect()
    # Changing the current and later quantities must leave every earlier-looking feature unchanged.
    cut = len(quantities) // 2
    altered = [(p, d, q + 1000 if i >= cut else q) for i, (p, d, q) in enumerate(rows)]
    moved = demand.demand_features(spark.createDataFrame(altered, df.schema)).orderBy("demand_date").collect()
    feats = [c for c in demand.FEATURE_COLUMNS if c.startswith("qty_")]
    assert [[r[c] for c in feats] for r in base[: cut + 1]] == [[r[c] for c in feats] for r in moved[: cut + 1]]
