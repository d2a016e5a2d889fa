import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from freightlens.operators import dimensions as dims

DIM = ("supplier_sk BIGINT, supplier_id STRING, name STRING, country STRING, city STRING, quality_tier STRING, "
       "contract_terms_days BIGINT, effective_from TIMESTAMP_NTZ, effective_to TIMESTAMP_NTZ, is_current BOOLEAN")
MASTER = ("supplier_id STRING, name STRING, country STRING, city STRING, quality_tier STRING, contract_terms_days BIGINT, "
          "updated_at TIMESTAMP, source_system STRING")
T0 = dt.datetime(2026, 1, 1)
D1, D2 = Decimal("1.000000"), Decimal("2.000000")


def dim(spark):
    return spark.createDataFrame([
        (1, "S-same", "A", "US", "NYC", "GOLD", 30, T0, None, True),
        (2, "S-chg", "B", "US", "LA", "GOLD", 30, T0, None, True),
        (3, "S-terms", "C", "US", None, "GOLD", 30, T0, None, True),
        (4, "S-absent", "D", "US", "SF", "GOLD", 30, T0, None, True),
        (5, "S-chg", "B0", "US", "LA", "GOLD", 30, T0 - dt.timedelta(days=30), T0, False),
    ], DIM)


def master(spark, rows=None):
    up = dt.datetime(2026, 6, 1)
    rows = rows or [
        ("S-new", "N", "DE", None, "STD", 10, up, "ERP"),
        ("S-new2", "N2", "DE", "B", "STD", 10, up, "ERP"),
        ("S-same", "A", "US", "NYC", "GOLD", 30, up, "ERP"),
        ("S-chg", "B", "US", "LA", "SILVER", 30, up, "ERP"),
        ("S-terms", "C", "US", None, "GOLD", 60, up, "ERP"),
    ]
    return spark.createDataFrame(rows, MASTER)


def test_classification_cases(spark):
    inc, d = dims.supplier_incoming(master(spark)), dim(spark)
    assert sorted(r.supplier_id for r in dims.scd2_new_records(inc, d).collect()) == ["S-chg", "S-new", "S-new2"]
    exp = dims.scd2_expiring_records(inc, d).collect()
    assert [(r.supplier_sk, r.is_current, r.effective_to) for r in exp] == [(2, False, dt.datetime(2026, 7, 1))]
    assert sorted(r.supplier_id for r in dims.scd2_unchanged_records(inc, d).collect()) == ["S-same", "S-terms"]


def test_apply_keeps_history_and_is_idempotent(spark):
    inc, d = dims.supplier_incoming(master(spark)), dim(spark)
    nxt = dims.scd2_apply(inc, d).cache()
    assert nxt.count() == 5 + 3
    assert nxt.where("supplier_id = 'S-absent' AND is_current").count() == 1
    assert nxt.groupBy("supplier_id").agg(F.count_if("is_current").alias("c")).where("c > 1").count() == 0
    dims.assert_unique(nxt, ["supplier_sk"], "test")
    again = dims.scd2_apply(inc, nxt)
    assert sorted(again.collect(), key=repr) == sorted(nxt.collect(), key=repr)


def test_replay_equals_applying_day_by_day(spark):
    d = dim(spark)
    rows = []
    for day, tier, city in ((1, "SILVER", "LA"), (2, "SILVER", "LA"), (3, "GOLD", "LA"), (5, "GOLD", None)):
        rows.append(("S-chg", "B", "US", city, tier, 30, dt.datetime(2026, 6, day, 9), "ERP"))
        rows.append(("S-new", "N", "DE", None, "STD", day, dt.datetime(2026, 6, day, 7), "ERP"))
    rows.append(("S-same", "A", "US", "NYC", "GOLD", 30, dt.datetime(2026, 6, 2, 11), "ERP"))
    m = master(spark, rows)
    replayed = dims.scd2_history_replay(m, d)
    step = d
    for day in sorted({r[6].date() for r in rows}):
        todays = m.where(F.to_date("updated_at") == F.lit(day))
        at = todays.agg(F.max("updated_at")).first()[0]
        step = dims.scd2_apply(dims.supplier_incoming(todays), step, at.strftime("%Y-%m-%d %H:%M:%S"))
    cols = ["supplier_sk", "supplier_id", "name", "city", "quality_tier", "effective_from", "effective_to", "is_current"]
    assert sorted(replayed.select(cols).collect(), key=repr) == sorted(step.select(cols).collect(), key=repr)


def test_warehouse_history_opens_only_on_change(spark):
    rows = [("W1", "A", "US", None, "10001", D1, D2, 100, dt.datetime(2026, 1, d)) for d in (1, 2)]
    rows.append(("W1", "B", "US", None, "10001", D1, D2, 200, dt.datetime(2026, 1, 3)))
    rows.append(rows[-1])
    sites = spark.createDataFrame(rows, "warehouse_id STRING, name STRING, country STRING, city STRING, postal_code STRING, "
                                        "lat DECIMAL(9,6), lon DECIMAL(9,6), capacity_units BIGINT, updated_at TIMESTAMP")
    out = dims.warehouse_dimension_history(sites).orderBy("effective_from").collect()
    assert [(r.name, r.is_current) for r in out] == [("A", False), ("B", True)]
    assert out[0].effective_to == out[1].effective_from == dt.datetime(2026, 1, 3)


def test_point_in_time_resolution_prefers_greatest_key_and_opens_first_version(spark):
    d = spark.createDataFrame([
        (10, "S", T0, dt.datetime(2026, 3, 1)), (11, "S", dt.datetime(2026, 3, 1), None), (12, "S", dt.datetime(2026, 4, 1), None),
    ], "supplier_sk BIGINT, supplier_id STRING, effective_from TIMESTAMP_NTZ, effective_to TIMESTAMP_NTZ")
    facts = spark.createDataFrame([("o1", "S", dt.date(2025, 1, 1)), ("o2", "S", dt.date(2026, 3, 15)),
                                   ("o3", "S", dt.date(2026, 5, 1)), ("o4", "X", dt.date(2026, 5, 1))],
                                  "order_id STRING, supplier_id STRING, order_date DATE")
    segs = dims.point_in_time_segments(d, "supplier_id", "supplier_sk")
    out = dims.resolve_key(facts, segs, "supplier_id", "supplier_id", F.col("order_date").cast("timestamp_ntz"), "supplier_sk")
    assert sorted((r.order_id, r.supplier_sk) for r in out.collect()) == [("o1", 10), ("o2", 11), ("o3", 12), ("o4", None)]


def test_carrier_keys_are_stable_and_unique(spark):
    rows = [("C1", "Fast", "GOLD", dt.datetime(2026, 1, 1)), ("C1", "FAST INC", "gold", dt.datetime(2026, 2, 1)),
            ("C2", "Slow", None, dt.datetime(2026, 1, 1))]
    carriers = spark.createDataFrame(rows, "carrier_id STRING, name STRING, sla_tier STRING, updated_at TIMESTAMP")
    a = dims.carrier_dimension(carriers).orderBy("carrier_id").collect()
    b = dims.carrier_dimension(carriers.repartition(3)).orderBy("carrier_id").collect()
    assert a == b and a[0].name == "FAST INC" and len({r.carrier_sk for r in a}) == 2


def test_replay_over_the_supplier_tables_equals_daily_applies(spark, data_dir):
    """Brute force: apply each UTC day of the supplier extract in turn, rebuilding from collected rows."""
    from freightlens.sources.tables import read_table

    for folder in ("sf0.01", "odd"):
        base = str(data_dir / folder)
        master = read_table(spark, base, "supplier_master")
        dim = read_table(spark, base, "supplier_versions")
        replayed = dims.scd2_history_replay(master, dim)
        days = sorted(r[0] for r in master.select(F.to_date("updated_at")).distinct().collect())
        step = dim
        for day in days:
            todays = master.where(F.to_date("updated_at") == F.lit(day))
            at = todays.agg(F.max("updated_at")).first()[0]
            step = dims.scd2_apply(dims.supplier_incoming(todays), step, at.strftime("%Y-%m-%d %H:%M:%S.%f"))
            step = spark.createDataFrame(step.collect(), step.schema)
        assert sorted(replayed.collect(), key=repr) == sorted(step.collect(), key=repr), folder
