from pathlib import Path

import pytest
from pyspark.sql import functions as F

from freightlens.operators import conform, dimensions as dims
from freightlens.operators.facts import fact_telemetry_build
from freightlens.plans import publish
from freightlens.sources import store
from freightlens.sources.tables import read_table


def rows(df):
    return sorted(df.collect(), key=repr)


def test_order_merge_equals_latest_state(spark, data_dir):
    base = str(data_dir / "sf0.001")
    merged = publish.fact_order_merge(spark, base)
    latest = conform.latest_valid_orders(read_table(spark, base, "order_feed")).select(*merged.columns)
    assert rows(merged) == rows(latest)


def test_clustered_write_prunes_dates(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    fact = fact_telemetry_build(read_table(spark, base, "sensor_readings"))
    publish.write_clustered_telemetry(fact, f"{scratch}/t")
    back = spark.read.parquet(f"{scratch}/t")
    assert rows(back.drop("reading_date")) == rows(fact)
    day = back.select("reading_date").first()[0]
    one = back.where(F.col("reading_date") == F.lit(day))
    assert "PartitionFilters: [isnotnull(reading_date" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == fact.where(F.to_date("reading_timestamp") == F.lit(day)).count()


def test_star_tables_created_once(spark, scratch):
    first = publish.create_star_schema_tables(spark, "fl_case", scratch).collect()
    second = publish.create_star_schema_tables(spark, "fl_case", scratch).collect()
    assert len(first) == 9 and all(r.created for r in first) and not any(r.created for r in second)


def test_supplier_refresh_twice_changes_nothing_more(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    incoming = dims.supplier_incoming(read_table(spark, base, "supplier_master"))
    seed = read_table(spark, base, "supplier_versions")
    first = publish.refresh_dimension(spark, incoming, scratch, "2026-07-01 00:00:00", dims.SUPPLIERS, seed)
    second = publish.refresh_dimension(spark, incoming, scratch, "2026-08-01 00:00:00", dims.SUPPLIERS)
    assert rows(first) == rows(second)


def test_fact_append_counts_and_empty_batch(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    valid = conform.order_validate(read_table(spark, base, "order_feed")).where("is_valid").drop("is_valid", "errors")
    assert store.append_table(valid, f"{scratch}/f") == valid.count()
    assert store.append_table(valid.limit(0), f"{scratch}/f") == 0
    assert spark.read.parquet(f"{scratch}/f").count() == valid.count()


def test_zone_reload_replaces_only_reloaded_dates(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    orders = read_table(spark, base, "order_feed")
    publish.land_zones(spark, "order_feed", orders, scratch)
    before = {r.load_date: r["count"] for r in spark.read.parquet(f"{scratch}/raw/order_feed").groupBy("load_date").count().collect()}
    day = sorted(before)[0]
    one_day = orders.where(F.to_date("extracted_at") == F.lit(day)).limit(1)
    publish.land_zones(spark, "order_feed", one_day, scratch)
    after = {r.load_date: r["count"] for r in spark.read.parquet(f"{scratch}/raw/order_feed").groupBy("load_date").count().collect()}
    assert after[day] == 1 and {d: c for d, c in after.items() if d != day} == {d: c for d, c in before.items() if d != day}


def test_star_schema_build_writes_typed_tables(spark, data_dir, scratch):
    from freightlens.schemas import STAR_SCHEMA_DDL, star_schema

    base = str(data_dir / "sf0.001")
    summary = {r.table: r.rows for r in publish.build_star_schema(spark, base, scratch).collect()}
    assert set(summary) == set(STAR_SCHEMA_DDL)
    for table, rows in summary.items():
        df = publish.read_star(spark, scratch, table)
        assert df.count() == rows
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in star_schema(table)]
    fact = publish.read_star(spark, scratch, "fact_order")
    assert fact.groupBy("order_id").count().where("count > 1").count() == 0


def test_upsert_keeps_keys_in_their_home_partition(spark, scratch):
    import datetime as dt
    import os

    schema = "order_id STRING, order_date DATE, status STRING, extracted_at TIMESTAMP"
    part = F.date_format("order_date", "yyyy-MM")
    seed = spark.createDataFrame([("O1", dt.date(2026, 1, 5), "CONFIRMED", dt.datetime(2026, 1, 5)),
                                  ("O3", dt.date(2026, 2, 5), "CONFIRMED", dt.datetime(2026, 2, 5))], schema)
    store.upsert(spark, seed, f"{scratch}/t", "order_id", ["extracted_at"], f"{scratch}/s", partition_of=part)
    february = sorted(os.listdir(f"{scratch}/t/_bucket=2026-02"))
    batch = spark.createDataFrame([("O1", dt.date(2026, 3, 1), "DELIVERED", dt.datetime(2026, 3, 2)),
                                   ("O1", dt.date(2026, 1, 5), "PICKING", dt.datetime(2026, 2, 1)),
                                   ("O2", dt.date(2026, 3, 3), "PENDING", dt.datetime(2026, 3, 3))], schema)
    for _ in range(2):
        store.upsert(spark, batch, f"{scratch}/t", "order_id", ["extracted_at"], f"{scratch}/s", partition_of=part)
    rows = {r.order_id: (r.status, str(r._bucket)) for r in spark.read.parquet(f"{scratch}/t").collect()}
    assert rows == {"O1": ("DELIVERED", "2026-01"), "O2": ("PENDING", "2026-03"), "O3": ("CONFIRMED", "2026-02")}
    assert sorted(os.listdir(f"{scratch}/t/_bucket=2026-02")) == february


def test_appends_read_only_touched_partitions(spark, scratch):
    days = spark.range(40).selectExpr("id AS k", "date_add(DATE'2026-01-01', cast(id AS int)) AS day")
    store.append_new(spark, days, f"{scratch}/t", "k", "day")
    kept = store.only_partitions(spark.read.parquet(f"{scratch}/t"), "day", days.where("k < 2"))
    assert "PartitionFilters: [day" in kept._jdf.queryExecution().executedPlan().toString() and kept.count() == 2


def test_star_schema_can_be_built_again(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    first = rows(publish.build_star_schema(spark, base, scratch))
    assert rows(publish.build_star_schema(spark, base, scratch)) == first
    assert {r.table: publish.read_star(spark, scratch, r.table).count() for r in first} == {r.table: r.rows for r in first}


def test_reload_with_every_row_rejected_clears_the_day(spark, data_dir, scratch):
    orders = read_table(spark, str(data_dir / "sf0.001"), "order_feed")
    publish.land_zones(spark, "order_feed", orders, scratch)
    day = spark.read.parquet(f"{scratch}/curated/order_feed").agg(F.min("load_date")).first()[0]
    bad = orders.where(F.to_date("extracted_at") == F.lit(day)).withColumn("quantity_ordered", F.lit(-1).cast("long"))
    before = spark.read.parquet(f"{scratch}/curated/order_feed").where(F.col("load_date") != F.lit(day)).count()
    publish.land_zones(spark, "order_feed", bad, scratch)
    after = spark.read.parquet(f"{scratch}/curated/order_feed")
    assert after.where(F.col("load_date") == F.lit(day)).count() == 0 and after.count() == before


def test_numbered_values_survive_a_failed_write(spark, scratch):
    store.write_cursor(spark, f"{scratch}/c", "2026-01-01")
    (Path(scratch) / "c" / "_temporary").mkdir()  # what a write that broke off leaves
    assert store.read_cursor(spark, f"{scratch}/c") == "2026-01-01"
    store.write_cursor(spark, f"{scratch}/c", "2025-12-31")
    assert store.read_cursor(spark, f"{scratch}/c") == "2025-12-31"


def test_empty_append_writes_no_file(spark, scratch):
    empty = spark.createDataFrame([], "a long, m date")
    assert store.append_table(empty, f"{scratch}/e", ["m"]) == 0 and not store.table_exists(spark, f"{scratch}/e")


def test_load_command_runs_twice(spark, data_dir, scratch, capsys):
    from freightlens.__main__ import main

    for _ in range(2):
        main(["load", "weather_responses", str(data_dir / "sf0.001"), scratch])
    first, second = capsys.readouterr().out.splitlines()
    assert first == second and first.startswith("weather_responses\trows in fact ")


def test_large_csv_is_read_in_several_partitions(spark, scratch):
    from freightlens.sources.delimited import read_csv

    spark.range(200_000).coalesce(1).write.option("header", "true").csv(f"{scratch}/csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert read_csv(spark, f"{scratch}/csv", "id LONG").rdd.getNumPartitions() > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_failed_star_build_leaves_the_earlier_one(spark, data_dir, scratch, monkeypatch):
    base = str(data_dir / "sf0.001")
    publish.build_star_schema(spark, base, scratch)
    before = rows(publish.read_star(spark, scratch, "dim_supplier"))
    monkeypatch.setattr(publish.facts, "fact_weather_build", lambda snapshots: snapshots.select("missing"))
    with pytest.raises(Exception, match="missing"):
        publish.build_star_schema(spark, base, scratch)
    assert rows(publish.read_star(spark, scratch, "dim_supplier")) == before and publish.read_star(spark, scratch, "fact_weather").count() > 0


def live_source(spark, folder):
    """A source that shows what it holds at each read, as a database does."""
    import pandas as pd

    def read(batches):
        for _ in batches:
            yield pd.concat(map(pd.read_parquet, sorted(Path(folder).glob("*.parquet"))))

    from freightlens.schemas import WEATHER_RESPONSES

    return spark.range(1).coalesce(1).mapInPandas(read, WEATHER_RESPONSES)


def test_stored_cursors_do_not_add_up(spark, scratch):
    for day in range(1, 8):
        store.write_cursor(spark, f"{scratch}/c", f"2026-01-0{day}")
    assert store.read_cursor(spark, f"{scratch}/c") == "2026-01-07" and len(list((Path(scratch) / "c").rglob("*.parquet"))) == 2
