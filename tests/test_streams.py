from pyspark.sql import functions as F

from freightlens.operators import messages
from freightlens.operators.telemetry import cold_chain_alerts
from freightlens.sources.tables import read_table, table_path
from freightlens.streaming import telemetry as streams


def test_stream_ingest_equals_batch_and_restart_repeats_nothing(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    src = table_path(base, "telemetry_messages")
    for _ in range(2):
        streams.start_telemetry_ingest(streams.message_stream(spark, src), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = streams.ingested_readings(spark, f"{scratch}/out")
    want = messages.telemetry_json_decode(read_table(spark, base, "telemetry_messages")).where("accepted").select(
        "topic", *messages.DECODED_COLUMNS)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert streams.ingest_quarantine(spark, f"{scratch}/out").count() + got.count() == read_table(spark, base, "telemetry_messages").count()


def test_stream_alerts_equal_batch(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    streams.start_cold_chain_alerts(streams.message_stream(spark, table_path(base, "telemetry_messages")),
                                    f"{scratch}/a", f"{scratch}/ck").awaitTermination()
    want = cold_chain_alerts(messages.accepted_readings(messages.telemetry_json_decode(read_table(spark, base, "telemetry_messages"))))
    assert sorted(spark.read.parquet(f"{scratch}/a").collect(), key=repr) == sorted(want.collect(), key=repr)


def test_stream_windows_equal_batch_windows(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    streams.start_window_aggregates(streams.message_stream(spark, table_path(base, "telemetry_messages")),
                                    f"{scratch}/w", f"{scratch}/ck").awaitTermination()
    got = streams.read_windows(spark, f"{scratch}/w")
    readings = messages.accepted_readings(messages.telemetry_json_decode(read_table(spark, base, "telemetry_messages")))
    one = readings.dropDuplicates(["device_id", "timestamp"])
    aggs = [F.avg(F.nanvl(m, F.lit(None))).alias(f"{m}_mean") for m in ("temperature_c",)]
    want = one.groupBy("device_id", F.window("timestamp", "5 minutes").alias("w")).agg(
        F.count("*").alias("n"), F.max(F.nanvl("shock_g", F.lit(None))).alias("shock_g_max"), *aggs)
    want = want.select("device_id", F.col("w.start").alias("window_start"), "temperature_c_mean", "shock_g_max")
    cols = want.columns
    norm = lambda df: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(cols).collect()), key=repr)
    assert norm(got) == norm(want)


def _arrivals(spark, base, folder):
    """The stored messages split into two arrival files by received_at (input made for the test)."""
    msgs = read_table(spark, base, "telemetry_messages")
    cut = msgs.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    msgs.where(F.col("received_at") < F.lit(cut)).coalesce(1).write.parquet(f"{folder}/part1")
    msgs.where(F.col("received_at") >= F.lit(cut)).coalesce(1).write.parquet(f"{folder}/part2")
    return [f"{folder}/part1", f"{folder}/part2"]


def test_window_state_survives_restart(spark, data_dir, scratch):
    import shutil

    base = str(data_dir / "sf0.001")
    parts = _arrivals(spark, base, f"{scratch}/src")
    results = []
    for run in ("restarted", "continuous"):
        landing = f"{scratch}/{run}/landing"
        shutil.copytree(parts[0], f"{landing}/1")
        if run == "continuous":
            shutil.copytree(parts[1], f"{landing}/2")
        stream = streams.message_stream(spark, f"{landing}/*/*.parquet")
        streams.start_window_aggregates(stream, f"{scratch}/{run}/w", f"{scratch}/{run}/ck").awaitTermination()
        if run == "restarted":
            shutil.copytree(parts[1], f"{landing}/2")
            stream = streams.message_stream(spark, f"{landing}/*/*.parquet")
            streams.start_window_aggregates(stream, f"{scratch}/{run}/w", f"{scratch}/{run}/ck").awaitTermination()
        results.append(sorted(streams.read_windows(spark, f"{scratch}/{run}/w").collect(), key=repr))
    assert results[0] == results[1] and len(results[0]) > 0


def test_alert_stream_restart_repeats_no_batch(spark, data_dir, scratch):
    base = str(data_dir / "sf0.001")
    src = table_path(base, "telemetry_messages")
    counts = []
    for _ in range(2):
        streams.start_cold_chain_alerts(streams.message_stream(spark, src), f"{scratch}/a", f"{scratch}/ck").awaitTermination()
        counts.append(spark.read.parquet(f"{scratch}/a").count())
    assert counts[0] == counts[1] > 0


def test_windows_stay_one_row_each_over_many_batches(spark, data_dir, scratch):
    raw = read_table(spark, str(data_dir / "sf0.001"), "telemetry_messages")
    raw.repartitionByRange(4, "received_at").sortWithinPartitions("received_at").write.parquet(f"{scratch}/in")
    windows = streams.message_stream(spark, f"{scratch}/in", files_per_trigger=1)
    streams.start_window_aggregates(windows, f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    stored = spark.read.parquet(f"{scratch}/out")
    assert stored.select("batch_id").distinct().count() > 1
    assert stored.count() == stored.select("device_id", "window_start").distinct().count() == streams.read_windows(spark, f"{scratch}/out").count()
    before = sorted(map(str, stored.collect()))
    again = stored.where(F.col("batch_id") == stored.agg(F.max("batch_id")).first()[0]).drop("window_day", "window_hour")
    streams.merge_windows(again.drop("batch_id"), again.first().batch_id, f"{scratch}/out")
    assert sorted(map(str, spark.read.parquet(f"{scratch}/out").collect())) == before


def test_excursions_alert_once_over_batches_and_restarts(spark, data_dir, scratch):
    from freightlens.operators.telemetry import breach_condition
    from freightlens.streaming import excursions

    raw = read_table(spark, str(data_dir / "sf0.01"), "telemetry_messages")
    for start, end in (("2026-01-01", "2026-03-01"), ("2026-03-01", "2026-05-20"), ("2026-05-20", "2027-01-01")):
        raw.where(F.col("received_at").between(start, end) & (F.col("received_at") < end)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    for _ in range(2):  # the second run finds nothing new
        source = streams.message_stream(spark, f"{scratch}/in", files_per_trigger=1)
        excursions.start_excursion_alerts(source, f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    decoded = messages.telemetry_json_decode(raw).where("accepted AND temperature_c IS NOT NULL").withColumn("out", breach_condition(F.col("temperature_c")))
    expected, last = [], {}
    for r in decoded.orderBy("received_at", "timestamp", "temperature_c", F.col("shipment_id").asc_nulls_first()).collect():
        at, outside = last.get(r.device_id, (None, False))
        if at is None or r.timestamp > at:
            last[r.device_id] = r.timestamp, r.out
            if r.out != outside:
                expected.append((r.device_id, r.timestamp, "ALERT" if r.out else "ALL_CLEAR", r.temperature_c, r.shipment_id))
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect()), key=str) == sorted(expected, key=str) and expected


def test_readings_meet_their_trips_whichever_comes_first(spark, scratch):
    import datetime as dt
    import json

    from freightlens.schemas import SHIPMENT_EXTRACT, TELEMETRY_MESSAGES
    from freightlens.streaming import trips

    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)

    # Messages and shipments made up for the test.
    def message(device, day, shipment):
        body = {"device_id": device, "timestamp": at(day).isoformat(), "shipment_id": shipment, "temperature_c": 5}
        return f"fleet/telemetry/{device}", bytearray(json.dumps(body).encode()), at(day, 1)

    def shipment(name, day, delivered=None):
        return (name, "o", "c-" + name, None, "w", "zip", None, at(day), at(day).date(), delivered, None, None, "s", at(day, 2), at(day, 1))

    def add(kind, name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{kind}")

    def run(now):
        trips.tick(spark, f"{scratch}/clock", now)
        trips.start_trip_telemetry(streams.message_stream(spark, f"{scratch}/messages"), trips.shipment_stream(spark, f"{scratch}/shipments"),
                                   f"{scratch}/clock", f"{scratch}/out", f"{scratch}/cp").awaitTermination()
        return sorted((r.device_id, r.timestamp.day, r.carrier_id or "") for r in spark.read.parquet(f"{scratch}/out").collect())

    add("messages", "1", [message("a", 3, "early"), message("b", 3, "late"), message("c", 3, None), message("d", 20, "early"), message("e", 3, "done")], TELEMETRY_MESSAGES)
    add("shipments", "1", [shipment("early", 2), shipment("early", 2), shipment("done", 2, at(9).date())], SHIPMENT_EXTRACT)
    # A reading that names no shipment doesn't wait; those whose trip may still arrive do.
    assert run("2026-01-04 00:00:00") == [("a", 3, "c-early"), ("c", 3, "")]
    add("shipments", "2", [shipment("late", 2)], SHIPMENT_EXTRACT)
    assert run("2026-01-05 00:00:00") == [("a", 3, "c-early"), ("b", 3, "c-late"), ("c", 3, "")]
    assert run("2026-06-01 00:00:00") == [("a", 3, "c-early"), ("b", 3, "c-late"), ("c", 3, ""), ("d", 20, ""), ("e", 3, "")]
