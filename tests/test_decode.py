import datetime as dt
import json

from freightlens.operators import messages, weather

UTC = dt.timezone.utc


def msgs(spark, items):
    return spark.createDataFrame([(t, p if isinstance(p, (bytes, bytearray)) else p.encode(), dt.datetime(2026, 5, 4, 9))
                                  for t, p in items], "topic STRING, payload BINARY, received_at TIMESTAMP")


def body(**kw):
    base = {"device_id": "DEV-1", "timestamp": "2026-05-04T08:00:00Z", "temperature_c": 4.5}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def test_message_rules(spark):
    # Messages made up for the test, including deliberately broken payloads.
    items = [
        ("fleet/telemetry/DEV-1", "{broken"),
        ("fleet/telemetry/DEV-1", body(device_id=...)),
        ("fleet/telemetry/DEV-1", body(device_id=123)),
        ("fleet/telemetry/DEV-1", body(temperature_c="x")),
        ("fleet/telemetry/DEV-1", body(temperature_c="4.5")),
        ("fleet/telemetry/DEV-1/diag", body()),
        ("fleet/telemetry/DEV-1", b"\xc3\x28"),
        ("fleet/telemetry/DEV-1", body(timestamp="20260504T080000")),
        ("fleet/telemetry/DEV-1", body(timestamp="2026-05-04 10:00:00+02:00")),
        ("fleet/telemetry/DEV-1", body(timestamp="2026")),
        ("fleet/telemetry/DEV-1", body(temperature_c=None, fw="1.2")),
    ]
    out = messages.telemetry_json_decode(msgs(spark, items)).collect()
    assert [r.accepted for r in out] == [False, False, False, False, True, False, False, True, True, False, True]
    assert all(r.reason for r in out if not r.accepted) and all(r.device_id is None for r in out if not r.accepted)
    assert out[4].temperature_c == 4.5
    assert {out[i].timestamp for i in (4, 7, 8)} == {dt.datetime(2026, 5, 4, 8, 0)}


def test_weather_flatten_rules(spark):
    # Service responses made up for the test.
    ok = {"main": {"temp": 20, "humidity": 50.5}, "wind": {"speed": 2.0}, "weather": [{"main": "Rain"}, {"main": "Mist"}],
          "rain": {"1h": 0.4}}
    no_rain = {"main": {"temp": 20.5, "humidity": 50}, "wind": {"speed": 1}, "weather": [{"main": "Clear"}]}
    rows = [(200, json.dumps(ok)), (200, json.dumps(no_rain)), (429, '{"cod": 429}'), (None, None),
            (200, '{"main": {"temp": 1'), (200, json.dumps({**no_rain, "weather": []})),
            (200, json.dumps({**no_rain, "main": {"temp": "20", "humidity": 5}}))]
    df = spark.createDataFrame([("10001", dt.datetime(2026, 5, 4, i), s, b) for i, (s, b) in enumerate(rows)],
                               "location_id STRING, fetched_at TIMESTAMP, http_status INT, body STRING")
    out = weather.weather_json_flatten(df).orderBy("timestamp").collect()
    assert len(out) == 2
    assert (out[0].wind_kmh, out[0].condition, out[0].precip_mm) == (7.2, "Rain", 0.4)
    assert out[1].precip_mm == 0.0
    reasons = weather.weather_parse(df).where("NOT accepted").collect()
    assert len(reasons) == 5 and all(r.reason for r in reasons)
