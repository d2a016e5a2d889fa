"""One alert when a device leaves its temperature range and one all-clear when it is back.

The stream keeps two values per device: the time of its last counted reading
and whether that was out of range.  They are checkpointed with the stream's
progress, so a restart neither repeats nor loses an event, and it doesn't
matter how the stream is cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from freightlens.operators import messages
from freightlens.operators.selection import rows_where
from freightlens.operators.telemetry import COLD_CHAIN_MAX, COLD_CHAIN_MIN

EVENTS = "device_id STRING, at LONG, event STRING, temperature_c DOUBLE, shipment_id STRING"


def excursion_events(stream: DataFrame, lo: float = COLD_CHAIN_MIN, hi: float = COLD_CHAIN_MAX) -> DataFrame:
    """ALERT and ALL_CLEAR events of a stream of raw messages: device_id, timestamp, event, temperature_c, shipment_id.

    A device's readings count in the order of their arrival.  One that is not
    later than the last counted reading was overtaken or delivered again and
    is ignored.  A task holds one device's readings of one micro-batch.
    """
    decoded = messages.telemetry_json_decode(stream)
    readings = rows_where(decoded, F.col("accepted") & F.col("temperature_c").isNotNull(), ["device_id", "received_at", "timestamp", "temperature_c", "shipment_id"])
    readings = readings.select("device_id", F.unix_micros("received_at").alias("received"), F.unix_micros("timestamp").alias("at"), "temperature_c", "shipment_id")

    def events(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, outside = state.get if state.exists else (np.iinfo(np.int64).min, False)
        rows = pd.concat(chunks).sort_values(["received", "at", "temperature_c", "shipment_id"], na_position="first")
        # The latest time seen before each reading is that of the last counted one.
        reached = np.maximum.accumulate(np.concatenate([[last], rows["at"].to_numpy()]))
        counted = rows[rows["at"].to_numpy() > reached[:-1]]
        out = ((counted["temperature_c"] < lo) | (counted["temperature_c"] > hi)).to_numpy()
        changes = out != np.concatenate([[outside], out[:-1]])[:len(out)]
        found = counted[changes].assign(event=np.where(out[changes], "ALERT", "ALL_CLEAR"))
        state.update((int(reached[-1]), bool(out[-1]) if len(out) else outside))
        yield found[["device_id", "at", "event", "temperature_c", "shipment_id"]]

    found = readings.groupBy("device_id").applyInPandasWithState(events, EVENTS, "at LONG, outside BOOLEAN", "append", GroupStateTimeout.NoTimeout)
    return found.select("device_id", F.timestamp_micros("at").alias("timestamp"), "event", "temperature_c", "shipment_id")


def start_excursion_alerts(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append the events to a file sink, which commits every batch once; a 30-second trigger keeps alerts prompt."""
    writer = excursion_events(stream).writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
