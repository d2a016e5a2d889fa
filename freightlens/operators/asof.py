"""As-of joins: for each row the latest state before it, found in time slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, at: str, states: DataFrame, state_at: str, key: str, max_age_seconds: int) -> DataFrame:
    """``rows`` with ``state``: the latest of ``states`` with the same ``key`` at or before ``at``, null if none is recent enough.

    Time is cut into slices as long as the greatest age, so a state matters
    to its own slice and, as the last one of it, to the next.  Rows and states
    of a slice meet in one sorted pass: a busy key spreads over as many tasks
    as it has slices, and no row is compared with more than one state.
    """
    width = max(1, max_age_seconds * 1_000_000)
    micros = lambda column: F.unix_micros(column).alias("_at")
    slice_of = F.floor(F.col("_at") / F.lit(width)).alias("_slice")
    known = states.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), micros(state_at), F.struct("*").alias("state")).select("*", slice_of)
    last = known.groupBy("_key", "_slice").agg(F.max_by(F.struct("_at", "state"), "_at").alias("_last")).select(
        "_key", "_last.*", (F.col("_slice") + 1).alias("_slice"))
    asking = rows.select(F.col(key).alias("_key"), micros(at), F.struct("*").alias("row")).select("*", slice_of)
    both = known.unionByName(last).unionByName(asking, allowMissingColumns=True)
    # At equal times the states come first.
    earlier = Window.partitionBy("_key", "_slice").orderBy("_at", F.col("row").isNotNull())
    seen = both.select("row", "_at", F.last(F.when(F.col("row").isNull(), F.struct("_at", "state")), ignorenulls=True).over(earlier).alias("_seen"))
    recent = F.col("_at") - F.col("_seen._at") <= max_age_seconds * 1_000_000
    return seen.where(F.col("row").isNotNull()).select("row.*", F.when(recent, F.col("_seen.state")).alias("state"))
