"""Writing facts and dimensions as Parquet tables.

Appends report their row count through ``DataFrame.observe`` (no second
pass).  Idempotent appends anti-join on the key against the stored keys.
Upserts keep the table partitioned by a hash bucket of the key and rewrite
only the buckets a batch touches: the merged rows are first written to a
staging folder (which also cuts lineage, so a lost executor recomputes from
storage, not from the sources), then swapped in with dynamic partition
overwrite.  Dimension snapshots are written to a new folder and published
by adding a row to a small pointer table only after the write has succeeded.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

BUCKET_COLUMN = "_bucket"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds at least one data file, asked of the path's Hadoop file system.

    An empty partitioned write leaves a folder without data files, which
    counts as no table.  Names that start with _ or . are not data, as for
    Spark itself, unless they name a partition.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    root = fs.getFileStatus(hpath).getPath().toString()
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        parts = files.next().getPath().toString()[len(root):].strip("/").split("/")
        if not any(part.startswith(("_", ".")) and "=" not in part for part in parts):
            return True
    return False


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored table without its internal bucket column."""
    df = spark.read.parquet(path)
    return df.drop(BUCKET_COLUMN) if BUCKET_COLUMN in df.columns else df


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "append") -> int:
    """Append ``df`` to the table at ``path``, or replace the table; returns the rows written.

    Only a partitioned table gets no file at all from an empty batch.
    """
    obs = Observation("append")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


@contextmanager
def staging_folder(spark: SparkSession, root: str) -> Iterator[str]:
    """A new folder under ``root`` for the staged copies of one run, removed when the run ends."""
    path = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def only_partitions(stored: DataFrame, column: str, batch: DataFrame) -> DataFrame:
    """The stored rows in the partitions that ``batch`` has rows for.

    The values are few (days, months or buckets) and become a literal list,
    so the scan lists the touched folders only.
    """
    values = [r[0] for r in batch.select(column).distinct().collect()]
    known = stored.where(F.col(column).isin([v for v in values if v is not None]))
    return known.unionByName(stored.where(F.col(column).isNull())) if None in values else known


def append_new(spark: SparkSession, df: DataFrame, path: str, key: str | Sequence[str],
               partition_by: str | None = None, periods: DataFrame | None = None) -> int:
    """Append only rows whose key is not stored yet, so reloading the same rows adds nothing.

    With ``partition_by`` (a column determined by the key, such as a
    reading's date) the table is partitioned by it and only the stored
    partitions present in the batch are read.  Their values come from
    ``periods``, if given: a cheaper frame with at least the same ones.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        if partition_by:
            stored = only_partitions(stored, partition_by, df if periods is None else periods)
            df = df.join(stored.select(partition_by, *keys), [partition_by, *keys], "left_anti")
        else:
            df = df.join(stored.select(*keys), keys, "left_anti")
    if partition_by:
        # Range-partition on (partition, key) so each task writes few
        # partitions and a heavy partition still spreads over several tasks.
        df = df.repartitionByRange(partition_by, *keys)
    return append_table(df, path, [partition_by] if partition_by else ())


def quarantine(spark: SparkSession, rejected: DataFrame, path: str, day=None) -> int:
    """Keep rejected rows with their reasons; rejecting the same row again stores nothing new.

    ``day`` (a date taken from the row itself, such as its arrival date)
    partitions the quarantine by month, so the repeat check reads only the
    months the batch touches; rejects are few, so months keep folders large.
    """
    key = F.md5(F.to_json(F.struct(*rejected.columns)))
    stamped = rejected.withColumns({"quarantine_key": key, "quarantined_at": F.current_timestamp()})
    if day is None:
        return append_new(spark, stamped, path, "quarantine_key")
    month = F.trunc(F.coalesce(day, F.lit("0001-01-01").cast("date")), "month")
    stamped = stamped.withColumn("quarantine_month", month)
    return append_new(spark, stamped, path, "quarantine_key", partition_by="quarantine_month")


def bucket_of(key: str, buckets: int):
    """The hash bucket of a key, stable across runs."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert(spark: SparkSession, batch: DataFrame, path: str, key: str, order: Sequence[str], staging: str,
           buckets: int = 16, partition_of=None) -> None:
    """Merge ``batch`` into the table by ``key``: a later ``order`` replaces, new keys insert.

    Older batch rows change nothing and a rerun of the same batch leaves the
    table as it was.  Only the partitions holding a batch key are rewritten.

    A key's partition never changes once stored, so no stale row can be left
    behind in another partition.  By default it is a hash bucket of the key.
    With ``partition_of`` (a column, such as the order month) a new key's
    partition comes from its first stored state and later states are sent
    to the partition where the key already lives; since changes cluster in
    recent periods, a merge then rewrites recent partitions only.
    """
    order_col = F.struct(*order)
    rest = [c for c in batch.columns if c != key]
    latest = batch.groupBy(key).agg(F.max_by(F.struct(*rest), order_col).alias("_r"))
    latest = latest.select(key, *[F.col("_r")[c].alias(c) for c in rest])
    fresh_part = bucket_of(key, buckets).cast("string") if partition_of is None else F.coalesce(
        partition_of.cast("string"), F.concat(F.lit("b"), bucket_of(key, buckets).cast("string")))
    exists = table_exists(spark, path)
    if exists and partition_of is not None:
        # Where each batch key already lives: the key column and the
        # partition folders of the stored table, semi-joined to the batch keys.
        stored_keys = spark.read.parquet(path).select(key, F.col(BUCKET_COLUMN).cast("string").alias("_home"))
        homes = stored_keys.join(latest.select(key), key, "left_semi")
        latest = latest.join(homes, key, "left").withColumn(BUCKET_COLUMN, F.coalesce("_home", fresh_part)).drop("_home")
    else:
        latest = latest.withColumn(BUCKET_COLUMN, fresh_part)
    if exists:
        stored = spark.read.parquet(path).withColumn(BUCKET_COLUMN, F.col(BUCKET_COLUMN).cast("string"))
        latest = stage(spark, latest, staging)
        stored = only_partitions(stored, BUCKET_COLUMN, latest).select(*latest.columns)
        candidates = stored.unionByName(latest)
    else:
        candidates = latest
    merged = candidates.groupBy(key, BUCKET_COLUMN).agg(F.max_by(F.struct(*rest), order_col).alias("_r"))
    merged = merged.select(key, *[F.col("_r")[c].alias(c) for c in rest], BUCKET_COLUMN)
    _replace_partitions(stage(spark, merged, staging), path, [BUCKET_COLUMN], key)


def _replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str], *keys: str) -> None:
    """Write stored rows in place of the partitions that they belong to.

    By ranges of partition and key, so that each task writes few folders and
    a heavy partition still spreads over several tasks.
    """
    rows.repartitionByRange(*partition_by, *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def merge_by_period(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str], order: str, periods: Sequence[str], staging: str) -> None:
    """Merge ``batch`` into a table partitioned by ``periods``, columns that follow from the keys, such as day and hour.

    The row with the greatest ``order`` stays of each key, so merging a batch
    again changes nothing.  Only the periods in the batch are read and
    written, and of the table's folders only those of the first period (the
    days) are looked at, however many there are.
    """
    rows = batch = stage(spark, batch, staging)
    exists = table_exists(spark, path)
    if exists and batch.isEmpty():
        return
    if exists:
        period = F.concat_ws("/", *periods)
        touched = batch.select(F.col(periods[0]).cast("string"), period).distinct().collect()
        folders = [folder for folder in sorted({f"{path}/{periods[0]}={first}" for first, _ in touched}) if table_exists(spark, folder)]
        if folders:
            stored = spark.read.schema(batch.schema).option("basePath", path).parquet(*folders)
            rows = stored.where(period.isin([name for _, name in touched])).unionByName(batch)
    rest = [c for c in batch.columns if c not in (*keys, *periods)]
    merged = rows.groupBy(*keys, *periods).agg(F.max_by(F.struct(*rest), order).alias("_r"))
    merged = merged.select(*keys, *[F.col("_r")[c].alias(c) for c in rest], *periods)
    # Rows that come from the table itself are stored elsewhere before their folders are replaced.
    _replace_partitions(stage(spark, merged, staging) if exists else merged, path, periods, *keys)


def stage(spark: SparkSession, df: DataFrame, staging: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under ``staging`` and read it back.

    Later reads start from storage: shared work is not recomputed, and a
    lost executor re-reads files instead of replaying the sources.
    """
    path = f"{staging.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def append_numbered(spark: SparkSession, path: str, value: str | None) -> None:
    """Store a value that readers take instead of the earlier one.

    Values take turns in two slots: the last one stays while the next is
    written, so a failed write loses nothing, and the files don't add up.
    """
    number = spark.read.schema("number LONG").parquet(path).agg(F.max("number")).first()[0] + 1 if table_exists(spark, path) else 0
    one = spark.createDataFrame([(number, value)], "number LONG, value STRING").coalesce(1)
    one.write.mode("overwrite").parquet(f"{path}/slot={number % 2}")


def latest_numbered(spark: SparkSession, path: str) -> str | None:
    """The value added last, or None."""
    if not table_exists(spark, path):
        return None
    return spark.read.schema("number LONG, value STRING").parquet(path).agg(F.max(F.struct("number", "value"))).first()[0]["value"]


def write_cursor(spark: SparkSession, path: str, value) -> None:
    """Store a load's cursor; called only after the load's write has succeeded.

    Times are stored as ISO text with a UTC offset (collected timestamps are
    local wall-clock values), dates as ISO dates.
    """
    if isinstance(value, dt.datetime):
        value = value.astimezone(dt.timezone.utc).isoformat(sep=" ")
    append_numbered(spark, path, None if value is None else str(value))


def read_cursor(spark: SparkSession, path: str) -> str | None:
    """The stored cursor of a load, or None before its first run."""
    return latest_numbered(spark, path)


def publish_snapshot(spark: SparkSession, df: DataFrame, root: str, check=None) -> str:
    """Write ``df`` as a new snapshot folder under ``root`` and point readers at it.

    The folder being read is never overwritten; the pointer changes only
    after the snapshot write succeeded and ``check`` (given the written
    snapshot) passed.
    """
    snapshot = f"{root.rstrip('/')}/snapshot_{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(snapshot)
    if check is not None:
        check(spark.read.parquet(snapshot))
    append_numbered(spark, f"{root.rstrip('/')}/_current", snapshot)
    return snapshot


def current_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The published snapshot under ``root``, or None before the first publication."""
    snapshot = latest_numbered(spark, f"{root.rstrip('/')}/_current")
    return None if snapshot is None else spark.read.parquet(snapshot)
