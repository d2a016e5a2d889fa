"""Jobs that write warehouse tables: facts, dimension snapshots, zones, metrics and the star schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.dates import utc_date, utc_instant
from freightlens.operators import conform, demand, dimensions as dims, facts, kpi, messages, shipments, weather
from freightlens.operators.calendars import dim_time
from freightlens.operators.selection import rows_where
from freightlens.schemas import STAR_SCHEMA_DDL, STAR_SCHEMA_DEFAULTS, star_schema
from freightlens.session import run_folder
from freightlens.sources import store
from freightlens.sources.tables import read_table

MERGE_CUTOFF = "2026-04-01 00:00:00"


def fact_append(spark: SparkSession, base: str) -> DataFrame:
    """Append the valid order rows to the order fact; one row with the count written."""
    root = run_folder(spark, "fact_append")
    valid = conform.order_validate(read_table(spark, base, "order_feed")).where("is_valid").drop("is_valid", "errors")
    # By order month: an empty batch then leaves no file behind.
    monthly = valid.withColumn("order_month", F.trunc("order_date", "month"))
    written = store.append_table(monthly, f"{root}/fact_order", ["order_month"])
    return spark.createDataFrame([(written,)], "rows_written BIGINT")


def merge_orders(spark: SparkSession, batch: DataFrame, path: str, staging: str) -> None:
    """Upsert order states by ``order_id``: a later ``extracted_at`` replaces, new ids insert.

    Orders live in the partition of their order month, so re-extracts of
    recent orders rewrite recent months only.
    """
    store.upsert(spark, batch, path, "order_id", ["extracted_at"], staging,
                 partition_of=F.date_format("order_date", "yyyy-MM"))


def fact_order_merge(spark: SparkSession, base: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Seed the order fact with states extracted before ``cutoff``, then merge the rest."""
    root = run_folder(spark, "fact_order_merge")
    valid = conform.order_validate(read_table(spark, base, "order_feed")).where("is_valid").drop("is_valid", "errors")
    early = F.col("extracted_at") < utc_instant(cutoff)
    path = f"{root}/fact_order"
    merge_orders(spark, valid.where(early), path, f"{root}/_staging")
    merge_orders(spark, valid.where(~early), path, f"{root}/_staging")
    return store.read_stored(spark, path).select(*conform.ORDER_COLUMNS)


def write_clustered_telemetry(fact: DataFrame, path: str) -> None:
    """Write telemetry facts partitioned by UTC reading date, time-ordered within each date.

    Range partitioning on (date, time) gives each task a contiguous time
    slice, so files hold narrow time ranges and a date filter prunes whole
    folders; a hot device is split like any other range.
    """
    dated = fact.withColumn("reading_date", utc_date("reading_timestamp"))
    (
        dated.repartitionByRange("reading_date", "reading_timestamp")
        .sortWithinPartitions("reading_date", "reading_timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("reading_date")
        .parquet(path)
    )


def clustered_fact_write(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry facts written by reading date, time-ordered, and read back."""
    path = f"{run_folder(spark, 'clustered_fact_write')}/fact_telemetry"
    write_clustered_telemetry(facts.fact_telemetry_build(read_table(spark, base, "sensor_readings")), path)
    return spark.read.parquet(path).drop("reading_date")


def publish_metrics(metrics: DataFrame, path: str) -> None:
    """Write metric rows, replacing earlier rows of the same ``as_of`` only."""
    metrics.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path)


def publish_metrics_jdbc(metrics: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append metric rows to a dashboard database table.

    Rows of the same ``as_of`` should be removed first by the database
    (a delete keyed on ``as_of``), since JDBC writes cannot replace a slice.
    """
    metrics.write.mode("append").options(**(properties or {})).jdbc(url, table)


def metrics_publish(spark: SparkSession, base: str, as_of: str = "2026-07-01") -> DataFrame:
    """KPI metric rows published for ``as_of`` and read back from the metrics table."""
    path = f"{run_folder(spark, 'metrics_publish')}/kpi_metrics"
    publish_metrics(kpi.kpi_metric_rows(read_table(spark, base, "order_feed"), as_of), path)
    return spark.read.parquet(path).where(F.col("as_of") == F.lit(as_of).cast("date")).select(
        F.col("as_of").cast("date").alias("as_of"), "metric", "value"
    )


# Each source's load date for the zones: when the extract was taken or received.
ZONE_DATES = {
    "order_feed": "extracted_at",
    "shipment_extract": "extracted_at",
    "telemetry_messages": "received_at",
    "weather_responses": "fetched_at",
}
# Curated weather rows name the fetch time ``timestamp``.
CURATED_DATES = {**ZONE_DATES, "weather_responses": "timestamp"}


def _curated(name: str, df: DataFrame) -> DataFrame:
    if name == "order_feed":
        return conform.order_validate(df).where("is_valid").drop("is_valid", "errors")
    if name == "shipment_extract":
        return conform.shipment_conform(df).where("is_valid").drop("is_valid", "errors")
    if name == "telemetry_messages":
        decoded = messages.telemetry_json_decode(df)
        return rows_where(decoded, F.col("accepted"), ["topic", "received_at", *messages.DECODED_COLUMNS])
    parsed = weather.weather_parse(df)
    return rows_where(parsed, F.col("accepted"), [*weather.SNAPSHOT_COLUMNS, "http_status"])


def land_zones(spark: SparkSession, name: str, extract: DataFrame, root: str) -> None:
    """Keep an extract as received (raw) and its conformed rows (curated), by load date.

    Dynamic partition overwrite replaces only the load dates present in this
    extract, so reloading a day rewrites that day and nothing else.  Range
    partitioning on (load date, time) gives each date few files while a
    heavy date still spreads over several tasks.  A reloaded date without
    any accepted row, of which there are few, is written on its own: dynamic
    overwrite would leave its earlier rows in the curated zone.
    """
    raw = extract.withColumn("load_date", utc_date(ZONE_DATES[name]))
    with store.staging_folder(spark, root) as staging:
        # Staged, since range partitioning reads its input twice.
        accepted = store.stage(spark, _curated(name, extract).withColumn("load_date", utc_date(CURATED_DATES[name])), staging)
        days = raw.select("load_date").where("load_date IS NOT NULL").distinct().join(accepted.select("load_date").distinct(), "load_date", "left_anti")
        _replace_days(raw, ZONE_DATES[name], f"{root}/raw/{name}")
        _replace_days(accepted, CURATED_DATES[name], f"{root}/curated/{name}")
        for row in days.collect():
            accepted.drop("load_date").limit(0).write.mode("overwrite").parquet(f"{root}/curated/{name}/load_date={row.load_date}")


def _replace_days(df: DataFrame, time: str, path: str) -> None:
    """Write the load dates in ``df`` in place of their earlier rows."""
    (
        df.repartitionByRange("load_date", time)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date")
        .parquet(path)
    )


def raw_curated_zones(spark: SparkSession, base: str) -> DataFrame:
    """Land four extracts in both zones; rows per zone, source and load date."""
    root = run_folder(spark, "raw_curated_zones")
    out = None
    for name in ZONE_DATES:
        land_zones(spark, name, read_table(spark, base, name), root)
        for zone in ("raw", "curated"):
            counts = spark.read.parquet(f"{root}/{zone}/{name}").groupBy("load_date").count().select(
                F.lit(zone).alias("zone"), F.lit(name).alias("source"), "load_date", F.col("count").alias("rows")
            )
            out = counts if out is None else out.unionByName(counts)
    return out


def create_star_schema_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the nine typed tables where they do not exist yet; a row per table.

    Column defaults are declared on the tables; required columns are
    enforced by ``conform_to_star`` on every write.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for table, ddl in STAR_SCHEMA_DDL.items():
        existed = spark.catalog.tableExists(f"{database}.{table}")
        cols = ddl.replace(" NOT NULL", "")
        defaults = STAR_SCHEMA_DEFAULTS.get(table, {})
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({cols}) USING parquet LOCATION '{location}/{table}'")
        for col, value in ({} if existed else defaults).items():
            spark.sql(f"ALTER TABLE {database}.{table} ALTER COLUMN {col} SET DEFAULT {value}")
        rows.append((table, len(star_schema(table).fields), not existed, f"{location}/{table}"))
    return spark.createDataFrame(rows, "table STRING, columns INT, created BOOLEAN, location STRING")


def star_schema_tables(spark: SparkSession, base: str) -> DataFrame:
    """The nine star-schema tables of a fresh database over a star schema built from the extracts; a row per table, with its rows."""
    root = run_folder(spark, "star_schema_tables")
    built = build_star_schema(spark, base, root)
    database = "freightlens_" + root.rstrip("/").rsplit("/", 1)[-1][:12]
    return create_star_schema_tables(spark, database, store.latest_numbered(spark, f"{root}/_current")).join(built, "table")


def conform_to_star(df: DataFrame, table: str) -> DataFrame:
    """Cast to the table's types, fill declared defaults and fail on a missing required value."""
    schema = star_schema(table)
    defaults = STAR_SCHEMA_DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType) if field.name in df.columns else F.lit(None).cast(field.dataType)
        if field.name in defaults:
            c = F.coalesce(c, F.expr(defaults[field.name]).cast(field.dataType))
        if not field.nullable:
            c = F.when(c.isNotNull(), c).otherwise(F.raise_error(F.lit(f"{table}.{field.name} is required")))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def build_star_schema(spark: SparkSession, base: str, root: str) -> DataFrame:
    """All five dimensions and four facts from the sources, published together as a new snapshot under ``root``.

    Readers (see :func:`read_star`) stay with the earlier snapshot until every
    table of the new one is written, so a build that fails changes nothing.
    """
    snapshot = f"{root}/snapshot_{uuid.uuid4().hex}"
    sites = read_table(spark, base, "warehouse_sites")
    orders = read_table(spark, base, "order_feed")
    dim_supplier = dims.scd2_apply(dims.supplier_incoming(read_table(spark, base, "supplier_master")),
                                   read_table(spark, base, "supplier_versions"))
    dim_warehouse = dims.warehouse_dimension_history(sites)
    dim_product = dims.product_initial_load(read_table(spark, base, "product_catalog"))
    dim_carrier = dims.carrier_dimension(read_table(spark, base, "carrier_list"))
    rows = []

    def write(name: str, df: DataFrame) -> DataFrame:
        rows.append((name, store.append_table(conform_to_star(df, name), f"{snapshot}/{name}")))
        return spark.read.parquet(f"{snapshot}/{name}")

    # The facts read the stored dimensions, so none is computed twice.
    dim_supplier, dim_warehouse = write("dim_supplier", dim_supplier), write("dim_warehouse", dim_warehouse)
    dim_product, dim_carrier = write("dim_product", dim_product), write("dim_carrier", dim_carrier)
    write("dim_time", dim_time(orders))
    with store.staging_folder(spark, root) as staging:
        latest_orders = store.stage(spark, conform.latest_valid_orders(orders), staging)
        state, _ = shipments.shipment_state(read_table(spark, base, "shipment_extract"))
        write("fact_order", facts.fact_order_build(latest_orders, dim_supplier, dim_warehouse, dim_product))
        write("fact_shipment", facts.fact_shipment_build(state, dim_carrier, dim_warehouse, latest_orders))
    write("fact_telemetry", facts.fact_telemetry_build(read_table(spark, base, "sensor_readings")))
    write("fact_weather", facts.fact_weather_build(weather.weather_json_flatten(read_table(spark, base, "weather_responses"))))
    store.append_numbered(spark, f"{root}/_current", snapshot)
    return spark.createDataFrame(rows, "table STRING, rows BIGINT")


def read_star(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the star schema published last under ``root``."""
    return spark.read.parquet(f"{store.latest_numbered(spark, f'{root}/_current')}/{table}")


def star_schema_build(spark: SparkSession, base: str) -> DataFrame:
    """The whole star schema built into a fresh folder; rows written per table."""
    return build_star_schema(spark, base, run_folder(spark, "star_schema_build"))


def refresh_dimension(spark: SparkSession, incoming: DataFrame, root: str, effective_at: str, kind: dims.VersionedDimension,
                      seed: DataFrame | None = None) -> DataFrame:
    """Apply one row per key to the published dimension and publish the next snapshot.

    ``seed`` is the dimension before the first publication.  The next one is
    checked (unique surrogate keys, at most one current version per key)
    before readers are pointed to it.
    """
    current = store.current_snapshot(spark, root)
    if current is None:
        current = seed
    following = dims.scd2_apply(incoming, current, effective_at, kind)
    many = lambda versions: versions.where("is_current").groupBy(kind.key).count().where("count > 1").select(kind.key)
    legacy = many(current)

    def check(written: DataFrame) -> None:
        dims.assert_unique(written, [kind.surrogate], f"{kind.key} dimension")
        # Keys that already had two current versions keep them until they change.
        if many(written).join(legacy, kind.key, "left_anti").limit(1).count():
            raise ValueError(f"{kind.key} dimension: a key has more than one current version")

    return spark.read.parquet(store.publish_snapshot(spark, following, root, check))


def supplier_dimension_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The supplier dimension refreshed from the extract and published as a new snapshot."""
    incoming = dims.supplier_incoming(read_table(spark, base, "supplier_master"))
    return refresh_dimension(spark, incoming, run_folder(spark, "supplier_dimension_refresh"), dims.DEFAULT_EFFECTIVE_AT, dims.SUPPLIERS,
                             seed=read_table(spark, base, "supplier_versions"))


def product_dimension_refresh(spark: SparkSession, base: str, first_until: str = "2025-10-01 00:00:00",
                              effective_at: str = dims.DEFAULT_EFFECTIVE_AT) -> DataFrame:
    """The product dimension after two extracts: rows updated before ``first_until`` open it, the rest are applied."""
    root = run_folder(spark, "product_dimension_refresh")
    catalog = read_table(spark, base, "product_catalog")
    early = F.col("updated_at") < utc_instant(first_until)
    store.publish_snapshot(spark, dims.product_initial_load(catalog.where(early), first_until), root)
    return refresh_dimension(spark, dims.product_incoming(catalog.where(~early)), root, effective_at, dims.PRODUCTS)


def demand_feature_build(spark: SparkSession, base: str) -> DataFrame:
    """Compute the demand features and store them as a table partitioned by month."""
    path = f"{run_folder(spark, 'demand_feature_build')}/demand_features"
    feats = demand.demand_features(demand.daily_demand(read_table(spark, base, "order_feed")))
    feats.withColumn("feature_month", F.trunc("demand_date", "month")).repartitionByRange("feature_month", "product_id").write.mode(
        "overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "feature_month").parquet(path)
    return spark.read.parquet(path).select(*demand.FEATURE_COLUMNS)


def refresh_otif(spark: SparkSession, states: DataFrame, root: str) -> DataFrame:
    """Publish each new delivery day's on-time-in-full figures once, restate those of all days, and return both.

    What was published first is never replaced, also when ``states`` later
    holds rows that arrived late.  The restated figures are those of the last run.
    """
    with store.staging_folder(spark, root) as staging:
        days = store.stage(spark, kpi.otif_by_delivery_day(states), staging)
        store.append_new(spark, days.select("delivery_date", "published_deliveries", "published_otif_pct"), f"{root}/otif_published", "delivery_date")
        store.publish_snapshot(spark, days.select("delivery_date", "deliveries", "otif_pct"), f"{root}/otif_restated")
    published, restated = spark.read.parquet(f"{root}/otif_published"), store.current_snapshot(spark, f"{root}/otif_restated")
    both = published.join(restated, "delivery_date", "full")
    zero = lambda name, value: F.coalesce(name, F.lit(value)).alias(name)
    return both.select("delivery_date", zero("published_deliveries", 0), zero("published_otif_pct", 0.0), zero("deliveries", 0), zero("otif_pct", 0.0))


def otif_daily_refresh(spark: SparkSession, base: str) -> DataFrame:
    """On-time-in-full per delivery day: as published a day later, and as the latest extracts have it."""
    valid = conform.order_validate(read_table(spark, base, "order_feed")).where("is_valid")
    return refresh_otif(spark, valid, run_folder(spark, "otif_daily_refresh"))


def enter_backdated_changes(spark: SparkSession, changes: DataFrame, root: str, kind: dims.VersionedDimension = dims.SUPPLIERS,
                            seed: DataFrame | None = None) -> DataFrame:
    """Enter changes, each from its own ``effective_from`` on, into the published dimension and publish the next snapshot.

    ``seed`` is the dimension before the first publication.  Readers are
    pointed to the new snapshot once no key has two versions in force at once.
    """
    current = store.current_snapshot(spark, root)

    def check(written: DataFrame) -> None:
        dims.assert_unique(written, [kind.surrogate], f"{kind.key} dimension")
        dims.assert_one_in_force(written, kind.key)

    corrected = dims.backdated_apply(changes, seed if current is None else current, kind)
    return spark.read.parquet(store.publish_snapshot(spark, corrected, root, check))
