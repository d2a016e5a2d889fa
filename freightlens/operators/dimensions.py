"""Versioned (SCD type 2) dimensions and surrogate keys.

Dimension maintenance is expressed as joins and aggregates keyed by the
natural key, so it partitions like any other Spark job.  Surrogate keys
are hashes of (natural key, effective_from): stable across reruns and
computed per row with no global ordering.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.dates import ntz_micros, utc_date, utc_wall_clock
from freightlens.functions.keys import surrogate_key

DEFAULT_EFFECTIVE_AT = "2026-07-01 00:00:00"
SUPPLIER_TRACKED = ["name", "country", "city", "quality_tier"]
SUPPLIER_ATTRIBUTES = ["supplier_id", "name", "country", "city", "quality_tier", "contract_terms_days"]
SUPPLIER_DIMENSION = ["supplier_sk", *SUPPLIER_ATTRIBUTES, "effective_from", "effective_to", "is_current"]
WAREHOUSE_TRACKED = ["name", "country", "city", "postal_code", "lat", "lon", "capacity_units"]
PRODUCT_ATTRIBUTES = ["product_id", "sku", "name", "category", "brand", "unit_of_measure", "is_cold_chain"]


def _ntz(value: dt.datetime | str) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def latest_by(df: DataFrame, key: str | Sequence[str], order: str | Column) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (ties must be identical rows).

    A grouped ``max_by`` of the whole row, which combines on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    out = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order_col).alias("_r"))
    return out.select(*keys, *[F.col("_r")[c].alias(c) for c in rest]).select(*df.columns)


def scd2_classify(incoming: DataFrame, dimension: DataFrame, key: str = "supplier_id",
                  tracked: Sequence[str] = SUPPLIER_TRACKED) -> DataFrame:
    """Tag each incoming row ``new``, ``changed`` or ``unchanged`` against the current versions.

    Only current versions are compared (all rows when there is no
    ``is_current``).  Comparison is exact and null-safe.  A key is changed
    when it differs from at least one of its current versions.
    """
    missing = [c for c in tracked if c not in incoming.columns or c not in dimension.columns]
    if missing:
        raise ValueError(f"tracked columns missing from an input: {missing}")
    current = dimension.where("is_current") if "is_current" in dimension.columns else dimension
    cur = current.select(key, *[F.col(c).alias(f"_cur_{c}") for c in tracked]).withColumn("_has", F.lit(True))
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
    per_key = (
        incoming.join(cur, key, "left")
        .groupBy(key)
        .agg(F.bool_or(F.coalesce("_has", F.lit(False))).alias("_matched"),
             F.bool_or(F.coalesce("_has", F.lit(False)) & ~same).alias("_differs"))
        .select(key, F.when(~F.col("_matched"), "new").when(F.col("_differs"), "changed").otherwise("unchanged").alias("change"))
    )
    return incoming.join(per_key, key, "left")


def open_versions(rows: DataFrame, effective_at: Column) -> DataFrame:
    """Stamp rows as open current versions starting at ``effective_at``."""
    return rows.withColumns({
        "effective_from": effective_at,
        "effective_to": F.lit(None).cast("timestamp_ntz"),
        "is_current": F.lit(True),
    })


def supplier_incoming(master: DataFrame) -> DataFrame:
    """The incoming extract reduced to one row per supplier: the latest ``updated_at``."""
    return latest_by(master, "supplier_id", "updated_at")


def scd2_new_records(incoming: DataFrame, dimension: DataFrame, effective_at=DEFAULT_EFFECTIVE_AT) -> DataFrame:
    """Incoming suppliers that are new or changed, stamped as open versions at ``effective_at``."""
    tagged = scd2_classify(incoming, dimension)
    return open_versions(tagged.where(F.col("change").isin("new", "changed")).select(*SUPPLIER_ATTRIBUTES), _ntz(effective_at))


def scd2_expiring_records(incoming: DataFrame, dimension: DataFrame, effective_at=DEFAULT_EFFECTIVE_AT) -> DataFrame:
    """Current versions of changed suppliers, closed at ``effective_at``."""
    changed = scd2_classify(incoming, dimension).where(F.col("change") == "changed").select("supplier_id")
    current = dimension.where("is_current")
    return current.join(changed, "supplier_id", "left_semi").withColumns(
        {"effective_to": _ntz(effective_at), "is_current": F.lit(False)}
    ).select(*SUPPLIER_DIMENSION)


def scd2_unchanged_records(incoming: DataFrame, dimension: DataFrame) -> DataFrame:
    """Incoming suppliers whose tracked values equal their current version."""
    return scd2_classify(incoming, dimension).where(F.col("change") == "unchanged").select(*incoming.columns)


@dataclass(frozen=True)
class VersionedDimension:
    """Which columns of a versioned dimension are its key, its surrogate key, its content, and what opens a version."""

    key: str
    surrogate: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.surrogate, *self.attributes, "effective_from", "effective_to", "is_current"]


SUPPLIERS = VersionedDimension("supplier_id", "supplier_sk", tuple(SUPPLIER_ATTRIBUTES), tuple(SUPPLIER_TRACKED))
PRODUCTS = VersionedDimension("product_id", "product_sk", tuple(PRODUCT_ATTRIBUTES), tuple(PRODUCT_ATTRIBUTES[1:]))


def scd2_apply(incoming: DataFrame, dimension: DataFrame, effective_at=DEFAULT_EFFECTIVE_AT,
               kind: VersionedDimension = SUPPLIERS) -> DataFrame:
    """The complete next dimension: history kept, changed versions closed, new versions opened.

    No row is deleted and absent keys stay as they are.  New versions get a
    surrogate key hashed from the natural key and ``effective_from``.
    """
    at = _ntz(effective_at)
    tagged = scd2_classify(incoming, dimension, kind.key, kind.tracked)
    changed = tagged.where(F.col("change") == "changed").select(kind.key).withColumn("_chg", F.lit(True))
    closing = F.coalesce(F.col("_chg"), F.lit(False)) & F.col("is_current")
    old = dimension.join(changed, kind.key, "left").select(
        kind.surrogate, *kind.attributes,
        "effective_from",
        F.when(closing, at).otherwise(F.col("effective_to")).alias("effective_to"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    new = open_versions(tagged.where(F.col("change").isin("new", "changed")).select(*kind.attributes), at)
    new = new.withColumn(kind.surrogate, surrogate_key(kind.key, ntz_micros("effective_from")))
    return old.select(*kind.columns).unionByName(new.select(*kind.columns))


def scd2_history_replay(master: DataFrame, dimension: DataFrame) -> DataFrame:
    """Apply incoming supplier changes day by day, each day versioned at its own time.

    Equivalent to running ``scd2_apply`` once per UTC day of ``updated_at``
    in order, with that day's latest row per supplier and ``effective_at``
    the day's greatest ``updated_at``, but computed as one job: a day's row
    opens a version exactly when it differs from the supplier's previous
    day row (or, for its first day, from any current version).
    """
    staged = master.withColumn("_day", utc_date("updated_at"))
    day_at = staged.groupBy("_day").agg(utc_wall_clock(F.max("updated_at")).alias("_at"))
    daily = latest_by(staged, ["supplier_id", "_day"], "updated_at").join(day_at, "_day")
    current = dimension.where("is_current")
    cur = current.select("supplier_id", *[F.col(c).alias(f"_cur_{c}") for c in SUPPLIER_TRACKED]).withColumn("_has", F.lit(True))
    same_as_current = F.lit(True)
    for c in SUPPLIER_TRACKED:
        same_as_current = same_as_current & F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
    first_vs_current = (
        daily.join(cur, "supplier_id", "left")
        .groupBy("supplier_id", "_day")
        .agg(F.bool_or(F.coalesce("_has", F.lit(False))).alias("_matched"),
             F.bool_or(F.coalesce("_has", F.lit(False)) & ~same_as_current).alias("_differs"))
    )
    w = Window.partitionBy("supplier_id").orderBy("_day")
    prev_same = F.lit(True)
    for c in SUPPLIER_TRACKED:
        prev_same = prev_same & F.col(c).eqNullSafe(F.lag(c).over(w))
    ordered = daily.join(first_vs_current, ["supplier_id", "_day"]).withColumn("_pos", F.row_number().over(w))
    ordered = ordered.withColumn("_prev_same", prev_same)
    opens = F.when(F.col("_pos") == 1, ~F.col("_matched") | F.col("_differs")).otherwise(~F.col("_prev_same"))
    versions = ordered.where(opens).select(*SUPPLIER_ATTRIBUTES, F.col("_at").alias("effective_from"))
    vw = Window.partitionBy("supplier_id").orderBy("effective_from")
    versions = versions.withColumns({
        "effective_to": F.lead("effective_from").over(vw),
        "supplier_sk": surrogate_key("supplier_id", ntz_micros("effective_from")),
    }).withColumn("is_current", F.col("effective_to").isNull())
    first_change = versions.groupBy("supplier_id").agg(F.min("effective_from").alias("_first"))
    old = dimension.join(first_change, "supplier_id", "left")
    closing = F.col("is_current") & F.col("_first").isNotNull()
    old = old.select(
        "supplier_sk", *SUPPLIER_ATTRIBUTES, "effective_from",
        F.when(closing, F.col("_first")).otherwise(F.col("effective_to")).alias("effective_to"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    return old.unionByName(versions.select(*SUPPLIER_DIMENSION))


def product_incoming(catalog: DataFrame) -> DataFrame:
    """A product extract reduced to the latest row per product, ``is_cold_chain`` false where it is unknown."""
    latest = latest_by(catalog.select(*PRODUCT_ATTRIBUTES, "updated_at"), "product_id", "updated_at")
    return latest.select(*PRODUCT_ATTRIBUTES[:-1], F.coalesce("is_cold_chain", F.lit(False)).alias("is_cold_chain"))


def product_initial_load(catalog: DataFrame, effective_at=DEFAULT_EFFECTIVE_AT) -> DataFrame:
    """First load of the product dimension: one open version per product (latest row)."""
    out = open_versions(product_incoming(catalog), _ntz(effective_at))
    return out.select(surrogate_key("product_id", ntz_micros("effective_from")).alias("product_sk"), *out.columns)


def warehouse_dimension_history(sites: DataFrame) -> DataFrame:
    """Warehouse versions: each re-registration with changed attributes opens a version.

    A row opens a version exactly when it differs (null-safe) from the
    previous registration of the same warehouse, since a skipped row always
    equals the open version.  The window holds one warehouse's
    registrations, a master-data history.
    """
    rows = sites.dropDuplicates(["warehouse_id", "updated_at"])
    w = Window.partitionBy("warehouse_id").orderBy("updated_at")
    same = F.lit(True)
    for c in WAREHOUSE_TRACKED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    opened = rows.withColumn("_pos", F.row_number().over(w)).withColumn("_same", same).where(
        (F.col("_pos") == 1) | ~F.col("_same")
    )
    vw = Window.partitionBy("warehouse_id").orderBy("effective_from")
    versions = opened.select("warehouse_id", *WAREHOUSE_TRACKED, utc_wall_clock("updated_at").alias("effective_from"))
    versions = versions.withColumn("effective_to", F.lead("effective_from").over(vw)).withColumn(
        "is_current", F.col("effective_to").isNull()
    )
    return versions.select(surrogate_key("warehouse_id", ntz_micros("effective_from")).alias("warehouse_sk"), "warehouse_id",
                           *WAREHOUSE_TRACKED, "effective_from", "effective_to", "is_current")


def carrier_dimension(carriers: DataFrame) -> DataFrame:
    """One row per carrier (latest ``updated_at``) with a key hashed from ``carrier_id``."""
    latest = latest_by(carriers, "carrier_id", "updated_at")
    return latest.select(surrogate_key("carrier_id").alias("carrier_sk"), "carrier_id", "name", "sla_tier")


def assert_unique(df: DataFrame, cols: Sequence[str], what: str) -> None:
    """Raise when any value of ``cols`` repeats (one aggregate, no collect of rows)."""
    dupes = df.groupBy(*cols).count().where("count > 1").limit(1).count()
    if dupes:
        raise ValueError(f"{what}: {list(cols)} is not unique")


def point_in_time_segments(dimension: DataFrame, key: str, sk: str, may_overlap: bool = True) -> DataFrame:
    """Non-overlapping validity segments per key, each naming one surrogate key.

    A key's earliest version is open to the past and a null end is open to
    the future.  Where versions overlap (for example two current versions),
    a segment takes the greatest surrogate key.  The work happens on the
    dimension side, so the fact join later matches at most one segment and
    needs no extra aggregation over the facts.  Dimensions built here chain
    each version's end to the next start, so ``may_overlap=False`` skips the
    overlap resolution for them.
    """
    first = F.min("effective_from").over(Window.partitionBy(key))
    v = dimension.select(key, sk, "effective_from", "effective_to").withColumn(
        "_lo", F.when(F.col("effective_from") == first, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("effective_from"))
    )
    if not may_overlap:
        return v.select(key, F.col("_lo").alias("seg_from"), F.col("effective_to").alias("seg_to"), sk)
    points = v.select(key, F.col("_lo").alias("p")).unionByName(v.select(key, F.col("effective_to").alias("p"))).where(
        F.col("p").isNotNull()
    ).distinct()
    bounds = points.unionByName(v.select(key).distinct().withColumn("p", F.lit(None).cast("timestamp_ntz")))
    w = Window.partitionBy(key).orderBy(F.col("p").asc_nulls_first())
    segs = bounds.select(key, F.col("p").alias("seg_from"), F.lead("p").over(w).alias("seg_to"))
    covers = (
        (F.col("_lo").isNull() | (F.col("seg_from").isNotNull() & (F.col("_lo") <= F.col("seg_from"))))
        & (F.col("effective_to").isNull() | (F.col("seg_to").isNotNull() & (F.col("seg_to") <= F.col("effective_to"))))
    )
    joined = segs.join(v, key).where(covers)
    return joined.groupBy(key, "seg_from", "seg_to").agg(F.max(sk).alias(sk))


def resolve_key(facts: DataFrame, segments: DataFrame, fact_key: str, dim_key: str, at: Column, sk: str) -> DataFrame:
    """Left-join ``facts`` to the segment holding ``at`` for its natural key; unmatched keep null."""
    s = segments.select(F.col(dim_key).alias("_k"), F.col("seg_from").alias("_from"), F.col("seg_to").alias("_to"), F.col(sk))
    cond = (
        (F.col(fact_key) == F.col("_k"))
        & (F.col("_from").isNull() | (F.col("_from") <= at))
        & (F.col("_to").isNull() | (at < F.col("_to")))
    )
    return facts.join(s, cond, "left").drop("_k", "_from", "_to")


def backdated_apply(changes: DataFrame, dimension: DataFrame, kind: VersionedDimension = SUPPLIERS) -> DataFrame:
    """The dimension after changes that took effect in the past, each at its ``effective_from``.

    A change splits the version in force at its start and lasts as long as
    that one would have; where none was in force it stays open.  A change that
    alters no tracked attribute is left out.  Every version then ends where
    the next one starts.  Versions of no length are left out, so of changes
    and versions with the same start the last one stays.  All changes enter
    at once, in the order of their start, so it doesn't matter when and in
    which order they arrive.
    """
    attributes = F.struct(*kind.tracked)
    stored = dimension.select(*kind.columns[:-1], F.lit(False).alias("_new"))
    new = changes.select(F.lit(None).cast("bigint").alias(kind.surrogate), *kind.attributes, "effective_from",
                         F.lit(None).cast("timestamp_ntz").alias("effective_to"), F.lit(True).alias("_new"))
    # Changes that start together are put in a fixed order by their content.
    timeline = Window.partitionBy(kind.key).orderBy("effective_from", "_new", kind.surrogate, *[c for c in kind.attributes if c != kind.key])
    within = F.last(F.when(~F.col("_new"), F.struct("effective_to")), ignorenulls=True).over(timeline)["effective_to"]
    placed = stored.unionByName(new).withColumn("_end", F.when(~F.col("_new"), F.col("effective_to")).when(within > F.col("effective_from"), within))
    before = F.lag(F.struct(attributes.alias("attributes"), F.col("_end").alias("end"))).over(timeline)
    judged = placed.withColumn("_before", before)
    in_force = F.col("_before").isNotNull() & F.coalesce(F.col("_before.end") > F.col("effective_from"), F.lit(True))
    kept = judged.where(~(F.col("_new") & in_force & F.col("_before.attributes").eqNullSafe(attributes)))
    ends = kept.withColumn("effective_to", F.least("_end", F.lead("effective_from").over(timeline)))
    lasting = ends.where(F.col("effective_to").isNull() | (F.col("effective_to") > F.col("effective_from")))
    key = F.coalesce(kind.surrogate, surrogate_key(kind.key, ntz_micros("effective_from"))).alias(kind.surrogate)
    return lasting.select(key, *kind.attributes, "effective_from", "effective_to", F.col("effective_to").isNull().alias("is_current"))


def assert_one_in_force(dimension: DataFrame, key: str) -> None:
    """Raise when two versions of a key are in force at once."""
    following = F.lead("effective_from").over(Window.partitionBy(key).orderBy("effective_from"))
    overlaps = dimension.select(key, "effective_to", following.alias("following")).where(
        F.col("following").isNotNull() & F.coalesce(F.col("effective_to") > F.col("following"), F.lit(True)))
    if not overlaps.isEmpty():
        raise ValueError(f"a {key} has two versions in force at once")
