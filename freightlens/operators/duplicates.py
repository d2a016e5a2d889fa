"""Master records registered twice under nearly the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.operators.components import components
from freightlens.operators.dimensions import latest_by


def comparable_name(name: Column | str) -> Column:
    """A name in lower case, without outer white space, inner runs of it as one space."""
    return F.lower(F.trim(F.regexp_replace(name, r"[ \t]+", " ")))


def shortened(names: Column, max_edits: int) -> Column:
    """The names and all that is left of them after deleting up to ``max_edits`` characters, each once.

    Two names that differ by so many edits have one of these in common:
    delete, from both, the characters in which they differ.
    """
    without = lambda name, i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    cut = lambda name: F.when(F.length(name) > 0, F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: without(name, i))).otherwise(F.array())
    for _ in range(max_edits):
        names = F.array_distinct(F.concat(names, F.flatten(F.transform(names, cut))))
    return names


def supplier_duplicates(master: DataFrame, max_edits: int = 1) -> DataFrame:
    """Groups of suppliers of one country linked by names that differ by at most ``max_edits`` characters.

    One row per supplier in a group of two or more: supplier_id, group_id (the
    smallest id in the group), name, country, group_size.  Names are compared
    only if they share a shortened form, and equal names once however many
    suppliers carry them, so no country or frequent word forms a large block.
    """
    latest = latest_by(master.select("supplier_id", "name", "country", "updated_at"), "supplier_id", "updated_at")
    named = latest.withColumn("key", F.struct("country", comparable_name("name").alias("text"))).where(F.length("key.text") > 0)
    names = named.where("country IS NOT NULL").select("key").distinct()
    forms = names.select("key", F.explode(shortened(F.array("key.text"), max_edits)).alias("form"), F.col("key.country").alias("country"))
    pairs = forms.withColumnRenamed("key", "a").join(forms.withColumnRenamed("key", "b"), ["country", "form"]).where("a < b").select("a", "b").distinct()
    alike = pairs.where(F.levenshtein("a.text", "b.text") <= max_edits)
    roots = components(alike).select(F.col("node").alias("key"), "root")
    grouped = named.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    sizes = grouped.groupBy("root").agg(F.min("supplier_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return grouped.join(sizes, "root").select("supplier_id", "group_id", "name", "country", "group_size")
