"""Merging a later delivery of revised and new lines into the fact table.

Every row is a *version* of an order line: the feed's rows carry their
arrival time, the delivery's rows their extraction time.  Per line id the
latest version wins; on equal times the delivery wins; identical repeats are
one version.  The merge is an aggregate per line id that keeps the version
with the greatest (time, origin): its map-side partial aggregate collapses
the versions of an id within each task before the shuffle, so even an id
repeated across a large share of the rows reaches the shuffle as one row per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse import schema
from stockpulse.operators.policy import inventory_policy

KEY = "order_item_id"

# Columns of a stored version: the delivery's columns without its extraction
# time, plus the version time and where the version came from.
VERSION_COLUMNS = tuple(c for c in schema.EXPORT_COLUMNS if c != "extracted_at") + ("updated_at", "origin")


def _versions(clean: DataFrame, time_column: str, origin: str) -> DataFrame:
    cols = [F.col(c) for c in VERSION_COLUMNS[:-2]]
    return clean.select(*cols, F.col(time_column).alias("updated_at"), F.lit(origin).alias("origin"))


def versions_from_lines(clean_lines: DataFrame) -> DataFrame:
    """Clean feed lines as versions timed by their arrival (``ingested_at``)."""
    return _versions(clean_lines, "ingested_at", "lines")


def versions_from_export(clean_export: DataFrame) -> DataFrame:
    """Clean delivery rows as versions timed by their extraction (``extracted_at``)."""
    return _versions(clean_export, "extracted_at", "export")


def latest_versions(versions: DataFrame, key: str = KEY) -> DataFrame:
    """One row per line id: the latest version, the delivery's on equal times."""
    rank = F.struct(
        F.col("updated_at").alias("t"),
        F.when(F.col("origin") == "export", 1).otherwise(0).alias("o"),
    )
    payload = F.struct(*[F.col(c) for c in versions.columns])
    newest = versions.groupBy(key).agg(F.max_by(payload, rank).alias("v"))
    return newest.select(*[F.col(f"v.{c}").alias(c) for c in versions.columns])


def merge_delivery(table: DataFrame, delivery: DataFrame, key: str = KEY) -> DataFrame:
    """The stored versions with a cleaned delivery merged in, newest version per id.

    Merging the same delivery again gives the same rows.
    """
    return latest_versions(table.select(*VERSION_COLUMNS).unionByName(versions_from_export(delivery)), key)


def delivery_effect(before: DataFrame, after: DataFrame) -> DataFrame:
    """Reorder points per category before and after a delivery, and how many lines it delivered.

    ``before`` and ``after`` hold one version per line.  A category without a
    policy on one side has NULL there and no change.
    """
    was, now = (
        inventory_policy(lines).select("category_name", F.col("rop").alias(name))
        for lines, name in ((before, "rop_before"), (after, "rop_after"))
    )
    delivered = after.where("origin = 'export'").groupBy("category_name").agg(F.count("*").alias("delivered"))
    return (
        was.join(now, "category_name", "full_outer")
        .join(delivered, "category_name", "left")
        .select(
            "category_name",
            "rop_before",
            "rop_after",
            F.round(F.col("rop_after") - F.col("rop_before"), 1).alias("rop_change"),
            F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered_lines"),
        )
    )
