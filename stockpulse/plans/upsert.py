"""The order-line merge: keep each line at its newest version, in place.

The merged table lives in layers, so a delivery writes about as much as it
changes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import upsert as ops
from stockpulse.plans.cleaned import CLEAN_EXPORT_SQL, CLEAN_LINES_SQL, order_export_clean, order_lines_clean
from stockpulse.plans.load import validate_feed
from stockpulse.session import checkpoint_root
from stockpulse.sources import layers
from stockpulse.sources.tables import read_table, table_path
from stockpulse.sources.versions import source_signature


def create_versioned_table(spark: SparkSession, clean_lines: DataFrame, table: str) -> None:
    """Write the feed's clean lines as the first versions of the merged table."""
    layers.replace_table(ops.latest_versions(ops.versions_from_lines(clean_lines)), table)


def upsert_delivery(spark: SparkSession, table: str, clean_delivery: DataFrame, cause: str | None = None) -> DataFrame:
    """Merge a cleaned delivery into ``table``, in place, and return the merged rows.

    Only the versions that win over the stored ones are written.  The stored
    rows are read for three narrow columns, and only those of delivered lines
    meet the delivery.
    """
    checkpoint_root(spark)  # make sure a checkpoint folder is registered
    delivered = ops.latest_versions(ops.versions_from_export(clean_delivery)).checkpoint(eager=True)
    stored = layers.read_table(spark, table, ops.KEY).select(
        ops.KEY, F.col("updated_at").alias("stored_at"), F.col("origin").alias("stored_origin")
    )
    known = stored.join(delivered.select(ops.KEY), ops.KEY, "left_semi")
    newer = F.col("updated_at") > F.col("stored_at")
    decides = (F.col("updated_at") == F.col("stored_at")) & (F.col("stored_origin") != "export")
    changes = delivered.join(known, ops.KEY, "left").where(F.col("stored_at").isNull() | newer | decides)
    replaces = F.col("stored_at").isNotNull().alias(layers.REPLACES)
    layers.change_rows(changes.select(*ops.VERSION_COLUMNS, replaces), table, ops.KEY, cause)
    return read_merged(spark, table)


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of every line in ``table``."""
    return layers.read_table(spark, table, ops.KEY).select(*ops.VERSION_COLUMNS)


def feed_table(spark: SparkSession, base_dir: str) -> str:
    """The merged table for the feed and the delivery in ``base_dir``.

    There is one table for each pair of feed and delivery files, so a replaced
    delivery never meets the rows of the one before.  It starts with the lines
    of the feed.
    """
    pair = [source_signature(spark, table_path(base_dir, name)) for name in ("order_lines", "order_export")]
    table = os.path.join(checkpoint_root(spark), "stockpulse-merged", *pair)
    if next(layers.versions(spark, table), None) is None:
        create_versioned_table(spark, order_lines_clean(spark, base_dir), table)
    return table


def around_delivery(spark: SparkSession, table: str, delivery: str) -> tuple[DataFrame, DataFrame]:
    """The merged rows before and after the delivery with this signature, equal if it changed nothing."""
    versions = list(layers.versions(spark, table))
    after = next((i for i, version in enumerate(versions) if version["cause"] == delivery), None)
    pair = (versions[0], versions[0]) if after is None else (versions[after + 1], versions[after])
    before, merged = (layers.read_version(spark, version, ops.KEY) for version in pair)
    return before, merged


def order_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the later delivery into the lines of the feed, once both pass the checks."""
    raw = read_table(spark, base_dir, "order_export")
    validate_feed(raw)
    return upsert_delivery(spark, feed_table(spark, base_dir), order_export_clean(spark, base_dir), source_signature(spark, raw))


_COLS = ", ".join(ops.VERSION_COLUMNS[:-2])

# The merged table in DuckDB SQL.
ORDER_UPSERT_SQL = f"""
WITH l AS ({CLEAN_LINES_SQL}),
e AS ({CLEAN_EXPORT_SQL}),
v AS (
  SELECT {_COLS}, ingested_at AS updated_at, 'lines' AS origin, 0 AS pri FROM l
  UNION ALL
  SELECT {_COLS}, extracted_at AS updated_at, 'export' AS origin, 1 AS pri FROM e
)
SELECT {_COLS}, updated_at, origin FROM (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, pri DESC) AS rn FROM v
) WHERE rn = 1"""
