"""A table with one row per key that takes small changes without being rewritten.

A version of the table is a base and a few layers of changed rows on top.
Every changed row says whether it replaces one below, so reading drops just
those from the base.  Once the changes have grown, they are folded into a new
base.  A version counts from the moment it is recorded: whoever reads finds a
whole table at any time, also after a write that stopped halfway.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.sources.versions import record_version, recorded_versions

#: Marks a changed row whose key the table had before.
REPLACES = "_replaces"

#: The changes are folded into the base beyond so many layers, or beyond this share of the base's rows.
MOST_LAYERS = 8
MOST_CHANGED = 0.2


def versions(spark: SparkSession, table: str):
    """The versions of ``table``, the newest first, each with what caused it."""
    return recorded_versions(spark, os.path.join(table, "versions"))


def _write(rows: DataFrame, table: str, kind: str) -> tuple[str, int]:
    folder = os.path.join(table, f"{kind}-{uuid.uuid4().hex}")
    rows.write.parquet(folder)
    return folder, rows.sparkSession.read.parquet(folder).count()


def replace_table(rows: DataFrame, table: str, cause: str | None = None) -> None:
    """Write ``rows``, one per key, as the whole new content of ``table``."""
    base, count = _write(rows, table, "base")
    record_version(rows.sparkSession, os.path.join(table, "versions"), base, layers=[], rows=count, changed=0, cause=cause)


def read_version(spark: SparkSession, version: dict, key: str) -> DataFrame:
    """The rows of one version."""
    base = spark.read.parquet(version["path"])
    if not version["layers"]:
        return base
    layers = [spark.read.parquet(path).withColumn("_layer", F.lit(i)) for i, path in enumerate(version["layers"])]
    changed = reduce(DataFrame.unionByName, layers)
    if len(layers) > 1:
        last = changed.groupBy(key).agg(F.max("_layer").alias("_layer"))
        changed = changed.join(last, [key, "_layer"], "left_semi")
    kept = base.join(changed.where(REPLACES).select(key), key, "left_anti")
    return kept.unionByName(changed.select(*base.columns))


def read_table(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The current rows of ``table``."""
    return read_version(spark, next(versions(spark, table)), key)


def change_rows(changes: DataFrame, table: str, key: str, cause: str | None = None) -> None:
    """Put ``changes``, at most one row per key with the flag ``REPLACES``, on top of ``table``.

    Writes the changed rows only.  Without any, the table keeps its version.
    """
    spark = changes.sparkSession
    current = next(versions(spark, table))
    layer, count = _write(changes, table, "changes")
    if not count:
        return
    changed = {"layers": [*current["layers"], layer], "changed": current["changed"] + count}
    version = current | changed | {"cause": cause}
    if len(version["layers"]) > MOST_LAYERS or version["changed"] > MOST_CHANGED * current["rows"]:
        replace_table(read_version(spark, version, key), table, cause)
        return
    path = version.pop("path")
    record_version(spark, os.path.join(table, "versions"), path, **version)
