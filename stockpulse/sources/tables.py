"""Reading the project's Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the folder lazily; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base_dir, name))


# Parts that the rows of one split are spread over: text takes several times its size in Parquet.
PARTS_PER_SPLIT = 4


def spread_for_cpu_work(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy row work, if the scan cannot.

    A source whose scan yields fewer splits than the cluster has cores (one
    large row group, a single unsplittable file) would run per-row work such
    as text cleaning in a few tasks; hashing a per-row id then spreads it
    evenly, copies of a row included.  There are more parts than cores if the
    splits are many, so that parts do not grow with the source.  The id is fixed by the input split and
    row position, so a retried task sends each row to the same place, without
    the full sort a round-robin repartition needs for that.  Sources with
    enough splits, as any large input has, pass unchanged, so no shuffle is
    added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= cores:
        return df
    return df.repartition(max(cores, PARTS_PER_SPLIT * splits), F.xxhash64(F.monotonically_increasing_id()))


def run_sql(spark: SparkSession, query: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL with named parameters (``:name``) bound from ``args``.

    DataFrames passed as keywords are referenced in the query as ``{name}``;
    values are bound as parameters, never pasted into the text.
    """
    return spark.sql(query, args=args or {}, **tables)
