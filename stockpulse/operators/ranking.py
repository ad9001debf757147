"""Ranks and medians of tables too large for one task."""

from __future__ import annotations

import statistics
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.session import checkpoint_root

#: A median is looked for in so many ranges of values at a time.
RANGES = 1024


def ranked(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """All rows with their place in ``order`` as ``rank``, counted from 1.

    Rows are range-partitioned and sorted; a row's rank is its place in its
    partition plus the rows of all earlier partitions.  The sorted rows are
    checkpointed, so that ranks and counts belong to the same partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # its upper bits number the partition
    rows = df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"), place.alias("_place")).checkpoint(eager=True)
    before, so_far = [], 0
    for part, count in sorted(rows.groupBy("_part").count().collect()):
        before.append((part, so_far))
        so_far += count
    offsets = spark.createDataFrame(before, "_part int, _before bigint")  # one row per partition
    rank = (F.col("_before") + F.col("_place") + 1).cast("int")
    return rows.join(F.broadcast(offsets), "_part").select(*df.columns, rank.alias("rank"))


def exact_median(df: DataFrame, column: str) -> float | None:
    """The median of a column, NULL and NaN ignored: the mean of the two middle values if their count is even.

    Each pass counts the values in ``RANGES`` equal ranges and goes on in the
    range that holds the middle, so no task sees more than its own rows.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL AND NOT isnan(v)")
    count, low, high = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
    if not count:
        return None
    if count <= RANGES:  # no more values than the counts of one pass
        return statistics.median(row.v for row in values.collect())
    rank, inside, above = (count + 1) // 2, count, high
    while low < high:
        number = F.floor((F.col("v") / 2 - low / 2) / (high / 2 - low / 2) * RANGES)  # halves cannot overflow
        ranges = values.where(F.col("v").between(low, high)).groupBy(number).agg(F.min("v"), F.max("v"), F.count("v"))
        ranges = sorted(tuple(r)[1:] for r in ranges.collect())
        for i, (low, high, inside) in enumerate(ranges):
            if rank <= inside:
                above = ranges[i + 1][0] if i + 1 < len(ranges) else above
                break
            rank -= inside
    return low if count % 2 or rank < inside else (low + above) / 2
