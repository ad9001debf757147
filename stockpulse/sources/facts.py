"""The clean order-line fact table in Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse import schema
from stockpulse.sources.clustering import with_curve

# Columns the fact table is clustered by, so scans filtered on a category and
# days, or on a shipping mode and status, skip most files and row groups.
FACT_LAYOUT = ("category_name", "order_date", "shipping_mode", "order_status")


# Rows per fact-table file: about 25 MB of compressed Parquet.  One task shuffles and
# sorts the rows of a file, which take several times that while it does.
ROWS_PER_FILE = 500_000


def fact_file_count(spark: SparkSession, rows: int) -> int:
    """Files for ``rows`` rows: about ``ROWS_PER_FILE`` each, at least one per core."""
    return max(-(-rows // ROWS_PER_FILE), spark.sparkContext.defaultParallelism, 1)


def write_fact_table(
    clean: DataFrame,
    path: str,
    layout: tuple[str, ...] = FACT_LAYOUT,
    rows: int | None = None,
) -> None:
    """Overwrite the fact table at ``path``, clustered by those columns of ``layout`` that it has.

    Files are ranges of a curve that runs through all layout columns at once,
    so a lookup by any of them finds its rows in few files, and sorting within
    each file keeps Parquet min/max statistics tight.  The file count follows the row count
    (counted here when not given), so files, and the tasks that write them, stay
    the same size at any scale, however few cores there are; it is passed explicitly so adaptive execution keeps the files apart
    for parallel reads.
    """
    spark = clean.sparkSession
    layout = tuple(c for c in layout if c in clean.columns)
    n = fact_file_count(spark, clean.count() if rows is None else rows)
    # A per-row tiebreaker after the layout columns lets the range partitioner
    # split even a single combination of values holding a large share of the rows.
    # The id is fixed by the input split and row position, so a retried task
    # sends each row to the same partition.
    spread = F.monotonically_increasing_id().alias("_spread")
    (
        with_curve(clean, layout, n)
        .select("*", spread)
        .repartitionByRange(n, "_cell", *layout, "_spread")
        .sortWithinPartitions("_cell", *layout)
        .drop("_cell", "_spread")
        .write.mode("overwrite")
        .parquet(path)
    )


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact table in fact-table column order."""
    stored = spark.read.parquet(path)
    return stored.select(*[c for c in schema.FACT_COLUMNS if c in stored.columns])
