"""Hot keys: a group holding most of the rows must not land in one task or file."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from stockpulse.operators import upsert
from stockpulse.sources.facts import fact_file_count, write_fact_table
from stockpulse.sources.tables import spread_for_cpu_work


def test_hot_category_day_spreads_over_files(spark, scratch_dir):
    # Made-up lines: one category-day holds 90% of 200,000 rows.
    lines = spark.range(200_000).select(
        F.col("id").alias("order_item_id"),
        F.when(F.col("id") % 10 == 0, F.lit("Cold")).otherwise(F.lit("Hot")).alias("category_name"),
        F.when(F.col("id") % 10 == 0, F.date_add(F.lit(dt.date(2016, 1, 1)), (F.col("id") % 300).cast("int")))
        .otherwise(F.lit(dt.date(2016, 5, 5)))
        .alias("order_date"),
    )
    path = f"{scratch_dir}/fact"
    write_fact_table(lines, path, rows=200_000)
    per_file = [spark.read.parquet(p).count() for p in glob.glob(f"{path}/part-*.parquet")]
    assert sum(per_file) == 200_000
    assert max(per_file) < 0.5 * 200_000
    hot_files = [p for p in glob.glob(f"{path}/part-*.parquet")
                 if spark.read.parquet(p).where(F.col("category_name") == "Hot").limit(1).count()]
    assert len(hot_files) >= 4


def test_many_copies_of_one_line_merge_to_one_version(spark):
    # Made-up versions: one line id copied 50,000 times plus one later revision.
    base = spark.range(50_000).select(
        F.lit(7).cast("long").alias("order_item_id"),
        F.lit("PENDING").alias("order_status"),
        F.lit(dt.datetime(2016, 1, 1)).cast("timestamp_ntz").alias("updated_at"),
        F.lit("lines").alias("origin"),
    )
    later = spark.createDataFrame(
        [(7, "COMPLETE", dt.datetime(2016, 2, 1), "export")],
        "order_item_id long, order_status string, updated_at timestamp_ntz, origin string",
    )
    rows = upsert.latest_versions(base.unionByName(later)).collect()
    assert [(r.order_item_id, r.order_status, r.origin) for r in rows] == [(7, "COMPLETE", "export")]


def test_tasks_of_the_load_do_not_grow_with_the_feed(spark):
    for rows in (20_000_000, 120_000_000):
        assert rows / fact_file_count(spark, rows) <= 500_000
    cores = spark.sparkContext.defaultParallelism
    splits = cores - 1  # a feed with fewer splits than cores, each as large as a split may be
    assert spread_for_cpu_work(spark.range(0, 1000, 1, splits)).rdd.getNumPartitions() >= 3 * splits
    assert spread_for_cpu_work(spark.range(0, 1000, 1, 1)).rdd.getNumPartitions() == cores
