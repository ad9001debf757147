"""Lookups by any of the fact table's layout columns read a small part of it."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockpulse.sources import facts
from stockpulse.sources.clustering import with_curve


def share_read(path: str, **wanted) -> float:
    """Share of the files whose minima and maxima allow a row with the wanted values."""
    files = glob.glob(f"{path}/part-*.parquet")
    possible = 0
    for file in files:
        meta = pq.read_metadata(file)
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        stats = [{n: meta.row_group(g).column(names.index(n)).statistics for n in wanted} for g in range(meta.num_row_groups)]
        possible += any(all(s[n].min <= v <= s[n].max for n, v in wanted.items()) for s in stats)
    return possible / len(files)


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up lines: 40 categories, 1,000 days, and modes and statuses of uneven frequency.
    share = F.pmod(F.xxhash64("id"), F.lit(100))
    return spark.range(100_000).select(
        F.format_string("%02d goods", F.col("id") % 40).alias("category_name"),
        F.expr("date_add(DATE'2016-01-01', CAST(pmod(xxhash64(id, 1), 1000) AS INT))").alias("order_date"),
        F.when(share < 60, "Standard").when(share < 80, "Second").when(share < 95, "First").alias("shipping_mode"),
        F.element_at(F.array(*map(F.lit, ["CLOSED", "COMPLETE", "PENDING", "ON_HOLD"])), (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(4)) + 1).cast("int")).alias("order_status"),
    )


def test_either_lookup_reads_few_files(spark, lines, scratch_dir, monkeypatch):
    monkeypatch.setattr(facts, "fact_file_count", lambda spark, rows: 64)
    facts.write_fact_table(lines, f"{scratch_dir}/fact")
    stored = spark.read.parquet(f"{scratch_dir}/fact")
    assert stored.exceptAll(lines).isEmpty() and stored.count() == 100_000
    day = lines.selectExpr("DATE'2017-03-04' AS day").first().day
    assert share_read(f"{scratch_dir}/fact", category_name="07 goods", order_date=day) <= 0.2
    assert share_read(f"{scratch_dir}/fact", shipping_mode="First", order_status="COMPLETE") <= 0.35


def test_places_of_empty_tables_nulls_and_numbers(spark, lines):
    assert with_curve(lines.limit(0), lines.columns, 8).count() == 0
    rows = spark.createDataFrame([(None, None), (1, 0.5), (2, float("inf")), (3, -1.0)], "a int, b double")
    places = {r.a: r._cell for r in with_curve(rows, ["a"], 8).collect()}
    assert places[None] == 0 and places[1] <= places[2] <= places[3] and places[3] > 0
    assert with_curve(rows, ["a", "b"], 8).count() == 4
