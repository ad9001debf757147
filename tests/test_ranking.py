"""Ranks and medians that no single task computes."""

import statistics

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import margins, policy_views, ranking


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_equal_a_plain_sort(spark, many_partitions):
    rows = [(i * 7919 % 13 if i % 5 else None, i % 700) for i in range(2_000)]
    df = spark.createDataFrame(rows, "score int, name int")
    got = ranking.ranked(df, [F.col("score").desc(), F.col("name").asc()])
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    found = sorted(got.collect(), key=lambda r: r.rank)
    assert [r.rank for r in found] == list(range(1, 2_001)) and [(r.score, r.name) for r in found] == want
    assert got.select(F.spark_partition_id()).distinct().count() > 1
    assert ranking.ranked(df.limit(0), [F.col("score")]).count() == 0


def test_policy_views_rank_without_a_window(spark):
    policy = spark.range(50).selectExpr(
        "cast(id AS string) AS category_name", "cast(id % 7 AS double) AS rop", "cast(id % 3 AS double) AS avg_daily_demand",
        "0d AS std_daily_demand", "1d AS avg_lead_time", "0d AS std_lead_time", "0d AS safety_stock", "0d AS cycle_stock",
    )
    for view in (policy_views.policy_search(policy), policy_views.stock_cover_days(policy)):
        assert "Window" not in view._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "values",
    [[], [None], [3.0], [1.0, 2.0], [5.0] * 4 + [6.0] * 4, [0.1 * i * i for i in range(999)], [1e300, -1e-300, 0.0, 0.0, None, 7.5],
     [1.0, 1.0 + 2**-52, 2.0], [float(i % 3) for i in range(1_000)]],
)
@pytest.mark.parametrize("ranges", [4, 1024])
def test_median(spark, monkeypatch, values, ranges):
    monkeypatch.setattr(ranking, "RANGES", ranges)
    df = spark.createDataFrame([(v,) for v in values], "v double")
    present = [v for v in values if v is not None]
    assert ranking.exact_median(df, "v") == (statistics.median(present) if present else None)


def test_quadrants_of_products_hold_no_whole_table_in_a_task(spark):
    rows = spark.range(500).selectExpr("id AS product", "cast(id AS double) AS sales", "cast(id % 10 AS double) AS order_profit_per_order")
    got = margins.margin_quadrants(rows, "product")
    assert got.where("quadrant IN ('core', 'volume trap')").count() == 250
    assert "Window" not in got._jdf.queryExecution().executedPlan().toString()
