"""A later delivery reaches everything that is published."""

import pytest
from pyspark.sql import functions as F

from stockpulse.plans import refresh as plans
from stockpulse.plans import upsert
from stockpulse.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql_also_when_run_again(spark, request, folder):
    base = request.getfixturevalue(folder)
    for _ in range(2):
        assert assert_same_rows(plans.delivery_refresh(spark, base), plans.DELIVERY_REFRESH_SQL, base) > 0


@pytest.fixture
def tables(spark, sf0001, scratch_dir):
    for name in ("order_lines", "order_export"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_new_delivery_in_the_same_place_and_an_empty_one(spark, sf0001, tables):
    export = read_table(spark, sf0001, "order_export")
    first = plans.delivery_refresh(spark, tables).collect()
    assert any(r.rop_change for r in first) and any(r.delivered_lines for r in first)
    export.limit(0).write.mode("overwrite").parquet(f"{tables}/order_export.parquet")
    empty = plans.delivery_refresh(spark, tables).collect()
    assert {r.rop_change for r in empty} == {0.0} and {r.delivered_lines for r in empty} == {0}
    assert {(r.category_name, r.rop_before) for r in empty} == {(r.category_name, r.rop_before) for r in first if r.rop_before is not None}


def test_a_refused_delivery_changes_nothing(spark, sf0001, tables):
    # A delivery with negative quantities, made for this test.
    table = upsert.feed_table(spark, tables)
    before = upsert.read_merged(spark, table).count()
    bad = read_table(spark, sf0001, "order_export").withColumn("order_item_quantity", F.lit("-1"))
    with pytest.raises(ValueError, match="negative values"):
        plans.run_delivery(spark, bad, table, f"{tables}/work")
    assert upsert.read_merged(spark, table).count() == before
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{tables}/work/insights")


def test_stopped_run_resumes_after_the_merge(spark, tables, monkeypatch):
    table, raw = upsert.feed_table(spark, tables), read_table(spark, tables, "order_export")

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(plans, "publish_policy", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            plans.run_delivery(spark, raw, table, f"{tables}/work")
    report = {r.stage: r.status for r in plans.run_delivery(spark, raw, table, f"{tables}/work").collect()}
    assert report == {"merge": "skipped", "insights": "skipped", "policy": "ran", "forecast": "ran"}
