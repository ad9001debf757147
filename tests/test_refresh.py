import pytest
from pyspark.sql import functions as F

from stockpulse.plans import refresh as plans
from stockpulse.sources.tables import read_table
from stockpulse.sources.versions import read_current
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_policy_csv_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert assert_same_rows(plans.policy_csv_export(spark, base), plans.POLICY_CSV_EXPORT_SQL, base) > 0


def test_policy_refresh_matches_sql(spark, sf001):
    assert assert_same_rows(plans.policy_refresh(spark, sf001), plans.POLICY_REFRESH_SQL, sf001) > 0


def test_policy_file_is_ordered_with_header(spark, sf0001, scratch_dir):
    from stockpulse.plans.cleaned import order_lines_clean

    path = f"{scratch_dir}/policy"
    release = plans.publish_policy(spark, order_lines_clean(spark, sf0001), path)
    import glob

    parts = sorted(glob.glob(f"{path}/part-*.csv"))
    lines = []
    for p in parts:
        with open(p, encoding="utf-8") as fh:
            body = fh.read().splitlines()
        assert body[0] == "category_name,avg_daily_demand,std_daily_demand,avg_lead_time,std_lead_time,safety_stock,cycle_stock,rop"
        lines += body[1:]
    rops = [float(line.rsplit(",", 1)[1]) for line in lines]
    assert rops == sorted(rops, reverse=True)
    assert all(len(line.rsplit(",", 1)[1].split(".")[1]) == 2 for line in lines)
    top = release.top.collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) == 10


def test_forecast_refresh_writes_five_series(spark, sf001):
    out = plans.forecast_refresh(spark, sf001)
    assert out.columns == ["category", "ds", "yhat", "yhat_lower", "yhat_upper"]
    assert out.select("category").distinct().count() == 5
    assert out.where(~((F.col("yhat_lower") <= F.col("yhat")) & (F.col("yhat") <= F.col("yhat_upper")))).count() == 0


def test_nightly_resumes_after_a_failed_stage(spark, sf0001, scratch_dir, monkeypatch):
    raw = read_table(spark, sf0001, "order_lines")
    real = plans.publish_forecasts

    def broken(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(plans, "publish_forecasts", broken)
    with pytest.raises(RuntimeError, match="stopped"):
        plans.run_nightly(spark, raw, scratch_dir)
    monkeypatch.setattr(plans, "publish_forecasts", real)
    status = {r.stage: r.status for r in plans.run_nightly(spark, raw, scratch_dir).collect()}
    assert status == {"ingest": "skipped", "insights": "skipped", "policy": "skipped", "forecast": "ran"}


def test_nightly_stops_when_ingest_fails(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "order_lines").drop("category_name")
    with pytest.raises(ValueError, match="missing required columns"):
        plans.run_nightly(spark, raw, scratch_dir)
    import os

    assert not os.path.exists(f"{scratch_dir}/insights")


def test_nightly_runs_again_for_a_new_feed_and_after_a_finished_run(spark, sf0001, scratch_dir, monkeypatch):
    for name in ("publish_kpis", "publish_policy", "publish_forecasts"):
        monkeypatch.setattr(plans, name, lambda *args: None)
    raw = read_table(spark, sf0001, "order_lines")
    for night in range(2):
        feed = f"{scratch_dir}/feed{night}"
        raw.where(f"order_item_id % 3 <= {night}").write.parquet(feed)
        for _ in range(2):
            report = plans.run_nightly(spark, spark.read.parquet(feed), f"{scratch_dir}/work").collect()
            assert {r.status for r in report} == {"ran"} and len(report) == 4
        assert read_current(spark, f"{scratch_dir}/work/fact/order_lines").count() == spark.read.parquet(feed).count()


def test_refused_feed_reaches_no_analysis(spark, sf0001, scratch_dir):
    # A feed with negative quantities, made for this test, which then is replaced by a good one.
    from stockpulse.plans import policy, upsert

    raw = read_table(spark, sf0001, "order_lines")
    bad = raw.withColumn("order_item_quantity", F.lit("-1"))
    bad.write.parquet(f"{scratch_dir}/order_lines.parquet")
    for query in (policy.inventory_policy, upsert.order_upsert):
        read_table(spark, sf0001, "order_export").write.mode("overwrite").parquet(f"{scratch_dir}/order_export.parquet")
        with pytest.raises(ValueError, match="negative values"):
            query(spark, scratch_dir)
    raw.write.mode("overwrite").parquet(f"{scratch_dir}/order_lines.parquet")
    assert policy.inventory_policy(spark, scratch_dir).count() > 0
