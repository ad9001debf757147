"""Publishing jobs: insight tables, the policy file, the forecasts, and the
nightly run that chains them after the fact-table load.

Each stage of the nightly run writes its outputs under one folder and then a
small progress marker.  Markers belong to a run over a feed: a stopped run
resumes where it stopped, while a new feed, or a call after a finished run,
starts a new run.  Stages after a failed load do not run.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse import schema
from stockpulse.operators import demand, forecast, insights
from stockpulse.operators import policy as policy_ops
from stockpulse.operators import policy_views
from stockpulse.operators.cleaning import clean_order_export
from stockpulse.operators.upsert import delivery_effect
from stockpulse.plans.cleaned import CLEAN_LINES_SQL, order_lines_clean
from stockpulse.plans.load import ingest_order_lines, validate_feed
from stockpulse.plans.policy import INVENTORY_POLICY_SQL, policy_sql
from stockpulse.plans.upsert import ORDER_UPSERT_SQL, around_delivery, feed_table, read_merged, upsert_delivery
from stockpulse.session import checkpoint_root, run_folder
from stockpulse.sources import files, store
from stockpulse.sources.tables import read_table
from stockpulse.sources.versions import read_current, replace_table, source_signature

log = logging.getLogger(__name__)

KPI_TABLES = ("volatility_sales", "reliability_late_rate", "inventory_health")


def _row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table_name, path, rows) of written Parquet tables, counted from storage."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows"
        )
        for name, path in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_kpis(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the three insight tables and return their row counts.

    Sales volatility (top 10), late-delivery rate by mode, and sales and
    profit by category, each as a Parquet table under ``out_dir``, all three
    derived from one pass over the lines.
    """
    tables = insights.insight_tables(lines, n=10)
    paths = {}
    for name, df in tables.items():
        paths[name] = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(paths[name])
    return _row_counts(spark, paths)


@dataclass
class PolicyRelease:
    """A published policy: the file, its rows and the top reorder points."""

    path: str
    policy: DataFrame
    top: DataFrame


def publish_policy(spark: SparkSession, lines: DataFrame, path: str, top_n: int = 10) -> PolicyRelease:
    """Compute the policy at Z = 1.645, write it as the published CSV and report the top ROPs.

    The policy is written once and read back, so the report and the caller's
    further use do not recompute it from the fact table.
    """
    policy = policy_ops.inventory_policy(lines)
    files.write_policy_csv(policy, path)
    published = files.read_policy_csv(spark, path)
    numbers = [F.col(c).cast("double").alias(c) for c in schema.POLICY_COLUMNS[1:]]
    as_numbers = published.select("category_name", *numbers)
    top = policy_views.top_reorder_points(as_numbers, n=top_n)
    for r in top.collect():
        log.info("ROP #%d %s: %.1f = %.1f cycle + %.1f safety", r["rank"], r["category_name"], r["rop"],
                 r["cycle_stock"], r["safety_stock"])
    return PolicyRelease(path, policy, top)


@dataclass
class ForecastRelease:
    """Saved actuals and forecasts, and the series that were too short to fit."""

    actuals_path: str
    forecast_path: str
    skipped: DataFrame


def publish_forecasts(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    n: int = 5,
    horizon: int = schema.FORECAST_HORIZON_DAYS,
) -> ForecastRelease:
    """Forecast the ``n`` categories with most units and save actuals and forecasts.

    Series with fewer than 60 days are skipped and reported, not fatal.  The
    fit runs once: the forecast table is written and then read back.
    """
    daily = demand.top_category_daily(lines, n=n)
    actuals_path = os.path.join(out_dir, "actuals")
    forecast_path = os.path.join(out_dir, "forecast")
    daily.select("ds", "y", F.col("category_name").alias("category")).write.mode("overwrite").parquet(actuals_path)
    actuals = spark.read.parquet(actuals_path).withColumnRenamed("category", "category_name")
    fitted = forecast.demand_forecast(actuals, horizon=horizon)
    fitted.select(
        F.col("category_name").alias("category"), "ds", "yhat", "yhat_lower", "yhat_upper"
    ).write.mode("overwrite").parquet(forecast_path)
    skipped = forecast.series_profile(actuals).where(~F.col("eligible"))
    for r in skipped.collect():
        log.warning("series %s skipped: %d days of history", r["category_name"], r["days"])
    return ForecastRelease(actuals_path, forecast_path, skipped)


def kpi_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recompute and save the insight tables; returns what was written."""
    return publish_kpis(spark, order_lines_clean(spark, base_dir), run_folder(spark, "insights"))


def policy_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the policy file and report the top ten; returns the policy rows."""
    release = publish_policy(spark, order_lines_clean(spark, base_dir), run_folder(spark, "published/policy_csv"))
    return release.policy


def policy_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the policy CSV and return the file as read back, every column as text."""
    path = run_folder(spark, "published/policy_export_csv")
    files.write_policy_csv(policy_ops.inventory_policy(order_lines_clean(spark, base_dir)), path)
    return files.read_policy_csv(spark, path)


def forecast_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast the top five categories, save actuals and forecasts, return the forecasts."""
    release = publish_forecasts(spark, order_lines_clean(spark, base_dir), run_folder(spark, "published/forecast"))
    return spark.read.parquet(release.forecast_path)


class StagedRun:
    """Stages of one run that leave a marker when they finish, so that a run that stopped resumes where it was.

    ``progress`` is the folder of markers for one input.  A finished run is
    followed by a new one, whose stages all run again.
    """

    def __init__(self, spark: SparkSession, progress: str):
        run = 0
        while store.exists(spark, os.path.join(progress, str(run), "finished")):
            run += 1
        self.spark, self.folder = spark, os.path.join(progress, str(run))
        self.stages: list[tuple[str, str, str]] = []

    def stage(self, name: str, output: str, action: Callable[[], object]) -> None:
        """Run ``action``, which writes ``output``, unless a run that stopped has done so."""
        marker = os.path.join(self.folder, name)
        done = store.exists(self.spark, marker)
        if not done:
            action()
            store.write_text(self.spark, marker, dt.datetime.now(dt.timezone.utc).isoformat())
        self.stages.append((name, "skipped" if done else "ran", output))

    def publish(self, fact: DataFrame, work_dir: str) -> None:
        """The stages that rebuild everything published from ``fact``: insight tables, policy and forecasts."""
        insights = os.path.join(work_dir, "insights")
        self.stage("insights", insights, lambda: publish_kpis(self.spark, fact, insights))
        policy = os.path.join(work_dir, "published", "policy_csv")
        self.stage("policy", policy, lambda: publish_policy(self.spark, fact, policy))
        forecasts = os.path.join(work_dir, "published", "forecast")
        self.stage("forecast", forecasts, lambda: publish_forecasts(self.spark, fact, forecasts))

    def finish(self) -> DataFrame:
        """End the run; one row per stage: its name, whether it ran or was skipped, and its output path."""
        store.write_text(self.spark, os.path.join(self.folder, "finished"), "")
        return self.spark.createDataFrame(self.stages, "stage string, status string, output string")


def run_nightly(spark: SparkSession, raw: DataFrame, work_dir: str) -> DataFrame:
    """Load the feed, then publish insight tables, policy and forecasts, in order.

    The same ``work_dir`` serves every night.  If the last run over this very
    feed stopped, its finished stages are skipped; otherwise all stages run.
    If the load fails, later stages do not run, the fact table of the night
    before stays current and the error propagates.
    Returns one row per stage: its name, whether it ran or was skipped, and its
    output path.
    """
    fact_path = os.path.join(work_dir, "fact", "order_lines")
    run = StagedRun(spark, os.path.join(work_dir, "_progress", source_signature(spark, raw)))
    load = partial(ingest_order_lines, spark, raw)
    run.stage("ingest", fact_path, lambda: replace_table(spark, fact_path, load))
    run.publish(read_current(spark, fact_path), work_dir)
    return run.finish()


def run_delivery(spark: SparkSession, raw: DataFrame, table: str, work_dir: str) -> DataFrame:
    """Merge a later delivery into the merged ``table``, then rebuild everything published from it.

    A delivery that fails the checks changes nothing and stops the run.  The
    stages resume as those of the nightly run; the same delivery coming again
    leaves the same tables.
    """
    delivery = source_signature(spark, raw)
    run = StagedRun(spark, os.path.join(work_dir, "_progress", delivery))

    def merge() -> None:
        validate_feed(raw)
        upsert_delivery(spark, table, clean_order_export(raw), delivery)

    run.stage("merge", table, merge)
    run.publish(read_merged(spark, table), work_dir)
    return run.finish()


def delivery_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the later delivery of ``base_dir`` into everything published; returns how the reorder points moved."""
    table = feed_table(spark, base_dir)
    raw = read_table(spark, base_dir, "order_export")
    run_delivery(spark, raw, table, table)
    return delivery_effect(*around_delivery(spark, table, source_signature(spark, raw)))


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole nightly chain for the feed of ``base_dir``, or what a stopped run has left of it."""
    raw = read_table(spark, base_dir, "order_lines")
    return run_nightly(spark, raw, os.path.join(checkpoint_root(spark), "stockpulse-nightly", source_signature(spark, raw)))


def _two_decimals_sql(col: str) -> str:
    return f"CAST(CAST(CAST({col} AS DECIMAL(38, 12)) AS DECIMAL(38, 2)) AS VARCHAR) AS {col}"


# The published policy file read back, in DuckDB SQL: numbers rounded half up
# to two decimals, as text.
POLICY_CSV_EXPORT_SQL = f"""
WITH p AS ({INVENTORY_POLICY_SQL})
SELECT category_name, {", ".join(_two_decimals_sql(c) for c in schema.POLICY_COLUMNS[1:])}
FROM p"""

# The policy rows published by the policy refresh, in DuckDB SQL.
POLICY_REFRESH_SQL = INVENTORY_POLICY_SQL

# Reorder points before and after the later delivery, in DuckDB SQL.
DELIVERY_REFRESH_SQL = f"""
WITH merged AS ({ORDER_UPSERT_SQL}),
feed AS (SELECT DISTINCT ON (order_item_id) * FROM ({CLEAN_LINES_SQL})),
b AS ({policy_sql(["category_name"], "feed")}),
a AS ({policy_sql(["category_name"], "merged")}),
n AS (SELECT category_name, count(*) AS delivered FROM merged WHERE origin = 'export' GROUP BY ALL)
SELECT category_name, b.rop AS rop_before, a.rop AS rop_after, CAST(round(a.rop - b.rop, 1) AS DOUBLE) AS rop_change,
       coalesce(delivered, 0) AS delivered_lines
FROM b FULL JOIN a USING (category_name) LEFT JOIN n USING (category_name)"""
