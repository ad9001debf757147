"""The validated load of the order-line feed and of later deliveries.

The load cleans the feed once into a staging table with the checks riding on
that pass, clusters the table for lookups, and counts what was
stored.  Nothing is published before the checks have passed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockpulse import schema
from stockpulse.operators import quality
from stockpulse.operators.cleaning import clean_order_export
from stockpulse.session import run_folder
from stockpulse.sources import store
from stockpulse.sources.facts import write_fact_table
from stockpulse.sources.tables import spread_for_cpu_work

log = logging.getLogger(__name__)


@dataclass
class IngestResult:
    """What a load wrote and what it checked."""

    table_path: str
    metrics: quality.ValidationMetrics
    reconciliation: DataFrame


def validate_feed(raw: DataFrame, strict: bool = True) -> quality.ValidationMetrics:
    """Check a raw feed without loading it.

    Fails, naming them all, when required columns are missing; gathers nulls,
    negatives, coercions and repeated order ids in one pass; fails when any
    quantity or lead time is negative.  Null shares and repeated ids only warn.
    """
    quality.require_columns(raw)
    metrics = quality.validation_metrics(raw)
    quality.log_validation(metrics)
    if strict:
        _require_non_negative(metrics)
    return metrics


def _require_non_negative(metrics: quality.ValidationMetrics) -> None:
    for c in schema.NON_NEGATIVE_COLUMNS:
        n = metrics.negative_counts.get(c, 0)
        if n:
            raise ValueError(f"negative values in {c}: {n} rows; the fact table was not written")


def stage_clean_lines(spark: SparkSession, raw: DataFrame, staging_path: str) -> tuple[DataFrame, quality.ValidationMetrics]:
    """Clean the raw feed in one pass into a typed staging table and return it with its checks.

    The checks ride on the same pass as an ``Observation``; only the count of
    distinct order ids reads the (typed, much smaller) staged rows again.  The
    staging table sits in the shared checkpoint folder, so it survives the
    loss of an executor and cuts the lineage to the raw text.
    """
    quality.require_columns(raw)
    clean, observation = quality.observed_clean_lines(spread_for_cpu_work(raw))
    clean.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    metrics = quality.observed_metrics(observation, staged)
    quality.log_validation(metrics)
    return staged, metrics


def ingest_order_lines(
    spark: SparkSession,
    raw: DataFrame,
    table_path: str,
    strict: bool = True,
    staging_path: str | None = None,
) -> IngestResult:
    """Clean, validate, write and reconcile the order-line fact table.

    The feed is cleaned once into a staging table, the checks are applied,
    and only then is the fact table overwritten, clustered for lookups.  A rerun with the same feed leaves the same table.  In strict
    mode negative quantities or lead times fail the load before the fact
    table is touched, and a stored row count that differs from the source
    count raises.
    """
    staging = staging_path or run_folder(spark, "staging/order_lines")
    staged, metrics = stage_clean_lines(spark, raw, staging)
    if strict:
        _require_non_negative(metrics)
    write_fact_table(staged, table_path, rows=metrics.rows)
    stored = spark.read.parquet(table_path)
    recon = quality.load_reconciliation(spark, metrics.rows, stored)
    if strict:
        row = recon.first()
        if not row["match"]:
            raise RuntimeError(f"stored {row['stored_rows']} rows, source had {metrics.rows}")
    if staging_path is None:
        store.delete_own(spark, staging)
    return IngestResult(table_path, metrics, recon)


def ingest_order_export(spark: SparkSession, raw: DataFrame, table_path: str, strict: bool = True) -> IngestResult:
    """Check and clean the later delivery and write it as its own table."""
    metrics = validate_feed(raw, strict=strict)
    clean_order_export(raw).write.mode("overwrite").parquet(table_path)
    stored = spark.read.parquet(table_path)
    return IngestResult(table_path, metrics, quality.load_reconciliation(spark, metrics.rows, stored))
