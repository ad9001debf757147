"""Queries that load the feed and the later delivery, and the data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse import schema
from stockpulse.operators import quality
from stockpulse.plans.cleaned import (
    CLEAN_EXPORT_SQL,
    CLEAN_LINES_SQL,
    clean_lines_of,
    order_lines_clean,
    with_clean,
)
from stockpulse.plans.kpis import rounded_sql
from stockpulse.plans.load import ingest_order_export, ingest_order_lines
from stockpulse.session import run_folder
from stockpulse.sources.facts import read_fact_table
from stockpulse.sources.tables import read_table

def order_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the feed of ``base_dir`` into this run's fact table and return the stored rows."""
    result = ingest_order_lines(spark, read_table(spark, base_dir, "order_lines"), run_folder(spark, "fact/order_lines"))
    return read_fact_table(spark, result.table_path)


def order_export_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the later delivery of ``base_dir`` as a table and return the stored rows."""
    result = ingest_order_export(spark, read_table(spark, base_dir, "order_export"), run_folder(spark, "fact/order_export"))
    stored = spark.read.parquet(result.table_path)
    return stored.select(*[c for c in schema.EXPORT_COLUMNS if c in stored.columns])


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source count against the count read back from the stored fact table."""
    result = ingest_order_lines(spark, read_table(spark, base_dir, "order_lines"), run_folder(spark, "fact/order_lines"))
    return result.reconciliation


def required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each of the eight required columns is present in the feed."""
    return quality.required_columns(spark, read_table(spark, base_dir, "order_lines"))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent NULL per required column over clean lines."""
    return quality.null_profile(order_lines_clean(spark, base_dir))


def negative_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative quantities and lead times per column, counted on the feed itself: the load refuses such feeds."""
    return quality.negative_check(clean_lines_of(spark, base_dir))


def coercion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present values per numeric column that could not be read as numbers."""
    return quality.coercion_report(read_table(spark, base_dir, "order_lines"))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows beyond the first per order id."""
    return quality.duplicate_keys(read_table(spark, base_dir, "order_lines"), "order_id")


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, categories, statuses and date range of the clean lines."""
    return quality.dataset_summary(order_lines_clean(spark, base_dir))


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# The stored fact table (clean lines) in DuckDB SQL.
ORDER_INGEST_SQL = CLEAN_LINES_SQL

# The stored later delivery in DuckDB SQL.
ORDER_EXPORT_INGEST_SQL = CLEAN_EXPORT_SQL

# Load reconciliation in DuckDB SQL.
LOAD_RECONCILIATION_SQL = with_clean(
    """
SELECT count(*) AS source_rows, count(*) AS stored_rows, true AS match,
       count(*) FILTER (WHERE order_item_quantity IS NULL) AS null_quantity_rows
FROM clean"""
)

# Presence of the required columns in DuckDB SQL.
REQUIRED_COLUMNS_SQL = _union_sql(
    [
        f"SELECT '{c}' AS column_name, EXISTS (SELECT 1 FROM information_schema.columns "
        f"WHERE table_name = 'order_lines' AND column_name = '{c}') AS present"
        for c in schema.REQUIRED_COLUMNS
    ]
)

# Null profile of the required columns in DuckDB SQL.
NULL_PROFILE_SQL = with_clean(
    ", n AS (SELECT count(*) AS total, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in schema.REQUIRED_COLUMNS)
    + " FROM clean), p AS (\n"
    + _union_sql(
        [
            f"SELECT '{c}' AS column_name, CASE WHEN total > 0 THEN {rounded_sql(f'100.0 * {c} / total', 2)} END AS null_pct FROM n"
            for c in schema.REQUIRED_COLUMNS
        ]
    )
    + """)
SELECT column_name, null_pct,
       CASE WHEN null_pct > 20 THEN 'warning' WHEN null_pct > 0 THEN 'info' ELSE 'ok' END AS level
FROM p"""
)

# Negative values per column in DuckDB SQL.
NEGATIVE_CHECK_SQL = with_clean(
    ", n AS (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} < 0) AS {c}" for c in schema.NON_NEGATIVE_COLUMNS)
    + " FROM clean)\n"
    + _union_sql(
        [f"SELECT '{c}' AS column_name, {c} AS negative_count, {c} > 0 AS failed FROM n" for c in schema.NON_NEGATIVE_COLUMNS]
    )
)

# Values that could not be read as numbers, per numeric column, in DuckDB SQL.
COERCION_REPORT_SQL = (
    "WITH clean AS (\n"
    + CLEAN_LINES_SQL
    + "\n), n AS (SELECT "
    + ", ".join(
        f"(SELECT count(*) FROM order_lines WHERE {c} IS NOT NULL) - "
        f"(SELECT count(*) FROM clean WHERE {c} IS NOT NULL) AS {c}"
        for c in schema.NUMERIC_COLUMNS
    )
    + ")\n"
    + _union_sql([f"SELECT '{c}' AS column_name, {c} AS coerced_to_null FROM n" for c in schema.NUMERIC_COLUMNS])
)

# Repeated order ids in DuckDB SQL.
DUPLICATE_KEYS_SQL = """
SELECT 'order_id' AS key_column, count(*) AS rows,
       count(DISTINCT order_id) + CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END
         AS distinct_keys,
       count(*) - count(DISTINCT order_id)
         - CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END AS duplicate_rows
FROM order_lines"""

# One-row summary of the clean lines in DuckDB SQL.
DATASET_SUMMARY_SQL = with_clean(
    f"""
SELECT count(*) AS rows, CAST({len(schema.FACT_COLUMNS)} AS INTEGER) AS columns,
       count(DISTINCT category_name) AS categories,
       array_to_string(list_sort(list_distinct(list(order_status))), ', ') AS statuses,
       min(order_date) AS first_day, max(order_date) AS last_day
FROM clean"""
)
