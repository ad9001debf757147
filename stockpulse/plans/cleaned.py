"""Clean views of the project's tables, as Spark DataFrames and as DuckDB SQL.

``CLEAN_LINES_SQL`` and ``CLEAN_EXPORT_SQL`` state the cleaning rules in
DuckDB SQL over the raw tables, so that every query's DuckDB SQL can start
from the same clean lines as its Spark plan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockpulse import schema
from stockpulse.functions.text import DECIMAL_TEXT, EDGE_WHITESPACE, LEADING_MDY
from stockpulse.operators.cleaning import clean_order_export, clean_order_lines
from stockpulse.plans.load import ingest_order_lines
from stockpulse.session import checkpoint_root, run_folder
from stockpulse.sources.facts import read_fact_table
from stockpulse.sources.tables import read_table, table_path
from stockpulse.sources.versions import current_version, record_version, source_signature


def order_lines_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table of the feed in ``base_dir``, loaded if there is none for its present files.

    The validated load is the only writer, so a feed that it refuses cannot
    reach any analysis.  Tables are found by the names, sizes and times of the
    source files and lie under the checkpoint folder, where later sessions
    with the same folder use them too.
    """
    source = table_path(base_dir, "order_lines")
    log = os.path.join(checkpoint_root(spark), "stockpulse-facts", source_signature(spark, source))
    path = current_version(spark, log)
    if path is not None:
        try:
            return read_fact_table(spark, path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # scratch folders may have been cleared since
                raise
    path = run_folder(spark, "fact/clean_order_lines")
    ingest_order_lines(spark, spark.read.parquet(source), path)
    record_version(spark, log, path)
    return read_fact_table(spark, path)


def clean_lines_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean lines computed directly from the raw feed, without storing them."""
    return clean_order_lines(read_table(spark, base_dir, "order_lines"))


def order_export_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The later delivery of ``base_dir`` cleaned, lazily."""
    return clean_order_export(read_table(spark, base_dir, "order_export"))


def _strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '{EDGE_WHITESPACE}', '', 'g')"


def _text_sql(col: str) -> str:
    return f"nullif({_strip_sql(col)}, 'nan') AS {col}"


def _number_sql(col: str) -> str:
    stripped = _strip_sql(col)
    return (
        f"CASE WHEN regexp_matches({stripped}, '{DECIMAL_TEXT}') "
        f"THEN CAST({stripped} AS DOUBLE) END AS {col}"
    )


def _date_sql(col: str) -> str:
    head = f"regexp_extract({_strip_sql(col)}, '{LEADING_MDY}', 1)"
    return f"CAST(try_strptime({head}, '%m/%d/%Y') AS DATE) AS order_date"


def _select_sql(columns: tuple[str, ...], table: str) -> str:
    parts = []
    for c in columns:
        if c == "order_date":
            parts.append(_date_sql("order_date_dateorders"))
        elif c in schema.NUMERIC_COLUMNS:
            parts.append(_number_sql(c))
        elif c in schema.TEXT_COLUMNS:
            parts.append(_text_sql(c))
        else:
            parts.append(c)
    return "SELECT " + ",\n       ".join(parts) + f"\nFROM {table}"


# Clean lines in DuckDB SQL over the raw order_lines table.
CLEAN_LINES_SQL = _select_sql(schema.FACT_COLUMNS, "order_lines")

# The cleaned later delivery in DuckDB SQL over the raw order_export table.
CLEAN_EXPORT_SQL = _select_sql(schema.EXPORT_COLUMNS, "order_export")


def with_clean(body: str) -> str:
    """Prefix a DuckDB query with the ``clean`` common table expression."""
    return f"WITH clean AS (\n{CLEAN_LINES_SQL}\n)\n{body}"
