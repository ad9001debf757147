"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockpulse.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return a reader of it, so later steps neither recompute it nor depend on executors."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
