"""Continuous ingest of arriving extract files into the fact table.

The file source lists the landing folder on every trigger and takes new files
in order of modification time, that is in arrival order; the files it has
taken are recorded in the checkpoint, and the Parquet sink commits each
micro-batch's files to its own log.  Together that gives exactly-once
appends: a query stopped at any point and started again with the same
checkpoint resumes with the first file it had not committed, and readers of
the table only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockpulse import schema
from stockpulse.operators.cleaning import clean_order_lines

AVAILABLE_NOW = {"availableNow": True}


def read_extracts(
    spark: SparkSession,
    landing_dir: str,
    ddl: str = schema.RAW_ORDER_LINES_DDL,
    max_files_per_trigger: int = 100,
    file_format: str = "parquet",
) -> DataFrame:
    """The extract files of ``landing_dir`` as a stream of raw order lines.

    Subfolders named ``column=value`` fill that column when it is in the
    schema.  ``max_files_per_trigger`` bounds each micro-batch.
    """
    return (
        spark.readStream.schema(ddl)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .format(file_format)
        .load(landing_dir)
    )


def start_fact_append(
    raw_stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clean each arriving line and append it to the fact table at ``table_path``.

    No line is dropped for lateness, repeats stay repeats, and a restart with
    the same checkpoint neither loses nor doubles a line.  ``trigger`` takes
    the keyword arguments of ``DataStreamWriter.trigger``; the default
    processes what has arrived and stops.
    """
    return (
        clean_order_lines(raw_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(table_path)
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
