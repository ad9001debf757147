"""Finding the current version of a table that is replaced as a whole.

A new version is written to a folder of its own and then recorded as a small
file in a log.  Readers look the newest record up, so they always find a whole
table, also while a new one is being written or after a write that stopped.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.sources import store


def record_version(spark: SparkSession, log: str, path: str, **details) -> None:
    """Make ``path`` the current version in the folder ``log``; ``details`` are kept with it."""
    store.write_text(spark, os.path.join(log, f"{time.time_ns():020d}.json"), json.dumps({"path": path, **details}))


def recorded_versions(spark: SparkSession, log: str) -> Iterator[dict]:
    """The versions recorded in the folder ``log``, the newest first."""
    for name in reversed(store.names(spark, log, ".json")):
        yield json.loads(store.read_text(spark, os.path.join(log, name)))


def current_version(spark: SparkSession, log: str) -> str | None:
    """Path of the newest version recorded in the folder ``log``, or None."""
    newest = next(recorded_versions(spark, log), None)
    return newest and newest["path"]


def replace_table(spark: SparkSession, table: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder and make it the current version of ``table``; returns the folder.

    Readers find the version before until the new one is whole.  Versions
    before it stay, for readers that still use them.
    """
    folder = os.path.join(table, "versions", uuid.uuid4().hex)
    write(folder)
    record_version(spark, os.path.join(table, "log"), folder)
    return folder


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a ``table`` that ``replace_table`` writes."""
    path = current_version(spark, os.path.join(table, "log"))
    if path is None:
        raise FileNotFoundError(f"{table} has no version yet")
    return spark.read.parquet(path)


def source_signature(spark: SparkSession, source: str | DataFrame) -> str:
    """A short text that changes when a file of the source is added, removed or replaced.

    For a path, the store's own listing says so, without a Spark job.  For a
    table, Spark lists its files; one that was not read from files is known by
    its rows.
    """
    if isinstance(source, str):
        return hashlib.sha256(store.listing(spark, source).encode()).hexdigest()[:32]
    paths = source.inputFiles()
    if paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
        marks = files.select(F.xxhash64("path", "length", "modificationTime").alias("mark"))
    else:
        marks = source.select(F.xxhash64("*").alias("mark"))
    rows, mark, total = marks.agg(F.count("*"), F.bit_xor("mark"), F.sum(F.pmod("mark", F.lit(1 << 20)))).first()
    return f"{rows}-{(mark or 0) & (1 << 64) - 1:016x}-{total or 0}"
