"""Small files in whatever store Spark reads, handled from Spark's driver without a job."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path in it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _at(spark, path)
    return files.exists(place)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file at once: readers see all of it or nothing."""
    files, place = _at(spark, path)
    draft = _at(spark, f"{path}.{uuid.uuid4().hex}.tmp")[1]
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not files.rename(draft, place):
        raise RuntimeError(f"{path} could not be written")


def read_text(spark: SparkSession, path: str) -> str:
    files, place = _at(spark, path)
    stream = files.open(place)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def delete_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling run made itself."""
    files, place = _at(spark, folder)
    files.delete(place, True)


def names(spark: SparkSession, folder: str, ending: str) -> list[str]:
    """The sorted names in ``folder`` with this ending; none if there is no such folder."""
    files, place = _at(spark, folder)
    if not files.exists(place):
        return []
    return sorted(name for f in files.listStatus(place) if (name := f.getPath().getName()).endswith(ending))


def listing(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of all files under ``path`` as one text."""
    files, place = _at(spark, path)
    found, folders = [], [place]
    while folders:
        entries = files.listStatus(folders.pop())
        text = spark._jvm.scala.runtime.ScalaRunTime.stringOf(entries)  # one call for all entries
        found.append(re.sub(r"access_time=\d+", "", text))
        if "isDirectory=true" in text:
            folders += [entry.getPath() for entry in entries if entry.isDirectory()]
    return "\n".join(found)
