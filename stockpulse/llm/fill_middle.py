"""Reorder documents so that a model learns to fill in a missing middle.

A text is a row of units, each a run of ASCII letters or any other single
character.  One match of a repeated group over the whole text keeps the end of
every repetition, which gives the number of units and the offsets of both cuts
at once.  Most texts are written as prefix, suffix, middle, some as suffix,
prefix, middle, each part after its own sentinel; the rest stay as they are.

Cuts and forms follow from the document's id and a seed, so reruns and
retried tasks agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stockpulse.llm.batches import in_pieces
from stockpulse.sources.tables import read_table

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Percentage of documents that are reordered, and of those that start with the suffix.
REORDERED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

#: The possessive star never gives a unit back, so long texts need no memory for other ways to match.
UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*+")

_FIELDS = (("n", LongType()), ("form", StringType()), ("output", StringType()), ("prefix_chars", LongType()), ("middle_chars", LongType()))


def draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers below 2**32 that follow from the seed and the id; a null id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def reordered(text: str | None, numbers: list[int]) -> tuple[int, str, str, int | None, int | None]:
    """Number of units, form, written text, and the lengths of prefix and middle for one document."""
    text = text or ""
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    first, last, reorder, suffix_first = numbers
    if not text or reorder % 100 >= REORDERED_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", text, None, None
    start, end = (ends[cut - 1] if cut else 0 for cut in sorted((first % (n + 1), last % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if suffix_first % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", start, end - start
    return n, "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", start, end - start


def with_gaps(docs: DataFrame, keep: tuple[str, ...] = ("*",), seed: int = 1) -> DataFrame:
    """Reorder documents with ``doc_id`` and ``text``.

    Returns the struct ``doc`` with the columns ``keep`` and beside it ``n``
    (units), ``form`` (``psm``, ``spm`` or ``plain``), ``output`` (the written
    text) and ``prefix_chars`` and ``middle_chars``, null if plain.  A null
    text counts as empty.  Empty texts and texts that hold a sentinel stay
    plain.  Equal rows are cut alike.
    """
    rows = docs.select(F.struct(*keep).alias("doc"), F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["doc"], *(StructField(*field) for field in _FIELDS)])

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            pairs = zip(batch.column("text").to_pylist(), batch.column("id").to_pylist(), strict=True)
            columns = zip(*(reordered(text, draws(doc_id, seed)) for text, doc_id in pairs), strict=True)
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
            made = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *made], schema.names)

    return rows.mapInArrow(compute, schema)


def restored(output: Column, form: Column) -> Column:
    """The text as it was before it was reordered."""
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, form and part lengths for every document, with digests of the written and of the restored text."""
    rows = with_gaps(read_table(spark, base_dir, "documents"), keep=("doc_id",))
    return rows.select(
        "doc.doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
