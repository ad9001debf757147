"""Reading the order-line feed as delivered: Latin-1 CSV files with a header.

Every field is read as text, exactly as written: no whitespace is trimmed and
no type is guessed; the cleaning rules turn text into values later.  Empty
fields and the usual missing-value tokens become NULL.  Quoted fields may hold
commas, doubled quotes and line breaks, so records are parsed across lines
(``multiLine``); a file is then read by one task, and a feed of many extract
files is read in parallel file by file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.names import normalize_names

# Field texts that mean "no value" in delivered files, besides the empty field.
NULL_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A", "#NA",
)

FEED_ENCODING = "ISO-8859-1"


def _csv_reader(spark: SparkSession, encoding: str, multi_line: bool, mode: str = "FAILFAST"):
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .option("mode", mode)
    )


def read_feed_csv(
    spark: SparkSession,
    path: str,
    encoding: str = FEED_ENCODING,
    multi_line: bool = True,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Every record of the CSV files at ``path`` with every column as text.

    Raises ``FileNotFoundError`` with the path when nothing is there.  A
    malformed record fails the read (``mode="FAILFAST"``); ``"PERMISSIVE"``
    keeps it with NULL fields instead.
    """
    try:
        df = _csv_reader(spark, encoding, multi_line, mode).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"no order-line files at {path}") from exc
        raise
    return df.select(
        *[
            F.when(F.col(f"`{c}`").isin("", *null_tokens), F.lit(None).cast("string"))
            .otherwise(F.col(f"`{c}`"))
            .alias(c)
            for c in df.columns
        ]
    )


def header_mapping(spark: SparkSession, path: str, encoding: str = FEED_ENCODING) -> DataFrame:
    """Source-system headers of a CSV file set and their clean snake-case names.

    One row per header in file order: ``position`` (1-based), ``raw_name`` and
    ``clean_name``.  Two headers with the same clean name, or an empty one,
    raise ``ValueError`` naming them.
    """
    raw_names = _csv_reader(spark, encoding, multi_line=True).csv(path).columns
    clean = normalize_names(raw_names)
    rows = [(i + 1, r, c) for i, (r, c) in enumerate(zip(raw_names, clean))]
    return spark.createDataFrame(rows, "position int, raw_name string, clean_name string")


def read_delivery_csv(spark: SparkSession, path: str, encoding: str = FEED_ENCODING) -> DataFrame:
    """A delivered CSV file set with its headers renamed to clean names."""
    df = read_feed_csv(spark, path, encoding)
    return df.toDF(*normalize_names(df.columns))
