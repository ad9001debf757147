"""File sinks for published planning tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse import schema


# Settings under which any category name reads back as written: quotes are
# doubled, an empty name is not NULL, and spaces and line breaks stay.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}
_WRITE_OPTIONS = CSV_OPTIONS | {"emptyValue": '""'}


def policy_text(policy: DataFrame) -> DataFrame:
    """The eight policy columns in file order, numbers as text with two decimals.

    A decimal cast rounds half up on the decimal value, so 246.4 is written
    ``246.40``; a value exactly halfway between two printable values may
    print either way.
    """
    cols = [F.col("category_name")]
    for c in schema.POLICY_COLUMNS[1:]:
        cols.append(F.col(c).cast("decimal(38,2)").cast("string").alias(c))
    return policy.select(*cols)


def write_policy_csv(policy: DataFrame, path: str) -> None:
    """Write the policy as one CSV file set with a header, ROP descending then
    category ascending; a rerun replaces it.

    ``orderBy`` range-partitions the rows, so the part files read in name
    order give the rows in that order.
    """
    ordered = policy.orderBy(F.col("rop").desc(), F.col("category_name").asc())
    policy_text(ordered).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_policy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written policy file back, every column as text."""
    text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in schema.POLICY_COLUMNS])
    return spark.read.options(**CSV_OPTIONS).schema(text_schema).csv(path)


# Display labels of the policy view's export, by policy column; std_lead_time
# keeps its name.
POLICY_VIEW_LABELS = {
    "category_name": "Category",
    "avg_daily_demand": "Avg Daily Demand",
    "std_daily_demand": "σ Daily Demand",
    "avg_lead_time": "Avg Lead Time (days)",
    "safety_stock": "Safety Stock",
    "cycle_stock": "Cycle Stock",
    "rop": "ROP",
}


def write_policy_view_csv(view: DataFrame, path: str) -> None:
    """Write a policy view (a searched and ranked policy) as a UTF-8 CSV with display labels.

    The eight policy columns are written in view order (by ``rank`` when the
    view has one), unrounded, with the labels of ``POLICY_VIEW_LABELS``.
    """
    ordered = view.orderBy("rank") if "rank" in view.columns else view
    labelled = ordered.select(*[F.col(c).alias(POLICY_VIEW_LABELS.get(c, c)) for c in schema.POLICY_COLUMNS])
    labelled.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_policy_file(spark: SparkSession, path: str) -> DataFrame:
    """A published policy CSV as numbers; an absent file gives an empty policy.

    Older files without ``std_lead_time`` read it as 0.
    """
    from pyspark.errors import AnalysisException

    numbers = [c for c in schema.POLICY_COLUMNS[1:]]
    try:
        raw = spark.read.options(**CSV_OPTIONS).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        empty = "category_name string, " + ", ".join(f"{c} double" for c in numbers)
        return spark.createDataFrame([], empty)
    cols = [F.col("category_name")]
    for c in numbers:
        if c in raw.columns:
            value = F.col(c).cast("double")
            cols.append((F.coalesce(value, F.lit(0.0)) if c == "std_lead_time" else value).alias(c))
        else:
            cols.append(F.lit(0.0).alias(c))
    return raw.select(*cols)
