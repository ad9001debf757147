"""Data-quality checks for the order-line feed.

Each check is a DataFrame (one row per column checked) so it can be shown,
stored or joined; the ``require_*`` functions are the strict forms that raise.
The checks read the data with one aggregate each; ``validation_metrics``
gathers everything the load needs in a single pass.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse import schema
from stockpulse.functions.text import decimal_text_to_double

log = logging.getLogger(__name__)


def required_columns(
    spark: SparkSession, df: DataFrame, required: Sequence[str] = schema.REQUIRED_COLUMNS
) -> DataFrame:
    """One row per required column: whether the input has a column of exactly that name."""
    present = set(df.columns)
    rows = [(c, c in present) for c in required]
    return spark.createDataFrame(rows, "column_name string, present boolean")


def require_columns(df: DataFrame, required: Sequence[str] = schema.REQUIRED_COLUMNS) -> None:
    """Raise ``ValueError`` naming every required column the input lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def _unpivot(one_row: DataFrame, names: Sequence[str], value: str) -> DataFrame:
    return one_row.unpivot([], list(names), "column_name", value)


def null_profile(
    clean: DataFrame,
    columns: Sequence[str] = schema.REQUIRED_COLUMNS,
    warn_pct: float = schema.NULL_WARNING_PCT,
) -> DataFrame:
    """Percent NULL per column over clean lines, with a level.

    'warning' above ``warn_pct``, 'info' above 0, else 'ok'; the percentage
    is rounded to 2 decimals and NULL when there are no rows.
    """
    total = F.count(F.lit(1))
    aggs = [
        F.round(F.try_divide(F.lit(100.0) * F.count_if(F.col(c).isNull()), total), 2).alias(c) for c in columns
    ]
    pct = _unpivot(clean.agg(*aggs), columns, "null_pct")
    level = (
        F.when(F.col("null_pct") > warn_pct, F.lit("warning"))
        .when(F.col("null_pct") > 0, F.lit("info"))
        .otherwise(F.lit("ok"))
    )
    return pct.select("column_name", F.col("null_pct").cast("double"), level.alias("level"))


def negative_check(clean: DataFrame, columns: Sequence[str] = schema.NON_NEGATIVE_COLUMNS) -> DataFrame:
    """Count values strictly below 0 per column; zero and NULL pass."""
    counts = clean.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in columns])
    return _unpivot(counts, columns, "negative_count").select(
        "column_name", F.col("negative_count").cast("long"), (F.col("negative_count") > 0).alias("failed")
    )


def require_non_negative(report_rows: Sequence, columns: Sequence[str] = schema.NON_NEGATIVE_COLUMNS) -> None:
    """Raise for the first column (in ``columns`` order) that has negative values."""
    counts = {r["column_name"]: r["negative_count"] for r in report_rows}
    for c in columns:
        if counts.get(c, 0):
            raise ValueError(f"negative values in {c}: {counts[c]} rows")


def coerced(raw: Column | str) -> Column:
    """True when raw text is present but is not a plain decimal number."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return c.isNotNull() & decimal_text_to_double(c).isNull()


def coercion_report(raw: DataFrame, columns: Sequence[str] = schema.NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column, present raw values that became NULL when read as numbers."""
    present = [c for c in columns if c in raw.columns]
    counts = raw.agg(*[F.count_if(_as_text_coerced(raw, c)).alias(c) for c in present])
    return _unpivot(counts, present, "coerced_to_null").select(
        "column_name", F.col("coerced_to_null").cast("long")
    )


def _as_text_coerced(raw: DataFrame, name: str) -> Column:
    if isinstance(raw.schema[name].dataType, T.StringType):
        return coerced(name)
    # Typed numbers need no coercion; only NaN and infinity would be lost.
    return F.lit(False)


def duplicate_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows beyond the first per key value, NULL counting as one value.

    Counting distinct ``struct(key)`` keeps a NULL key as a value of its own.
    """
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(F.col(key))).alias("distinct_keys"),
    ).select(
        F.lit(key).alias("key_column"),
        "rows",
        "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("duplicate_rows"),
    )


def dataset_summary(clean: DataFrame) -> DataFrame:
    """Rows, columns, distinct categories, sorted statuses and the exact order-date range."""
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(clean.columns)).cast("int").alias("columns"),
        F.count_distinct("category_name").alias("categories"),
        F.array_join(F.sort_array(F.collect_set("order_status")), ", ").alias("statuses"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
    )


@dataclass(frozen=True)
class ValidationMetrics:
    """Figures of one validation pass over the feed."""

    rows: int
    null_pct: dict[str, float | None]
    negative_counts: dict[str, int]
    coerced_counts: dict[str, int]
    distinct_order_ids: int

    @property
    def duplicate_order_rows(self) -> int:
        return self.rows - self.distinct_order_ids


def _paired(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Clean lines with each numeric column's raw text carried alongside as ``raw__<name>``."""
    from stockpulse.operators.cleaning import clean_lines

    numeric = [c for c in schema.NUMERIC_COLUMNS if c in raw.columns]
    return clean_lines(raw.select("*", *[F.col(c).alias(f"raw__{c}") for c in numeric])), numeric


def _check_aggregates(raw: DataFrame, paired: DataFrame, numeric: list[str]) -> list[Column]:
    required = [c for c in schema.REQUIRED_COLUMNS if c in paired.columns]
    negatives = [c for c in schema.NON_NEGATIVE_COLUMNS if c in paired.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in required]
    aggs += [F.count_if(F.col(c) < 0).alias(f"neg__{c}") for c in negatives]
    # A present raw value whose clean value is NULL was not a number.
    aggs += [
        F.count_if(
            F.col(f"raw__{c}").isNotNull() & F.col(c).isNull()
            if isinstance(raw.schema[c].dataType, T.StringType)
            else F.lit(False)
        ).alias(f"coerced__{c}")
        for c in numeric
    ]
    return aggs


def _metrics(values: dict, distinct_keys: int) -> ValidationMetrics:
    rows = int(values["rows"])
    nulls = {k[len("null__"):]: v for k, v in values.items() if k.startswith("null__")}
    return ValidationMetrics(
        rows=rows,
        null_pct={c: (round(100.0 * n / rows, 2) if rows else None) for c, n in nulls.items()},
        negative_counts={k[len("neg__"):]: int(v) for k, v in values.items() if k.startswith("neg__")},
        coerced_counts={k[len("coerced__"):]: int(v) for k, v in values.items() if k.startswith("coerced__")},
        distinct_order_ids=int(distinct_keys),
    )


def validation_metrics(raw: DataFrame, key: str = "order_id") -> ValidationMetrics:
    """Every figure the load checks, from one aggregate over the source.

    The raw text of each numeric column is carried next to its cleaned value
    in one projection, so nulls, negatives, coercions and repeated keys all
    come from a single scan.
    """
    paired, numeric = _paired(raw)
    aggs = _check_aggregates(raw, paired, numeric) + [F.count_distinct(F.struct(F.col(key))).alias("distinct_keys")]
    row = paired.agg(*aggs).first().asDict()
    return _metrics(row, row.pop("distinct_keys"))


def observed_clean_lines(raw: DataFrame) -> tuple[DataFrame, Observation]:
    """Clean lines with the load's checks attached as an ``Observation``.

    The checks (rows, nulls, negatives, coercions) are computed by the same
    pass that writes the clean lines; read them with ``observed_metrics``
    after that action.
    """
    from stockpulse.operators.cleaning import clean_order_lines

    paired, numeric = _paired(raw)
    observation = Observation("feed_checks")
    observed = paired.observe(observation, *_check_aggregates(raw, paired, numeric))
    fact = clean_order_lines(raw).columns
    return observed.select(*fact), observation


def observed_metrics(observation: Observation, staged: DataFrame, key: str = "order_id") -> ValidationMetrics:
    """Metrics of an observed load, with distinct keys counted on the staged rows."""
    distinct = staged.agg(F.count_distinct(F.struct(F.col(key)))).first()[0]
    return _metrics(dict(observation.get), distinct)


def log_validation(metrics: ValidationMetrics, warn_pct: float = schema.NULL_WARNING_PCT) -> None:
    """Log null shares (warning above ``warn_pct``), coercions and repeated ids."""
    for c, pct in metrics.null_pct.items():
        if pct is not None and pct > warn_pct:
            log.warning("%s is %.2f%% NULL", c, pct)
        elif pct:
            log.info("%s is %.2f%% NULL", c, pct)
    for c, n in metrics.coerced_counts.items():
        if n:
            log.info("%s: %d values could not be read as numbers and are NULL", c, n)
    if metrics.duplicate_order_rows:
        log.warning("%d rows repeat an order id (kept)", metrics.duplicate_order_rows)


def load_reconciliation(spark: SparkSession, source_rows: int, stored: DataFrame) -> DataFrame:
    """Stored row count against the source count, and stored NULL quantities."""
    counts = stored.agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_if(F.col("order_item_quantity").isNull()).alias("null_quantity_rows"),
    )
    return counts.select(
        F.lit(int(source_rows)).cast("long").alias("source_rows"),
        "stored_rows",
        (F.col("stored_rows") == F.lit(int(source_rows))).alias("match"),
        "null_quantity_rows",
    )
