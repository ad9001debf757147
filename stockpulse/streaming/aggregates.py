"""Streaming planning tables kept current as order lines arrive.

Each job keeps a keyed aggregate as streaming state and, after every
micro-batch, writes a new version of its result table from the complete state,
which ``stockpulse.sources.versions.read_current`` reads.  A batch that stops
halfway leaves the version before it in place.  No
watermark is set: a line that arrives months after its order day still
updates its day.  The state stays small because its keys are bounded by
categories (or modes) times calendar days, not by lines.

Writing a table from the complete state is idempotent, so when a batch is
replayed after a failure its result is written again unchanged; the
checkpoint keeps the files taken and the state, so restarts never count a
line twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockpulse.operators import demand, reliability
from stockpulse.operators import policy as policy_ops
from stockpulse.operators.cleaning import clean_order_lines
from stockpulse.sources import store
from stockpulse.sources.versions import replace_table
from stockpulse.streaming.feed import AVAILABLE_NOW

#: Versions of its result that a running stream keeps, so that readers can finish with one that was replaced.
KEPT_VERSIONS = 5


def _rewrite_each_batch(
    state: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    table_path: str,
    checkpoint_path: str,
    trigger: dict | None,
) -> StreamingQuery:
    written: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        written.append(replace_table(batch.sparkSession, table_path, finish(batch).write.parquet))
        if len(written) > KEPT_VERSIONS:
            store.delete_own(batch.sparkSession, written.pop(0))

    return (
        state.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def daily_demand_state(raw_stream: DataFrame) -> DataFrame:
    """Units per (category, order day) over valid lines, as streaming state."""
    lines = clean_order_lines(raw_stream)
    valid = lines.where(
        demand.valid_status("order_status")
        & F.col("category_name").isNotNull()
        & F.col("order_date").isNotNull()
    )
    return valid.groupBy("category_name", F.col("order_date").alias("ds")).agg(
        F.sum("order_item_quantity").alias("y")
    )


def start_daily_demand(raw_stream: DataFrame, table_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Keep the daily demand table current; days whose units are not above 0 are left out."""
    return _rewrite_each_batch(
        daily_demand_state(raw_stream), lambda b: b.where(F.col("y") > 0), table_path, checkpoint_path, trigger
    )


def start_reliability(raw_stream: DataFrame, table_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Keep late counts and rates per named shipping mode current over completed lines."""
    state = reliability.late_counts(clean_order_lines(raw_stream))
    return _rewrite_each_batch(state, reliability.late_rate_from_counts, table_path, checkpoint_path, trigger)


def start_inventory_policy(raw_stream: DataFrame, table_path: str, checkpoint_path: str, trigger=None) -> StreamingQuery:
    """Keep the reorder policy current.

    The state is the policy's mergeable parts per (category, day); a late
    line changes its own day's part.  After each batch the parts are pooled
    into the policy and written as a new version.
    """
    inputs = policy_ops.policy_input(clean_order_lines(raw_stream))
    parts = policy_ops.policy_day_parts(inputs)
    return _rewrite_each_batch(parts, _policy_from_parts, table_path, checkpoint_path, trigger)


def _policy_from_parts(parts: DataFrame) -> DataFrame:
    return policy_ops.apply_policy(policy_ops.pool_policy_parts(parts))
