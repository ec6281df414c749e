"""Sessionize order lines by entry time. The table and column names refer to a session as a "burst"."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import to_microseconds
from starloom.functions.money import line_amount, sum_money
from starloom.operators.joins import lookup
from starloom.schemas import SALES_FEED, Table
from starloom.scratch import checkpoint
from starloom.session import run_concurrently
from starloom.sinks.warehouse import StagedWrite, Warehouse
from starloom.streaming.runner import (
    partition_by_week,
    start_idempotent_stream,
    read_feed,
    utc_date_sql,
)

# An inactivity gap longer than this ends a session.
SESSION_GAP_MICROS = to_microseconds(timedelta(minutes=30))

_SESSION_COLUMNS = {
    "sls_ord_num": "string",
    "first_at": "timestamp",
    "last_at": "timestamp",
}
_TOTAL_COLUMNS = {
    "first_msg_id": "bigint",
    "line_count": "bigint",
    "revenue": "decimal(38,2)",
}
ORDER_SESSIONS = Table(
    "order_bursts",
    _SESSION_COLUMNS | _TOTAL_COLUMNS | {"products": "bigint"},
    partition_by_week(utc_date_sql("last_at")),
)
# One row per session and product, so distinct products can be recounted when a late message merges two sessions.
ORDER_SESSION_PARTS = Table(
    "order_burst_parts",
    _SESSION_COLUMNS | _TOTAL_COLUMNS | {"sls_prd_key": "string"},
    ORDER_SESSIONS.partitioning,
)


def _build_aggregations() -> list:
    return [
        F.expr("min(first_msg_id) AS first_msg_id"),
        F.expr("sum(line_count) AS line_count"),
        sum_money("revenue").alias("revenue"),
    ]


def merge_session_parts(parts: DataFrame) -> DataFrame:
    """Merge an order's intervals that are at most ``SESSION_GAP_MICROS`` apart, into one row per session and product.

    Intervals that start in the same time bucket of that length always merge. Only the buckets need sorting, so
    the size of an order's window partition is bounded by its duration rather than its line count.
    """
    parts = parts.selectExpr(
        "*",
        f"unix_micros(first_at) - pmod(unix_micros(first_at), {SESSION_GAP_MICROS}) AS slot",
    )
    window_spec = "PARTITION BY sls_ord_num ORDER BY slot"
    previous_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    session_bounds = (
        parts.groupBy("sls_ord_num", "slot")
        .agg(F.expr("min(first_at) AS first_at"), F.expr("max(last_at) AS last_at"))
        .selectExpr(
            "*",
            f"unix_micros(first_at) - unix_micros({previous_end}) > {SESSION_GAP_MICROS} AS after_quiet",
        )
        .selectExpr("*", f"count_if(after_quiet) OVER ({window_spec}) AS burst")
        .selectExpr(
            "sls_ord_num",
            "slot",
            "min(first_at) OVER (PARTITION BY sls_ord_num, burst) AS first_at",
            "max(last_at) OVER (PARTITION BY sls_ord_num, burst) AS last_at",
        )
    )
    sessionized_parts = lookup(
        parts.drop("first_at", "last_at"),
        session_bounds,
        ["sls_ord_num", "slot"],
        "inner",
    )
    return sessionized_parts.groupBy(*_SESSION_COLUMNS, "sls_prd_key").agg(
        *_build_aggregations()
    )


def _read_affected_sessions(warehouse: Warehouse, new_lines: DataFrame) -> DataFrame:
    """Read the stored session parts for the orders in ``new_lines``, pruning partitions too old to merge with them."""
    snapshot = warehouse.snapshot()
    if not snapshot.folders(ORDER_SESSION_PARTS):
        return snapshot.read(ORDER_SESSION_PARTS)
    min_partition = partition_by_week(
        utc_date_sql(
            f"timestamp_micros(unix_micros(min(first_at)) - {SESSION_GAP_MICROS})"
        )
    )
    recent_parts = snapshot.scan(ORDER_SESSION_PARTS).filter(
        F.col(min_partition.column)
        >= new_lines.selectExpr(min_partition.sql).first()[0]
    )
    return checkpoint(
        lookup(
            recent_parts.drop(min_partition.column),
            new_lines.select("sls_ord_num"),
            "sls_ord_num",
            "semi",
        )
    )


def start_order_assembly(
    warehouse: Warehouse, messages: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert ``ORDER_SESSIONS`` from a ``read_feed`` stream. A late message may extend or merge sessions."""
    lines = (
        messages.filter("sls_ord_num IS NOT NULL")
        .withColumn("revenue", line_amount("sls_quantity", "sls_price"))
        .selectExpr(
            "sls_ord_num",
            "recorded_at AS first_at",
            "recorded_at AS last_at",
            "msg_id AS first_msg_id",
            "1L AS line_count",
            "revenue",
            "sls_prd_key",
        )
    )

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        affected_parts = _read_affected_sessions(warehouse, batch_df)
        parts = checkpoint(merge_session_parts(batch_df.unionByName(affected_parts)))
        sessions = parts.groupBy(*_SESSION_COLUMNS).agg(
            *_build_aggregations(), F.count("sls_prd_key").alias("products")
        )
        tasks = [
            partial(
                warehouse.stage_upsert,
                table,
                df,
                list(_SESSION_COLUMNS),
                affected_parts,
            )
            for table, df in {
                ORDER_SESSION_PARTS: parts,
                ORDER_SESSIONS: sessions,
            }.items()
        ]
        return run_concurrently(warehouse.spark, tasks)

    return start_idempotent_stream(
        warehouse, ORDER_SESSIONS.name, lines, stage_batch, trigger_interval
    )


def order_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the stored order sessions, each with its duration in whole seconds."""
    return warehouse.read(ORDER_SESSIONS).selectExpr(
        "sls_ord_num",
        "first_msg_id",
        "line_count",
        "products",
        "revenue",
        "(unix_micros(last_at) - unix_micros(first_at)) DIV 1000000 AS span_seconds",
    )


def stream_order_assembly(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize the sales feed by order, using a 30-minute inactivity gap."""
    warehouse = Warehouse(spark, target)
    start_order_assembly(
        warehouse, read_feed(spark, data_dir, SALES_FEED)
    ).awaitTermination()
    return order_bursts(warehouse)
