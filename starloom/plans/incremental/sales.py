"""Incremental upsert of sales lines by month partition, with incremental refresh of the monthly summary."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import sum_money, sum_units
from starloom.operators.joins import lookup, sized
from starloom.operators.key_filter import KeyBloomFilter, filter_by_keys
from starloom.plans.incremental.messages import get_latest_messages, stage_keyless
from starloom.plans.star.cleaning import CLEAN_SALES_COLUMNS, clean_sales, cleaned_sales
from starloom.schemas import SALES_FEED, Partitioning, Table
from starloom.scratch import checkpoint
from starloom.session import run_concurrently
from starloom.sinks.warehouse import StagedWrite, Warehouse
from starloom.sources.extract import read_table

LINE_KEY = ("sls_ord_num", "sls_prd_key")
SUMMARY_KEY = ("order_month", "sls_prd_key")
_ORDER_MONTH_SQL = "trunc(sls_order_dt, 'month')"

# Each line stores its source message's timestamp and ID, so an older or duplicate message can't overwrite it.
SALES_LINES = Table(
    "sales_lines",
    CLEAN_SALES_COLUMNS
    | {"action": "string", "recorded_at": "timestamp", "msg_id": "bigint"},
    Partitioning("order_month", "date", _ORDER_MONTH_SQL),
)
MONTHLY_SUMMARY = Table(
    "monthly_summary",
    {
        "order_month": "date",
        "sls_prd_key": "string",
        "line_count": "bigint",
        "units": "bigint",
        "revenue": "decimal(38,2)",
        "max_price": "decimal(12,2)",
    },
    Partitioning("order_year", "int", "year(order_month)"),
)


class _SalesChanges(NamedTuple):
    """The lines to upsert (``added``), and the key and date of every inserted or deleted line (``touched``)."""

    added: DataFrame
    touched: DataFrame


def build_monthly_summary(lines: DataFrame) -> DataFrame:
    """Aggregate line count, units, revenue and maximum price by order month and product."""
    return lines.groupBy(
        F.expr(f"{_ORDER_MONTH_SQL} AS order_month"), "sls_prd_key"
    ).agg(
        F.count("*").alias("line_count"),
        sum_units("sls_quantity").alias("units"),
        sum_money("sls_sales").alias("revenue"),
        F.max("sls_price").alias("max_price"),
    )


def initialize_sales_tables(
    warehouse: Warehouse, lines: DataFrame, with_summary: bool = False
) -> None:
    """Initialize the sales table from cleaned lines, and optionally a monthly summary that later merges maintain."""
    initial_df = lines.selectExpr(
        "*",
        "'kept' AS action",
        "timestamp(NULL) AS recorded_at",
        "bigint(NULL) AS msg_id",
    )
    write_tasks = [partial(warehouse.stage, SALES_LINES, initial_df)]
    if with_summary or warehouse.has(MONTHLY_SUMMARY):
        write_tasks.append(
            partial(warehouse.stage, MONTHLY_SUMMARY, build_monthly_summary(lines))
        )
    warehouse.publish(run_concurrently(warehouse.spark, write_tasks))


def merge_sales_feed(warehouse: Warehouse, messages: DataFrame) -> None:
    """Upsert the latest message for each order and product into the sales table.

    Only month partitions with inserted or deleted lines are rewritten. Messages with a null in the key are
    quarantined. If the warehouse has a monthly summary, its affected groups are updated in the same commit.
    """

    def stage_changes() -> list[StagedWrite]:
        snapshot = warehouse.snapshot()
        changes = _compute_changes(snapshot.read(SALES_LINES), messages)
        lines_write = warehouse.stage_upsert(
            SALES_LINES, changes.added, LINE_KEY, changes.touched
        )
        if MONTHLY_SUMMARY.name not in snapshot.tables:
            return [lines_write]
        return [
            lines_write,
            _stage_summary(
                warehouse,
                warehouse.read_staged(SALES_LINES, lines_write),
                changes.touched,
            ),
        ]

    stage_quarantine = partial(stage_keyless, warehouse, SALES_FEED, messages, LINE_KEY)
    merge_writes, quarantine_write = run_concurrently(
        warehouse.spark, [stage_changes, stage_quarantine]
    )
    warehouse.publish([*merge_writes, quarantine_write])


def _compute_changes(existing_df: DataFrame, messages: DataFrame) -> _SalesChanges:
    incoming_df = checkpoint(
        cleaned_sales(get_latest_messages(messages, LINE_KEY)).drop("sent_at")
    )
    incoming_versions = sized(
        incoming_df.selectExpr(*LINE_KEY, "struct(recorded_at, msg_id) AS sent")
    )
    if not incoming_versions.small:
        # Prefilter with a Bloom filter so that only candidate matches are shuffled, not the full history.
        existing_df = KeyBloomFilter(incoming_df.select(*LINE_KEY)).passed(
            existing_df, *LINE_KEY
        )
    matched_df = lookup(existing_df, incoming_versions, LINE_KEY, "inner").selectExpr(
        *LINE_KEY,
        f"{_ORDER_MONTH_SQL} AS sls_order_dt",
        "msg_id IS NULL OR struct(recorded_at, msg_id) < sent AS outdated",
    )
    matched_df = checkpoint(matched_df.distinct())
    upserts_df = checkpoint(
        incoming_df.join(
            matched_df.select(*LINE_KEY, "outdated").distinct(), list(LINE_KEY), "left"
        )
        .filter("outdated IS NOT FALSE")
        .selectExpr(
            "* EXCEPT (outdated)", "IF(outdated, 'replaced', 'inserted') AS action"
        )
    )
    key_and_date_cols = [*LINE_KEY, "sls_order_dt"]
    return _SalesChanges(
        upserts_df,
        upserts_df.select(key_and_date_cols).union(
            matched_df.filter("outdated").select(key_and_date_cols)
        ),
    )


def _stage_summary(
    warehouse: Warehouse, rewritten_months: DataFrame, changed_keys: DataFrame
) -> StagedWrite:
    """Recompute the affected groups from their lines, since a maximum price can't be updated by subtraction."""
    affected_groups = changed_keys.selectExpr(
        f"{_ORDER_MONTH_SQL} AS order_month", "sls_prd_key"
    )
    lines = rewritten_months.selectExpr("*", f"{_ORDER_MONTH_SQL} AS order_month")
    recomputed_df = build_monthly_summary(
        filter_by_keys(lines, affected_groups, "semi")
    )
    return warehouse.stage_upsert(
        MONTHLY_SUMMARY, recomputed_df, SUMMARY_KEY, affected_groups
    )


def sales_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load sales partitioned by order month, merge the change feed, and return every line with its ``action``."""
    warehouse = Warehouse(spark, target)
    if not warehouse.has(SALES_LINES):
        initialize_sales_tables(warehouse, clean_sales(spark, data_dir))
    merge_sales_feed(warehouse, read_table(spark, data_dir, SALES_FEED))
    return warehouse.read(SALES_LINES).drop("recorded_at", "msg_id")


def monthly_summary_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize the monthly sales summary, apply the change feed to it, and return it."""
    warehouse = Warehouse(spark, target)
    if not warehouse.has(SALES_LINES):
        initialize_sales_tables(
            warehouse, clean_sales(spark, data_dir), with_summary=True
        )
    elif not warehouse.has(MONTHLY_SUMMARY):
        warehouse.replace(
            MONTHLY_SUMMARY, build_monthly_summary(warehouse.read(SALES_LINES))
        )
    merge_sales_feed(warehouse, read_table(spark, data_dir, SALES_FEED))
    return warehouse.read(MONTHLY_SUMMARY)
