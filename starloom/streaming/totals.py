"""Streaming aggregations: hourly sales, sliding-window data quality metrics and daily branch sales."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import compact_date, to_microseconds
from starloom.functions.money import sum_money, sum_units
from starloom.operators.joins import lookup, sized
from starloom.plans.ingest.staging import (
    DELIVERY_PARTITIONING,
    QUARANTINE,
    get_accepted_records,
    get_rejected_records,
)
from starloom.plans.star.dimensions import product_attributes
from starloom.plans.star.facts import sales_lines
from starloom.schemas import DELIVERED_FILES, SALES, SALES_FEED, Table
from starloom.scratch import checkpoint
from starloom.session import run_concurrently
from starloom.sinks.warehouse import StagedWrite, Warehouse, collect_partition_values
from starloom.sources.deliveries import parse_files
from starloom.sources.extract import read_extract
from starloom.streaming.runner import (
    partition_by_week,
    start_idempotent_stream,
    read_feed,
    read_stream,
    stage_totals,
    utc_date_sql,
    utc_hour_sql,
)

_MEASURE_COLUMNS = {
    "line_count": "bigint",
    "units": "bigint",
    "revenue": "decimal(38,2)",
}
QUALITY_METRICS = ("bad_prices", "bad_dates", "unknown_customers")

HOURLY_SALES = Table(
    "hourly_sales",
    {"sale_date": "date", "sale_hour": "int", "category": "string", **_MEASURE_COLUMNS},
    partition_by_week("sale_date"),
)
LATE_MESSAGES = Table("late_sales_messages", SALES_FEED.columns)
QUALITY_WINDOWS = Table(
    "quality_windows",
    {
        "window_date": "date",
        "window_hour": "int",
        "line_count": "bigint",
        **dict.fromkeys(QUALITY_METRICS, "bigint"),
    },
)
DAILY_BRANCH_SALES = Table(
    "daily_branch_sales",
    {"order_date": "date", "deliveries": "bigint", **_MEASURE_COLUMNS},
)
# Tracks which deliveries have already been counted for each order date.
PROCESSED_DELIVERIES = Table(
    "counted_deliveries",
    {"order_date": "date", "delivery_id": "bigint"},
    DELIVERY_PARTITIONING,
)


def _aggregate_measures(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        sum_units("quantity").alias("units"),
        sum_money("sales").alias("revenue"),
    )


def start_hourly_sales(
    warehouse: Warehouse,
    messages: DataFrame,
    products: DataFrame,
    allowed_lateness: timedelta = timedelta(hours=2),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate ``read_feed`` messages by the UTC hour of ``recorded_at`` and by category.

    A message sent more than ``allowed_lateness`` after it was recorded goes to ``LATE_MESSAGES`` instead. Lateness
    depends only on the message itself, so the totals are independent of micro-batch boundaries.
    """
    categories = sized(products.select("product_number", "category"))
    is_late = F.expr(
        f"unix_micros(sent_at) - unix_micros(recorded_at) > {to_microseconds(allowed_lateness)}"
    )
    keys = ("sale_date", "sale_hour", "category")

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        lines = sales_lines(batch_df.filter(~is_late)).selectExpr(
            "*",
            f"{utc_date_sql('recorded_at')} AS sale_date",
            f"{utc_hour_sql('recorded_at')} AS sale_hour",
        )
        totals = _aggregate_measures(
            lookup(lines, categories, "product_number", nulls_match=True), *keys
        )
        return run_concurrently(
            warehouse.spark,
            [
                partial(stage_totals, warehouse, HOURLY_SALES, totals, keys),
                partial(
                    warehouse.stage_append, LATE_MESSAGES, batch_df.filter(is_late)
                ),
            ],
        )

    return start_idempotent_stream(
        warehouse, HOURLY_SALES.name, messages, stage_batch, trigger_interval
    )


def start_quality_monitor(
    warehouse: Warehouse,
    messages: DataFrame,
    customer_records: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count ``read_feed`` messages and their data quality failures in six-hour windows that slide hourly."""
    known_ids = sized(
        customer_records.select("cst_id")
        .distinct()
        .selectExpr("cst_id", "true AS known")
    )
    flagged_messages = messages.select(
        "recorded_at",
        "sls_cust_id",
        F.expr("(sls_price > 0) IS NOT TRUE AS bad_price"),
        F.isnull(compact_date("sls_order_dt")).alias("bad_date"),
    )

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        # Pre-aggregate by hour, so only the hourly counts are expanded into the six overlapping windows.
        hourly_counts = (
            lookup(batch_df, known_ids, {"sls_cust_id": "cst_id"})
            .groupBy(F.window("recorded_at", "1 hour").start.alias("hour"))
            .agg(
                F.expr("count(*) AS line_count"),
                F.expr("count_if(bad_price) AS bad_prices"),
                F.expr("count_if(bad_date) AS bad_dates"),
                F.expr("count_if(known IS NULL) AS unknown_customers"),
            )
        )
        window_counts = (
            hourly_counts.groupBy(
                F.window("hour", "6 hours", "1 hour").start.alias("start")
            )
            .agg(
                *[F.sum(name).alias(name) for name in ("line_count", *QUALITY_METRICS)]
            )
            .selectExpr(
                f"{utc_date_sql('start')} AS window_date",
                f"{utc_hour_sql('start')} AS window_hour",
                "* EXCEPT (start)",
            )
        )
        return [
            stage_totals(
                warehouse,
                QUALITY_WINDOWS,
                window_counts,
                ["window_date", "window_hour"],
            )
        ]

    return start_idempotent_stream(
        warehouse, QUALITY_WINDOWS.name, flagged_messages, stage_batch, trigger_interval
    )


def get_quality_alerts(warehouse: Warehouse, threshold_percent: int = 10) -> DataFrame:
    """Return the stored quality windows, with ``alert`` set where any failure rate exceeds ``threshold_percent``."""
    alert_expr = f"greatest({', '.join(QUALITY_METRICS)}) * 100 > line_count * {threshold_percent} AS alert"
    return warehouse.read(QUALITY_WINDOWS).selectExpr("*", alert_expr)


def start_file_ingest(
    warehouse: Warehouse, files: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Add the valid records of each incoming sales file to the daily totals, and quarantine the rest."""
    delivery_keys = list(PROCESSED_DELIVERIES.columns)

    def stage_daily_totals(parsed_df: DataFrame) -> list[StagedWrite]:
        processed_df = warehouse.read(
            PROCESSED_DELIVERIES,
            collect_partition_values(parsed_df, PROCESSED_DELIVERIES),
        )
        delivery_totals = _aggregate_measures(
            sales_lines(get_accepted_records(parsed_df, SALES)), *delivery_keys
        )
        delivery_totals = checkpoint(
            lookup(
                delivery_totals,
                processed_df.selectExpr("*", "true AS counted"),
                delivery_keys,
                nulls_match=True,
            )
        )
        daily_totals = delivery_totals.groupBy("order_date").agg(
            F.expr("count_if(counted IS NULL) AS deliveries"),
            *[F.sum(name).alias(name) for name in _MEASURE_COLUMNS],
        )
        return [
            stage_totals(warehouse, DAILY_BRANCH_SALES, daily_totals, ["order_date"]),
            warehouse.stage_append(
                PROCESSED_DELIVERIES,
                delivery_totals.filter("counted IS NULL").select(delivery_keys),
            ),
        ]

    def stage_batch(parsed_df: DataFrame) -> list[StagedWrite]:
        tasks = [
            partial(stage_daily_totals, parsed_df),
            partial(
                warehouse.stage_append,
                QUARANTINE,
                get_rejected_records(parsed_df, SALES),
            ),
        ]
        daily_writes, quarantine_write = run_concurrently(warehouse.spark, tasks)
        return [*daily_writes, quarantine_write]

    return start_idempotent_stream(
        warehouse,
        DAILY_BRANCH_SALES.name,
        parse_files(files, [SALES]),
        stage_batch,
        trigger_interval,
    )


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the sales feed into totals per hour and category, excluding late messages."""
    warehouse = Warehouse(spark, target)
    products = product_attributes(read_extract(spark, data_dir))
    start_hourly_sales(
        warehouse, read_feed(spark, data_dir, SALES_FEED), products
    ).awaitTermination()
    return warehouse.read(HOURLY_SALES)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Monitor the sales feed for spikes in invalid prices, invalid dates and unknown customers."""
    warehouse = Warehouse(spark, target)
    customers = read_extract(spark, data_dir).customers
    start_quality_monitor(
        warehouse, read_feed(spark, data_dir, SALES_FEED), customers
    ).awaitTermination()
    return get_quality_alerts(warehouse)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the delivered files into daily sales totals, processing each file exactly once."""
    warehouse = Warehouse(spark, target)
    start_file_ingest(
        warehouse, read_stream(spark, data_dir, DELIVERED_FILES)
    ).awaitTermination()
    return warehouse.read(DAILY_BRANCH_SALES)
