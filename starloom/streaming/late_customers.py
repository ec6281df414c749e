"""Match sales of unknown customers to late-arriving customer records within an event-time window."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import to_microseconds
from starloom.operators.asof import join_first_event_within
from starloom.operators.joins import lookup, sized
from starloom.operators.ranking import first_per_key
from starloom.schemas import CUSTOMER_FEED, SALES_FEED, Table
from starloom.scratch import checkpoint
from starloom.session import run_concurrently
from starloom.sinks.warehouse import Snapshot, StagedWrite, Warehouse
from starloom.sources.extract import read_extract
from starloom.streaming.runner import (
    partition_by_week,
    start_idempotent_stream,
    read_feed,
    utc_date_sql,
)

# How long before or after a sale its customer record may be entered. Must be a whole number of days.
MATCH_WINDOW = timedelta(days=1)

_SALE_COLUMNS = {
    "msg_id": "bigint",
    "sls_ord_num": "string",
    "sls_cust_id": "bigint",
    "recorded_at": "timestamp",
}
_RECORDED_DATE_SQL = utc_date_sql("recorded_at")
_WEEKLY_PARTITIONING = partition_by_week(_RECORDED_DATE_SQL)
# Unmatched sales are stored too, and are updated if the customer record arrives later.
HELD_SALES = Table(
    "held_sales",
    _SALE_COLUMNS
    | {"cust_msg_id": "bigint", "cst_key": "string", "sale_first": "boolean"},
    _WEEKLY_PARTITIONING,
)
NEW_CUSTOMERS = Table(
    "new_customer_messages",
    {
        "msg_id": "bigint",
        "cst_key": "string",
        "sls_cust_id": "bigint",
        "recorded_at": "timestamp",
    },
    _WEEKLY_PARTITIONING,
)


def match_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join each sale to its customer's earliest message within ``MATCH_WINDOW``."""
    window_micros = to_microseconds(MATCH_WINDOW)
    events = first_per_key(
        customers, ["sls_cust_id", "recorded_at"], ["msg_id"]
    ).selectExpr(
        "sls_cust_id",
        "unix_micros(recorded_at) AS entered",
        "msg_id AS cust_msg_id",
        "cst_key",
    )
    sales = sales.selectExpr(
        *_SALE_COLUMNS, f"unix_micros(recorded_at) - {window_micros} AS earliest"
    )
    return join_first_event_within(
        sales,
        events,
        "sls_cust_id",
        start="earliest",
        at="entered",
        span=2 * window_micros,
    ).selectExpr(
        *_SALE_COLUMNS,
        "cust_msg_id",
        "cst_key",
        "unix_micros(recorded_at) < entered AS sale_first",
    )


def _get_dates_in_match_window(dates: Iterable[date]) -> list[date]:
    return sorted(
        {
            day + timedelta(offset)
            for day in dates
            for offset in range(-MATCH_WINDOW.days, MATCH_WINDOW.days + 1)
        }
    )


def _read_by_recorded_date(
    snapshot: Snapshot, table: Table, dates: list[date]
) -> DataFrame:
    week_starts = {day - timedelta(day.weekday()) for day in dates}
    return snapshot.read(table, week_starts).filter(
        F.expr(_RECORDED_DATE_SQL).isin([str(day) for day in dates])
    )


def start_late_customer_match(
    warehouse: Warehouse,
    sales: DataFrame,
    customers: DataFrame,
    known_customers: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert ``HELD_SALES`` from the sales and customer ``read_feed`` streams, regardless of arrival order."""
    known_ids = sized(known_customers.select("cst_id"))
    customers = customers.withColumnRenamed("cst_id", "sls_cust_id")
    messages = sales.selectExpr(*_SALE_COLUMNS, "true AS is_sale").unionByName(
        customers.selectExpr(*NEW_CUSTOMERS.columns, "false AS is_sale"),
        allowMissingColumns=True,
    )

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        unknown_df = checkpoint(
            lookup(batch_df, known_ids, {"sls_cust_id": "cst_id"}, "anti")
        )
        sales_to_match = unknown_df.filter("is_sale").select(*_SALE_COLUMNS)
        candidates = new_customers = unknown_df.filter("NOT is_sale").select(
            *NEW_CUSTOMERS.columns
        )
        snapshot = warehouse.snapshot()
        if HELD_SALES.name in snapshot.tables:
            # Affected sales lie within one match window of this batch, and their candidates within one window of them.
            sale_dates = _get_dates_in_match_window(
                row[0]
                for row in unknown_df.selectExpr(_RECORDED_DATE_SQL)
                .distinct()
                .collect()
            )
            held_sales = _read_by_recorded_date(
                snapshot, HELD_SALES, sale_dates
            ).select(*_SALE_COLUMNS)
            sales_to_match = sales_to_match.unionByName(
                lookup(
                    held_sales,
                    new_customers.select("sls_cust_id"),
                    "sls_cust_id",
                    "semi",
                )
            )
            candidates = new_customers.unionByName(
                _read_by_recorded_date(
                    snapshot, NEW_CUSTOMERS, _get_dates_in_match_window(sale_dates)
                )
            )
        tasks = [
            partial(
                warehouse.stage_upsert,
                HELD_SALES,
                match_sales(sales_to_match, candidates),
                ["msg_id"],
            ),
            partial(warehouse.stage_append, NEW_CUSTOMERS, new_customers),
        ]
        return run_concurrently(warehouse.spark, tasks)

    return start_idempotent_stream(
        warehouse,
        HELD_SALES.name,
        messages.filter("sls_cust_id IS NOT NULL"),
        stage_batch,
        trigger_interval,
    )


def stream_late_customer_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream both feeds and return each sale of an unknown customer with its match, or nulls if unmatched."""
    warehouse = Warehouse(spark, target)
    feeds = [read_feed(spark, data_dir, feed) for feed in (SALES_FEED, CUSTOMER_FEED)]
    start_late_customer_match(
        warehouse, *feeds, read_extract(spark, data_dir).customers
    ).awaitTermination()
    return warehouse.read(HELD_SALES).drop("recorded_at")
