"""Streaming loads of the sales fact table and the latest customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.star import rules
from starloom.plans.star.cleaning import (
    CLEAN_CUSTOMER_COLUMNS,
    drop_null_customer_ids,
    get_latest_records,
)
from starloom.plans.star.facts import (
    ORPHAN_METRICS,
    KeyResolver,
    build_dimensions,
    sales_lines,
    warn_on_orphans,
)
from starloom.schemas import (
    BUILT_SALES,
    CUSTOMER_FEED,
    CUSTOMERS,
    SALES_FEED,
    Table,
    partition_by_id_range,
)
from starloom.scratch import observe_metrics
from starloom.sinks.warehouse import StagedWrite, Warehouse, collect_partition_values
from starloom.sources.extract import read_extract
from starloom.streaming.runner import start_idempotent_stream, read_feed, read_stream

STREAMED_SALES = Table("streamed_sales", {"msg_id": "bigint", **BUILT_SALES.columns})

# The raw record is stored because its values are the tie-breakers against records that arrive later.
_RAW_RECORD_DDL = ",".join(
    f"{name}:{dtype}" for name, dtype in CUSTOMERS.columns.items()
)
LATEST_CUSTOMERS = Table(
    "latest_customers",
    CLEAN_CUSTOMER_COLUMNS | {"raw": f"struct<{_RAW_RECORD_DDL}>"},
    partition_by_id_range("cst_id"),
)


def start_fact_load(
    warehouse: Warehouse,
    messages: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean each ``read_feed`` message, resolve its dimension keys and append it to the fact table."""
    key_resolver = KeyResolver(customers, products)

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        fact_df, orphan_metrics = observe_metrics(
            key_resolver.resolve_batch(batch_df).select(*STREAMED_SALES.columns),
            **ORPHAN_METRICS,
        )
        staged_write = warehouse.stage_append(STREAMED_SALES, fact_df)
        warn_on_orphans(orphan_metrics.get)
        return [staged_write]

    lines = sales_lines(messages.drop("recorded_at", "sent_at"))
    return start_idempotent_stream(
        warehouse, STREAMED_SALES.name, lines, stage_batch, trigger_interval
    )


def _latest(records: DataFrame) -> DataFrame:
    return get_latest_records(records).withColumns(
        {"raw": F.struct(*CUSTOMERS.columns), **rules.customer_rules()}
    )


def initialize_latest_customers(warehouse: Warehouse, records: DataFrame) -> None:
    """Initialize ``LATEST_CUSTOMERS`` from the customer records of an extract."""
    warehouse.publish([warehouse.stage(LATEST_CUSTOMERS, _latest(records))])


def start_customer_upserts(
    warehouse: Warehouse, messages: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each customer, using the same deduplication rule as batch cleaning.

    A duplicate or older record never changes the stored one, so redelivered and out-of-order messages need no state.
    """

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        affected_partitions = collect_partition_values(batch_df, LATEST_CUSTOMERS)
        candidates = (
            warehouse.read(LATEST_CUSTOMERS, affected_partitions)
            .select("raw.*")
            .unionByName(batch_df)
        )
        return [
            warehouse.stage(
                LATEST_CUSTOMERS, _latest(candidates), replaces=affected_partitions
            )
        ]

    records = drop_null_customer_ids(messages).select(*CUSTOMERS.columns)
    return start_idempotent_stream(
        warehouse, LATEST_CUSTOMERS.name, records, stage_batch, trigger_interval
    )


def stream_fact_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the sales feed into a fact table with exactly-once semantics, and return the table."""
    warehouse = Warehouse(spark, target)
    dimensions = build_dimensions(read_extract(spark, data_dir))
    start_fact_load(
        warehouse, read_feed(spark, data_dir, SALES_FEED), *dimensions
    ).awaitTermination()
    return warehouse.read(STREAMED_SALES)


def stream_customer_latest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the customer feed into the extracted customers, and return the latest record for each customer."""
    warehouse = Warehouse(spark, target)
    if not warehouse.has(LATEST_CUSTOMERS):
        initialize_latest_customers(warehouse, read_extract(spark, data_dir).customers)
    start_customer_upserts(
        warehouse, read_stream(spark, data_dir, CUSTOMER_FEED)
    ).awaitTermination()
    return warehouse.read(LATEST_CUSTOMERS).drop("raw")
