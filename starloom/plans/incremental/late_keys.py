"""Backfill customer keys on stored sales when the customer record arrives late."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import lookup
from starloom.operators.ordering import continue_row_numbers, add_row_numbers
from starloom.plans.star.cleaning import CLEAN_SALES_COLUMNS, clean_sales
from starloom.schemas import CUSTOMER_FEED, CUSTOMERS, Partitioning, Table
from starloom.sinks.warehouse import Warehouse
from starloom.sources.extract import read_table

CUSTOMER_KEYS = Table("customer_keys", {"customer_key": "bigint", "cst_id": "bigint"})
# ``key_state`` is 'on_time', 'late' or 'pending'. A backfill reads and rewrites only the pending lines.
KEYED_SALES = Table(
    "keyed_sales",
    CLEAN_SALES_COLUMNS | {"customer_key": "bigint", "key_state": "string"},
    Partitioning("key_state", "string", "key_state", few_values=True),
)


def _distinct_customer_ids(records: DataFrame) -> DataFrame:
    return records.select("cst_id").dropna().distinct()


def _attach_customer_keys(
    lines: DataFrame, customer_keys: DataFrame, matched_state: str
) -> DataFrame:
    joined = lookup(lines, customer_keys, {"sls_cust_id": "cst_id"})
    return joined.selectExpr(
        "*", f"IF(customer_key IS NULL, 'pending', '{matched_state}') AS key_state"
    )


def store_keyed_sales(
    warehouse: Warehouse, records: DataFrame, lines: DataFrame
) -> None:
    """Assign customers surrogate keys 1..N in id order, and store the cleaned lines with their customer key, if any."""
    customer_keys = add_row_numbers(
        _distinct_customer_ids(records), ["cst_id"], "customer_key"
    )
    warehouse.publish(
        [
            warehouse.stage(CUSTOMER_KEYS, customer_keys),
            warehouse.stage(
                KEYED_SALES, _attach_customer_keys(lines, customer_keys, "on_time")
            ),
        ]
    )


def admit_late_customers(warehouse: Warehouse, records: DataFrame) -> None:
    """Assign the next surrogate keys to new customers in ``records``, and retry the key lookup for pending lines."""
    snapshot = warehouse.snapshot()
    existing_keys = snapshot.read(CUSTOMER_KEYS)
    new_keys = continue_row_numbers(
        _distinct_customer_ids(records).join(existing_keys, "cst_id", "anti"),
        ["cst_id"],
        "customer_key",
        existing_keys,
    )
    pending_lines = snapshot.read(KEYED_SALES, ["pending"]).select(*CLEAN_SALES_COLUMNS)
    warehouse.publish(
        [
            warehouse.stage_append(CUSTOMER_KEYS, new_keys),
            warehouse.stage(
                KEYED_SALES,
                _attach_customer_keys(pending_lines, new_keys, "late"),
                replaces=["pending"],
            ),
        ]
    )


def late_customer_rekey(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the sales originally stored without a customer key, with any key backfilled from the feed."""
    warehouse = Warehouse(spark, target)
    if not warehouse.has(KEYED_SALES):
        store_keyed_sales(
            warehouse,
            read_table(spark, data_dir, CUSTOMERS),
            clean_sales(spark, data_dir),
        )
    admit_late_customers(warehouse, read_table(spark, data_dir, CUSTOMER_FEED))
    return warehouse.read(KEYED_SALES, ["late", "pending"]).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_sales",
        "customer_key",
    )
