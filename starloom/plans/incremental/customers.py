"""Customer upserts with stable surrogate keys, full-refresh diffs, and SCD Type 2 history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.ordering import continue_row_numbers, add_row_numbers
from starloom.operators.ranking import first_per_key
from starloom.plans.star import rules
from starloom.plans.star.cleaning import (
    CLEAN_CUSTOMER_COLUMNS,
    CUSTOMER_ATTRIBUTES,
    cleaned_customers,
    drop_null_customer_ids,
)
from starloom.plans.star.dimensions import customer_dimension
from starloom.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    DIM_CUSTOMERS,
    Table,
    partition_by_id_range,
)
from starloom.session import run_concurrently
from starloom.sinks.warehouse import Warehouse, collect_partition_values
from starloom.sources.extract import (
    read_customer_records,
    read_extract,
    read_extract_with_feeds,
    read_table,
)

# ``action`` records the last operation that changed the row.
KEYED_CUSTOMERS = Table(
    "keyed_customers",
    {"customer_key": "bigint", **CLEAN_CUSTOMER_COLUMNS, "action": "string"},
    partition_by_id_range("cst_id"),
)


def store_customers(warehouse: Warehouse, records: DataFrame) -> None:
    """Initialize the table from an extract, assigning surrogate keys 1..N in id order."""
    keyed_customers = add_row_numbers(
        cleaned_customers(records), ["cst_id"], "customer_key"
    )
    warehouse.publish(
        [
            warehouse.stage(
                KEYED_CUSTOMERS, keyed_customers.selectExpr("*", "'kept' AS action")
            )
        ]
    )


def merge_customer_feed(warehouse: Warehouse, messages: DataFrame) -> None:
    """Insert new customers with new surrogate keys, and update existing ones unless the stored record is newer.

    Only the id-range partitions that the messages affect are rewritten.
    """
    affected_partitions = collect_partition_values(
        drop_null_customer_ids(messages), KEYED_CUSTOMERS
    )
    stored = warehouse.read(KEYED_CUSTOMERS, affected_partitions)
    attributes = F.struct(*CUSTOMER_ATTRIBUTES, "cst_create_date")
    cleaned = drop_null_customer_ids(messages).withColumns(rules.customer_rules())
    latest_messages = first_per_key(
        cleaned, ["cst_id"], [F.desc_nulls_last("cst_create_date"), F.desc("msg_id")]
    )
    incoming = latest_messages.select("cst_id", attributes.alias("sent"))

    update_condition = """sent IS NOT NULL AND NOT sent <=> held
                 AND (held.cst_create_date IS NULL OR sent.cst_create_date >= held.cst_create_date)"""
    existing = (
        stored.select("customer_key", "cst_id", "action", attributes.alias("held"))
        .join(incoming, "cst_id", "left")
        .selectExpr(
            "customer_key",
            "cst_id",
            f"IF({update_condition}, sent, held) AS merged",
            f"IF({update_condition}, 'updated', action) AS action",
        )
    )
    inserts = continue_row_numbers(
        incoming.join(stored, "cst_id", "anti"),
        ["cst_id"],
        "customer_key",
        warehouse.read(KEYED_CUSTOMERS),
    )
    merged = existing.unionByName(
        inserts.selectExpr(
            "customer_key", "cst_id", "sent AS merged", "'inserted' AS action"
        )
    )
    rows = merged.select("customer_key", "cst_id", "merged.*", "action")
    warehouse.publish(
        [warehouse.stage(KEYED_CUSTOMERS, rows, replaces=affected_partitions)]
    )


def diff_customer_dimension(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customers that were 'added', 'changed' or only 'rekeyed' between two builds of the dimension."""
    compared_columns = sorted(
        set(DIM_CUSTOMERS.columns) - {"customer_key", "customer_id"}
    )

    def deduplicate_customers(dimension: DataFrame, side: str) -> DataFrame:
        return first_per_key(dimension, ["customer_id"], ["customer_key"]).selectExpr(
            "customer_id",
            f"customer_key AS {side}_key",
            f"struct({', '.join(compared_columns)}) AS {side}",
        )

    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in compared_columns
    )
    return (
        deduplicate_customers(new, "new")
        .join(deduplicate_customers(old, "old"), "customer_id", "left")
        .filter("NOT (old_key <=> new_key AND old <=> new)")
        .selectExpr(
            "customer_id",
            "old_key",
            "new_key",
            "CASE WHEN old IS NULL THEN 'added' WHEN old <=> new THEN 'rekeyed' ELSE 'changed' END AS change_kind",
            f"IF(old IS NULL, '', concat_ws(',', {changed_columns_sql})) AS changed_columns",
        )
    )


def build_customer_versions(records: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions with contiguous validity periods from dated records, skipping no-op updates.

    Records are first deduplicated to one per customer and day, so each window partition is bounded by the date range.
    """
    dated_records = records.withColumn(
        "valid_from", rules.customer_rules()["cst_create_date"]
    )
    dated_records = dated_records.dropna(subset=["cst_id", "valid_from"])
    daily_records = first_per_key(
        dated_records, ["cst_id", "valid_from"], CUSTOMER_ATTRIBUTES
    ).withColumns(rules.customer_rules())
    history_window = Window.partitionBy("cst_id").orderBy("valid_from")
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    return (
        daily_records.withColumn(
            "repeats", attributes.eqNullSafe(F.lag(attributes).over(history_window))
        )
        .filter("NOT repeats")
        .select(
            "cst_id",
            F.row_number().over(history_window).alias("version"),
            *CUSTOMER_ATTRIBUTES,
            "valid_from",
            F.date_sub(F.lead("valid_from").over(history_window), 1).alias("valid_to"),
        )
    )


def customer_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Initialize the customer table if needed, upsert the feed while preserving existing keys, and return the table."""
    warehouse = Warehouse(spark, target)
    if not warehouse.has(KEYED_CUSTOMERS):
        store_customers(warehouse, read_table(spark, data_dir, CUSTOMERS))
    merge_customer_feed(warehouse, read_table(spark, data_dir, CUSTOMER_FEED))
    return warehouse.read(KEYED_CUSTOMERS)


def customer_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that a full dimension refresh would add, change or rekey once the feed is applied."""
    extracts = [read_extract(spark, data_dir), read_extract_with_feeds(spark, data_dir)]
    return diff_customer_dimension(
        *run_concurrently(
            spark, [partial(customer_dimension, extract) for extract in extracts]
        )
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of every customer from all extract and feed records."""
    return build_customer_versions(read_customer_records(spark, data_dir))
