"""Upsert new and corrected product versions, and add inferred members for products that appear only in sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import UNKNOWN
from starloom.operators.joins import lookup, sized
from starloom.operators.ordering import continue_row_numbers
from starloom.plans.incremental.messages import get_latest_messages, stage_keyless
from starloom.plans.star.cleaning import (
    VERSION_COLUMNS,
    clean_products,
    product_versions,
    with_end_dates,
)
from starloom.plans.star.dimensions import product_dimension
from starloom.plans.star.facts import read_sales_lines
from starloom.schemas import BUILT_PRODUCTS, PRODUCT_FEED, Table, partition_by_id_range
from starloom.scratch import checkpoint
from starloom.sinks.warehouse import Warehouse
from starloom.sources.extract import read_extract, read_table

PRODUCT_VERSIONS = Table(
    "product_versions",
    VERSION_COLUMNS | {"prd_end_dt": "date"},
    partition_by_id_range("prd_id"),
)
COMPLETED_PRODUCTS = Table(
    "completed_products", BUILT_PRODUCTS.columns | {"inferred": "boolean"}
)


def merge_product_feed(warehouse: Warehouse, messages: DataFrame) -> None:
    """Upsert the latest message for each ``prd_id``, and send messages without one to the dead-letter table.

    End dates are recomputed only for products that gain or lose a version, at any point in their history,
    and only the id-range partitions containing their versions are rewritten.
    """
    stored = warehouse.read(PRODUCT_VERSIONS)
    incoming = checkpoint(product_versions(get_latest_messages(messages, ["prd_id"])))
    incoming_ids = sized(incoming.select("prd_id"))
    affected_keys = sized(
        lookup(stored, incoming_ids, "prd_id", "semi")
        .select("prd_key")
        .union(incoming.select("prd_key"))
    )

    affected_versions = checkpoint(
        lookup(stored, affected_keys, "prd_key", "semi", nulls_match=True).drop(
            "prd_end_dt"
        )
    )
    merged = with_end_dates(
        lookup(affected_versions, incoming_ids, "prd_id", "anti").unionByName(incoming)
    )
    staged = warehouse.stage_upsert(
        PRODUCT_VERSIONS,
        merged,
        ["prd_key"],
        outdated=affected_versions.unionByName(incoming),
    )
    warehouse.publish(
        [staged, stage_keyless(warehouse, PRODUCT_FEED, messages, ["prd_id"])]
    )


def add_inferred_products(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append a placeholder, starting on its first sale date, for each product in ``lines`` missing from the dimension."""
    stored = warehouse.read(COMPLETED_PRODUCTS)
    missing_products = (
        lines.filter("product_number IS NOT NULL")
        .groupBy("product_number")
        .agg(F.min("order_date").alias("start_date"))
        .join(stored.select("product_number").distinct(), "product_number", "anti")
    )
    placeholders = continue_row_numbers(
        missing_products, ["product_number"], "product_key", stored
    ).selectExpr(
        "*",
        "CAST(0 AS decimal(10,2)) AS cost",
        f"'{UNKNOWN}' AS product_line",
        "true AS inferred",
    )
    rows = stored.limit(0).unionByName(placeholders, allowMissingColumns=True)
    warehouse.publish([warehouse.stage_append(COMPLETED_PRODUCTS, rows)])


def product_version_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Initialize the product versions table if needed, merge the feed, and return the table."""
    warehouse = Warehouse(spark, target)
    if not warehouse.has(PRODUCT_VERSIONS):
        warehouse.publish(
            [warehouse.stage(PRODUCT_VERSIONS, clean_products(spark, data_dir))]
        )
    merge_product_feed(warehouse, read_table(spark, data_dir, PRODUCT_FEED))
    return warehouse.read(PRODUCT_VERSIONS)


def inferred_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the product dimension with inferred members added, so that every sold product has a surrogate key."""
    warehouse = Warehouse(spark, target)
    if not warehouse.has(COMPLETED_PRODUCTS):
        source_products = product_dimension(read_extract(spark, data_dir)).selectExpr(
            "*", "false AS inferred"
        )
        warehouse.publish([warehouse.stage(COMPLETED_PRODUCTS, source_products)])
    add_inferred_products(warehouse, read_sales_lines(spark, data_dir))
    return warehouse.read(COMPLETED_PRODUCTS)
