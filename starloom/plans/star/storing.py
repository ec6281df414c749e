"""Jobs that write a star schema table as built, without enforcing value constraints.

These tables use distinct names, so they can share a warehouse with the validated star schema without overwriting it.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.star.dimensions import customer_dimension, product_dimension
from starloom.plans.star.facts import ORPHAN_METRICS, build_star, warn_on_orphans
from starloom.schemas import (
    BUILT_CUSTOMERS,
    BUILT_PRODUCTS,
    BUILT_SALES,
    BUILT_TABLES,
    Table,
)
from starloom.scratch import observe_metrics
from starloom.session import run_concurrently
from starloom.sinks.warehouse import Warehouse
from starloom.sources.extract import Extract, read_extract


def build_and_publish_star(warehouse: Warehouse, extract: Extract) -> None:
    """Build and publish the fact together with the dimensions it references, and warn about unresolved keys."""
    customers, products, sales = build_star(extract)
    sales, orphan_metrics = observe_metrics(sales, **ORPHAN_METRICS)
    writes = [
        partial(warehouse.stage, *stage_args)
        for stage_args in zip(BUILT_TABLES, (customers, products, sales))
    ]
    warehouse.publish(run_concurrently(warehouse.spark, writes))
    warn_on_orphans(orphan_metrics.get)


def _store_dimension(
    warehouse: Warehouse,
    table: Table,
    build_dimension: Callable[[Extract], DataFrame],
    extract: Extract,
) -> DataFrame:
    """Write a dimension. Every build reassigns surrogate keys, so the whole star is rebuilt if a fact table exists."""
    if not warehouse.has(BUILT_SALES):
        return warehouse.replace(table, build_dimension(extract))
    build_and_publish_star(warehouse, extract)
    return warehouse.read(table)


def dim_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the customer dimension, store it and return the stored rows."""
    extract = read_extract(spark, data_dir)
    return _store_dimension(
        Warehouse(spark, target), BUILT_CUSTOMERS, customer_dimension, extract
    )


def dim_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the product dimension, store it and return the stored rows."""
    return _store_dimension(
        Warehouse(spark, target),
        BUILT_PRODUCTS,
        product_dimension,
        read_extract(spark, data_dir),
    )


def fact_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the sales fact, store it with its dimensions, warn about unresolved keys and return the stored rows."""
    warehouse = Warehouse(spark, target)
    build_and_publish_star(warehouse, read_extract(spark, data_dir))
    return warehouse.read(BUILT_SALES)
