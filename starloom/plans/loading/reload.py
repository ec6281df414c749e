"""Truncate and reload a catalog table from a newer extract."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.star.dimensions import product_dimension
from starloom.schemas import BUILT_PRODUCTS
from starloom.scratch import new_scratch_path
from starloom.sinks.catalog import create_table, overwrite_table
from starloom.sources.extract import read_extract, read_extract_with_feeds


def truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the products into a new catalog table, reload it with the change feed applied, and read it back."""
    table = replace(BUILT_PRODUCTS, name=f"{BUILT_PRODUCTS.name}_{uuid.uuid4().hex}")
    create_table(spark, table, new_scratch_path(spark, "table"))
    overwrite_table(product_dimension(read_extract(spark, data_dir)), table.name)
    overwrite_table(
        product_dimension(read_extract_with_feeds(spark, data_dir)), table.name
    )
    return spark.table(table.name)
