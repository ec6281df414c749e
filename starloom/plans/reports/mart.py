"""Denormalized sales mart with customer and product attributes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import build_join_condition, sized
from starloom.operators.star_join import Dimension, star_join
from starloom.plans.star.cleaning import CLEAN_SALES_COLUMNS
from starloom.plans.star.dimensions import customer_attributes, product_attributes
from starloom.plans.star.facts import SALES_COLUMN_MAPPING, sales_lines
from starloom.schemas import BUILT_CUSTOMERS, BUILT_PRODUCTS, Partitioning, Table
from starloom.session import run_concurrently
from starloom.sinks.warehouse import Warehouse
from starloom.sources.extract import Extract, read_extract

CUSTOMER_COLUMNS = ("country", "gender", "marital_status", "birthdate")
PRODUCT_COLUMNS = ("product_name", "category", "subcategory", "product_line", "cost")
SALES_MART = Table(
    "sales_mart",
    {
        **{
            name: CLEAN_SALES_COLUMNS[source]
            for source, name in SALES_COLUMN_MAPPING.items()
        },
        **{name: BUILT_CUSTOMERS.columns[name] for name in CUSTOMER_COLUMNS},
        **{name: BUILT_PRODUCTS.columns[name] for name in PRODUCT_COLUMNS},
    },
    Partitioning("order_year", "int", "year(order_date)", few_values=True),
)


def build_mart_lines(
    extract: Extract, customer: Sequence[str] = (), product: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cleaned sales line with the requested customer and product attributes, null if unmatched.

    Dimensions with no requested attributes are neither built nor joined.
    """

    def build_dimension(builder, join_key: str, columns: Sequence[str]) -> Dimension:
        return Dimension(
            sized(builder(extract).select(join_key, *columns)),
            join_key,
            nulls_match=join_key == "product_number",
        )

    # Join products last to avoid shuffling long product names with the sales lines.
    dimension_specs = [
        (customer_attributes, "customer_id", customer),
        (product_attributes, "product_number", product),
    ]
    lines = sales_lines(extract.sales)
    tasks = [
        partial(build_dimension, builder, join_key, columns)
        for builder, join_key, columns in dimension_specs
        if columns
    ]
    return star_join(lines, run_concurrently(lines.sparkSession, tasks)).select(
        *lines.columns, *product, *customer
    )


def with_product_attribute(
    totals: DataFrame, extract: Extract, attribute: str
) -> DataFrame:
    """Join a product attribute to rows already aggregated by product and period, where the join key cannot be skewed."""
    products = product_attributes(extract).selectExpr(
        "product_number AS listed_number", attribute
    )
    return totals.join(
        products, build_join_condition({"product_number": "listed_number"}), "left"
    ).drop("listed_number")


def sales_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the denormalized sales table, partitioned by order year, and return it."""
    lines = build_mart_lines(
        read_extract(spark, data_dir), CUSTOMER_COLUMNS, PRODUCT_COLUMNS
    )
    return Warehouse(spark, target).replace(SALES_MART, lines)
