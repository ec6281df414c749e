"""Build the sales fact table and assemble the star schema."""

import logging
from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import SizedFrame, lookup, sized, measure_sizes
from starloom.operators.key_filter import KeyBloomFilter
from starloom.operators.packed_numbers import PackedNumbers, pack_numbers
from starloom.operators.star_join import Dimension, star_join
from starloom.plans.star.cleaning import cleaned_sales
from starloom.plans.star.dimensions import customer_dimension, product_dimension
from starloom.schemas import BUILT_SALES, STAR_TABLES, Table
from starloom.session import run_concurrently
from starloom.sinks.warehouse import Warehouse
from starloom.sources.extract import Extract, read_extract

log = logging.getLogger(__name__)

# Maps cleaned sales columns to their warehouse names.
SALES_COLUMN_MAPPING = {
    "sls_ord_num": "order_number",
    "sls_cust_id": "customer_id",
    "sls_prd_key": "product_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

# Aggregate expressions that count fact rows and failed dimension lookups.
ORPHAN_METRICS = {
    "fact_rows": "count(*)",
    "no_product": "count_if(product_key IS NULL)",
    "no_customer": "count_if(customer_key IS NULL)",
    "neither": "count_if(product_key IS NULL AND customer_key IS NULL)",
}


class StarSchema(NamedTuple):
    """The three tables of one build, in load order. Surrogate keys are not stable across builds."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame

    def flattened(
        self, customer_columns: Sequence[str], product_columns: Sequence[str]
    ) -> DataFrame:
        """Denormalize the fact with the given customer and product columns, which are null where the key is null."""
        customers, products = measure_sizes(
            (self.customers.select("customer_key", *customer_columns), "customer_key"),
            (self.products.select("product_key", *product_columns), "product_key"),
        )
        return star_join(
            self.sales,
            [Dimension(customers, "customer_key"), Dimension(products, "product_key")],
        )


class KeyResolver:
    """Adds surrogate keys to sales lines. Dimension sizes are measured once and reused across batches."""

    def __init__(self, customers: DataFrame, products: DataFrame):
        self._customers, self._products = measure_sizes(
            (customers.select("customer_id", "customer_key"), "customer_id"),
            (products.select("product_number", "product_key"), "product_number"),
        )

    @cached_property
    def _packed_customers(self) -> PackedNumbers | None:
        return pack_numbers(self._customers, "customer_id", "customer_key")

    def resolve(self, lines: DataFrame) -> DataFrame:
        """Add ``product_key`` and ``customer_key``, which are null when there is no match.

        The current product version is used regardless of order date. A duplicate business key in a dimension
        duplicates the sales line.
        """
        product_dim = Dimension(self._products, "product_number", nulls_match=True)
        if packed_customers := self._packed_customers:
            return packed_customers.unpack(
                star_join(lines, [product_dim, packed_customers.dimension])
            )
        return star_join(
            lines, [product_dim, Dimension(self._customers, "customer_id")]
        )

    def resolve_batch(self, lines: DataFrame) -> DataFrame:
        """Resolve keys for a small batch. Large dimensions are Bloom-filtered to its keys to avoid a full shuffle."""

        def prefilter(dimension: SizedFrame, key: str) -> SizedFrame:
            if dimension.small:
                return dimension
            return sized(
                KeyBloomFilter(lines.select(key)).passed(dimension.rows, key), [key]
            )

        with_product = lookup(
            lines,
            prefilter(self._products, "product_number"),
            "product_number",
            nulls_match=True,
        )
        return lookup(
            with_product,
            prefilter(self._customers, "customer_id"),
            "customer_id",
            skew_like=lines,
        )


def sales_lines(raw_lines: DataFrame) -> DataFrame:
    """Clean sales lines and rename their columns to the warehouse names, keeping the business keys."""
    return cleaned_sales(raw_lines).withColumnsRenamed(SALES_COLUMN_MAPPING)


def read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracted sales and apply ``sales_lines``. This is the input to most reports."""
    return sales_lines(read_extract(spark, data_dir).sales)


def build_sales_fact(
    raw_lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the sales fact against the given dimensions. No lines are dropped."""
    return (
        KeyResolver(customers, products)
        .resolve(sales_lines(raw_lines))
        .select(*BUILT_SALES.columns)
    )


def build_dimensions(extract: Extract) -> list[DataFrame]:
    """Build the customer and product dimensions concurrently."""
    tasks = [partial(customer_dimension, extract), partial(product_dimension, extract)]
    return run_concurrently(extract.customers.sparkSession, tasks)


def build_star(extract: Extract) -> StarSchema:
    """Build both dimensions eagerly and the fact as a lazy plan over them."""
    customers, products = build_dimensions(extract)
    return StarSchema(
        customers, products, build_sales_fact(extract.sales, customers, products)
    )


def read_published_star(
    warehouse: Warehouse, tables: Sequence[Table] = STAR_TABLES
) -> StarSchema:
    """Read the latest published star schema. All three tables come from the same build, even during a refresh."""
    return StarSchema(*map(warehouse.snapshot().read, tables))


def warn_on_orphans(counts: Mapping[str, int]) -> None:
    """Log a warning if ``ORPHAN_METRICS`` show failed lookups. Orphan rows never fail a job."""
    if counts["no_product"] or counts["no_customer"]:
        log.warning(
            "unresolved keys: %d fact rows lack a product and %d lack a customer",
            counts["no_product"],
            counts["no_customer"],
        )
