"""Key integrity checks for null, duplicate and orphan keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.constraints import find_orphan_keys, find_null_or_duplicate_keys
from starloom.operators.stacking import union_with_label
from starloom.plans.star.cleaning import (
    cleaned_demographics,
    cleaned_locations,
    get_latest_records,
)
from starloom.plans.star.facts import (
    ORPHAN_METRICS,
    StarSchema,
    build_dimensions,
    build_star,
    warn_on_orphans,
)
from starloom.scratch import checkpoint
from starloom.sources.extract import Extract, read_extract


def count_orphans(fact: DataFrame) -> DataFrame:
    """Return one row counting all fact rows and those missing a product, a customer or both. Warn on any orphans."""
    counts = checkpoint(
        fact.selectExpr(*[f"{sql} AS {name}" for name, sql in ORPHAN_METRICS.items()])
    )
    warn_on_orphans(counts.first().asDict())
    return counts


def _union_violations(violations: Mapping[str, DataFrame]) -> DataFrame:
    with_string_keys = {
        name: df.selectExpr("string(key_value) AS key_value", "row_count")
        for name, df in violations.items()
    }
    return union_with_label(with_string_keys, "checked_key")


def find_primary_key_violations(
    extract: Extract, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find null and duplicate keys in the dimensions and the ERP lookup tables used to build them."""
    tables_by_key = {
        "dim_customers.customer_key": customers,
        "dim_customers.customer_id": customers,
        "dim_products.product_key": products,
        "dim_products.product_number": products,
        "clean_demographics.cid": cleaned_demographics(extract.demographics),
        "clean_locations.cid": cleaned_locations(extract.locations),
        "erp_px_cat_g1v2.id": extract.categories,
    }
    return _union_violations(
        {
            name: find_null_or_duplicate_keys(df, name.split(".")[1])
            for name, df in tables_by_key.items()
        }
    )


def find_foreign_key_violations(extract: Extract, star: StarSchema) -> DataFrame:
    """Find fact surrogate keys and underlying business keys that have no match in the referenced table."""
    fact_keys = checkpoint(star.sales.select("product_key", "customer_key"))
    foreign_keys = {
        "fact_sales.product_key": (fact_keys, star.products, "product_key"),
        "fact_sales.customer_key": (fact_keys, star.customers, "customer_key"),
        "crm_sales_details.sls_prd_key": (
            extract.sales,
            star.products,
            "product_number",
        ),
        "crm_sales_details.sls_cust_id": (extract.sales, star.customers, "customer_id"),
        "dim_products.category_id": (star.products, extract.categories, "id"),
    }
    return _union_violations(
        {
            name: find_orphan_keys(df, name.split(".")[1], *reference)
            for name, (df, *reference) in foreign_keys.items()
        }
    )


def check_customer_number_coverage(extract: Extract) -> DataFrame:
    """Return customer numbers that don't occur exactly once in the CRM and in each ERP table.

    ``dimension_rows`` is the resulting number of rows in the customer dimension.
    """
    keys_by_source = {
        "crm": get_latest_records(extract.customers).select("cst_key"),
        "demographic": cleaned_demographics(extract.demographics).select("cid"),
        "location": cleaned_locations(extract.locations).select("cid"),
    }
    return (
        union_with_label(
            {
                source: df.toDF("customer_number")
                for source, df in keys_by_source.items()
            },
            "side",
        )
        .groupBy("customer_number")
        .agg(
            *[
                F.expr(f"count_if(side = '{source}') AS {source}_rows")
                for source in keys_by_source
            ]
        )
        .filter("crm_rows != 1 OR demographic_rows != 1 OR location_rows != 1")
        .selectExpr(
            "*",
            "crm_rows * greatest(demographic_rows, 1) * greatest(location_rows, 1) AS dimension_rows",
        )
    )


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with no matching product or customer."""
    return count_orphans(build_star(read_extract(spark, data_dir)).sales)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys. Duplicate business keys cause join fan-out in the star schema."""
    extract = read_extract(spark, data_dir)
    return find_primary_key_violations(extract, *build_dimensions(extract))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan foreign keys with the row count for each."""
    extract = read_extract(spark, data_dir)
    return find_foreign_key_violations(extract, build_star(extract))


def crm_erp_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer numbers that are missing or duplicated in the CRM or an ERP table."""
    return check_customer_number_coverage(read_extract(spark, data_dir))
