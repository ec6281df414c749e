"""Audits of the customer and product data that cleaning drops or overrides."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import iso_date
from starloom.functions.text import UNKNOWN
from starloom.operators.joins import lookup
from starloom.operators.ranking import first_per_key
from starloom.plans.star import rules
from starloom.plans.star.cleaning import (
    cleaned_customers,
    drop_null_customer_ids,
    get_dedup_order,
)
from starloom.plans.star.dimensions import with_demographics
from starloom.scratch import checkpoint
from starloom.sources.extract import Extract, read_extract


def find_dropped_records(raw_customers: DataFrame) -> DataFrame:
    """Return the raw customer records dropped by cleaning, with a ``reason`` and the surviving record's date.

    Reasons are 'null_id', 'copy' (exact duplicate of the surviving record), 'tie' (same date) and 'superseded'.
    """
    # Row IDs distinguish the surviving record from its duplicates. Checkpoint so both join sides see the same IDs.
    records = checkpoint(
        raw_customers.withColumn("row_id", F.monotonically_increasing_id())
    )
    records = records.withColumns(
        {"day": iso_date("cst_create_date"), "record": F.struct(*raw_customers.columns)}
    )
    latest_records = first_per_key(
        drop_null_customer_ids(records), ["cst_id"], get_dedup_order()
    ).selectExpr(
        "cst_id", "row_id AS kept_id", "day AS kept_date", "record AS kept_record"
    )
    return (
        lookup(records, latest_records, "cst_id")
        .filter("NOT row_id <=> kept_id")
        .selectExpr(
            *raw_customers.columns,
            """CASE WHEN cst_id IS NULL THEN 'null_id'
                    WHEN record <=> kept_record THEN 'copy'
                    WHEN day <=> kept_date THEN 'tie'
                    ELSE 'superseded' END AS reason""",
            "kept_date",
        )
    )


def summarize_gender_agreement(extract: Extract) -> DataFrame:
    """Count rows and customers per CRM and ERP gender pair, with the resolved gender and its source system."""
    return (
        with_demographics(cleaned_customers(extract.customers), extract)
        .selectExpr(
            "cst_id",
            "cst_gndr AS crm_gender",
            "coalesce(gen, 'no row') AS erp_gender",
            "gender",
            f"CASE gender WHEN '{UNKNOWN}' THEN 'none' WHEN cst_gndr THEN 'crm' ELSE 'erp' END AS winner",
        )
        .groupBy("crm_gender", "erp_gender", "gender", "winner")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("cst_id").alias("customers"),
        )
    )


def find_invalid_version_chains(products: DataFrame) -> DataFrame:
    """Find products with null or duplicate version start dates, multiple categories, or inconsistent source end dates.

    Start dates are deduplicated first, so each product's window partition has at most one row per calendar day.
    """
    cleaning_rules = rules.product_rules()
    versions = products.select(
        cleaning_rules["prd_key"].alias("product_number"),
        cleaning_rules["cat_id"].alias("cat_id"),
        cleaning_rules["prd_start_dt"].alias("start"),
        iso_date("prd_end_dt").alias("source_end"),
    ).filter("product_number IS NOT NULL")
    start_dates = versions.select("product_number", "start").dropna().distinct()
    product_window = Window.partitionBy("product_number").orderBy("start")
    start_dates = start_dates.withColumn(
        "next_start", F.lead("start").over(product_window)
    )
    return (
        lookup(versions, start_dates, ["product_number", "start"])
        .groupBy("product_number")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("count_if(start IS NULL) AS undated"),
            F.expr("count(start) - count(DISTINCT start) AS tied_starts"),
            F.expr("count(DISTINCT cat_id) AS category_ids"),
            F.expr("count_if(source_end < start) AS ends_before_start"),
            F.expr("count_if(source_end != date_sub(next_start, 1)) AS wrong_ends"),
        )
        .filter(
            "category_ids > 1 OR undated + tied_starts + ends_before_start + wrong_ends > 0"
        )
    )


def dropped_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer records excluded from the warehouse, with the reason for each."""
    return find_dropped_records(read_extract(spark, data_dir).customers)


def gender_survivorship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often CRM and ERP gender values agree, conflict or are available in only one system."""
    return summarize_gender_agreement(read_extract(spark, data_dir))


def product_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products with an invalid version history."""
    return find_invalid_version_chains(read_extract(spark, data_dir).products)
