"""Previews that run one step of the star schema build on a full source, to inspect its effect on real data.

A rule preview has one row per source row, with each raw value next to its cleaned value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.functions.numbers import parse_integer
from starloom.operators.joins import lookup
from starloom.plans.star import cleaning, dimensions, rules
from starloom.plans.star.facts import SALES_COLUMN_MAPPING, read_sales_lines
from starloom.schemas import CATEGORIES, CUSTOMERS, DELIVERED_FILES
from starloom.sources.deliveries import parse_files, parse_text_records
from starloom.sources.extract import read_extract, read_table


def preview_rules(
    raw_df: DataFrame,
    source_rules: Mapping[str, Column],
    raw_columns: Sequence[str],
    rule_names: Sequence[str],
) -> DataFrame:
    """Select ``raw_columns``, followed by the result of each rule in ``rule_names`` as ``clean_<name>``."""
    return raw_df.select(
        *raw_columns,
        *[source_rules[name].alias(f"clean_{name}") for name in rule_names],
    )


def _preview_customer_rules(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return preview_rules(
        read_extract(spark, data_dir).customers,
        rules.customer_rules(),
        ["cst_id", *columns],
        columns,
    )


def _preview_demographic_rule(
    spark: SparkSession, data_dir: str, rule_name: str
) -> DataFrame:
    extract = read_extract(spark, data_dir)
    return preview_rules(
        extract.demographics, rules.demographic_rules(extract.as_of), ["*"], [rule_name]
    )


def _preview_location_rule(
    spark: SparkSession, data_dir: str, rule_name: str
) -> DataFrame:
    return preview_rules(
        read_extract(spark, data_dir).locations,
        rules.location_rules(),
        ["*"],
        [rule_name],
    )


def _preview_product_rule(
    spark: SparkSession, data_dir: str, raw_column: str, rule_name: str
) -> DataFrame:
    return preview_rules(
        read_extract(spark, data_dir).products,
        rules.product_rules(),
        ["prd_id", raw_column],
        [rule_name],
    )


def _preview_sales_rule(
    spark: SparkSession, data_dir: str, rule_name: str
) -> DataFrame:
    raw_columns = ["sls_ord_num", "sls_sales", "sls_quantity", "sls_price"]
    return preview_rules(
        read_extract(spark, data_dir).sales,
        rules.sales_rules(),
        raw_columns,
        [rule_name],
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customer records with a non-null id."""
    return cleaning.drop_null_customer_ids(read_extract(spark, data_dir).customers)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each customer."""
    return cleaning.get_latest_records(read_extract(spark, data_dir).customers)


def trim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview customer names before and after trimming."""
    return _preview_customer_rules(spark, data_dir, "cst_firstname", "cst_lastname")


def decode_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview marital status codes and their labels."""
    return _preview_customer_rules(spark, data_dir, "cst_marital_status")


def decode_crm_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview CRM gender codes and their labels."""
    return _preview_customer_rules(spark, data_dir, "cst_gndr")


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview customer creation dates as raw strings and as parsed dates."""
    return _preview_customer_rules(spark, data_dir, "cst_create_date")


def cast_business_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview customer ids from delivered files as raw strings, such as ``17.0``, and as integers."""
    parsed_df = parse_files(read_table(spark, data_dir, DELIVERED_FILES), [CUSTOMERS])
    ids_df = parse_text_records(parsed_df, CUSTOMERS).select("file_id", "cst_id")
    return ids_df.withColumn("clean_cst_id", parse_integer("cst_id"))


def strip_key_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the customer numbers in the demographics source, with and without the ERP prefix."""
    return _preview_demographic_rule(spark, data_dir, "cid")


def null_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview birthdates before and after invalid and future dates are set to null."""
    return _preview_demographic_rule(spark, data_dir, "bdate")


def decode_erp_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview raw ERP gender values and their labels."""
    return _preview_demographic_rule(spark, data_dir, "gen")


def remove_key_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the customer numbers in the locations source, with and without dashes."""
    return _preview_location_rule(spark, data_dir, "cid")


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview raw country values and their standardized names."""
    return _preview_location_rule(spark, data_dir, "cntry")


def extract_category_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview raw product keys and the category ids extracted from them."""
    return _preview_product_rule(spark, data_dir, "prd_key", "cat_id")


def extract_product_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview raw product keys and the product numbers extracted from them."""
    return _preview_product_rule(spark, data_dir, "prd_key", "prd_key")


def default_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview product costs before and after missing values default to 0."""
    return _preview_product_rule(spark, data_dir, "prd_cost", "prd_cost")


def decode_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview product line codes and their labels."""
    return _preview_product_rule(spark, data_dir, "prd_line", "prd_line")


def version_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each product version."""
    return cleaning.clean_products(spark, data_dir).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current product versions, which are loaded into the dimension."""
    return cleaning.get_current_products(read_extract(spark, data_dir).products)


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the category rows of the ERP and all deliveries, unchanged. ERP rows have a null ``delivery_id``."""
    parsed_df = parse_files(read_table(spark, data_dir, DELIVERED_FILES), [CATEGORIES])
    delivered_df = parse_text_records(parsed_df, CATEGORIES).select(
        "delivery_id", *CATEGORIES.columns
    )
    return delivered_df.unionByName(
        read_extract(spark, data_dir).categories, allowMissingColumns=True
    )


def compact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview sales line dates as raw integers and as parsed dates."""
    raw_columns = ["sls_ord_num", *rules.SALES_DATES]
    return preview_rules(
        read_extract(spark, data_dir).sales,
        rules.sales_rules(),
        raw_columns,
        rules.SALES_DATES,
    )


def repair_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw measures of each sales line and its corrected sales amount."""
    return _preview_sales_rule(spark, data_dir, "sls_sales")


def repair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw measures of each sales line and its corrected price."""
    return _preview_sales_rule(spark, data_dir, "sls_price")


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales lines with the warehouse column names."""
    return read_sales_lines(spark, data_dir).select(*SALES_COLUMN_MAPPING.values())


def enrich_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned customers with birthdate and gender from the ERP."""
    extract = read_extract(spark, data_dir)
    return dimensions.with_demographics(
        cleaning.cleaned_customers(extract.customers), extract
    )


def gender_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's CRM and ERP gender, and the value chosen by the survivorship rule."""
    return enrich_demographics(spark, data_dir).select(
        "cst_id", "cst_gndr", "gen", "gender"
    )


def enrich_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned customers with the country from the ERP."""
    extract = read_extract(spark, data_dir)
    return dimensions.with_location(
        cleaning.cleaned_customers(extract.customers), extract
    )


def enrich_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all cleaned product versions with their category."""
    extract = read_extract(spark, data_dir)
    return dimensions.with_category(
        cleaning.product_versions(extract.products), extract
    )


def customer_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from customer ids to surrogate keys."""
    return dimensions.customer_dimension(read_extract(spark, data_dir)).select(
        "customer_key", "customer_id"
    )


def product_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from product numbers to surrogate keys."""
    return dimensions.product_dimension(read_extract(spark, data_dir)).select(
        "product_key", "product_number"
    )


def lookup_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate keys for the customer of each sales line."""
    sales_df = read_sales_lines(spark, data_dir).select("order_number", "customer_id")
    return lookup(sales_df, customer_surrogate_key(spark, data_dir), "customer_id")


def lookup_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate keys for the product of each sales line."""
    sales_df = read_sales_lines(spark, data_dir).select(
        "order_number", "product_number"
    )
    return lookup(
        sales_df,
        product_surrogate_key(spark, data_dir),
        "product_number",
        nulls_match=True,
    )
