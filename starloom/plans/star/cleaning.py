"""Per-source cleaning transformations that preserve the source column names."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.functions import ColumnOrName
from starloom.operators.ranking import first_per_key
from starloom.operators.versions import set_version_end_dates, get_current_versions
from starloom.plans.star import rules
from starloom.schemas import AS_OF, CUSTOMERS, SALES
from starloom.sources.extract import read_extract

CLEAN_CUSTOMER_COLUMNS = CUSTOMERS.columns | {"cst_create_date": "date"}
CLEAN_SALES_COLUMNS = (
    SALES.columns
    | dict.fromkeys(rules.SALES_DATES, "date")
    | {"sls_sales": "decimal(20,2)", "sls_price": "decimal(12,2)"}
)
VERSION_COLUMNS = {
    "prd_id": "bigint",
    "cat_id": "string",
    "prd_key": "string",
    "prd_nm": "string",
    "prd_cost": "decimal(10,2)",
    "prd_line": "string",
    "prd_start_dt": "date",
}

CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
# Tiebreakers for versions of a product that have the same start date.
VERSION_TIEBREAKERS = ("prd_id", "cat_id", "prd_nm", "prd_cost", "prd_line")


def get_dedup_order() -> list[ColumnOrName]:
    """Return a deterministic sort order for deduplicating raw customers: latest create date first, then raw values."""
    create_date_desc = rules.customer_rules()["cst_create_date"].desc_nulls_last()
    return [create_date_desc, *CUSTOMER_ATTRIBUTES, "cst_create_date"]


def drop_null_customer_ids(records: DataFrame) -> DataFrame:
    """Drop customer records with a null ID."""
    return records.filter("cst_id IS NOT NULL")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer."""
    return first_per_key(drop_null_customer_ids(records), ["cst_id"], get_dedup_order())


def cleaned_customers(records: DataFrame) -> DataFrame:
    """Return the latest record for each customer, with trimmed names and decoded marital status and gender."""
    return get_latest_records(records).withColumns(rules.customer_rules())


def cleaned_demographics(demographics: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Normalize customer numbers and genders, and null out birthdates after ``as_of``. No rows are dropped."""
    return demographics.withColumns(rules.demographic_rules(as_of))


def cleaned_locations(locations: DataFrame) -> DataFrame:
    """Normalize customer numbers and country names. No rows are dropped."""
    return locations.withColumns(rules.location_rules())


def product_versions(products: DataFrame) -> DataFrame:
    """Clean all product versions and drop the source end date, which is unreliable."""
    return products.withColumns(rules.product_rules()).select(*VERSION_COLUMNS)


def with_end_dates(versions: DataFrame) -> DataFrame:
    """Set each cleaned version's end date to the day before the product's next version starts."""
    return set_version_end_dates(
        versions, "prd_key", "prd_start_dt", VERSION_TIEBREAKERS, "prd_end_dt"
    )


def cleaned_products(products: DataFrame) -> DataFrame:
    """Clean all product versions and derive their end dates."""
    return with_end_dates(product_versions(products))


def get_current_products(products: DataFrame) -> DataFrame:
    """Return the open-ended cleaned versions: the latest per product, plus any with a null start date or key."""
    return get_current_versions(
        product_versions(products), "prd_key", "prd_start_dt", VERSION_TIEBREAKERS
    )


def cleaned_sales(lines: DataFrame) -> DataFrame:
    """Parse the dates and repair the amount and price of every sales line."""
    return lines.withColumns(rules.sales_rules())


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per CRM customer."""
    return cleaned_customers(read_extract(spark, data_dir).customers)


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ERP demographics, ready to join to CRM customers."""
    extract = read_extract(spark, data_dir)
    return cleaned_demographics(extract.demographics, extract.as_of)


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ERP locations, ready to join to CRM customers."""
    return cleaned_locations(read_extract(spark, data_dir).locations)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions, with split keys and derived end dates."""
    return cleaned_products(read_extract(spark, data_dir).products)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales lines, with parsed dates and repaired measures."""
    return cleaned_sales(read_extract(spark, data_dir).sales)
