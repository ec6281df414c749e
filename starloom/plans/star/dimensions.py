"""Build the customer and product dimensions.

Lookups are null-safe, and duplicate ERP join keys fan out rows. Both behaviors are intentional, so that source
data quality issues surface in the star schema, where the key checks report them. Reports that must count each
sale once use the ``*_attributes`` tables, which have exactly one row per business key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import UNKNOWN, coalesce_known
from starloom.operators.joins import SizedFrame, lookup, sized, measure_sizes
from starloom.operators.ordering import add_row_numbers
from starloom.operators.ranking import first_per_key
from starloom.plans.star.cleaning import (
    cleaned_customers,
    cleaned_demographics,
    cleaned_locations,
    get_current_products,
)
from starloom.sources.extract import Extract

# Sort orders for assigning surrogate keys. Rows that tie on all of these columns are identical.
CUSTOMER_KEY_ORDER = ("customer_id", "country", "gender", "birthdate")
PRODUCT_KEY_ORDER = (
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
)


def _join_erp_table(
    customers: DataFrame, table: DataFrame | SizedFrame, extract: Extract
) -> DataFrame:
    return lookup(
        customers,
        table,
        {"cst_key": "cid"},
        nulls_match=True,
        skew_like=extract.customers,
    )


def _with_gender(customers: DataFrame, erp_gender_col: str = "gen") -> DataFrame:
    return customers.withColumn("gender", coalesce_known("cst_gndr", erp_gender_col))


def with_demographics(customers: DataFrame, extract: Extract) -> DataFrame:
    """Add the ERP's ``bdate`` and ``gen``, and a resolved ``gender``: the CRM value if known, else the ERP value."""
    return _with_gender(
        _join_erp_table(
            customers,
            cleaned_demographics(extract.demographics, extract.as_of),
            extract,
        )
    )


def with_location(customers: DataFrame, extract: Extract) -> DataFrame:
    """Add the ERP's ``cntry``, which is null for customers without a location row."""
    return _join_erp_table(customers, cleaned_locations(extract.locations), extract)


def with_category(products: DataFrame, extract: Extract) -> DataFrame:
    """Add the ERP's ``cat``, ``subcat`` and ``maintenance``, which are null for unmatched categories."""
    return lookup(products, extract.categories, {"cat_id": "id"}, nulls_match=True)


def build_customer_rows(extract: Extract) -> DataFrame:
    """Build the customer dimension rows without surrogate keys."""
    demographics, locations = measure_sizes(
        (cleaned_demographics(extract.demographics, extract.as_of), "cid"),
        (cleaned_locations(extract.locations), "cid"),
    )
    customers = _with_gender(
        _join_erp_table(cleaned_customers(extract.customers), demographics, extract)
    )
    return _join_erp_table(customers, locations, extract).selectExpr(
        "cst_id AS customer_id",
        "cst_key AS customer_number",
        "cst_firstname AS first_name",
        "cst_lastname AS last_name",
        "cntry AS country",
        "cst_marital_status AS marital_status",
        "gender",
        "bdate AS birthdate",
        "cst_create_date AS create_date",
    )


def build_product_rows(extract: Extract) -> DataFrame:
    """Build the product dimension rows without surrogate keys."""
    return with_category(get_current_products(extract.products), extract).selectExpr(
        "prd_id AS product_id",
        "prd_key AS product_number",
        "prd_nm AS product_name",
        "cat_id AS category_id",
        "cat AS category",
        "subcat AS subcategory",
        "maintenance",
        "prd_cost AS cost",
        "prd_line AS product_line",
        "prd_start_dt AS start_date",
    )


def customer_dimension(extract: Extract) -> DataFrame:
    """Return CRM customers with their ERP attributes. Surrogate keys 1..N are reassigned on every build."""
    return add_row_numbers(
        build_customer_rows(extract), CUSTOMER_KEY_ORDER, "customer_key"
    )


def product_dimension(extract: Extract) -> DataFrame:
    """Return current product versions with their category. Surrogate keys 1..N are reassigned on every build."""
    return add_row_numbers(
        build_product_rows(extract), PRODUCT_KEY_ORDER, "product_key"
    )


def customer_attributes(extract: Extract) -> DataFrame:
    """Return one row per customer, with the values of the dimension row that has the lowest surrogate key.

    ERP data is aggregated to one row per customer number before the join, so duplicates cannot cause fan-out.
    Surrogate keys are ordered by gender before birthdate, so when the gender comes from the ERP, the birthdate
    is taken from the same ERP row.
    """
    demographics = cleaned_demographics(extract.demographics, extract.as_of)
    erp_records = demographics.unionByName(
        cleaned_locations(extract.locations), allowMissingColumns=True
    )
    erp_attributes = erp_records.groupBy("cid").agg(
        F.expr("min(cntry) AS country"),
        F.expr("min(bdate) AS earliest_birthdate"),
        F.expr(
            "min(struct(gen, bdate IS NULL, bdate)) FILTER (WHERE gen IS NOT NULL) AS by_gender"
        ),
    )
    joined = _join_erp_table(
        cleaned_customers(extract.customers), sized(erp_attributes), extract
    )
    return _with_gender(joined, "by_gender.gen").selectExpr(
        "cst_id AS customer_id",
        "cst_key AS customer_number",
        "cst_firstname AS first_name",
        "cst_lastname AS last_name",
        "country",
        "cst_marital_status AS marital_status",
        "gender",
        f"IF(cst_gndr = '{UNKNOWN}', by_gender.bdate, earliest_birthdate) AS birthdate",
    )


def product_attributes(extract: Extract) -> DataFrame:
    """Return one row per product number (including null), from the dimension row with the lowest surrogate key."""
    return first_per_key(
        build_product_rows(extract), ["product_number"], PRODUCT_KEY_ORDER
    )
