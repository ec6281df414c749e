"""Cleaning rules for each source, mapping cleaned column names to expressions over the raw columns.

A source's rules are applied in a single projection, so every rule sees only raw values. Rules are cached
per process because each step of building a column expression is a call into the JVM.
"""

from datetime import date
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.dates import compact_date, iso_date, null_if_after
from starloom.functions.money import line_amount, repair_price
from starloom.functions.text import decode, strip_prefix, standardize, strip

# Mappings from source codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"M": "Male", "F": "Female"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}
# Prefix on customer numbers in the ERP demographics.
ERP_PREFIX = "NAS"

# A raw product key consists of the category ID, a one-character separator and the product number.
CATEGORY_ID_LENGTH = 5
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


@cache
def customer_rules() -> dict[str, Column]:
    """Return rules that trim names, decode marital status and gender, and parse the create date."""
    return {
        "cst_firstname": strip("cst_firstname"),
        "cst_lastname": strip("cst_lastname"),
        "cst_marital_status": decode("cst_marital_status", MARITAL_STATUSES),
        "cst_gndr": decode("cst_gndr", CRM_GENDERS),
        "cst_create_date": iso_date("cst_create_date"),
    }


@cache
def demographic_rules(as_of: date) -> dict[str, Column]:
    """Return rules that convert ``cid`` to CRM format, null out birthdates after ``as_of`` and standardize gender."""
    return {
        "cid": strip_prefix("cid", ERP_PREFIX),
        "bdate": null_if_after(iso_date("bdate"), as_of),
        "gen": decode("gen", ERP_GENDERS),
    }


@cache
def location_rules() -> dict[str, Column]:
    """Return rules that convert ``cid`` to CRM format and map country codes to names."""
    return {
        "cid": F.replace("cid", F.lit("-")),
        "cntry": standardize("cntry", COUNTRY_CODES),
    }


@cache
def product_rules() -> dict[str, Column]:
    """Return rules that split the key, default null costs to zero, decode the product line and parse the start date."""
    return {
        "cat_id": F.translate(F.substring("prd_key", 1, CATEGORY_ID_LENGTH), "-", "_"),
        "prd_key": F.substr("prd_key", F.lit(CATEGORY_ID_LENGTH + 2)),
        "prd_cost": F.zeroifnull("prd_cost").cast("decimal(10,2)"),
        "prd_line": decode("prd_line", PRODUCT_LINES),
        "prd_start_dt": iso_date("prd_start_dt"),
    }


@cache
def sales_rules() -> dict[str, Column]:
    """Return rules that parse dates and repair measures. Both repairs use raw values, so results may still disagree."""
    return {
        **{name: compact_date(name) for name in SALES_DATES},
        "sls_sales": line_amount("sls_quantity", "sls_price"),
        "sls_price": repair_price("sls_sales", "sls_quantity", "sls_price"),
    }
