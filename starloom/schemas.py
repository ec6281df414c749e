"""Table definitions for the sources and the star schema."""

from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple, Self

# Default reference date for computing ages and detecting future dates. A run can override it.
AS_OF = date(2026, 1, 1)


class Partitioning(NamedTuple):
    """A partition column, its type, and the SQL expression that derives it from the table's columns.

    Set ``few_values`` for a low-cardinality column: every task may then write to every partition, avoiding a shuffle.
    """

    column: str
    type: str
    sql: str
    few_values: bool = False


def partition_by_id_range(column: str) -> Partitioning:
    """Partition into buckets of a million consecutive ids, so recent ids, which change most, span few partitions."""
    return Partitioning("id_bucket", "bigint", f"pmod({column} DIV 1000000, 4096)")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, ordered columns with SQL types, and optional partitioning."""

    name: str
    columns: dict[str, str]
    partitioning: Partitioning | None = None

    @property
    def spark_types(self) -> dict[str, str]:
        """The DataFrame column types, with ``varchar(n)`` mapped to ``string``."""
        return {
            name: "string" if dtype.startswith("varchar") else dtype
            for name, dtype in self.columns.items()
        }

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.spark_types.items()
        )

    def as_built(self, **type_overrides: str) -> Self:
        """Return a ``built_<name>`` copy of the definition with unbounded strings and the given type overrides."""
        return replace(
            self, name=f"built_{self.name}", columns=self.spark_types | type_overrides
        )


CUSTOMERS = Table(
    "crm_cust_info",
    {
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "string",
    },
)
DEMOGRAPHICS = Table(
    "erp_cust_az12", {"cid": "string", "bdate": "string", "gen": "string"}
)
LOCATIONS = Table("erp_loc_a101", {"cid": "string", "cntry": "string"})
PRODUCTS = Table(
    "crm_prd_info",
    {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "decimal(10,2)",
        "prd_line": "string",
        "prd_start_dt": "string",
        "prd_end_dt": "string",
    },
)
CATEGORIES = Table(
    "erp_px_cat_g1v2",
    {"id": "string", "cat": "string", "subcat": "string", "maintenance": "string"},
)
SALES = Table(
    "crm_sales_details",
    {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "decimal(12,2)",
        "sls_quantity": "int",
        "sls_price": "decimal(10,2)",
    },
)

# Relative path of each source within a CSV extract folder.
SOURCE_PATHS = {
    CUSTOMERS: "source_crm/cust_info.csv",
    PRODUCTS: "source_crm/prd_info.csv",
    SALES: "source_crm/sales_details.csv",
    DEMOGRAPHICS: "source_erp/CUST_AZ12.csv",
    LOCATIONS: "source_erp/LOC_A101.csv",
    CATEGORIES: "source_erp/PX_CAT_G1V2.csv",
}
SOURCES = tuple(SOURCE_PATHS)
# Source columns that store dates as strings.
TEXT_DATE_COLUMNS = ("cst_create_date", "bdate", "prd_start_dt", "prd_end_dt")

# Each feed message contains one row of a CRM table, sent after the extract was taken.
ENVELOPE_COLUMNS = {
    "msg_id": "bigint",
    "recorded_at": "timestamp",
    "sent_at": "timestamp",
}
CUSTOMER_FEED = Table("crm_cust_feed", ENVELOPE_COLUMNS | CUSTOMERS.columns)
PRODUCT_FEED = Table("crm_prd_feed", ENVELOPE_COLUMNS | PRODUCTS.columns)
SALES_FEED = Table("crm_sales_feed", ENVELOPE_COLUMNS | SALES.columns)
FEEDS = {CUSTOMERS: CUSTOMER_FEED, PRODUCTS: PRODUCT_FEED, SALES: SALES_FEED}

# Raw CSV files delivered by branch offices, one row per file.
DELIVERED_FILES = Table(
    "extract_files",
    {
        "file_id": "bigint",
        "delivery_id": "bigint",
        "file_path": "string",
        "file_text": "string",
    },
)

DIM_CUSTOMERS = Table(
    "dim_customers",
    {
        "customer_key": "bigint",
        "customer_id": "bigint",
        "customer_number": "varchar(50)",
        "first_name": "varchar(50)",
        "last_name": "varchar(50)",
        "country": "varchar(50)",
        "marital_status": "varchar(20)",
        "gender": "varchar(20)",
        "birthdate": "date",
        "create_date": "date",
    },
)
DIM_PRODUCTS = Table(
    "dim_products",
    {
        "product_key": "bigint",
        "product_id": "bigint",
        "product_number": "varchar(50)",
        "product_name": "varchar(100)",
        "category_id": "varchar(50)",
        "category": "varchar(50)",
        "subcategory": "varchar(50)",
        "maintenance": "varchar(20)",
        "cost": "decimal(10,2)",
        "product_line": "varchar(50)",
        "start_date": "date",
    },
)
FACT_SALES = Table(
    "fact_sales",
    {
        "order_number": "varchar(50)",
        "product_key": "bigint",
        "customer_key": "bigint",
        "order_date": "date",
        "shipping_date": "date",
        "due_date": "date",
        "sales": "decimal(12,2)",
        "quantity": "int",
        "price": "decimal(10,2)",
    },
)

# In load order: the fact table references both dimensions, with foreign keys named after their surrogate keys.
STAR_TABLES = (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)
SURROGATE_KEYS = {DIM_CUSTOMERS: "customer_key", DIM_PRODUCTS: "product_key"}
SOURCES_BY_TARGET = {
    DIM_CUSTOMERS: (CUSTOMERS, DEMOGRAPHICS, LOCATIONS),
    DIM_PRODUCTS: (PRODUCTS, CATEGORIES),
    FACT_SALES: (SALES,),
}

# The star schema before warehouse length and precision limits apply. These types fit any value the sources produce.
BUILT_CUSTOMERS = DIM_CUSTOMERS.as_built()
BUILT_PRODUCTS = DIM_PRODUCTS.as_built()
BUILT_SALES = FACT_SALES.as_built(sales="decimal(20,2)", price="decimal(12,2)")
BUILT_TABLES = (BUILT_CUSTOMERS, BUILT_PRODUCTS, BUILT_SALES)
