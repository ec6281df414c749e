"""Product reports: summaries, margins, year-over-year revenue, ABC classes and top sellers by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import sum_money, sum_units
from starloom.operators.asof import as_of_join
from starloom.operators.joins import lookup
from starloom.operators.ordering import add_running_totals
from starloom.operators.ranking import first_per_key, top_n_per_key
from starloom.plans.reports.mart import build_mart_lines
from starloom.plans.star.cleaning import (
    VERSION_TIEBREAKERS,
    cleaned_sales,
    product_versions,
)
from starloom.plans.star.dimensions import product_attributes
from starloom.plans.star.facts import read_sales_lines, sales_lines
from starloom.scratch import checkpoint
from starloom.sources.extract import read_extract


def build_product_summary(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each product's order and customer counts, revenue, margin at current cost and category revenue share."""
    product_totals = lines.groupBy("product_number").agg(
        F.expr("count(DISTINCT order_number) AS orders"),
        F.expr("count(DISTINCT customer_id) AS customers"),
        sum_units("quantity").alias("units"),
        sum_money("sales").alias("revenue"),
        sum_units("IF(sales IS NULL, 0, quantity)").alias("priced_units"),
        F.expr("max(order_date) AS last_order"),
    )
    catalog = products.filter("product_number IS NOT NULL").select(
        "product_number", "product_name", "category", "cost"
    )
    summary = checkpoint(
        catalog.join(product_totals, "product_number", "left")
        .fillna(0, ["orders", "customers", "units", "revenue", "priced_units"])
        .selectExpr(
            "* EXCEPT (priced_units, last_order)",
            "CAST(revenue - priced_units * cost AS decimal(38,2)) AS margin",
            "last_order",
        )
    )
    category_totals = summary.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    return lookup(summary, category_totals, "category", nulls_match=True).selectExpr(
        *summary.columns,
        "try_divide(double(revenue), double(category_revenue)) AS category_share",
    )


def compute_point_in_time_margins(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each cleaned sales line to the product version effective on its order date and compute the margin."""
    latest_per_day = first_per_key(
        versions,
        ["prd_key", "prd_start_dt"],
        map(F.desc_nulls_first, VERSION_TIEBREAKERS),
    )
    costs = latest_per_day.selectExpr(
        "prd_key", "prd_start_dt", "prd_id", "prd_cost AS unit_cost"
    )
    lines = lines.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales"
    )
    return as_of_join(
        lines,
        costs,
        {"sls_prd_key": "prd_key"},
        at="sls_order_dt",
        since="prd_start_dt",
    ).selectExpr(
        "* EXCEPT (prd_start_dt)",
        "CAST(sls_sales - sls_quantity * unit_cost AS decimal(22,2)) AS margin",
    )


def compare_yearly_revenue(lines: DataFrame) -> DataFrame:
    """Compare each product's yearly revenue with the previous calendar year and with the product's yearly mean."""
    by_product = "PARTITION BY product_number"
    return (
        lines.groupBy("product_number", F.expr("year(order_date) AS order_year"))
        .agg(sum_money("sales").alias("revenue"))
        .dropna(subset=["product_number", "order_year"])
        .selectExpr(
            "*",
            f"""max(revenue) OVER ({by_product} ORDER BY order_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
                AS previous_revenue""",
            f"revenue * count(*) OVER ({by_product}) - sum(revenue) OVER ({by_product}) AS lead",
        )
        .selectExpr(
            "* EXCEPT (lead)",
            "IF(previous_revenue > 0, double(revenue - previous_revenue) / double(previous_revenue), NULL) AS growth",
            "CASE WHEN lead > 0 THEN 'above' WHEN lead < 0 THEN 'below' ELSE 'equal' END AS versus_average",
        )
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify each by the cumulative share of higher-ranked products."""
    revenues = (
        lines.groupBy("product_number")
        .agg(sum_money("sales").alias("revenue"), F.lit(1).alias("products"))
        .filter("product_number IS NOT NULL AND revenue > 0")
    )
    return add_running_totals(
        revenues, [F.desc("revenue"), "product_number"], ["products", "revenue"]
    ).selectExpr(
        "product_number",
        "revenue",
        "running_products AS place",
        "double(running_revenue) / double(total_revenue) AS cumulative_share",
        f"""CASE WHEN (running_revenue - revenue) * 100 < total_revenue * {a_percent} THEN 'A'
                 WHEN (running_revenue - revenue) * 100 < total_revenue * {b_percent} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def rank_best_sellers(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue for each country and year."""
    revenues = (
        lines.groupBy(
            "country", F.expr("year(order_date) AS order_year"), "product_number"
        )
        .agg(sum_money("sales").alias("revenue"))
        .dropna()
    )
    ranked = top_n_per_key(
        revenues,
        ["country", "order_year"],
        [F.desc("revenue"), "product_number"],
        top_n,
    )
    return ranked.select("country", "order_year", "place", "product_number", "revenue")


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per current product, including products with no sales."""
    extract = read_extract(spark, data_dir)
    return build_product_summary(
        product_attributes(extract), sales_lines(extract.sales)
    )


def sales_asof_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line's margin at the cost as of its order date. The star schema only has current costs."""
    extract = read_extract(spark, data_dir)
    return compute_point_in_time_margins(
        cleaned_sales(extract.sales), product_versions(extract.products)
    )


def product_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's yearly revenue and year-over-year growth."""
    return compare_yearly_revenue(read_sales_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C."""
    return assign_abc_classes(read_sales_lines(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each country and year."""
    return rank_best_sellers(
        build_mart_lines(read_extract(spark, data_dir), customer=["country"])
    )
