"""Source-to-warehouse revenue reconciliation and checks for suspicious amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import line_amount, sum_money
from starloom.operators.copies import count_row_occurrences
from starloom.operators.joins import lookup
from starloom.operators.ordering import histogram_percentile, add_running_totals
from starloom.plans.star import rules
from starloom.plans.star.cleaning import cleaned_sales
from starloom.plans.star.facts import build_star
from starloom.sources.extract import read_extract


def _with_cleaned_values(raw_lines: DataFrame) -> DataFrame:
    """Add cleaned ``sales``, ``price`` and ``order_date`` columns to the raw lines."""
    cleaning_rules = rules.sales_rules()
    return raw_lines.withColumns(
        {
            "sales": cleaning_rules["sls_sales"],
            "price": cleaning_rules["sls_price"],
            "order_date": cleaning_rules["sls_order_dt"],
        }
    )


def summarize_repair_impact(raw_lines: DataFrame) -> DataFrame:
    """Summarize line counts, revenue before and after repair, and remaining issues by raw amount and price state."""
    sales_state = """CASE WHEN sls_sales IS NULL THEN 'null'
                          WHEN sls_sales <= 0 THEN 'not_positive'
                          WHEN sales IS NULL THEN 'unverifiable'
                          WHEN sales != sls_sales THEN 'mismatch'
                          ELSE 'ok' END AS sales_state"""
    price_state = """CASE WHEN sls_price IS NULL THEN 'null'
                          WHEN sls_price = 0 THEN 'zero'
                          WHEN sls_price < 0 THEN 'negative'
                          ELSE 'ok' END AS price_state"""
    return (
        _with_cleaned_values(raw_lines)
        .groupBy(F.expr(sales_state), F.expr(price_state))
        .agg(
            F.expr("count(*) AS line_count"),
            sum_money("sls_sales").alias("sales_before"),
            sum_money("sales").alias("sales_after"),
            F.expr("count_if(sls_sales IS NOT NULL AND sales IS NULL) AS erased_lines"),
            F.expr("count_if(sales != sls_quantity * price) AS still_inconsistent"),
        )
    )


def reconcile_monthly_revenue(raw_lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile source and fact revenue by order month, splitting the difference into repairs and join fan-out."""
    month = F.expr("trunc(order_date, 'month') AS order_month")
    source_totals = (
        _with_cleaned_values(raw_lines)
        .groupBy(month)
        .agg(
            F.expr("count(*) AS source_lines"),
            F.expr("sum(sls_sales) AS raw"),
            F.expr("sum(sales) AS cleaned"),
        )
    )
    fact_totals = fact.groupBy(month).agg(
        F.expr("count(*) AS fact_lines"),
        F.expr("sum(sales) AS joined"),
        F.expr(
            "sum(sales) FILTER (WHERE product_key IS NULL OR customer_key IS NULL) AS orphaned"
        ),
    )
    return (
        source_totals.unionByName(fact_totals, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("source_lines", "fact_lines")
            ],
            *[
                sum_money(name).alias(name)
                for name in ("raw", "cleaned", "joined", "orphaned")
            ],
        )
        .selectExpr(
            "order_month",
            "source_lines",
            "raw AS source_amount",
            "cleaned - raw AS repair_effect",
            "joined - cleaned AS join_effect",
            "fact_lines",
            "joined AS fact_amount",
            "orphaned AS orphan_amount",
        )
    )


def find_duplicate_lines(raw_lines: DataFrame) -> DataFrame:
    """Return each duplicated raw line with its occurrence count (``copies``) and the revenue its duplicates add."""
    excess_revenue = F.zeroifnull(
        (F.col("copies") - 1) * line_amount("sls_quantity", "sls_price")
    )
    return (
        count_row_occurrences(raw_lines, "copies")
        .filter("copies > 1")
        .withColumn("excess_revenue", excess_revenue.cast("decimal(38,2)"))
    )


def find_price_outliers(
    lines: DataFrame, factor: int = 5, min_lines: int = 10
) -> DataFrame:
    """Return cleaned lines priced at least ``factor`` times above or below their product's exact lower median.

    Products with fewer than ``min_lines`` priced lines are skipped.
    """
    priced_lines = lines.filter("sls_prd_key IS NOT NULL AND sls_price > 0")
    priced_lines = priced_lines.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_price"
    )
    histogram = priced_lines.groupBy("sls_prd_key", "sls_price").agg(
        F.count("*").alias("lines")
    )
    medians = (
        add_running_totals(histogram, ["sls_price"], ["lines"], keys=["sls_prd_key"])
        .filter(f"total_lines >= {min_lines}")
        .groupBy("sls_prd_key")
        .agg(histogram_percentile("sls_price", "lines", 50).alias("median_price"))
    )
    direction = f"""CASE WHEN sls_price >= {factor} * median_price THEN 'high'
                         WHEN sls_price * {factor} <= median_price THEN 'low' END AS direction"""
    return (
        lookup(priced_lines, medians, "sls_prd_key", "inner")
        .selectExpr("*", direction)
        .filter("direction IS NOT NULL")
    )


def sales_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of lines and the revenue affected by each repair rule."""
    return summarize_repair_impact(read_extract(spark, data_dir).sales)


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly control totals between the source and the fact table."""
    extract = read_extract(spark, data_dir)
    return reconcile_monthly_revenue(extract.sales, build_star(extract).sales)


def repeated_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sales lines in the source. The load does not deduplicate them."""
    return find_duplicate_lines(read_extract(spark, data_dir).sales)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales lines whose price passes the repair rules but is far from the product's median."""
    return find_price_outliers(cleaned_sales(read_extract(spark, data_dir).sales))
