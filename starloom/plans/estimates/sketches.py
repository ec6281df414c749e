"""Estimate distinct counts, quantiles, heavy hitters and set overlaps in bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import sum_money
from starloom.operators.stacking import union_all, union_with_label
from starloom.plans.reports.mart import build_mart_lines
from starloom.plans.star.cleaning import (
    cleaned_demographics,
    cleaned_locations,
    product_versions,
)
from starloom.plans.star.facts import read_sales_lines
from starloom.schemas import Table
from starloom.scratch import checkpoint, observe_metrics
from starloom.sinks.warehouse import Warehouse
from starloom.sources.extract import Extract, read_extract

# Sketches have 2^14 entries, for a standard error below 1%.
LOG_SKETCH_SIZE = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000
# Amounts below this keep cent precision when the quantile sketch converts them to doubles.
_MAX_EXACT_IN_DOUBLE = 10**13

BUYER_SKETCHES = Table(
    "buyer_sketches",
    {
        "category": "string",
        "order_year": "int",
        "order_month": "int",
        "line_count": "bigint",
        "sketch": "binary",
    },
)


def build_monthly_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per category and month. Sketches can be merged across any months."""
    return (
        lines.dropna(subset=["customer_id", "order_date"])
        .groupBy(
            "category",
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", LOG_SKETCH_SIZE).alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and per year (reported as month 0), using only the monthly sketches."""
    yearly_sketches = sketches.groupBy("category", "order_year").agg(
        F.lit(0).alias("order_month"),
        F.sum("line_count").alias("line_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return sketches.unionByName(yearly_sketches).selectExpr(
        "* EXCEPT (sketch)", "hll_sketch_estimate(sketch) AS buyers"
    )


def estimate_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Return the order count and approximate order value ``QUANTILES`` per month of each order's earliest date."""
    orders = (
        lines.filter("order_number IS NOT NULL")
        .groupBy("order_number")
        .agg(
            F.expr("trunc(min(order_date), 'month') AS order_month"),
            sum_money("sales").alias("value"),
        )
        .filter("order_month IS NOT NULL")
    )
    quantile_arrays = orders.groupBy("order_month").agg(
        F.count("*").alias("orders"),
        F.percentile_approx("value", list(QUANTILES.values()), RANK_ACCURACY).alias(
            "at"
        ),
    )
    monthly_quantiles, observation = observe_metrics(
        quantile_arrays.selectExpr(
            "* EXCEPT (at)",
            *[f"at[{index}] AS {name}" for index, name in enumerate(QUANTILES)],
        ),
        blurred=f"count_if(exists(array({', '.join(QUANTILES)}), value -> abs(value) >= {_MAX_EXACT_IN_DOUBLE}))",
    )
    monthly_quantiles = checkpoint(monthly_quantiles)
    if not observation.get["blurred"]:
        return monthly_quantiles
    # Restore cent precision from the original order values. The broadcast side has one row per calendar month.
    exact_value_aggs = [
        F.expr(f"min(value) FILTER (WHERE double(value) = double({name})) AS {name}")
        for name in QUANTILES
    ]
    return (
        orders.join(F.broadcast(monthly_quantiles), "order_month")
        .groupBy("order_month", "orders")
        .agg(*exact_value_aggs)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support_denominator: int = 200
) -> DataFrame:
    """Return each column's non-null values found in at least ``1 / support_denominator`` of rows, with their counts.

    The first pass keeps a few hundred counters per column and may yield false positives, but no false negatives.
    The second pass counts only those candidates.
    """
    candidates = df.freqItems(list(columns), support=0.8 / support_denominator).first()
    candidate_rows_by_column = {
        name: df.filter(F.col(name).isin(values)).selectExpr(
            f"string(`{name}`) AS key_value"
        )
        for name, values in zip(columns, candidates)
    }
    return (
        union_with_label(candidate_rows_by_column, "column_name")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_lines"))
        .filter(
            F.col("estimated_lines") * support_denominator
            >= df.selectExpr("count(*)").scalar()
        )
    )


def estimate_key_overlaps(extract: Extract) -> DataFrame:
    """Estimate the distinct left, right and shared keys of each star schema join, using theta sketches."""
    join_sides = {
        "demographics": (
            extract.customers.select("cst_key"),
            cleaned_demographics(extract.demographics).select("cid"),
        ),
        "locations": (
            extract.customers.select("cst_key"),
            cleaned_locations(extract.locations).select("cid"),
        ),
        "customers": (
            extract.sales.select("sls_cust_id"),
            extract.customers.select("cst_id"),
        ),
        "products": (
            extract.sales.select("sls_prd_key"),
            product_versions(extract.products).select("prd_key"),
        ),
    }
    # Hash the keys to give them a common type and to count empty strings, which a sketch would skip.
    hashed_keys = union_all(
        df.toDF("key")
        .dropna()
        .selectExpr(
            f"'{join_name}' AS link", f"'{side}' AS side", "xxhash64(key) AS key"
        )
        for join_name, sides in join_sides.items()
        for side, df in zip(("left", "right"), sides)
    )
    all_joins = hashed_keys.sparkSession.range(1).select(
        F.explode(F.lit(list(join_sides))).alias("link")
    )
    sketch_sql = f"theta_sketch_agg(key, {LOG_SKETCH_SIZE})"
    return (
        hashed_keys.unionByName(all_joins, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            F.expr(f"{sketch_sql} FILTER (WHERE side = 'left') AS a"),
            F.expr(f"{sketch_sql} FILTER (WHERE side = 'right') AS b"),
        )
        .selectExpr(
            "link",
            "theta_sketch_estimate(a) AS left_keys",
            "theta_sketch_estimate(b) AS right_keys",
            "theta_sketch_estimate(theta_intersection(a, b)) AS shared_keys",
        )
        .withColumn("shared_keys", F.least("shared_keys", "left_keys", "right_keys"))
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store a buyer sketch per category and month, and estimate monthly and yearly distinct buyers from them."""
    sketches = build_monthly_buyer_sketches(
        build_mart_lines(read_extract(spark, data_dir), product=["category"])
    )
    return estimate_distinct_buyers(
        Warehouse(spark, target).replace(BUYER_SKETCHES, sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each month."""
    return estimate_order_value_quantiles(read_sales_lines(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with at least 0.5% of all sales lines, such as catch-all accounts."""
    return find_heavy_hitters(
        read_extract(spark, data_dir).sales, ["sls_cust_id", "sls_prd_key"]
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate join key overlap between sources, as an early warning of an incorrect or partial extract."""
    return estimate_key_overlaps(read_extract(spark, data_dir))
