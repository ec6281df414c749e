"""Order consistency checks and imputation of missing order dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.ordering import histogram_percentile, add_window_running_totals
from starloom.plans.star.cleaning import clean_sales


def find_inconsistent_orders(lines: DataFrame) -> DataFrame:
    """Find orders with multiple customers or order dates, or with a ship or due date before the order date."""
    return (
        lines.filter("sls_ord_num IS NOT NULL")
        .groupBy(F.col("sls_ord_num").alias("order_number"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT sls_cust_id) AS customers"),
            # A second distinct count would triple the rows; collect_set is safe because dates have low cardinality.
            F.expr("bigint(size(collect_set(sls_order_dt))) AS order_dates"),
            F.expr("count_if(sls_ship_dt < sls_order_dt) AS shipped_early"),
            F.expr("count_if(sls_due_dt < sls_order_dt) AS due_early"),
        )
        .filter(
            "customers > 1 OR order_dates > 1 OR shipped_early > 0 OR due_early > 0"
        )
    )


def compute_median_shipping_lag(lines: DataFrame) -> DataFrame:
    """Return a single-value DataFrame with the lower median of days from order to shipment, ignoring negative lags."""
    lag_histogram = (
        lines.groupBy(F.expr("datediff(sls_ship_dt, sls_order_dt) AS lag"))
        .count()
        .filter("lag >= 0")
    )
    return add_window_running_totals(lag_histogram, "lag", ["count"]).agg(
        histogram_percentile("lag", "count", 50)
    )


def impute_order_dates(lines: DataFrame) -> DataFrame:
    """Return undated lines with an imputed date: the order's earliest date, or else ship date minus the median lag."""
    undated_lines = lines.filter("sls_order_dt IS NULL").select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_ship_dt"
    )
    partly_dated_orders = (
        lines.groupBy("sls_ord_num")
        .agg(
            F.expr("min(sls_order_dt) AS from_order"),
            F.expr("any(sls_order_dt IS NULL) AS needed"),
        )
        .filter("needed AND from_order IS NOT NULL")
        .drop("needed")
    )
    return (
        lookup(undated_lines, partly_dated_orders, "sls_ord_num")
        .withColumn(
            "from_shipment",
            F.date_sub("sls_ship_dt", compute_median_shipping_lag(lines).scalar()),
        )
        .selectExpr(
            *undated_lines.columns,
            "coalesce(from_order, from_shipment) AS filled_date",
            """CASE WHEN from_order IS NOT NULL THEN 'order'
                    WHEN from_shipment IS NOT NULL THEN 'ship'
                    ELSE 'none' END AS method""",
        )
    )


def order_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with conflicting lines, or with a ship or due date before the order date."""
    return find_inconsistent_orders(clean_sales(spark, data_dir))


def order_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an order date for each line whose order date is null after cleaning."""
    return impute_order_dates(clean_sales(spark, data_dir))
