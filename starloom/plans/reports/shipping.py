"""Shipping reports: order-to-shipment lag and daily open order backlog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import sum_money, sum_units
from starloom.operators.ordering import histogram_percentile, add_window_running_totals
from starloom.plans.reports.mart import build_mart_lines
from starloom.plans.star.facts import read_sales_lines
from starloom.sources.extract import read_extract

REPORTING_PERIOD = (date(2022, 1, 1), date(2025, 12, 31))


def compute_shipping_lag_stats(lines: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of days to shipment, and the late line count, per country and year.

    Percentiles come from a histogram of the lag, so a group's lines are never collected or sorted. Lines without a
    valid lag are dropped by filtering on the aggregated count. A filter on the lag itself would be pushed down to the
    scan, duplicating each date-parsing expression several times.
    """
    lag_expr = "greatest(datediff(shipping_date, order_date), -1) AS lag"
    histogram = (
        lines.selectExpr("*", "year(order_date) AS order_year", lag_expr)
        .groupBy("country", "order_year", "lag")
        .agg(
            F.expr("count_if(lag >= 0) AS lines"),
            F.expr("count_if(shipping_date > due_date) AS late"),
        )
        .filter("lines > 0")
    )
    return (
        add_window_running_totals(
            histogram, "lag", ["lines"], keys=["country", "order_year"]
        )
        .groupBy("country", "order_year")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(lag * lines) / sum(lines) AS mean_days"),
            histogram_percentile("lag", "lines", 50).alias("median_days"),
            histogram_percentile("lag", "lines", 95).alias("p95_days"),
            F.expr("sum(late) AS after_due"),
        )
    )


def compute_daily_backlog(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the count and value of unshipped lines, and the past-due line count, for each day in a date range.

    Each line produces at most three deltas, regardless of how long it stays open. The backlog is the running
    total of those deltas over a date spine.
    """
    open_intervals = (
        lines.groupBy("order_date", "shipping_date", "due_date")
        .agg(F.expr("count(*) AS lines"), F.expr("sum(sales) AS value"))
        .filter("shipping_date > order_date")
        .selectExpr(
            "*", "IF(date_add(due_date, 1) < shipping_date, lines, 0) AS overdue"
        )
    )
    deltas = open_intervals.selectExpr(
        """stack(3, order_date, lines, value, 0L,
                    greatest(order_date, date_add(due_date, 1)), 0L, NULL, overdue,
                    shipping_date, -lines, -value, -overdue) AS (day, lines, value, overdue)"""
    )
    date_spine = lines.sparkSession.sql(
        f"SELECT explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS day"
    )
    daily_deltas = (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            sum_units("lines").alias("lines"),
            sum_money("value").alias("value"),
            sum_units("overdue").alias("overdue"),
        )
    )
    return (
        add_window_running_totals(daily_deltas, "day", ["lines", "value", "overdue"])
        .filter(f"day BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
        .selectExpr(
            "day AS backlog_date",
            "running_lines AS open_lines",
            "running_value AS open_value",
            "running_overdue AS past_due_lines",
        )
    )


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on days from order to shipment per country and year."""
    return compute_shipping_lag_stats(
        build_mart_lines(read_extract(spark, data_dir), customer=["country"])
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of unshipped order lines for each day of the reporting period."""
    return compute_daily_backlog(read_sales_lines(spark, data_dir), *REPORTING_PERIOD)
