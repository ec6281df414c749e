"""Customer reports: purchase summaries, RFM scores, cohort retention and active customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import age_in_years, date_literal
from starloom.functions.money import sum_money, sum_units
from starloom.operators.ordering import add_running_totals, add_window_running_totals
from starloom.plans.star.dimensions import customer_attributes
from starloom.plans.star.facts import read_sales_lines, sales_lines
from starloom.schemas import AS_OF
from starloom.scratch import checkpoint
from starloom.sources.extract import read_extract

# Maps each score to its measure, signed so that higher is always better.
RFM_MEASURES = {"r_score": "-recency_days", "f_score": "orders", "m_score": "revenue"}
ACTIVITY_WINDOW_DAYS = (1, 30, 365)


def build_customer_summary(
    customers: DataFrame, lines: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Summarize orders, products, revenue and first and last order dates per known customer. Non-buyers get zero totals."""
    totals = lines.groupBy("customer_id").agg(
        F.expr("count(DISTINCT order_number) AS orders"),
        F.expr("count(DISTINCT product_number) AS products"),
        sum_units("quantity").alias("units"),
        sum_money("sales").alias("revenue"),
        F.expr("min(order_date) AS first_order"),
        F.expr("max(order_date) AS last_order"),
    )
    demographics = customers.select(
        "customer_id",
        "country",
        age_in_years("birthdate", date_literal(as_of)).alias("age"),
    )
    return (
        demographics.join(totals, "customer_id", "left")
        .fillna(0, ["orders", "products", "units", "revenue"])
        .selectExpr("*", "try_divide(double(revenue), orders) AS avg_order_value")
    )


def compute_rfm_measures(lines: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute recency, frequency and monetary value per customer from lines dated before ``as_of``."""
    return (
        lines.filter(f"customer_id IS NOT NULL AND order_date < DATE '{as_of}'")
        .groupBy("customer_id")
        .agg(
            F.expr(f"datediff(DATE '{as_of}', max(order_date)) AS recency_days"),
            F.expr("count(DISTINCT order_number) AS orders"),
            sum_money("sales").alias("revenue"),
        )
    )


def with_rfm_scores(measures: DataFrame) -> DataFrame:
    """Add three quintile scores from 1 to 5, based on the fraction of customers with a strictly worse measure.

    Scores are monotonic in their measures, so only the lower threshold of each score level is needed (15 in total).
    The thresholds are derived from running counts of the distinct values.
    """
    measures = checkpoint(measures)
    stack_args = ", ".join(
        f"'{score}', CAST({sql} AS decimal(38,2))"
        for score, sql in RFM_MEASURES.items()
    )
    histogram = measures.selectExpr(
        f"stack({len(RFM_MEASURES)}, {stack_args}) AS (score, value)"
    )
    histogram = histogram.groupBy("score", "value").count()
    thresholds = (
        add_running_totals(histogram, ["value"], ["count"], keys=["score"])
        .groupBy(
            "score", F.expr("1 + 5 * (running_count - count) DIV total_count AS level")
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def build_score_sql(score: str) -> str:
        level_exprs = [
            f"IF({RFM_MEASURES[score]} >= {row.lowest}BD, {row.level}, 1)"
            for row in thresholds
            if row.score == score
        ]
        return f"array_max(array({', '.join(['1', *level_exprs])})) AS {score}"

    return measures.selectExpr("*", *map(build_score_sql, RFM_MEASURES))


def compute_cohort_activity(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention for each cohort, defined by first purchase month."""
    return (
        lines.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", F.expr("trunc(order_date, 'month') AS month"))
        .agg(F.sum("sales").alias("sales"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"), sum_money("sales").alias("revenue")
        )
        .selectExpr(
            "*",
            "active_customers / max(active_customers) OVER (PARTITION BY cohort_month) AS retention",
        )
    )


def active_customers(
    lines: DataFrame, window_days: tuple[int, ...] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Compute exact distinct buyer counts per trailing window, plus new customers, for each trading day.

    Each purchase starts an activity interval that ends when the window expires or the customer buys again. A customer's
    intervals don't overlap, so a running total of interval starts minus ends counts each customer once.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    purchase_days = lines.select("customer_id", "order_date").dropna().distinct()
    purchase_days = purchase_days.withColumns(
        {
            "next_visit": F.lead("order_date").over(customer_window),
            "is_first": F.isnull(F.lag("order_date").over(customer_window)),
        }
    )
    interval_ends = ", ".join(
        f"least(date_add(order_date, {days}), next_visit), {days}"
        for days in window_days
    )
    daily_deltas = (
        purchase_days.selectExpr(
            "is_first",
            f"stack({len(window_days) + 1}, order_date, 0, {interval_ends}) AS (day, ending)",
        )
        .groupBy("day")
        .agg(
            F.expr("any(ending = 0) AS trading"),
            F.expr("count_if(ending = 0 AND is_first) AS new_customers"),
            *[
                F.expr(
                    f"count_if(ending = 0) - count_if(ending = {days}) AS change_{days}"
                )
                for days in window_days
            ],
        )
    )
    return (
        add_window_running_totals(
            daily_deltas, "day", [f"change_{days}" for days in window_days]
        )
        .filter("trading")
        .selectExpr(
            "day AS order_date",
            *[f"running_change_{days} AS active_{days}" for days in window_days],
            "new_customers",
        )
    )


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per customer, including customers with no purchases."""
    extract = read_extract(spark, data_dir)
    return build_customer_summary(
        customer_attributes(extract), sales_lines(extract.sales), extract.as_of
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value relative to all other buyers."""
    extract = read_extract(spark, data_dir)
    return with_rfm_scores(
        compute_rfm_measures(sales_lines(extract.sales), extract.as_of)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly cohort of first-time buyers that buys again in later months."""
    return compute_cohort_activity(read_sales_lines(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers for each trading day and its trailing 30-day and 365-day windows."""
    return active_customers(read_sales_lines(spark, data_dir))
