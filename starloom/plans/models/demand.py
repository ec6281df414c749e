"""Demand forecasting and price elasticity models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import sum_units
from starloom.plans.reports.mart import with_product_attribute
from starloom.plans.star.facts import sales_lines
from starloom.scratch import checkpoint, observe_metrics
from starloom.sources.extract import read_extract

FORECAST_START = date(2025, 12, 4)
FORECAST_WEEKS = 4
# Baseline demand is the daily mean over this many days before the forecast start.
BASELINE_WINDOW_DAYS = 84
# Unit volume at which a category's own factors and the pooled factors get equal weight.
SHRINKAGE_UNITS = 20_000

# Exactly 52 weeks, so that year-over-year comparisons align on the weekday.
_SEASONAL_LAG_DAYS = 364


def forecast_daily_demand(
    lines: DataFrame, start: date = FORECAST_START, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Return daily forecast and actual units per category from ``start``, fitted only on earlier sales.

    The forecast is the current baseline times a weekday factor and a weekly factor. The weekly factor is the ratio
    of the same week in prior years to its preceding baseline, so it captures both seasonality and growth.
    Factors for low-volume categories are shrunk towards the pooled factors of all categories.
    """
    daily_units = (
        lines.groupBy(
            "category", F.expr(f"datediff(order_date, DATE '{start}') AS day")
        )
        .agg(sum_units("quantity").alias("units"))
        .filter(f"day < {7 * weeks}")
        .selectExpr(
            "*",
            f"pmod(day + {BASELINE_WINDOW_DAYS}, {_SEASONAL_LAG_DAYS}) - {BASELINE_WINDOW_DAYS} AS phase",
        )
        # Use a prior year only if the category was on sale for that year's entire baseline window.
        .selectExpr(
            "*",
            f"day < phase AND day - phase - {BASELINE_WINDOW_DAYS} >= min(day) OVER (PARTITION BY category) AS comparable",
        )
    )
    period_filters = {
        "recent": f"day BETWEEN -{BASELINE_WINDOW_DAYS} AND -1",
        "past": "day < 0",
        "past_level": "comparable AND phase < 0",
        **{
            f"week_{week}": f"comparable AND floor(phase / 7) = {week}"
            for week in range(weeks)
        },
        **{
            f"weekday_{weekday}": f"day < 0 AND pmod(day, 7) = {weekday}"
            for weekday in range(7)
        },
    }
    category_stats = daily_units.groupBy("category").agg(
        F.expr(f"least(-min(day), {BASELINE_WINDOW_DAYS}) AS level_days"),
        F.expr(
            "map_from_entries(collect_list(struct(day, units)) FILTER (WHERE day >= 0)) AS actual"
        ),
        *[
            F.expr(f"greatest(sum(units) FILTER (WHERE {sql}), 0D) AS {name}")
            for name, sql in period_filters.items()
        ],
    )
    category_stats, observation = observe_metrics(
        category_stats.filter("level_days > 0"),
        **{name: f"sum({name})" for name in period_filters},
    )
    category_stats = checkpoint(category_stats)
    pooled_totals = observation.get

    def build_factors_sql(
        period_cols: list[str], total_col: str, neutral_ratio: float
    ) -> str:
        """Build a SQL array of period-to-total ratios, shrunk towards the pooled ratios and divided by ``neutral_ratio``."""
        pooled_ratios = [
            (
                pooled_totals[period_col] / pooled_totals[total_col]
                if pooled_totals[total_col]
                else neutral_ratio
            )
            for period_col in period_cols
        ]
        factor_exprs = [
            f"({period_col} + {SHRINKAGE_UNITS * ratio!r}D) / ({total_col} + {SHRINKAGE_UNITS}) / {neutral_ratio!r}D"
            for period_col, ratio in zip(period_cols, pooled_ratios)
        ]
        return f"array({', '.join(factor_exprs)})"

    weekly_factors = build_factors_sql(
        [f"week_{week}" for week in range(weeks)],
        "past_level",
        7 / BASELINE_WINDOW_DAYS,
    )
    weekday_factors = build_factors_sql(
        [f"weekday_{weekday}" for weekday in range(7)], "past", 1 / 7
    )
    return category_stats.selectExpr(
        "*", f"explode(sequence(0, {7 * weeks - 1})) AS day"
    ).selectExpr(
        "category",
        f"date_add(DATE '{start}', day) AS forecast_date",
        "coalesce(try_element_at(actual, day), 0) AS actual_units",
        f"recent / level_days * {weekly_factors}[int(day / 7)] * {weekday_factors}[day % 7] AS forecast_units",
    )


def compute_price_moments(lines: DataFrame) -> DataFrame:
    """Compute centred moments of log price and log quantity per product, using lines with positive price and quantity."""
    return (
        lines.filter("product_number IS NOT NULL AND quantity > 0 AND price > 0")
        .selectExpr("product_number", "price", "ln(price) AS x", "ln(quantity) AS y")
        .groupBy("product_number")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("min(price) < max(price) AS varies"),
            F.expr("regr_sxy(y, x) AS xy"),
            F.expr("regr_sxx(y, x) AS xx"),
        )
    )


def estimate_elasticities(product_moments: DataFrame) -> DataFrame:
    """Estimate the least-squares slope of log quantity on log price per subcategory, with product fixed effects.

    The slope is the ratio of the summed moments from ``compute_price_moments``, so two aggregations fit all
    subcategories.
    """
    return (
        product_moments.filter("subcategory IS NOT NULL")
        .groupBy("subcategory")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("count(*) AS products"),
            F.expr(
                "try_divide(sum(xy) FILTER (WHERE varies), sum(xx) FILTER (WHERE varies)) AS elasticity"
            ),
        )
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily units per category, alongside actual units sold."""
    extract = read_extract(spark, data_dir)
    daily_sales = (
        sales_lines(extract.sales)
        .groupBy("product_number", "order_date")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return forecast_daily_demand(
        with_product_attribute(daily_sales, extract, "category")
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-product price elasticity of line quantity for each subcategory."""
    extract = read_extract(spark, data_dir)
    return estimate_elasticities(
        with_product_attribute(
            compute_price_moments(sales_lines(extract.sales)), extract, "subcategory"
        )
    )
