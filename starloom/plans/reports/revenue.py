"""Revenue reports by time period, country, category and customer demographics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import age_in_years
from starloom.functions.money import sum_money, sum_units
from starloom.functions.text import UNKNOWN
from starloom.operators.joins import sized
from starloom.operators.ordering import add_row_numbers
from starloom.operators.star_join import Dimension, star_join
from starloom.plans.reports.mart import build_mart_lines, with_product_attribute
from starloom.plans.star.facts import sales_lines
from starloom.plans.star.rules import PRODUCT_LINES
from starloom.scratch import checkpoint
from starloom.session import run_concurrently
from starloom.sources.extract import read_extract

CUBE_DIMENSIONS = ("order_year", "country", "category")


def aggregate_by_product_month(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and revenue by product and month, excluding lines with a null order date."""
    return (
        lines.groupBy(
            "product_number", F.expr("trunc(order_date, 'month') AS order_month")
        )
        .agg(F.count("*").alias("line_count"), F.sum("sales").alias("sales"))
        .filter("order_month IS NOT NULL")
    )


def compute_monthly_trend(monthly_sales: DataFrame) -> DataFrame:
    """Compute gap-filled monthly revenue per category, with a year-to-date total and a 3-month moving average."""
    month_window = "PARTITION BY category ORDER BY order_month"
    monthly_totals = monthly_sales.groupBy("category", "order_month").agg(
        F.sum("line_count").alias("line_count"), sum_money("sales").alias("revenue")
    )
    gap_filled = (
        monthly_totals.selectExpr(
            "*", f"add_months(lead(order_month) OVER ({month_window}), -1) AS gap_end"
        )
        .selectExpr(
            "*",
            "explode(sequence(order_month, coalesce(gap_end, order_month), INTERVAL 1 MONTH)) AS month",
        )
        .selectExpr(
            "category",
            "month AS order_month",
            "IF(month = order_month, line_count, 0) AS line_count",
            "IF(month = order_month, revenue, 0) AS revenue",
        )
    )
    rolling_window = f"OVER ({month_window} ROWS 2 PRECEDING)"
    return gap_filled.selectExpr(
        "*",
        "sum(revenue) OVER (PARTITION BY category, year(order_month) ORDER BY order_month) AS year_to_date",
        f"double(sum(revenue) {rolling_window}) / count(*) {rolling_window} AS moving_average",
    )


class _CubeCellEncoding:
    """Encodes cube cells as integer IDs with one bit field per dimension, so a rollup is a bitmask operation.

    Attributes:
        masks: the bitmask of each grouping set, indexed by the grouping ID ``rolled_up``.
    """

    def __init__(self, cells: DataFrame):
        def encode_dimension(column: str) -> Dimension:
            codes = add_row_numbers(
                cells.select(column).distinct(), [column], f"{column}_code"
            )
            return Dimension(sized(codes), column, nulls_match=True)

        self._axes = run_concurrently(
            cells.sparkSession,
            [partial(encode_dimension, dim) for dim in CUBE_DIMENSIONS],
        )
        self._shifts, self.masks, shift = {}, [0], 0
        for dimension in self._axes:
            bit_width = dimension.table.rows.count().bit_length()
            self._shifts[f"{dimension.key}_code"] = shift
            self.masks = [
                mask | dim_mask
                for mask in self.masks
                for dim_mask in ((2**bit_width - 1) << shift, 0)
            ]
            shift += bit_width

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add a ``cell`` column with each row's encoded cell ID."""
        cell_expr = " | ".join(
            f"shiftleft({code_col}, {shift})"
            for code_col, shift in self._shifts.items()
        )
        return (
            star_join(df, self._axes)
            .withColumn("cell", F.expr(cell_expr))
            .drop(*self._shifts)
        )


def _explode_grouping_sets(df: DataFrame, masks: Sequence[int]) -> DataFrame:
    return df.selectExpr(
        "*",
        f"posexplode(array({', '.join(f'{mask}L' for mask in masks)})) AS (rolled_up, kept)",
    )


def _roll_up_cells(cells: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Emit each row once per grouping set, nulling the dimensions whose bit is set in ``rolled_up``."""
    bit_positions = dict(zip(CUBE_DIMENSIONS, reversed(range(len(CUBE_DIMENSIONS)))))
    dim_exprs = {
        dim: F.expr(f"IF(getbit(rolled_up, {bit}) = 0, {dim}, NULL)")
        for dim, bit in bit_positions.items()
    }
    return (
        _explode_grouping_sets(cells, masks)
        .withColumns(dim_exprs | {"cell": F.expr("cell & kept")})
        .drop("kept")
    )


def _compute_partial_distinct_counts(
    lines: DataFrame, column: str, name: str, masks: Sequence[int]
) -> DataFrame:
    """Return partial counts in ``name`` that sum to the distinct count of ``column`` in each cube group.

    Values that occur in exactly the same cells contribute to the same groups, so each distinct cell set is expanded
    once, weighted by its number of values. A cell set is bounded by the cube size and is rolled up within its row.
    """
    cell_set_counts = (
        lines.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(F.expr("sort_array(collect_set(cell)) AS cells"))
        .groupBy("cells")
        .agg(F.count("*").alias(name))
    )
    rollup_expr = (
        "explode(array_distinct(transform(cells, cell -> cell & kept))) AS cell"
    )
    partial_counts = _explode_grouping_sets(cell_set_counts, masks).selectExpr(
        "rolled_up", rollup_expr, name
    )
    return partial_counts.groupBy("rolled_up", "cell").agg(F.sum(name).alias(name))


def build_revenue_cube(lines: DataFrame) -> DataFrame:
    """Aggregate all eight grouping sets of year, country and category; ``rolled_up`` has a bit per omitted dimension.

    A plain cube with two exact distinct counts would expand every line 24 times, so the additive measures and both
    distinct counts are pre-aggregated before the rollup. Orders and customers are shuffled with encoded cell IDs
    instead of dimension values.
    """
    lines = lines.withColumn("order_year", F.year("order_date"))
    lines = checkpoint(
        lines.select(
            *CUBE_DIMENSIONS, "order_number", "customer_id", "quantity", "sales"
        )
    )
    cells = lines.groupBy(*CUBE_DIMENSIONS).agg(
        F.expr("count(*) AS lines"),
        F.expr("sum(quantity) AS quantity"),
        F.expr("sum(sales) AS sales"),
    )
    cells = checkpoint(cells)
    encoding = _CubeCellEncoding(cells)
    lines = encoding.add_to(lines)
    masks = encoding.masks
    return (
        _roll_up_cells(encoding.add_to(cells), masks)
        .unionByName(
            _compute_partial_distinct_counts(lines, "order_number", "orders", masks),
            allowMissingColumns=True,
        )
        .unionByName(
            _compute_partial_distinct_counts(lines, "customer_id", "customers", masks),
            allowMissingColumns=True,
        )
        .groupBy("rolled_up", "cell")
        .agg(
            *[F.max(dim).alias(dim) for dim in CUBE_DIMENSIONS],
            sum_units("lines").alias("line_count"),
            sum_units("orders").alias("orders"),
            sum_units("customers").alias("customers"),
            sum_units("quantity").alias("units"),
            sum_money("sales").alias("revenue"),
        )
        .drop("cell")
    )


def revenue_by_demographics(lines: DataFrame) -> DataFrame:
    """Aggregate matched customers' revenue by age at order date, gender and marital status, pivoted by product line."""
    age_band = """CASE WHEN age IS NULL OR age < 0 THEN 'unknown'
                       WHEN age < 30 THEN 'under 30'
                       WHEN age < 45 THEN '30-44'
                       WHEN age < 60 THEN '45-59'
                       ELSE '60+' END AS age_band"""
    line_codes = {"mountain": "M", "road": "R", "touring": "T", "other_sales": "S"}
    labels = {name: PRODUCT_LINES[code] for name, code in line_codes.items()} | {
        "no_line": UNKNOWN
    }
    return (
        # Matched customers always have a gender (possibly 'n/a'), so this drops only unmatched lines.
        lines.filter("gender IS NOT NULL")
        .withColumn("age", age_in_years("birthdate", "order_date"))
        .fillna(UNKNOWN, "product_line")
        .groupBy(F.expr(age_band), "gender", "marital_status")
        .agg(
            F.expr("count(DISTINCT customer_id) AS customers"),
            *[
                sum_money(f"IF(product_line = '{label}', sales, NULL)").alias(name)
                for name, label in labels.items()
            ],
        )
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category, with missing months filled in."""
    extract = read_extract(spark, data_dir)
    return compute_monthly_trend(
        with_product_attribute(
            aggregate_by_product_month(sales_lines(extract.sales)), extract, "category"
        )
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals for every combination of year, country and category, for use in dashboards."""
    return build_revenue_cube(
        build_mart_lines(
            read_extract(spark, data_dir), customer=["country"], product=["category"]
        )
    )


def demographic_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product line by customer age band, gender and marital status."""
    customer_columns = ["gender", "marital_status", "birthdate"]
    return revenue_by_demographics(
        build_mart_lines(
            read_extract(spark, data_dir), customer_columns, ["product_line"]
        )
    )
