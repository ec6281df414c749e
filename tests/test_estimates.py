"""Compare sketch estimates and samples with exact results."""

from collections import Counter
from decimal import Decimal

from starloom.plans.estimates import sketches
from starloom.plans.estimates.samples import audit_sample
from tests.support import create_df, run_duckdb_query


def test_approx_distinct_buyers_is_within_tolerance(spark, medium_dir):
    exact_rows = run_duckdb_query(
        medium_dir,
        """SELECT category, year(order_date), month, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, unnest([0, month(order_date)]) AS month FROM sales_mart)
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
        "sales_mart",
    )
    estimates = {
        tuple(row[:4]): row.buyers
        for row in sketches.approx_distinct_buyers(spark, medium_dir).collect()
    }
    assert set(estimates) == {row[:4] for row in exact_rows}
    assert all(
        abs(estimates[row[:4]] - row[4]) <= max(2, 0.05 * row[4]) for row in exact_rows
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    sql = """SELECT month, list(value) FROM (
                 SELECT date_trunc('month', min(order_date))::DATE AS month, coalesce(sum(sales), 0) AS value
                 FROM sales_records WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num)
             WHERE month IS NOT NULL GROUP BY month"""
    values_by_month = dict(run_duckdb_query(medium_dir, sql, "sales_records"))
    result = sketches.approx_order_value_quantiles(spark, medium_dir).collect()
    assert {row.order_month: row.orders for row in result} == {
        month: len(values) for month, values in values_by_month.items()
    }
    for row in result:
        values = values_by_month[row.order_month]
        for name, fraction in sketches.QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                fraction + 0.005
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                fraction - 0.005
            ) * len(values)


def test_quantiles_preserve_decimal_precision_for_large_values(spark):
    large_value = Decimal("123456789012345678.91")
    schema = {"order_number": "string", "order_date": "date", "sales": "decimal(20,2)"}
    sales_df = create_df(
        spark,
        schema,
        [("A", "2024-01-05", large_value), ("B", "2024-01-06", None), ("C", None, 5)],
    )
    assert sketches.estimate_order_value_quantiles(sales_df).first()[1:] == (
        2,
        0,
        large_value,
        large_value,
    )


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 > 0 THEN id END AS key"
    df = spark.range(0, 200_000, numPartitions=7).selectExpr(key_expr)
    assert sketches.find_heavy_hitters(df, ["key"]).collect() == [("key", "-1", 1000)]


def test_approx_key_overlap_is_exact_for_small_sets(spark, awkward_dir):
    def get_distinct_keys(table, column):
        definitions = [table] if table.startswith("clean") else []
        return {
            row[0]
            for row in run_duckdb_query(
                awkward_dir, f"SELECT {column} FROM {table}", *definitions
            )
        } - {None}

    join_keys = {
        "demographics": (
            get_distinct_keys("crm_cust_info", "cst_key"),
            get_distinct_keys("clean_demographics", "cid"),
        ),
        "locations": (
            get_distinct_keys("crm_cust_info", "cst_key"),
            get_distinct_keys("clean_locations", "cid"),
        ),
        "customers": (
            get_distinct_keys("crm_sales_details", "sls_cust_id"),
            get_distinct_keys("crm_cust_info", "cst_id"),
        ),
        "products": (
            get_distinct_keys("crm_sales_details", "sls_prd_key"),
            get_distinct_keys("clean_products", "prd_key"),
        ),
    }
    # These sets fit entirely within the sketch, so the estimates are exact.
    expected = [
        (name, len(left), len(right), len(left & right))
        for name, (left, right) in join_keys.items()
    ]
    assert sorted(sketches.approx_key_overlap(spark, awkward_dir).collect()) == sorted(
        expected
    )


def test_audit_sample_draws_expected_row_count_from_each_stratum(spark, awkward_dir):
    sql = """SELECT year(order_date), sales IS DISTINCT FROM sls_sales OR price IS DISTINCT FROM sls_price,
                 COLUMNS('^sls_') FROM sales_records"""
    population = run_duckdb_query(awkward_dir, sql, "sales_records")
    stratum_sizes = Counter(row[:2] for row in population)
    sample = audit_sample(spark, awkward_dir).collect()
    assert Counter(row[:4] for row in sample) == Counter(
        (*stratum, draw, size)
        for stratum, size in stratum_sizes.items()
        for draw in range(1, min(size, 50) + 1)
    )
    assert Counter(row[:2] + row[4:] for row in sample) <= Counter(population)
