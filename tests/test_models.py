"""Tests that compare each model with a simple baseline on held-out data and check for target leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.plans.models import categories, customers, demand, recommendations
from starloom.plans.reports.mart import build_mart_lines
from starloom.plans.star.cleaning import product_versions
from starloom.plans.star.dimensions import product_dimension
from starloom.plans.star.facts import read_sales_lines, sales_lines
from starloom.schemas import BUILT_PRODUCTS, PRODUCTS, SALES
from starloom.sources.extract import read_extract
from tests.support import collect_multiset, create_df, run_duckdb_query


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def roc_auc(labels, scores):
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_segments_are_compact_converged_and_deterministic(spark, medium_dir):
    result_df = customers.customer_segments(spark, medium_dir)
    rows = sorted(result_df.collect(), key=lambda row: (row.revenue, row.customer_id))
    expected_rfm = run_duckdb_query(
        medium_dir,
        "SELECT customer_id, recency_days, orders, revenue FROM rfm_scores",
        "rfm_scores",
    )
    assert Counter(row[:4] for row in rows) == Counter(expected_rfm)

    points = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert within_cluster_sum_of_squares(
        points, segments
    ) < within_cluster_sum_of_squares(points, np.arange(len(rows)) * 5 // len(rows))
    assert collect_multiset(
        customers.with_segments(result_df.drop("segment").orderBy("revenue"))
    ) == collect_multiset(result_df)


def test_identical_customers_share_a_segment(spark):
    schema = {
        "customer_id": "bigint",
        "recency_days": "int",
        "orders": "bigint",
        "revenue": "decimal(38,2)",
    }
    rfm_df = create_df(spark, schema, [(1, 5, 0, -10), (2, 5, 0, 0), (3, 5, 0, 70)])
    assert dict(
        customers.with_segments(rfm_df).select("customer_id", "segment").collect()
    ) == {1: 0, 2: 0, 3: 1}


def test_repeat_purchase_model_beats_constant_baseline_without_leakage(
    spark, medium_dir
):
    sql = f"""SELECT sls_cust_id, bool_or(order_date BETWEEN '{customers.CUTOFF}' AND '2025-12-31'),
                  epoch(max(order_date) FILTER (order_date < '{customers.CUTOFF}')) AS last_order
              FROM sales_records WHERE sls_cust_id IS NOT NULL GROUP BY 1 HAVING last_order IS NOT NULL ORDER BY 1"""
    customer_ids, labels, last_order = map(
        np.array, zip(*run_duckdb_query(medium_dir, sql, "sales_records"))
    )
    rows = sorted(customers.repeat_purchase_model(spark, medium_dir).collect())
    assert [row[:2] for row in rows] == list(zip(customer_ids, labels))

    probabilities = np.array([row.probability for row in rows])
    assert ((probabilities - labels) ** 2).mean() < labels.var()
    assert roc_auc(labels, probabilities) >= roc_auc(labels, last_order) - 0.03

    history_df = read_sales_lines(spark, medium_dir).filter(
        f"order_date < DATE '{customers.CUTOFF}'"
    )
    assert [
        row.probability
        for row in sorted(customers.predict_repeat_purchases(history_df).collect())
    ] == list(probabilities)


def test_repeat_purchase_model_handles_missing_training_history(spark):
    lines_df = sales_lines(
        create_df(
            spark,
            SALES,
            [{"sls_cust_id": 1, "sls_order_dt": 20250630}, {"sls_cust_id": 2}],
        )
    )
    assert customers.predict_repeat_purchases(lines_df).collect() == [(1, False, 0.5)]


def test_recommendations_approach_popularity_baseline_with_higher_coverage(
    spark, medium_dir
):
    sql = f"""SELECT sls_cust_id, sls_prd_key, sls_order_dt < '{customers.CUTOFF}' FROM clean_sales
              SEMI JOIN clean_products ON sls_prd_key = prd_key
              WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL"""
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for customer, product, is_before_cutoff in run_duckdb_query(
        medium_dir, sql, "clean_sales", "clean_products"
    ):
        (train_purchases if is_before_cutoff else test_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [p for p in best_sellers if p not in purchased][:5]
        for customer, purchased in train_purchases.items()
    }

    rows = sorted(recommendations.product_recommendations(spark, medium_dir).collect())
    recommended = defaultdict(list)
    for customer, rank, product in rows:
        assert (
            product in buyer_counts
            and product not in train_purchases[customer]
            and product not in recommended[customer]
        )
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    assert all(
        len(recommended[customer]) == len(baseline[customer]) for customer in baseline
    )

    def count_hits(predictions):
        return sum(
            len(test_purchases[customer].intersection(products))
            for customer, products in predictions.items()
        )

    assert count_hits(recommended) >= 0.9 * count_hits(baseline)
    assert len(set().union(*recommended.values())) >= 2 * len(
        set().union(*baseline.values())
    )

    history_df = read_sales_lines(spark, medium_dir).filter(
        f"order_date < DATE '{customers.CUTOFF}'"
    )
    versions_df = product_versions(read_extract(spark, medium_dir).products)
    assert (
        sorted(recommendations.recommend_products(history_df, versions_df).collect())
        == rows
    )


def test_recommendations_match_brute_force_ranking(spark):
    rng = random.Random(3)
    category_by_product = {f"P{i:03}": f"C{i % 6}" for i in range(150)}
    products = sorted(category_by_product)
    purchases = {
        customer: set(rng.choices(products, range(150, 0, -1), k=3 * customer))
        for customer in range(1, 61)
    }
    purchases[0] = {
        product for product in products[:120] if category_by_product[product] == "C1"
    }
    product_demand = Counter(
        product for purchased in purchases.values() for product in purchased
    )
    category_demand = Counter(map(category_by_product.get, product_demand.elements()))

    def rank_candidates(customer, prior_weight):
        customer_category_counts = Counter(
            map(category_by_product.get, purchases[customer])
        )

        def sort_key(product):
            category_share = (
                product_demand[product] / category_demand[category_by_product[product]]
            )
            overall_share = product_demand[product] / product_demand.total()
            return (
                -(
                    customer_category_counts[category_by_product[product]]
                    * category_share
                    + prior_weight * overall_share
                ),
                -product_demand[product],
                product,
            )

        return sorted(product_demand.keys() - purchases[customer], key=sort_key)

    expected = []
    for customer in purchases:
        safe_picks = rank_candidates(customer, recommendations.SAFE_PICK_PRIOR_WEIGHT)[
            :4
        ]
        discovery_picks = [
            pick
            for pick in rank_candidates(
                customer, recommendations.DISCOVERY_PRIOR_WEIGHT
            )
            if pick not in safe_picks
        ]
        expected += [
            (customer, *pick) for pick in enumerate(safe_picks + discovery_picks[:1], 1)
        ]

    sales_rows = [
        {"sls_cust_id": customer, "sls_prd_key": product, "sls_order_dt": 20250101}
        for customer, purchased in purchases.items()
        for product in purchased
    ]
    products_df = create_df(
        spark,
        PRODUCTS,
        [
            {"prd_key": f"AA-{category_by_product[product]}-{product}"}
            for product in products
        ],
    )
    result_df = recommendations.recommend_products(
        sales_lines(create_df(spark, SALES, sales_rows)), product_versions(products_df)
    )
    assert collect_multiset(result_df) == Counter(expected)


def test_recommends_all_remaining_products_when_few_candidates_are_left(spark):
    purchases = {1: range(40), 2: range(38), 3: range(20)}
    sales_rows = [
        {"sls_cust_id": customer, "sls_prd_key": f"P{i}", "sls_order_dt": 20250101}
        for customer, product_indices in purchases.items()
        for i in product_indices
    ]
    versions_df = product_versions(
        create_df(spark, PRODUCTS, [{"prd_key": f"AA-BB-P{i}"} for i in range(50)])
    )
    rows = recommendations.recommend_products(
        sales_lines(create_df(spark, SALES, sales_rows)), versions_df
    ).collect()
    assert Counter(row.customer_id for row in rows) == {2: 2, 3: 5}
    assert {row.product_number for row in rows if row.customer_id == 2} == {
        "P38",
        "P39",
    }


def test_forecast_beats_trailing_mean_baseline_without_leakage(spark, medium_dir):
    sql = """SELECT category, order_date, coalesce(sum(quantity), 0) FROM sales_mart
             WHERE order_date IS NOT NULL GROUP BY ALL"""
    units_sold = {
        (category, day): units
        for category, day, units in run_duckdb_query(medium_dir, sql, "sales_mart")
    }
    start = demand.FORECAST_START

    def get_daily_units(category, offsets):
        return {
            start
            + timedelta(offset): units_sold.get(
                (category, start + timedelta(offset)), 0
            )
            for offset in offsets
        }

    result_df = demand.demand_forecast(spark, medium_dir)
    rows = result_df.collect()
    known_categories = {category for category, day in units_sold if day < start}
    assert Counter(row[:3] for row in rows) == Counter(
        (c, *day)
        for c in known_categories
        for day in get_daily_units(c, range(28)).items()
    )
    baseline_error = sum(
        abs(
            sum(get_daily_units(row.category, range(-28, 0)).values()) / 28
            - row.actual_units
        )
        for row in rows
    )
    assert (
        sum(abs(row.forecast_units - row.actual_units) for row in rows) < baseline_error
    )

    history_df = build_mart_lines(
        read_extract(spark, medium_dir), product=["category"]
    ).filter(f"order_date < DATE '{start}'")
    assert collect_multiset(
        demand.forecast_daily_demand(history_df).drop("actual_units")
    ) == collect_multiset(result_df.drop("actual_units"))


def test_forecast_is_never_negative(spark):
    rows = [
        (None, "2025-12-03", -4),
        ("old", "1990-01-01", None),
        ("new", "2025-12-04", 1),
    ]
    lines_df = create_df(
        spark, {"category": "string", "order_date": "date", "quantity": "int"}, rows
    )
    assert collect_multiset(
        demand.forecast_daily_demand(lines_df).select("category", "forecast_units")
    ) == {(None, 0): 28, ("old", 0): 28}


def test_price_elasticity_matches_regression_with_product_fixed_effects(
    spark, awkward_dir
):
    sql = """SELECT subcategory, list(product_number), list(price::DOUBLE), list(quantity) FROM sales_mart
             WHERE subcategory IS NOT NULL AND product_number IS NOT NULL AND quantity > 0 AND price > 0
             GROUP BY 1 ORDER BY 1"""
    expected = []
    for subcategory, products, prices, quantities in run_duckdb_query(
        awkward_dir, sql, "sales_mart"
    ):
        design_matrix = np.column_stack(
            [
                np.log(prices),
                *[np.array(products) == product for product in set(products)],
            ]
        )
        slope = pytest.approx(
            np.linalg.lstsq(design_matrix, np.log(quantities))[0][0], abs=1e-8
        )
        has_price_variation = len(set(zip(products, prices))) > len(set(products))
        expected.append(
            (
                subcategory,
                len(products),
                len(set(products)),
                slope if has_price_variation else None,
            )
        )
    assert (
        sorted(map(tuple, demand.price_elasticity(spark, awkward_dir).collect()))
        == expected
    )


def test_categories_are_predicted_from_product_names_only(spark, medium_dir):
    result_df = categories.category_imputation(spark, medium_dir)
    held_out = [row for row in result_df.collect() if row.category]
    majority_class_count = Counter(row.category for row in held_out).most_common(1)[0][
        1
    ]
    assert sum(
        row.category == row.predicted_category for row in held_out
    ) >= majority_class_count + 0.25 * len(held_out)

    perturbed_df = product_dimension(read_extract(spark, medium_dir)).withColumns(
        {
            "category": F.expr(
                f"IF(start_date < DATE '{categories.TRAINING_CUTOFF}', category, NULL)"
            ),
            "product_name": F.expr(
                "' ' || translate(coalesce(product_name, ''), 'aeiou', 'AEIOU')"
            ),
        }
    )
    assert collect_multiset(
        categories.predict_categories(perturbed_df).drop("category")
    ) == collect_multiset(result_df.drop("category"))


@pytest.mark.parametrize("known", [None, "Tents"])
def test_product_with_null_name_falls_back_to_known_category(spark, known):
    rows = [
        {"product_key": 1, "category": known, "start_date": "2020-01-01"},
        {"product_key": 2},
    ]
    predictions_df = categories.predict_categories(
        create_df(spark, BUILT_PRODUCTS, rows)
    ).filter("product_key = 2")
    assert predictions_df.first().predicted_category == known
