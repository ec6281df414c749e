"""Compare co-occurrence results with brute force, with and without baskets too large to expand into pairs."""

import random

import pytest

from starloom.operators.baskets import Baskets
from starloom.operators.centrality import BasketGraph, compute_item_pagerank
from starloom.plans.baskets.affinity import copurchase_rank, frequent_product_sets
from starloom.schemas import SALES
from tests import naive
from tests.support import create_df, read_table_rows


def make_basket_rows():
    """Generate small baskets, five large overlapping baskets, an isolated item, nulls and duplicate rows."""
    rng = random.Random(2)
    items = [f"p{number}" for number in range(60)]
    baskets = [
        rng.sample(items[:14] + items[55:], rng.randint(1, 5)) for _ in range(120)
    ]
    baskets += [rng.sample(items[:55], size) for size in (30, 22, 18, 12, 9)] + [
        ["alone"]
    ]
    rows = [
        (f"b{index}", item) for index, basket in enumerate(baskets) for item in basket
    ]
    return rows + rows[::7] + [(None, "p1"), (None, "p2"), ("empty", None)]


ROWS = make_basket_rows()


@pytest.fixture(
    scope="module", params=[100, 5, 2], ids=["ordinary", "a few large", "many large"]
)
def baskets(spark, request):
    return Baskets(
        create_df(spark, {"basket": "string", "item": "string"}, ROWS),
        "basket",
        "item",
        request.param,
    )


@pytest.fixture(scope="module")
def orders(awkward_dir):
    return naive.group_into_baskets(
        (row["sls_ord_num"], row["sls_prd_key"])
        for row in read_table_rows(awkward_dir, SALES)
    )


def assert_ranks(actual_df, expected):
    assert sorted(map(tuple, actual_df.collect())) == [
        (item, neighbours, pytest.approx(score, rel=1e-9))
        for item, (neighbours, score) in sorted(expected.items())
    ]


def test_frequent_sets(baskets):
    expected = naive.frequent_sets(naive.group_into_baskets(ROWS), 3)
    assert baskets.count == len(naive.group_into_baskets(ROWS))
    actual = [
        (tuple(items), count) for items, count in baskets.frequent_sets(3).collect()
    ]
    assert sorted(actual) == sorted(expected.items())


def test_item_pagerank(baskets):
    assert_ranks(
        compute_item_pagerank(baskets, iterations=3),
        naive.page_rank(naive.group_into_baskets(ROWS), 3),
    )


def test_oversized_basket_is_not_expanded_into_pairs(spark):
    df = spark.range(200_000).selectExpr("'all' AS basket", "id AS item")
    df = df.union(
        create_df(
            spark,
            {"basket": "string", "item": "bigint"},
            [("a", 1), ("a", 2), ("b", 1), ("b", 2)],
        )
    )
    baskets = Baskets(df, "basket", "item")
    assert baskets.frequent_pairs(3).collect() == [(1, 2, 3, 3, 3)]
    summary = (
        compute_item_pagerank(baskets, iterations=2)
        .selectExpr("min(neighbours)", "max(neighbours)", "sum(score)")
        .first()
    )
    assert summary == (199_999, 199_999, pytest.approx(1))


def test_pagerank_iteration_is_linear_in_row_count_for_large_overlapping_baskets(spark):
    # Basket b contains 1,500 consecutive items starting at 10 * b (modulo 2,000), so all items rank equally.
    df = spark.range(200 * 1500).selectExpr(
        "id DIV 1500 AS basket", "(10 * basket + id % 1500) % 2000 AS item"
    )
    baskets = Baskets(df, "basket", "item")
    graph = BasketGraph(baskets)
    assert graph.offers().count() == graph.returns().count() == 200 * 1500 + 2000
    ranks_df = compute_item_pagerank(baskets, iterations=2)
    bounds = ranks_df.selectExpr(
        "min(neighbours)", "max(neighbours)", "min(score)", "max(score)"
    ).first()
    assert bounds == (1999, 1999, pytest.approx(1 / 2000), pytest.approx(1 / 2000))


def test_pair_expansion_skips_any_number_of_large_baskets(spark):
    # Each item is in two of the 100 large baskets, so a pair needs a third co-occurrence to be frequent.
    df = spark.range(100 * 1500).selectExpr(
        "id DIV 1500 AS basket", "id % (50 * 1500) AS item"
    )
    baskets = Baskets(
        df.union(create_df(spark, dict(df.dtypes), [(-1, 7), (-1, 8), (-1, 1500)])),
        "basket",
        "item",
    )
    assert baskets.meetings(3).count() == 5
    assert baskets.frequent_pairs(3).collect() == [(7, 8, 3, 3, 3)]


def test_frequent_product_sets(spark, awkward_dir, orders):
    rows = frequent_product_sets(spark, awkward_dir).collect()
    actual = sorted((tuple(products), size, count) for products, size, count in rows)
    assert actual == sorted(
        (items, len(items), count)
        for items, count in naive.frequent_sets(orders, 10).items()
    )


def test_copurchase_rank(spark, awkward_dir, orders):
    assert_ranks(copurchase_rank(spark, awkward_dir), naive.page_rank(orders, 20))
