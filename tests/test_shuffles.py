"""Tests for how many rows the jobs shuffle when their dimension tables are too large to broadcast in full."""

from collections import Counter
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from starloom.operators import similarity
from starloom.operators.baskets import Baskets
from starloom.operators.centrality import BasketGraph
from starloom.operators.copies import ROWS_PER_TASK, count_row_occurrences
from starloom.operators.joins import sized
from starloom.operators.key_filter import filter_by_keys
from starloom.operators.star_join import Dimension, star_join
from starloom.plans.loading.conform import (
    CONFORMED_TABLES,
    QUARANTINE_TABLES,
    conform_star,
)
from starloom.plans.loading.restart import (
    revenue_by_country_and_category,
    stage_row_counts,
)
from starloom.plans.models.recommendations import product_recommendations
from starloom.plans.quality import keys
from starloom.plans.quality.amounts import (
    find_duplicate_lines,
    reconcile_monthly_revenue,
)
from starloom.plans.reports import revenue
from starloom.plans.reports.mart import sales_mart
from starloom.plans.reports.shipping import shipping_performance
from starloom.plans.star.facts import build_star
from starloom.plans.star.storing import fact_sales
from starloom.schemas import (
    BUILT_SALES,
    CUSTOMERS,
    FACT_SALES,
    PRODUCTS,
    SALES,
    SALES_FEED,
)
from starloom.scratch import checkpoint
from starloom.sinks.warehouse import Warehouse
from starloom.sources.extract import read_extract, read_extract_with_feeds
from tests.support import (
    assert_matches_definition,
    collect_multiset,
    get_executed_plan,
    record,
    make_sales_row,
    settings,
    get_shuffle_row_counts,
    version,
    write_tables,
)

NUM_SALES_LINES = 20_000
NUM_KEYS = 1000


@pytest.fixture(scope="module", autouse=True)
def low_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write a skewed synthetic dataset in which 90% of sales lines use hot customer and product keys."""

    def make_line(i):
        customer, product = (i % 23, i % 19) if i % 10 else (i % 1013, i % 1019)
        return make_sales_row(
            f"O{i // 3}",
            f"P{product}" if product else None,
            customer or None,
            shipped=20240103,
        )

    tables = {
        CUSTOMERS: [record(i, f"K{i}") for i in range(NUM_KEYS)],
        PRODUCTS: [
            *[version(f"P{i}") for i in range(NUM_KEYS)],
            version("P1", start=None),
        ],
        SALES: [
            *map(make_line, range(NUM_SALES_LINES)),
            make_sales_row("O" * 51, "P2", shipped=20231231),
        ],
        SALES_FEED: [(1, None, None, *make_sales_row())] * 2,
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="module")
def star(spark, shop_dir):
    return build_star(read_extract(spark, shop_dir))


@pytest.mark.parametrize("nulls_match", [True, False])
def test_star_join_matches_plain_joins_and_shuffles_only_rare_keys(spark, nulls_match):
    # The hot keys include null, -1 (missing from the dimension) and 1 (duplicated in the dimension).
    key_a_expr = "nullif(IF(id % 10 > 0, id % 7 - 1, id), 0) AS a"
    key_b_expr = "string(IF(id % 11 > 0, id % 5, id % 1500)) AS b"
    fact_df = spark.range(NUM_SALES_LINES).selectExpr("id", key_a_expr, key_b_expr)
    dim_a_df = spark.range(NUM_KEYS + 2).selectExpr(
        f"nullif(id % {NUM_KEYS}, 0) AS a", "id AS x"
    )
    dim_b_df = spark.range(NUM_KEYS).selectExpr("string(id) AS b", "id AS y")
    joined_df = star_join(
        fact_df,
        [
            Dimension(sized(dim_a_df, ["a"]), "a", nulls_match),
            Dimension(sized(dim_b_df), "b"),
        ],
    )
    assert sum(get_shuffle_row_counts(joined_df)) < NUM_SALES_LINES / 2
    plain_join_df = fact_df.join(
        dim_a_df.toDF("key", "x"),
        F.expr("a <=> key" if nulls_match else "a = key"),
        "left",
    )
    assert collect_multiset(joined_df) == collect_multiset(
        plain_join_df.join(dim_b_df, "b", "left").select("id", "a", "b", "x", "y")
    )


def test_star_join_matches_keys_of_different_types(spark):
    dim_table = sized(spark.range(NUM_KEYS).selectExpr("id AS key", "id AS value"))
    joined_df = star_join(
        spark.range(900).selectExpr("int(id % 3) AS key"), [Dimension(dim_table, "key")]
    )
    assert collect_multiset(joined_df) == {(key, key): 300 for key in range(3)}


def test_revenue_is_aggregated_before_product_join(star):
    assert (
        sum(
            get_shuffle_row_counts(
                revenue_by_country_and_category(
                    star._replace(sales=checkpoint(star.sales))
                )
            )
        )
        < NUM_SALES_LINES / 2
    )


def test_extract_with_feeds_is_reusable_without_reshuffling(spark, shop_dir):
    sales_df = read_extract_with_feeds(spark, shop_dir).sales
    assert get_shuffle_row_counts(sales_df) == []
    assert sales_df.count() == NUM_SALES_LINES + 2


def test_ranking_shuffles_per_item_sums_instead_of_per_basket_rows(spark):
    basket_items_df = spark.range(NUM_SALES_LINES).selectExpr(
        "id DIV 4 AS basket", "id % 50 AS item"
    )
    with closing(
        BasketGraph(Baskets(basket_items_df, "basket", "item"))
    ) as graph, graph.rounds() as propagate:
        propagated_df = propagate(graph.items.selectExpr("id", "1D AS amount"))
        assert sum(get_shuffle_row_counts(propagated_df)) <= 10 * 50
        assert [row.amount for row in propagated_df.collect()] == pytest.approx(
            [1] * 50
        )


def test_flattening_star_schema_avoids_shuffling_most_sales(star):
    sales_df = checkpoint(star.sales)
    flattened_df = star._replace(sales=sales_df).flattened(
        ["customer_id"], ["product_number"]
    )
    assert sum(get_shuffle_row_counts(flattened_df)) < NUM_SALES_LINES / 2
    assert collect_multiset(flattened_df.select(sales_df.columns)) == collect_multiset(
        sales_df
    )


def test_recommendations_shuffle_only_top_candidates(spark, shop_dir):
    recommendations_df = product_recommendations(spark, shop_dir)
    assert (
        sum(get_shuffle_row_counts(recommendations_df)) < 4 * recommendations_df.count()
    )


@pytest.fixture
def staged(monkeypatch):
    """Capture the last DataFrame staged for each table name, across all warehouses."""
    staged_dfs, original_stage = {}, Warehouse.stage

    def spy_stage(warehouse, table, rows, replaces=None):
        staged_dfs[table.name] = rows
        return original_stage(warehouse, table, rows, replaces)

    monkeypatch.setattr(Warehouse, "stage", spy_stage)
    return staged_dfs


def test_conform_star_shuffles_few_lines_and_none_twice(
    spark, shop_dir, warehouse, staged
):
    assert conform_star(warehouse, read_extract(spark, shop_dir)).count() == 1
    assert (
        sum(get_shuffle_row_counts(staged[CONFORMED_TABLES[FACT_SALES].name]))
        < NUM_SALES_LINES / 2
    )
    assert (
        sum(get_shuffle_row_counts(staged[QUARANTINE_TABLES[FACT_SALES].name]))
        < 2 * NUM_KEYS
    )


def test_stage_row_counts_avoids_shuffling_most_sales(spark, shop_dir, staged):
    assert_matches_definition(
        stage_row_counts(spark, shop_dir), "stage_row_counts", shop_dir
    )
    assert sum(get_shuffle_row_counts(staged[BUILT_SALES.name])) < NUM_SALES_LINES / 2


def test_fact_table_build_avoids_shuffling_most_sales(spark, shop_dir, staged):
    assert_matches_definition(fact_sales(spark, shop_dir), "fact_sales", shop_dir)
    assert sum(get_shuffle_row_counts(staged[BUILT_SALES.name])) < NUM_SALES_LINES / 2


def test_similarity_join_does_not_shuffle_signatures_of_large_blocks(spark):
    texts_df = spark.range(2000).selectExpr(
        "id % 10 AS block", "left(md5(string(id)), 16) AS text"
    )
    assert (
        sum(
            get_shuffle_row_counts(
                similarity.find_similar_texts(
                    texts_df, None, "text", 2, block=["block"]
                )
            )
        )
        <= 3 * 2000
    )


def test_similarity_join_finds_all_pairs_when_block_exceeds_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "LOCAL_BLOCK", 100)
    texts_df = spark.range(200).selectExpr(
        "int(id < 150) + int(id < 10) AS block", "bin(id * 7) AS text", "id"
    )
    left_df = texts_df.filter("id % 3 > 0").drop("id")
    right_df = texts_df.filter("id % 2 > 0").drop("id")
    all_pairs_df = left_df.toDF("block", "a").join(right_df.toDF("block", "b"), "block")
    expected_df = all_pairs_df.selectExpr("*", "levenshtein(a, b) AS distance").filter(
        "distance <= 2"
    )
    assert collect_multiset(
        similarity.find_similar_texts(left_df, right_df, "text", 2, block=["block"])
    ) == collect_multiset(expected_df)


def test_reconciliation_avoids_shuffling_most_sales(spark, shop_dir, star):
    totals_df = reconcile_monthly_revenue(
        read_extract(spark, shop_dir).sales, star.sales
    )
    assert sum(get_shuffle_row_counts(totals_df)) < NUM_SALES_LINES / 2
    assert_matches_definition(totals_df, "sales_reconciliation", shop_dir)


def test_sales_mart_avoids_shuffling_most_sales(spark, shop_dir, staged):
    assert_matches_definition(sales_mart(spark, shop_dir), "sales_mart", shop_dir)
    assert sum(get_shuffle_row_counts(staged["sales_mart"])) < NUM_SALES_LINES / 2


def test_shipping_performance_does_not_parse_dates_in_filters(spark, shop_dir):
    lags_df = shipping_performance(spark, shop_dir)
    assert not [
        plan_line
        for plan_line in get_executed_plan(lags_df).splitlines()
        if " Filter " in plan_line and "sls_ship_dt" in plan_line
    ]
    assert_matches_definition(lags_df, "shipping_performance", shop_dir)


def capture_first_checkpoint(monkeypatch, module, job):
    """Run ``job`` and return its result along with the first DataFrame that ``module`` checkpointed."""
    captured_dfs = []
    monkeypatch.setattr(
        module,
        "checkpoint",
        lambda df: captured_dfs.append(df.select("*")) or checkpoint(df),
    )
    return job(), captured_dfs[0]


def test_orphan_counts_avoids_shuffling_most_sales(spark, shop_dir, monkeypatch):
    counts_df, captured_df = capture_first_checkpoint(
        monkeypatch, keys, lambda: keys.orphan_counts(spark, shop_dir)
    )
    assert_matches_definition(counts_df, "orphan_counts", shop_dir)
    assert sum(get_shuffle_row_counts(captured_df)) < NUM_SALES_LINES / 2


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_filter_by_keys_shuffles_only_candidate_matches(spark, how):
    df = spark.range(NUM_SALES_LINES).selectExpr("nullif(id, 0) AS key", "id")
    filtered_df = filter_by_keys(df, df.filter("id % 10 = 0").select("key"), how)
    assert sum(get_shuffle_row_counts(filtered_df)) < NUM_SALES_LINES / 2
    assert collect_multiset(filtered_df) == collect_multiset(
        df.filter("id % 10 = 0" if how == "semi" else "id % 10 > 0")
    )


def test_duplicate_detection_limits_distinct_rows_per_task(spark):
    columns = ["id AS sls_ord_num", "1 AS sls_quantity", "1.50 AS sls_price"]
    duplicates_df = find_duplicate_lines(
        spark.range(3 * ROWS_PER_TASK).union(spark.range(1)).selectExpr(*columns)
    )
    assert "Aggregate" not in get_executed_plan(duplicates_df).split("Exchange")[-1]
    assert duplicates_df.rdd.getNumPartitions() > 3
    assert [(row.sls_ord_num, row.copies) for row in duplicates_df.collect()] == [
        (0, 2)
    ]


def test_heavily_duplicated_row_is_aggregated_before_shuffle(spark):
    counts_df = count_row_occurrences(
        spark.range(NUM_SALES_LINES).selectExpr(
            "IF(id % 10 = 0, id DIV 20, NULL) AS value"
        ),
        "copies",
    )
    assert sum(get_shuffle_row_counts(counts_df)) < NUM_SALES_LINES / 2
    assert collect_multiset(counts_df) == Counter(
        [
            (None, NUM_SALES_LINES * 9 // 10),
            *[(value, 2) for value in range(NUM_SALES_LINES // 20)],
        ]
    )


def test_cube_dimension_join_avoids_shuffling_most_sales(spark, shop_dir, monkeypatch):
    cube_df, lines_df = capture_first_checkpoint(
        monkeypatch, revenue, lambda: revenue.sales_cube(spark, shop_dir)
    )
    assert_matches_definition(cube_df, "sales_cube", shop_dir)
    assert sum(get_shuffle_row_counts(lines_df)) < NUM_SALES_LINES / 2


def test_foreign_key_check_avoids_shuffling_most_sales(spark, shop_dir, monkeypatch):
    violations_df, fact_keys_df = capture_first_checkpoint(
        monkeypatch, keys, lambda: keys.foreign_key_check(spark, shop_dir)
    )
    assert_matches_definition(violations_df, "foreign_key_check", shop_dir)
    assert sum(get_shuffle_row_counts(fact_keys_df)) < NUM_SALES_LINES / 2
