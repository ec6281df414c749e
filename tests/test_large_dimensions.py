"""Tests for jobs with many customers and uniformly distributed join keys, where broadcasting hot keys helps little."""

import pytest
from pyspark.sql import functions as F
from starloom.operators.constraints import find_orphan_keys
from starloom.operators.joins import sized
from starloom.operators.star_join import Dimension, star_join
from starloom.plans.loading.restart import stage_row_counts
from starloom.plans.quality import keys
from starloom.plans.quality.amounts import sales_reconciliation
from starloom.plans.reports.revenue import build_revenue_cube
from starloom.plans.star.storing import fact_sales
from starloom.schemas import BUILT_SALES, CUSTOMERS, LOCATIONS, PRODUCTS, SALES
from starloom.scratch import checkpoint
from starloom.sinks.warehouse import Warehouse
from tests.support import (
    assert_matches_definition,
    collect_multiset,
    create_df,
    record,
    make_sales_row,
    settings,
    get_shuffle_columns,
    get_shuffle_row_counts,
    version,
    write_tables,
)

NUM_CUSTOMERS = 4000
NUM_SALES_LINES = 3 * NUM_CUSTOMERS


@pytest.fixture(scope="module", autouse=True)
def low_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write a synthetic dataset in which some customers are missing and others have two or three ERP records."""
    tables = {
        CUSTOMERS: [record(i, f"K{i}") for i in range(NUM_CUSTOMERS) if i % 97],
        LOCATIONS: [
            (f"K-{i}", "DE")
            for step in (7, 11, 13)
            for i in range(0, NUM_CUSTOMERS, step)
        ],
        PRODUCTS: [version(f"P{i}") for i in range(10)],
        SALES: [
            make_sales_row(f"O{i}", f"P{i % 11}", i % NUM_CUSTOMERS or None)
            for i in range(NUM_SALES_LINES)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture
def staged(monkeypatch):
    """Capture the last DataFrame staged for each table name, across all warehouses."""
    staged_dfs, original_stage = {}, Warehouse.stage

    def stage_spy(warehouse, table, rows, replaces=None):
        staged_dfs[table.name] = rows
        return original_stage(warehouse, table, rows, replaces)

    monkeypatch.setattr(Warehouse, "stage", stage_spy)
    return staged_dfs


def test_stage_row_counts_avoids_sales_shuffle_for_customer_join(
    spark, shop_dir, staged
):
    assert_matches_definition(
        stage_row_counts(spark, shop_dir), "stage_row_counts", shop_dir
    )
    assert get_shuffle_row_counts(staged[BUILT_SALES.name]) == []


def test_fact_build_avoids_sales_shuffle_for_customer_join(spark, shop_dir, staged):
    assert_matches_definition(fact_sales(spark, shop_dir), "fact_sales", shop_dir)
    assert get_shuffle_row_counts(staged[BUILT_SALES.name]) == []


def test_fact_build_avoids_sales_shuffle_when_packed_product_keys_fit_broadcast(
    spark, tmp_path, staged
):
    # Synthetic products whose unpacked keys are twice the size of the broadcast threshold.
    tables = {
        CUSTOMERS: [record(1)],
        PRODUCTS: [version(f"BK-R{i:05}") for i in range(650)],
        SALES: [
            make_sales_row(f"O{i}", f"BK-R{i % 700:05}") for i in range(NUM_SALES_LINES)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_definition(fact_sales(spark, data_dir), "fact_sales", data_dir)
    assert get_shuffle_row_counts(staged[BUILT_SALES.name]) == []


@pytest.mark.parametrize(
    ("rows", "code", "nulls_match", "moved_share"),
    [
        pytest.param(500, "id % 450", True, 0, id="all fit"),
        pytest.param(500, "id % 450", False, 0, id="all fit, nulls apart"),
        pytest.param(1200, "id", True, 0.65, id="half fit"),
        pytest.param(500, "least(id, 450)", True, 1, id="one key very often"),
    ],
)
def test_star_join_on_packed_string_keys_matches_plain_join(
    spark, rows, code, nulls_match, moved_share
):
    # Synthetic keys that resemble fragments of the packed encoding, or differ only in case, padding or accents.
    suffixes = [
        "",
        ";",
        "=",
        "%",
        "%1",
        "1=",
        "1=1;2",
        ",",
        "x",
        "X",
        "x ",
        "é",
        "e",
        "🚲",
    ]
    edge_case_keys = [None, "", "B", *[f"BK-R0001{suffix}" for suffix in suffixes]]
    edge_case_rows = [
        *zip(edge_case_keys[::2], range(-5, 5)),
        (None, 2**63 - 1),
        ("B", None),
        ("", None),
    ]
    dim_df = spark.range(rows).selectExpr(
        f"printf('BK-R%05d', {code}) AS code", "id AS number"
    )
    dim_df = dim_df.union(
        create_df(spark, {"code": "string", "number": "bigint"}, edge_case_rows)
    )
    fact_df = spark.range(NUM_SALES_LINES).selectExpr(
        f"printf('BK-R%05d', id % {rows + 9}) AS code"
    )
    fact_df = fact_df.union(
        create_df(spark, {"code": "string"}, [(key,) for key in edge_case_keys])
    )
    joined_df = star_join(
        fact_df, [Dimension(sized(dim_df, ["code"]), "code", nulls_match)]
    )
    assert (
        max(get_shuffle_row_counts(joined_df), default=0)
        <= moved_share * NUM_SALES_LINES
    )
    expected_df = fact_df.join(
        dim_df.toDF("key", "number"),
        F.expr("code <=> key" if nulls_match else "code = key"),
        "left",
    )
    assert collect_multiset(joined_df) == collect_multiset(expected_df.drop("key"))


def test_sales_reconciliation_shuffles_only_monthly_totals(spark, shop_dir):
    totals_df = sales_reconciliation(spark, shop_dir)
    assert sum(get_shuffle_row_counts(totals_df)) < 10
    assert_matches_definition(totals_df, "sales_reconciliation", shop_dir)


def test_orphan_counts_shuffles_only_aggregated_counts(spark, shop_dir, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        keys,
        "checkpoint",
        lambda df: captured_dfs.append(df.select("*")) or checkpoint(df),
    )
    assert_matches_definition(
        keys.orphan_counts(spark, shop_dir), "orphan_counts", shop_dir
    )
    assert sum(get_shuffle_row_counts(captured_dfs[0])) < 10


def test_orphan_counts_shuffles_only_business_keys_for_product_join(
    spark, tmp_path, monkeypatch
):
    # Synthetic dataset whose product keys exceed the broadcast threshold even when packed.
    tables = {
        CUSTOMERS: [record(i, f"K{i}") for i in range(NUM_CUSTOMERS) if i % 97],
        PRODUCTS: [version(f"BK-R{i:05}") for i in range(2000)],
        SALES: [
            make_sales_row(f"O{i}", f"BK-R{i % 2050:05}", i % NUM_CUSTOMERS)
            for i in range(NUM_SALES_LINES)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    captured_dfs = []
    monkeypatch.setattr(
        keys,
        "checkpoint",
        lambda df: captured_dfs.append(df.select("*")) or checkpoint(df),
    )
    assert_matches_definition(
        keys.orphan_counts(spark, data_dir), "orphan_counts", data_dir
    )
    shuffled_columns = [
        columns
        for columns in get_shuffle_columns(captured_dfs[0])
        if "customer_id" in columns
    ]
    assert shuffled_columns == [{"product_number", "customer_id"}]


@pytest.mark.parametrize("padding", [0, 2000])
def test_revenue_cube_rolls_up_customer_cells_without_shuffling_them(spark, padding):
    lines_df = spark.range(NUM_SALES_LINES, numPartitions=2).selectExpr(
        "make_date(nullif(2020 + pmod(hash(id, 1), 4), 2020), 1, 1) AS order_date",
        f"repeat('x', IF(id % 1000 < 7, {padding}, 0)) || nullif(id DIV 12 % 7, 0) AS country",
        "string(nullif(pmod(hash(id, 2), 8), 0)) AS category",
        "string(nullif(id DIV 10, 0)) AS order_number",
        "nullif(id DIV 12, 1) AS customer_id",
        "int(id % 3) AS quantity",
        "CAST(id AS decimal(20,2)) AS sales",
    )
    cube_df = build_revenue_cube(lines_df)
    assert sum(get_shuffle_row_counts(cube_df)) < NUM_SALES_LINES
    expected_df = spark.sql(
        """SELECT grouping_id(), year(order_date), country, category, count(*), count(DISTINCT order_number),
                  count(DISTINCT customer_id), sum(quantity), sum(sales)
           FROM {lines} GROUP BY CUBE (year(order_date), country, category)""",
        lines=lines_df,
    )
    assert collect_multiset(cube_df) == collect_multiset(expected_df)


def test_foreign_key_check_does_not_shuffle_matched_customers(spark, shop_dir):
    orphans_df = keys.foreign_key_check(spark, shop_dir)
    assert sum(get_shuffle_row_counts(orphans_df)) < NUM_CUSTOMERS / 10
    assert_matches_definition(orphans_df, "foreign_key_check", shop_dir)


@pytest.mark.parametrize("spacing", [1, 2**52 + 1])
def test_find_orphan_keys_is_exact_for_dense_and_sparse_keys(spark, spacing):
    ids_df = spark.range(-1000, 1000)
    child_df = ids_df.union(ids_df).selectExpr(
        f"nullif(id, 5) * {spacing} AS reference"
    )
    parent_df = ids_df.union(ids_df).selectExpr(
        f"IF(id % 5 = 0, NULL, id * {spacing}) AS key"
    )
    expected = {(i * spacing, 2): 1 for i in range(-1000, 1000, 5) if i != 5}
    assert (
        collect_multiset(find_orphan_keys(child_df, "reference", parent_df, "key"))
        == expected
    )
