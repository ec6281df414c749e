"""Test that merges are atomic and idempotent, and do not rewrite unaffected partitions."""

from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from starloom.plans.incremental import customers, late_keys, products, sales
from starloom.plans.incremental.messages import get_dead_letter_table
from starloom.plans.star.cleaning import clean_products, clean_sales, cleaned_sales
from starloom.plans.star.dimensions import product_dimension
from starloom.plans.star.facts import read_sales_lines
from starloom.schemas import CUSTOMER_FEED, CUSTOMERS, PRODUCT_FEED, SALES, SALES_FEED
from starloom.sinks.warehouse import Warehouse
from starloom.sources.extract import read_extract, read_table
from tests.support import assert_matches_definition, collect_multiset, create_df


class FailingWarehouse(Warehouse):
    """Warehouse that fails at commit time, after all rows have been written."""

    def publish(self, *args):
        raise InterruptedError


def fail_then_merge_twice(warehouse, merge_fn, df):
    tables_before = warehouse.snapshot().tables
    with pytest.raises(InterruptedError):
        merge_fn(FailingWarehouse(warehouse.spark, warehouse.root), df)
    assert warehouse.snapshot().tables == tables_before
    merge_fn(warehouse, df)
    merge_fn(warehouse, df)


@pytest.fixture
def table(spark, awkward_dir):
    return partial(read_table, spark, awkward_dir)


def test_customer_merge_is_idempotent(spark, awkward_dir, warehouse, table):
    customers.store_customers(warehouse, table(CUSTOMERS))
    fail_then_merge_twice(
        warehouse, customers.merge_customer_feed, table(CUSTOMER_FEED)
    )
    expected_df = customers.customer_upsert(spark, awkward_dir)
    assert collect_multiset(
        warehouse.read(customers.KEYED_CUSTOMERS).drop("action")
    ) == collect_multiset(expected_df.drop("action"))


def test_product_version_merge_is_idempotent(spark, awkward_dir, warehouse, table):
    warehouse.replace(products.PRODUCT_VERSIONS, clean_products(spark, awkward_dir))
    fail_then_merge_twice(warehouse, products.merge_product_feed, table(PRODUCT_FEED))
    assert_matches_definition(
        warehouse.read(products.PRODUCT_VERSIONS), "product_version_merge", awkward_dir
    )
    null_id_df = table(PRODUCT_FEED).filter("prd_id IS NULL").distinct()
    assert collect_multiset(
        warehouse.read(get_dead_letter_table(PRODUCT_FEED))
    ) == collect_multiset(null_id_df)


def test_inferred_products_are_added_once(spark, awkward_dir, warehouse):
    known_products_df = product_dimension(read_extract(spark, awkward_dir)).selectExpr(
        "*", "false AS inferred"
    )
    warehouse.replace(products.COMPLETED_PRODUCTS, known_products_df)
    fail_then_merge_twice(
        warehouse, products.add_inferred_products, read_sales_lines(spark, awkward_dir)
    )
    assert_matches_definition(
        warehouse.read(products.COMPLETED_PRODUCTS), "inferred_products", awkward_dir
    )


def test_late_arriving_customers_do_not_rewrite_resolved_sales(
    spark, awkward_dir, warehouse, table
):
    sales_df = clean_sales(spark, awkward_dir)
    late_keys.store_keyed_sales(warehouse, table(CUSTOMERS), sales_df)
    resolved_paths = warehouse.snapshot().folders(late_keys.KEYED_SALES, ["on_time"])
    fail_then_merge_twice(
        warehouse, late_keys.admit_late_customers, table(CUSTOMER_FEED)
    )
    assert (
        warehouse.snapshot().folders(late_keys.KEYED_SALES, ["on_time"])
        == resolved_paths
    )
    assert collect_multiset(
        warehouse.read(late_keys.KEYED_SALES).select(sales_df.columns)
    ) == collect_multiset(sales_df)


def test_sales_merge_handles_out_of_order_messages(
    spark, awkward_dir, warehouse, table
):
    sales.initialize_sales_tables(
        warehouse, clean_sales(spark, awkward_dir), with_summary=True
    )
    for batch_filter in ("msg_id % 2 = 0", "msg_id % 2 = 1"):
        sales.merge_sales_feed(warehouse, table(SALES_FEED).filter(batch_filter))
    assert_matches_definition(
        warehouse.read(sales.MONTHLY_SUMMARY), "monthly_summary_refresh", awkward_dir
    )


def test_correction_can_empty_month_partition_without_rewriting_others(
    spark, warehouse
):
    def make_row(order_number, order_date, price):
        return {
            "sls_ord_num": order_number,
            "sls_prd_key": "P",
            "sls_order_dt": order_date,
            "sls_quantity": 1,
            "sls_price": price,
        }

    existing_rows = [
        make_row("A", 20240105, 9),
        make_row("A", 20240105, 9),
        make_row("B", 20240205, 5),
    ]
    sales.initialize_sales_tables(
        warehouse,
        cleaned_sales(create_df(spark, SALES, existing_rows)),
        with_summary=True,
    )
    paths_before = set(warehouse.snapshot().folders(sales.SALES_LINES))
    incoming_rows = [make_row("A", 0, 7), make_row("C", 0, 2), make_row(None, 0, 1)]
    messages = [
        {"msg_id": index, "recorded_at": "2026-01-01T00:00:00Z", **row}
        for index, row in enumerate(incoming_rows)
    ]

    fail_then_merge_twice(
        warehouse, sales.merge_sales_feed, create_df(spark, SALES_FEED, messages)
    )

    merged_df = warehouse.read(sales.SALES_LINES).select("sls_ord_num", "action")
    assert collect_multiset(merged_df) == Counter(
        [("A", "replaced"), ("B", "kept"), ("C", "inserted")]
    )
    unchanged_paths = paths_before & set(
        warehouse.snapshot().folders(sales.SALES_LINES)
    )
    assert [Path(path).name for path in unchanged_paths] == ["order_month=2024-02-01"]
    expected_summary = [(None, "P", 2, 2, 9, 7), (date(2024, 2, 1), "P", 1, 1, 5, 5)]
    assert collect_multiset(warehouse.read(sales.MONTHLY_SUMMARY)) == Counter(
        expected_summary
    )
    assert warehouse.read(get_dead_letter_table(SALES_FEED)).count() == 1
