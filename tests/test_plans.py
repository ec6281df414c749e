"""Tests for the physical plan properties that keep the star schema build efficient on large tables."""

import re

from starloom.plans.models.demand import price_elasticity
from starloom.plans.reports.mart import build_mart_lines
from starloom.plans.star.cleaning import clean_customers, clean_sales
from starloom.plans.star.facts import build_star
from starloom.schemas import DELIVERED_FILES, SALES
from starloom.sources.deliveries import parse_files, parse_typed_records
from starloom.sources.extract import read_extract, read_table
from tests.support import get_executed_plan, settings


def test_clean_sales_runs_in_single_codegen_stage(spark, small_dir):
    plan = get_executed_plan(clean_sales(spark, small_dir))
    assert plan.startswith("*(1) Project")
    assert "Exchange" not in plan


def test_customer_id_filter_is_pushed_down(spark, small_dir):
    assert "PushedFilters: [IsNotNull(cst_id)]" in get_executed_plan(
        clean_customers(spark, small_dir)
    )


def test_fact_table_is_not_shuffled_when_dimensions_are_small(spark, small_dir):
    plan = get_executed_plan(build_star(read_extract(spark, small_dir)).sales)
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan


def test_fact_table_is_shuffled_once_per_large_dimension(
    spark, medium_dir, no_broadcast
):
    plan = get_executed_plan(build_star(read_extract(spark, medium_dir)).sales)
    assert len(re.findall("SortMergeJoin|ShuffledHashJoin", plan)) == 2
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_report_filters_are_pushed_down_with_broadcast_disabled(
    spark, medium_dir, no_broadcast
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThan(sls_quantity,0)" in get_executed_plan(
            price_elasticity(spark, medium_dir)
        )


def test_reports_prune_unused_sales_columns(spark, small_dir):
    lines_df = build_mart_lines(read_extract(spark, small_dir), product=["category"])
    plan = get_executed_plan(lines_df.groupBy("category").sum("quantity"))
    assert "ReadSchema: struct<sls_prd_key:string,sls_quantity:int>" in plan
    assert "cst_id" not in plan


def test_delivered_files_are_split_once_and_shuffled_once(spark, small_dir):
    plan = get_executed_plan(
        parse_typed_records(
            parse_files(read_table(spark, small_dir, DELIVERED_FILES)), SALES
        )
    )
    assert plan.count("regexp_replace(file_text") == 1
    assert plan.count("Exchange") == 1
