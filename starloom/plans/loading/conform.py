"""Split the star schema into rows that conform to the warehouse's column limits and rows to quarantine."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.constraints import (
    any_violation_condition,
    cast_to_schema,
    find_oversized_values,
)
from starloom.operators.stacking import union_all
from starloom.plans.star.facts import build_star
from starloom.schemas import (
    BUILT_TABLES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    STAR_TABLES,
    Table,
)
from starloom.session import run_concurrently
from starloom.sinks.warehouse import StagedWrite, Warehouse
from starloom.sources.extract import Extract, read_extract_with_feeds

# Stored separately from the star schema, since a conforming fact row may reference a quarantined dimension row.
CONFORMED_TABLES = {
    table: Table(f"fitting_{table.name}", table.columns) for table in STAR_TABLES
}
QUARANTINE_TABLES = {
    table: Table(f"quarantined_{table.name}", built.columns)
    for table, built in zip(STAR_TABLES, BUILT_TABLES)
}
BUSINESS_KEYS = {
    DIM_CUSTOMERS: "customer_id",
    DIM_PRODUCTS: "product_number",
    FACT_SALES: "order_number",
}


def conform_star(warehouse: Warehouse, extract: Extract) -> DataFrame:
    """Build the star schema, write its conforming and quarantined rows, and return the oversized values.

    Conforming rows are cast to the warehouse types; the rest are quarantined unchanged. The fact table's
    constraints use only a sales line's own columns, so Spark pushes the filters below the surrogate key lookups
    and each line is joined once. The joins are prepared once for both outputs.
    """
    star_dfs = dict(zip(STAR_TABLES, build_star(extract)))

    def stage_conformed(table: Table) -> StagedWrite:
        return warehouse.stage(
            CONFORMED_TABLES[table],
            cast_to_schema(
                star_dfs[table].filter(f"NOT {any_violation_condition(table)}"), table
            ),
        )

    def stage_quarantined(table: Table) -> StagedWrite:
        return warehouse.stage(
            QUARANTINE_TABLES[table],
            star_dfs[table].filter(any_violation_condition(table)),
        )

    write_tasks = [
        partial(stage_fn, table)
        for table in STAR_TABLES
        for stage_fn in (stage_conformed, stage_quarantined)
    ]
    warehouse.publish(run_concurrently(warehouse.spark, write_tasks))
    snapshot = warehouse.snapshot()
    return union_all(
        find_oversized_values(snapshot.read(QUARANTINE_TABLES[table]), table, key)
        for table, key in BUSINESS_KEYS.items()
    )


def conform_schema(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the star schema from the extracts and change feeds, and return values that exceed column limits."""
    return conform_star(
        Warehouse(spark, target), read_extract_with_feeds(spark, data_dir)
    )
