"""Row counts at each stage of a refresh, used to trace where rows are dropped or duplicated."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.stacking import inline_table, union_all
from starloom.plans.star.cleaning import (
    cleaned_customers,
    cleaned_sales,
    product_versions,
)
from starloom.schemas import CUSTOMERS, PRODUCTS, SALES, Table
from starloom.sinks.warehouse import StagedWrite, Warehouse
from starloom.sources.extract import Extract

log = logging.getLogger(__name__)

ROW_COUNTS = Table(
    "row_counts", {"stage": "string", "table_name": "string", "row_count": "bigint"}
)
RUN_LOG = Table(
    "run_log", {"run_id": "string", "logged_at": "timestamp", **ROW_COUNTS.columns}
)

_CLEANERS = {
    CUSTOMERS: cleaned_customers,
    PRODUCTS: product_versions,
    SALES: cleaned_sales,
}


def _count_rows(stage: str, table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"'{stage}' AS stage", f"'{table.name}' AS table_name", "count(*) AS row_count"
    )


def count_sources(extract: Extract, sources: Sequence[Table]) -> list[Sequence]:
    """Log the 'read' and 'cleaned' row counts of the given sources and return them as ``ROW_COUNTS`` rows."""
    raw_dfs = {table: extract.table(table) for table in sources}
    read_counts = [_count_rows("read", table, df) for table, df in raw_dfs.items()]
    cleaned_counts = [
        _count_rows("cleaned", table, clean_fn(raw_dfs[table]))
        for table, clean_fn in _CLEANERS.items()
        if table in raw_dfs
    ]
    counts = union_all([*read_counts, *cleaned_counts]).collect()
    for stage, table_name, row_count in counts:
        log.info("%s: %d rows %s", table_name, row_count, stage)
    return counts


def stage_run_log(
    warehouse: Warehouse,
    run_id: str,
    counts: Sequence[Sequence],
    loaded_dfs: Mapping[Table, DataFrame],
) -> StagedWrite:
    """Stage a run's log entries: the given ``ROW_COUNTS`` rows, plus row counts from the loaded tables' files."""
    loaded_counts = [
        _count_rows("loaded", table, df) for table, df in loaded_dfs.items()
    ]
    counts_df = union_all(
        [inline_table(warehouse.spark, ROW_COUNTS, counts), *loaded_counts]
    ).coalesce(1)
    entries_df = counts_df.select(
        F.lit(run_id).alias("run_id"), F.current_timestamp().alias("logged_at"), "*"
    )
    return warehouse.stage_append(RUN_LOG, entries_df)
