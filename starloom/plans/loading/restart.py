"""Resumable full refresh of a warehouse, with validation, row count logging and per-table checkpoints."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import sum_money, sum_units
from starloom.operators.joins import sized
from starloom.operators.stacking import union_with_label
from starloom.operators.star_join import Dimension, star_join
from starloom.plans.loading.gate import Audit, StarRefused, stage_dimension, stage_fact
from starloom.plans.loading.run_log import (
    ROW_COUNTS,
    RUN_LOG,
    count_sources,
    stage_run_log,
)
from starloom.plans.star.dimensions import customer_dimension, product_dimension
from starloom.plans.star.facts import StarSchema, build_sales_fact, read_published_star
from starloom.schemas import (
    BUILT_TABLES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    SOURCES_BY_TARGET,
    STAR_TABLES,
    Table,
)
from starloom.scratch import checkpoint
from starloom.session import run_concurrently
from starloom.sinks.warehouse import StagedWrite, Warehouse
from starloom.sources.extract import Extract, read_extract, read_extract_with_feeds

log = logging.getLogger(__name__)

_CHECKPOINT_KEY = "refresh"


class ResumableRefresh:
    """Rebuilds the star schema, checkpointing each completed table's audit and row counts in the warehouse.

    Surrogate keys are not stable across builds, so completed tables stay staged until all three pass validation and
    can be published atomically. To resume, run a refresh with the same ``refresh_id``: it reads only the sources of
    the remaining tables. A different ID starts from scratch.

    Args:
        target_tables: the tables to load. ``BUILT_TABLES`` have no value limits, so only their keys are validated.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        extract: Extract,
        refresh_id: str,
        target_tables: Sequence[Table] = STAR_TABLES,
    ):
        self._warehouse = warehouse
        self._extract = extract
        self._layouts = dict(zip(STAR_TABLES, target_tables))
        warehouse.create(*target_tables)
        self._noted = warehouse.snapshot().progress.get(_CHECKPOINT_KEY, {})
        if self._noted.get("id") != refresh_id:
            self._noted = {
                "id": refresh_id,
                "audits": {},
                "counts": [],
                "published": False,
            }

    def write_dimensions(self) -> None:
        """Stage the dimensions that have not been written yet."""

        def build_and_stage(
            build_fn: Callable[[Extract], DataFrame], target_table: Table
        ) -> Audit:
            return stage_dimension(
                self._warehouse, target_table, build_fn(self._extract)
            )

        builders = {DIM_CUSTOMERS: customer_dimension, DIM_PRODUCTS: product_dimension}
        self._write(
            {
                table: partial(build_and_stage, build_fn)
                for table, build_fn in builders.items()
            }
        )

    def run(self) -> list[Audit]:
        """Stage any remaining tables, then publish the new star schema and its run log entries.

        Raises:
            StarRefused: if any row fails validation. The published star schema is left unchanged, and the next
                run starts from scratch.
        """
        if not self._is_written(FACT_SALES):
            run_concurrently(
                self._warehouse.spark,
                [self.write_dimensions, partial(self._open_sources, FACT_SALES)],
            )
            self._write({FACT_SALES: self._stage_fact})
        audits = list(map(self._audit, STAR_TABLES))
        if any(audit.bad_rows for audit in audits):
            self._warehouse.publish([], {_CHECKPOINT_KEY: {}})
            raise StarRefused(audits)
        if not self._noted["published"]:
            loaded_dfs = {table: self._staged_rows(table) for table in STAR_TABLES}
            run_log_write = stage_run_log(
                self._warehouse, self._noted["id"], self._noted["counts"], loaded_dfs
            )
            self._noted["published"] = True
            self._warehouse.publish(
                [*[audit.staged for audit in audits], run_log_write],
                {_CHECKPOINT_KEY: self._noted},
            )
        return audits

    def _stage_fact(self, target_table: Table) -> Audit:
        dimensions = self._staged_rows(DIM_CUSTOMERS), self._staged_rows(DIM_PRODUCTS)
        return stage_fact(
            self._warehouse,
            target_table,
            StarSchema(*dimensions, build_sales_fact(self._extract.sales, *dimensions)),
        )

    def _write(self, stage_fns: Mapping[Table, Callable[[Table], Audit]]) -> None:
        def stage_and_count(table: Table) -> list:
            self._open_sources(table)
            count_task = partial(count_sources, self._extract, SOURCES_BY_TARGET[table])
            return run_concurrently(
                self._warehouse.spark,
                [partial(stage_fns[table], self._layouts[table]), count_task],
            )

        pending_tables = [table for table in stage_fns if not self._is_written(table)]
        results = run_concurrently(
            self._warehouse.spark,
            [partial(stage_and_count, table) for table in pending_tables],
        )
        for table, (audit, counts) in zip(pending_tables, results):
            log.info("refresh %s: %s is finished", self._noted["id"], table.name)
            self._noted["audits"][audit.staged.table] = asdict(audit)
            self._noted["counts"] += [
                *counts,
                ("built", table.name, audit.offered_rows),
            ]
        if pending_tables:
            self._warehouse.publish([], {_CHECKPOINT_KEY: self._noted})

    def _open_sources(self, table: Table) -> None:
        run_concurrently(
            self._warehouse.spark,
            [
                partial(self._extract.table, source)
                for source in SOURCES_BY_TARGET[table]
            ],
        )

    def _is_written(self, table: Table) -> bool:
        return self._layouts[table].name in self._noted["audits"]

    def _audit(self, table: Table) -> Audit:
        audit_fields = self._noted["audits"][self._layouts[table].name]
        return Audit(**audit_fields | {"staged": StagedWrite(**audit_fields["staged"])})

    def _staged_rows(self, table: Table) -> DataFrame:
        return self._warehouse.read_staged(
            self._layouts[table], self._audit(table).staged
        )


def revenue_by_country_and_category(star: StarSchema) -> DataFrame:
    """Aggregate line count and revenue by country and category.

    This joins on both surrogate keys, so the result is wrong if tables from different builds are mixed. Lines are
    pre-aggregated by country and product before the product join to avoid skew from hot product keys.
    """
    countries = Dimension(
        sized(star.customers.select("customer_key", "country"), ["customer_key"]),
        "customer_key",
    )
    categories = sized(star.products.select("product_key", "category"))
    return (
        star_join(star.sales, [countries])
        .groupBy("country", "product_key")
        .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
        .join(
            categories.rows.hint("broadcast" if categories.small else "merge"),
            "product_key",
            "left",
        )
        .groupBy("country", "category")
        .agg(
            sum_units("lines").alias("line_count"), sum_money("sales").alias("revenue")
        )
    )


def stage_row_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the star schema without value limits and return the read, cleaned, built and loaded row counts."""
    warehouse = Warehouse(spark, target)
    run_id = str(uuid.uuid4())
    ResumableRefresh(
        warehouse, read_extract(spark, data_dir), run_id, BUILT_TABLES
    ).run()
    return (
        warehouse.read(RUN_LOG)
        .filter(F.col("run_id") == run_id)
        .select(*ROW_COUNTS.columns)
    )


def star_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh before the fact load, resume it, and report the published revenue after each phase."""
    warehouse = Warehouse(spark)

    def read_published_revenue() -> DataFrame:
        return revenue_by_country_and_category(
            read_published_star(warehouse, BUILT_TABLES)
        )

    ResumableRefresh(
        warehouse, read_extract(spark, data_dir), "first", BUILT_TABLES
    ).run()
    ResumableRefresh(
        warehouse, read_extract_with_feeds(spark, data_dir), "later", BUILT_TABLES
    ).write_dimensions()
    interrupted_df = checkpoint(read_published_revenue())
    ResumableRefresh(
        warehouse, read_extract_with_feeds(spark, data_dir), "later", BUILT_TABLES
    ).run()
    return union_with_label(
        {"stopped": interrupted_df, "restarted": read_published_revenue()}, "phase"
    )
