"""Load delivered files into staging tables, recording rejected data with the rejection reason."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup, sized
from starloom.schemas import (
    CUSTOMERS,
    DELIVERED_FILES,
    SALES,
    SOURCE_PATHS,
    SOURCES,
    Partitioning,
    Table,
)
from starloom.scratch import Scratch, checkpoint
from starloom.session import run_concurrently
from starloom.sinks.warehouse import StagedWrite, Warehouse
from starloom.sources.deliveries import (
    FILE_COLUMNS,
    parse_files,
    parse_text_records,
    parse_typed_records,
)
from starloom.sources.extract import read_table

log = logging.getLogger(__name__)

# Consecutive deliveries share a partition, and the number of partitions is fixed.
DELIVERY_PARTITIONING = Partitioning(
    "delivery_bucket", "bigint", "pmod(delivery_id DIV 256, 4096)"
)
_DELIVERY_COLUMNS = {"delivery_id": "bigint"}

RAW_STAGING_TABLES = {
    source: Table(
        f"staged_{source.name}",
        _DELIVERY_COLUMNS | dict.fromkeys(source.columns, "string"),
        DELIVERY_PARTITIONING,
    )
    for source in SOURCES
}
INVALID_FILES = Table(
    "faulty_files",
    _DELIVERY_COLUMNS | {"file_path": "string", "status": "string"},
    DELIVERY_PARTITIONING,
)
SKIPPED_FILES = Table(
    "skipped_customer_files", {"file_id": "bigint", **INVALID_FILES.columns}
)
ACCEPTED_SALES = Table(
    "accepted_sales", _DELIVERY_COLUMNS | SALES.columns, DELIVERY_PARTITIONING
)
QUARANTINE = Table(
    "quarantine",
    {
        "file_id": "bigint",
        **_DELIVERY_COLUMNS,
        "file_path": "string",
        "reason": "string",
        "lines": "array<string>",
    },
    DELIVERY_PARTITIONING,
)


def build_delivery_report(files: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return six rows per delivery: each expected file's status and row count, and the delivery's ``loadable`` flag."""
    file_statuses = parsed_df.filter("part = 0").select(
        "delivery_id", "file_path", "status", "row_count"
    )
    # Include deliveries that contain only unexpected files.
    file_statuses = file_statuses.unionByName(
        files.select("delivery_id"), allowMissingColumns=True
    )
    # For a duplicate path, min(status) prefers an error because 'ok' sorts after both error statuses.
    status_structs_sql = ", ".join(
        f"""struct('{path}' AS file_path,
                   coalesce(min(status) FILTER (WHERE file_path = '{path}'), 'missing') AS status,
                   sum(row_count) FILTER (WHERE file_path = '{path}') AS row_count)"""
        for path in SOURCE_PATHS.values()
    )
    return (
        file_statuses.groupBy("delivery_id")
        .agg(F.expr(f"array({status_structs_sql}) AS files"))
        .selectExpr(
            "delivery_id",
            "inline(files)",
            "forall(files, file -> file.status = 'ok') AS loadable",
        )
        .withColumn("row_count", F.expr("IF(status = 'ok', row_count, NULL)"))
    )


def stage_deliveries(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Stage the raw string rows of deliveries whose six files are all valid, and return the delivery report.

    File errors in the other deliveries are written to ``INVALID_FILES``. A resent delivery that is accepted
    replaces its earlier rows.
    """
    with Scratch(warehouse.spark) as scratch:
        parsed_df = scratch.keep(parse_files(files), partition_by="file_path")
        report = checkpoint(build_delivery_report(files, parsed_df))
        loadable_ids = sized(report.filter("loadable").select("delivery_id"))

        def stage_source(source: Table) -> StagedWrite:
            records = parse_text_records(
                lookup(parsed_df, loadable_ids, "delivery_id", "semi"), source
            )
            table = RAW_STAGING_TABLES[source]
            return warehouse.stage_upsert(
                table,
                records.select(*table.columns),
                ["delivery_id"],
                loadable_ids.rows,
            )

        invalid_files = report.filter("status != 'ok'").select(*INVALID_FILES.columns)
        stage_invalid_files = partial(
            warehouse.stage_upsert,
            INVALID_FILES,
            invalid_files,
            ["delivery_id"],
            report,
        )
        staged_writes = run_concurrently(
            warehouse.spark,
            [stage_invalid_files, *[partial(stage_source, s) for s in SOURCES]],
        )
    warehouse.publish(staged_writes)
    if staged_writes[0].row_count:
        log.warning(
            "some deliveries were refused; their faulty files are listed in %s",
            INVALID_FILES.name,
        )
    return report


def get_accepted_records(parsed_df: DataFrame, source: Table) -> DataFrame:
    """Return the typed records from valid files whose numeric fields all parse, with their delivery ID."""
    return (
        parse_typed_records(parsed_df, source)
        .filter("unreadable IS NULL")
        .select("delivery_id", *source.columns)
    )


def get_rejected_records(parsed_df: DataFrame, source: Table) -> DataFrame:
    """Return rows for ``QUARANTINE``: entire empty or malformed files, and records with an unparseable number."""
    invalid_files = parsed_df.filter("status != 'ok'").selectExpr(
        *FILE_COLUMNS,
        "status || ' file' AS reason",
        "array_compact(array_prepend(lines, header)) AS lines",
    )
    invalid_records = parse_typed_records(parsed_df, source).filter(
        "unreadable IS NOT NULL"
    )
    return invalid_files.union(
        invalid_records.selectExpr(
            *FILE_COLUMNS, "'unreadable ' || unreadable", "array(line)"
        )
    )


def ingest_sales_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Upsert the accepted sales records and quarantine the rest. A resent delivery replaces its earlier rows."""
    parsed_df = checkpoint(parse_files(files, [SALES]))
    outputs = {
        ACCEPTED_SALES: get_accepted_records(parsed_df, SALES),
        QUARANTINE: get_rejected_records(parsed_df, SALES),
    }
    delivery_ids = files.select("delivery_id")
    write_tasks = [
        partial(warehouse.stage_upsert, *output, ["delivery_id"], delivery_ids)
        for output in outputs.items()
    ]
    warehouse.publish(run_concurrently(warehouse.spark, write_tasks))


def ingest_customer_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the records of all valid customer files as one DataFrame, with unparseable IDs set to null.

    Empty and malformed files are skipped; ``SKIPPED_FILES`` lists those from the latest scan.
    """
    parsed_df = checkpoint(parse_files(files, [CUSTOMERS]))
    invalid_files = parsed_df.filter("status != 'ok' AND part = 0").select(
        *SKIPPED_FILES.columns
    )
    skipped_write = warehouse.stage(SKIPPED_FILES, invalid_files)
    warehouse.publish([skipped_write])
    if skipped_write.row_count:
        log.warning(
            "%d empty or malformed customer files are listed in %s",
            skipped_write.row_count,
            skipped_write.table,
        )
    return parse_typed_records(parsed_df, CUSTOMERS).select(
        "delivery_id", *CUSTOMERS.columns
    )


def extract_sources(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate each delivery's six files, stage the complete deliveries and report the status of each file."""
    return stage_deliveries(
        Warehouse(spark, target), read_table(spark, data_dir, DELIVERED_FILES)
    )


def csv_scan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Read all delivered customer records, tolerating differences in header spelling, column order and quoting."""
    return ingest_customer_files(
        Warehouse(spark, target), read_table(spark, data_dir, DELIVERED_FILES)
    )


def sales_file_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the delivered sales files and return the typed staging table."""
    warehouse = Warehouse(spark, target)
    ingest_sales_files(warehouse, read_table(spark, data_dir, DELIVERED_FILES))
    return warehouse.read(ACCEPTED_SALES)
