"""A folder of Parquet tables with staged writes and atomic publishing.

Spark's overwrite deletes a table's data before writing, and can't span multiple tables. Here every write goes to
a new subfolder, and a versioned manifest lists the subfolders that make up each table. Publishing adds a single
manifest, so readers see either all of a job's changes or none, and a job that fails midway changes nothing.

A warehouse supports one writer at a time. It never deletes data; see ``Warehouse.unlisted_folders``.
"""

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import SchemaMismatchError
from starloom.files import Folder
from starloom.operators.constraints import enforce_schema
from starloom.operators.key_filter import filter_by_keys
from starloom.schemas import Table
from starloom.scratch import checkpoint, new_scratch_path, observe_metrics

log = logging.getLogger(__name__)

# The placeholder Spark uses in folder names for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StagedWrite:
    """An unpublished write. ``replaces`` lists the partitions to overwrite; None means the whole table."""

    table: str
    columns: dict[str, str]
    folders: list[str]
    replaces: list[str] | None
    row_count: int


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of all tables at one manifest version. Read tables to be joined from the same snapshot."""

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, dict]
    progress: dict[str, Any]

    def folders(self, table: Table, partitions: Collection | None = None) -> list[str]:
        """Return the table's data folders, optionally limited to the given partitions."""
        folders = self.tables.get(table.name, {}).get("folders", [])
        if partitions is None:
            return folders
        partition_values = set(map(_format_partition_value, partitions))
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in partition_values
        ]

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table or the given partitions. Return an empty DataFrame if it was never written."""
        df = _read_partition_folders(
            self.spark, self.root, table, self.folders(table, partitions)
        )
        return df.select(*table.columns) if table.partitioning else df

    def scan(self, table: Table) -> DataFrame:
        """Like ``read``, but include the partition column so that filters on it can prune partitions."""
        return _read_partition_folders(
            self.spark, self.root, table, self.folders(table)
        )


class Warehouse:
    """The tables stored under ``root``. Without a root, an empty warehouse is opened in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            new_scratch_path(spark, "warehouse") if root is None else root.rstrip("/")
        )
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._last_seen = 0

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the latest snapshot."""
        return table.name in self.snapshot().tables

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot."""
        version = self._last_seen = self._newest_number()
        manifest = (
            json.loads(self._manifests.read_text(_format_manifest_name(version)))
            if version
            else {}
        )
        return Snapshot(
            self.spark,
            self.root,
            version,
            manifest.get("tables", {}),
            manifest.get("progress", {}),
        )

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table from the latest snapshot."""
        return self.snapshot().read(table, partitions)

    def read_staged(self, table: Table, staged_write: StagedWrite) -> DataFrame:
        """Read the rows of a staged write, whether or not it has been published."""
        return _read_partition_folders(
            self.spark, self.root, table, staged_write.folders
        ).select(*table.columns)

    def create(self, *tables: Table) -> None:
        """Create the given tables as empty tables, skipping any that already exist."""
        existing_tables = self.snapshot().tables
        missing_tables = [
            table for table in tables if table.name not in existing_tables
        ]
        if missing_tables:
            self.publish(
                [
                    StagedWrite(table.name, table.columns, [], [], 0)
                    for table in missing_tables
                ]
            )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads the published data."""
        self.publish([self.stage(table, df)])
        return self.read(table)

    def stage(
        self, table: Table, df: DataFrame, replaces: Collection | None = None
    ) -> StagedWrite:
        """Stage an overwrite of the partitions in ``replaces``, or of the whole table by default."""
        df = enforce_schema(df, table)
        write_folder = f"write={uuid.uuid4().hex}"
        partition_column = table.partitioning and table.partitioning.column
        if partition_column:
            df = df.withColumn(partition_column, F.expr(table.partitioning.sql))
            if not table.partitioning.few_values:
                # Rebalance to write few files per partition while still splitting oversized partitions.
                df = df.hint("rebalance", partition_column)
        df, observation = observe_metrics(df, count="count(*)")
        df.write.parquet(
            f"{self.root}/{table.name}/{write_folder}", partitionBy=partition_column
        )
        replaced = (
            None if replaces is None else list(map(_format_partition_value, replaces))
        )
        return StagedWrite(
            table.name,
            table.columns,
            self._data_folders(table, write_folder),
            replaced,
            observation.get["count"],
        )

    def stage_append(self, table: Table, df: DataFrame) -> StagedWrite:
        """Stage an append to the table."""
        return self.stage(table, df, replaces=())

    def stage_upsert(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        outdated: DataFrame | None = None,
    ) -> StagedWrite:
        """Stage an upsert that matches existing rows on ``keys`` using null-safe equality.

        Only the affected partitions are rewritten. By default, the existing rows that match ``df`` are deleted. To
        delete a different set, pass ``outdated`` with their keys and the columns their partition is derived from.
        """
        snapshot = self.snapshot()
        if not snapshot.folders(table):
            return self.stage_append(table, df)
        if outdated is None:
            outdated = df = checkpoint(df)
        affected_partitions = collect_partition_values(outdated, table)
        retained_df = filter_by_keys(
            snapshot.read(table, affected_partitions), outdated.select(*keys), "anti"
        )
        return self.stage(
            table, retained_df.unionByName(df), replaces=affected_partitions
        )

    def publish(
        self, changes: Sequence[StagedWrite], progress: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit staged writes, along with optional job progress metadata."""
        snapshot = self.snapshot()
        tables = dict(snapshot.tables)
        for change in changes:
            entry = tables.get(change.table, {"columns": change.columns, "folders": []})
            if list(entry["columns"].items()) != list(change.columns.items()):
                raise SchemaMismatchError(
                    f"{change.table} is defined as {entry['columns']}, not {change.columns}"
                )
            retained_folders = []
            if change.replaces is not None:
                retained_folders = [
                    folder
                    for folder in entry["folders"]
                    if _parse_partition_value(folder) not in change.replaces
                ]
            tables[change.table] = entry | {
                "folders": retained_folders + change.folders
            }
        manifest = {
            "tables": tables,
            "progress": {**snapshot.progress, **(progress or {})},
        }
        self._manifests.create_text(
            _format_manifest_name(snapshot.number + 1), json.dumps(manifest, indent=1)
        )
        self._last_seen = snapshot.number + 1
        for change in changes:
            if change.table not in snapshot.tables:
                log.info("%s: created", change.table)
            if change.folders or change.replaces != []:
                log.info("%s: %d rows written", change.table, change.row_count)

    def unlisted_folders(self, table: Table) -> list[str]:
        """Return the paths of replaced or unpublished data that the latest manifest doesn't reference.

        A retention job may delete them as long as no job is running or waiting to be restarted.
        """
        base_path = f"{self.root}/{table.name}"
        write_folders = Folder(self.spark, base_path).names("write=*")
        all_folders = {
            folder
            for write_folder in write_folders
            for folder in self._data_folders(table, write_folder)
        }
        return [
            f"{base_path}/{folder}"
            for folder in sorted(all_folders - set(self.snapshot().folders(table)))
        ]

    def _newest_number(self) -> int:
        """Return the latest manifest version. Older ones may have expired; list them only if the cache is stale."""
        cached_version = self._last_seen
        if self._manifests.has(
            _format_manifest_name(cached_version)
        ) and not self._manifests.has(_format_manifest_name(cached_version + 1)):
            return cached_version
        return int((self._manifests.last_name("*.json") or "0").removesuffix(".json"))

    def _data_folders(self, table: Table, write_folder: str) -> list[str]:
        if not table.partitioning:
            return [write_folder]
        partitions = Folder(
            self.spark, f"{self.root}/{table.name}/{write_folder}"
        ).names(f"{table.partitioning.column}=*")
        return [f"{write_folder}/{name}" for name in partitions]


def collect_partition_values(df: DataFrame, table: Table) -> list | None:
    """Collect the distinct partition values of ``df`` (a few calendar periods or buckets), or None if unpartitioned."""
    if not table.partitioning:
        return None
    return [
        row[0] for row in df.selectExpr(table.partitioning.sql).distinct().collect()
    ]


def _format_manifest_name(version: int) -> str:
    return f"{version:010}.json"


def _format_partition_value(value: Any) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _read_partition_folders(
    spark: SparkSession, root: str, table: Table, folders: Sequence[str]
) -> DataFrame:
    column_types = table.spark_types
    if table.partitioning:
        column_types[table.partitioning.column] = table.partitioning.type
    if not folders:
        return spark.range(0).selectExpr(
            *[
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in column_types.items()
            ]
        )
    base_path = f"{root}/{table.name}"
    reader = spark.read.schema(
        Table(table.name, column_types | {"write": "string"}).schema
    ).option("basePath", base_path)
    return reader.parquet(*[f"{base_path}/{folder}" for folder in folders]).drop(
        "write"
    )
