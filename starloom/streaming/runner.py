"""Read feeds as streams and commit each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.schemas import Partitioning, Table
from starloom.scratch import Scratch, checkpoint
from starloom.settings import overridden, get_source_date_format
from starloom.sinks.warehouse import StagedWrite, Warehouse, collect_partition_values
from starloom.sources.extract import with_iso_dates

# File source options that cap the micro-batch size, so a backlog is processed incrementally.
DEFAULT_RATE_LIMIT = {"maxBytesPerTrigger": str(64 * 1024**3)}

# Deduplication state (message ids) never expires, so keep it on disk. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    rate_limit: Mapping[str, str] = DEFAULT_RATE_LIMIT,
) -> DataFrame:
    """Read a table's Parquet files as a stream."""
    # By default Spark skips a file that lands with a timestamp over a week old.
    reader = spark.readStream.schema(table.schema).options(
        maxFileAge="36500d", **rate_limit
    )
    # A glob pattern lets the path be either a single file or a directory.
    return with_iso_dates(
        reader.parquet(f"{data_dir}/{{{table.name}.parquet}}"),
        get_source_date_format(spark),
    )


def read_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Table,
    rate_limit: Mapping[str, str] = DEFAULT_RATE_LIMIT,
) -> DataFrame:
    """Read a feed as a stream deduplicated on ``msg_id``, however late a message arrives or is redelivered."""
    return read_stream(spark, data_dir, feed, rate_limit).dropDuplicates(["msg_id"])


def start_idempotent_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    stage_batch: Callable[[DataFrame], Sequence[StagedWrite]],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream that publishes the writes returned by ``stage_batch`` for each micro-batch.

    The batch id is committed along with the data. Spark replays any batch that it didn't record as complete,
    and the stored id shows whether that batch has already been applied.

    Args:
        trigger_interval: an interval such as ``"5 minutes"``. If omitted, the stream stops once it has caught up.
    """
    progress_key = f"stream {stream_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            # Materialize the batch exactly once, even on replay: reading it is what updates the state store.
            materialized_df = scratch.keep(batch_df)
            if batch_id > warehouse.snapshot().progress.get(progress_key, -1):
                warehouse.publish(
                    stage_batch(materialized_df), {progress_key: batch_id}
                )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    missing_settings = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if warehouse.spark.conf.get(key, None) is None
    }
    # A stream copies the session's settings when it starts.
    with overridden(stream_df.sparkSession, missing_settings):
        return writer.start(
            checkpointLocation=f"{warehouse.root}/_streams/{stream_name}"
        )


def stage_totals(
    warehouse: Warehouse, table: Table, increments: DataFrame, keys: Sequence[str]
) -> StagedWrite:
    """Stage a write that adds a batch's totals to the stored ones. Every column other than ``keys`` must be additive."""
    snapshot = warehouse.snapshot()
    if not snapshot.folders(table):
        return warehouse.stage(table, increments)
    increments = checkpoint(increments)
    affected_partitions = collect_partition_values(increments, table)
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in table.columns.items()
        if name not in keys
    ]
    totals = (
        snapshot.read(table, affected_partitions)
        .unionByName(increments)
        .groupBy(*keys)
        .agg(*sums)
    )
    return warehouse.stage(table, totals, replaces=affected_partitions)


def utc_date_sql(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp, independent of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_hour_sql(timestamp: str) -> str:
    """Return SQL for the UTC hour of day of a timestamp."""
    return f"int(pmod(unix_seconds({timestamp}), 86400) DIV 3600)"


def partition_by_week(date_expr: str) -> Partitioning:
    """Return a weekly partitioning on a SQL date expression."""
    return Partitioning("week", "date", f"trunc({date_expr}, 'week')")
