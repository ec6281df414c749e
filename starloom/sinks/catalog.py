"""Create Spark catalog tables and overwrite their data while preserving the table definition."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.constraints import enforce_schema
from starloom.schemas import Table
from starloom.scratch import observe_metrics

log = logging.getLogger(__name__)


def create_table(spark: SparkSession, table: Table, location: str) -> None:
    """Create a Parquet table at ``location`` if it doesn't exist. Column length limits are enforced on insert."""
    columns_ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in table.columns.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet LOCATION :location",
        {"name": table.name, "location": location},
    )


def overwrite_table(df: DataFrame, table_name: str) -> int:
    """Overwrite an existing table and return the number of rows loaded.

    ``insertInto`` matches columns by position, so they are first validated and reordered by name.
    """
    target_table = Table(table_name, dict(df.sparkSession.table(table_name).dtypes))
    df, observation = observe_metrics(
        enforce_schema(df, target_table), count="count(*)"
    )
    df.write.insertInto(table_name, overwrite=True)
    log.info("%s: %d rows loaded", table_name, observation.get["count"])
    return observation.get["count"]
