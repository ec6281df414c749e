"""Load the star schema into a relational database with primary and foreign key constraints enforced."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.loading.gate import Audit, pass_gate
from starloom.plans.star.facts import StarSchema, build_star
from starloom.schemas import FACT_SALES, STAR_TABLES, SURROGATE_KEYS
from starloom.scratch import Scratch, checkpoint
from starloom.sinks.database import CONNECTIONS, Database, embedded_database
from starloom.sinks.warehouse import Warehouse
from starloom.sources.extract import read_extract

# Spark config prefix for ``connections`` and the JDBC options (``url``, ``user``, ``password`` and so on).
SETTINGS_PREFIX = "spark.starloom.jdbc."

# Columns used to range-partition each table across JDBC connections. The date splits up skewed key pairs.
_RANGE_PARTITION_COLUMNS = {table: [key] for table, key in SURROGATE_KEYS.items()} | {
    FACT_SALES: ["product_key", "customer_key", "order_date"]
}


def create_star_tables(database: Database) -> None:
    """Create the three star schema tables with their key constraints, if they don't exist."""
    for dimension, key in SURROGATE_KEYS.items():
        database.create_table(dimension, [f"PRIMARY KEY ({key})"])
    foreign_keys = [
        f"FOREIGN KEY ({key}) REFERENCES {table.name} ({key})"
        for table, key in SURROGATE_KEYS.items()
    ]
    database.create_table(FACT_SALES, foreign_keys)


def replace_database_star(database: Database, star: StarSchema) -> list[Audit]:
    """Validate a star schema and fully reload its tables, in an order that satisfies the foreign keys.

    Raises:
        StarRefused: if any row fails validation. Existing rows are left unchanged.
        LoadError: if the database can't be reached or written to.
    """
    create_star_tables(database)
    with Scratch(database.spark) as scratch:
        staging = Warehouse(database.spark, scratch.new_path())
        audits = pass_gate(staging, star)
        for table in reversed(STAR_TABLES):
            database.empty(table)
        for table, audit in zip(STAR_TABLES, audits):
            database.fill(
                table,
                staging.read_staged(table, audit.staged),
                audit.offered_rows,
                _RANGE_PARTITION_COLUMNS[table],
            )
    return audits


def read_database_star(database: Database) -> StarSchema:
    """Read the three star schema tables from the database."""
    return StarSchema(
        *[
            database.read(table, _RANGE_PARTITION_COLUMNS[table])
            for table in STAR_TABLES
        ]
    )


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database specified in the Spark config, or None if no URL is set."""
    options = _get_jdbc_options(spark)
    num_connections = int(options.pop("connections", CONNECTIONS))
    return (
        Database(spark, options.pop("url"), options, num_connections)
        if "url" in options
        else None
    )


def _get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in settings
        if name.startswith(SETTINGS_PREFIX)
    }


def _open_database(spark: SparkSession) -> AbstractContextManager[Database]:
    if database := get_configured_database(spark):
        return nullcontext(database)
    return embedded_database(
        spark, int(_get_jdbc_options(spark).get("connections", CONNECTIONS))
    )


def jdbc_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and then reload the star schema in the configured or an embedded database, and read the sales back.

    Raises:
        StarRefused: if any row fails validation. Existing rows are left unchanged.
    """
    star = build_star(read_extract(spark, data_dir))
    with _open_database(spark) as database:
        replace_database_star(database, star)
        replace_database_star(database, star)
        # Checkpoint so that each table is read over JDBC once, however often the joins scan it.
        loaded_star = StarSchema(*map(checkpoint, read_database_star(database)))
    return loaded_star.flattened(["last_name"], ["product_name"])
