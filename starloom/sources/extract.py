"""Lazy access to the six source tables, and readers for a directory of ``<name>.parquet`` datasets."""

from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.functions.dates import ISO_FORMAT, normalize_iso_date
from starloom.schemas import Table
from starloom.scratch import checkpoint
from starloom.settings import get_run_date, get_source_date_format


class Extract:
    """The raw CRM and ERP tables. Each is loaded lazily, so a job requires only the tables it reads.

    Attributes:
        as_of: the run date, used as the reference when validating dates in the extract.
    """

    def __init__(
        self, load_table: Callable[[Table], DataFrame], as_of: date = schemas.AS_OF
    ):
        self.table = cache(load_table)
        self.as_of = as_of

    @property
    def customers(self) -> DataFrame:
        """CRM customer records; every update adds a new record."""
        return self.table(schemas.CUSTOMERS)

    @property
    def demographics(self) -> DataFrame:
        """ERP birthdates and genders."""
        return self.table(schemas.DEMOGRAPHICS)

    @property
    def locations(self) -> DataFrame:
        """ERP countries."""
        return self.table(schemas.LOCATIONS)

    @property
    def products(self) -> DataFrame:
        """CRM product versions."""
        return self.table(schemas.PRODUCTS)

    @property
    def categories(self) -> DataFrame:
        """ERP product categories."""
        return self.table(schemas.CATEGORIES)

    @property
    def sales(self) -> DataFrame:
        """CRM order lines."""
        return self.table(schemas.SALES)


def with_iso_dates(df: DataFrame, date_format: str) -> DataFrame:
    """Convert text date columns from ``date_format`` to the ISO format that the cleaning rules expect."""
    if date_format == ISO_FORMAT:
        return df
    date_columns = [name for name in df.columns if name in schemas.TEXT_DATE_COLUMNS]
    return df.withColumns(
        {name: normalize_iso_date(name, date_format) for name in date_columns}
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a Parquet table with an explicit schema, which avoids a Spark job for schema inference."""
    df = spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")
    return with_iso_dates(df, get_source_date_format(spark))


def read_extract(spark: SparkSession, data_dir: str) -> Extract:
    """Read the source tables as extracted, without their feeds."""
    return Extract(partial(read_table, spark, data_dir), get_run_date(spark))


def read_extract_with_feeds(spark: SparkSession, data_dir: str) -> Extract:
    """Read the up-to-date sources: each CRM table is unioned with its deduplicated feed messages."""

    def read_table_with_feed(table: Table) -> DataFrame:
        df = read_table(spark, data_dir, table)
        if table not in schemas.FEEDS:
            return df
        messages = read_table(spark, data_dir, schemas.FEEDS[table]).select(
            "msg_id", *table.columns
        )
        # Checkpoint because a build samples, counts and joins its sources, and each would shuffle the feed again.
        return df.unionByName(checkpoint(messages.distinct().drop("msg_id")))

    return Extract(read_table_with_feed, get_run_date(spark))


def read_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customer records from the extract and the feed, for jobs that tolerate duplicate rows."""
    feed_records = read_table(spark, data_dir, schemas.CUSTOMER_FEED).drop(
        *schemas.ENVELOPE_COLUMNS
    )
    return read_table(spark, data_dir, schemas.CUSTOMERS).unionByName(feed_records)
