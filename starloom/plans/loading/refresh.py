"""Full refresh: build, validate and publish the star schema from a folder of CSV extracts."""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import ISO_FORMAT
from starloom.plans.loading.gate import Audit
from starloom.plans.loading.relational import replace_database_star
from starloom.plans.loading.restart import ResumableRefresh
from starloom.plans.star.facts import build_star, read_published_star
from starloom.schemas import FACT_SALES
from starloom.scratch import Scratch
from starloom.sinks.database import Database
from starloom.sinks.warehouse import Warehouse
from starloom.sources.csv_folder import compute_folder_fingerprint, read_csv_extract


def refresh_star(
    spark: SparkSession,
    source_folder: str,
    target: str,
    as_of: date,
    date_format: str = ISO_FORMAT,
) -> list[Audit]:
    """Read the six CSV sources, build the star schema and replace the one in the warehouse at ``target``.

    Row counts for the read, cleaned, built and loaded stages are logged and appended to the warehouse's run log.
    The next run resumes an interrupted one, provided that the files and arguments are unchanged.

    Args:
        as_of: the run date; later birthdates are treated as invalid.
        date_format: the Spark datetime pattern of the sources' date strings.

    Raises:
        SourceError: if a source is missing or malformed.
        StarRefused: if a value or key in the new star schema fails validation.

    In either case the published star schema is left unchanged.
    """
    warehouse = Warehouse(spark, target)
    # The ID includes the current fact table's folders, so a completed run is never mistaken for an interrupted one.
    inputs = (
        compute_folder_fingerprint(spark, source_folder),
        as_of,
        date_format,
        warehouse.snapshot().folders(FACT_SALES),
    )
    refresh_id = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
    with Scratch(spark) as scratch:
        extract = read_csv_extract(spark, source_folder, scratch, as_of, date_format)
        return ResumableRefresh(warehouse, extract, refresh_id).run()


def refresh_database(
    database: Database, source_folder: str, as_of: date, date_format: str = ISO_FORMAT
) -> list[Audit]:
    """Like ``refresh_star``, but load into a relational database. An interrupted run restarts from scratch."""
    with Scratch(database.spark) as scratch:
        extract = read_csv_extract(
            database.spark, source_folder, scratch, as_of, date_format
        )
        return replace_database_star(database, build_star(extract))


def stored_sales(spark: SparkSession, target: str) -> DataFrame:
    """Return every published fact row joined with its customer and product attributes."""
    star = read_published_star(Warehouse(spark, target))
    return star.flattened(
        ["customer_id", "last_name", "country", "gender"],
        ["product_number", "category"],
    )
