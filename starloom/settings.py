"""Session settings that control how the named jobs interpret dates."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

from starloom.functions.dates import ISO_FORMAT
from starloom.schemas import AS_OF

AS_OF_SETTING = "spark.starloom.asOf"
DATE_FORMAT_SETTING = "spark.starloom.dateFormat"


def get_run_date(spark: SparkSession) -> date:
    """Return the reference date for computing ages and detecting future dates."""
    return date.fromisoformat(spark.conf.get(AS_OF_SETTING, AS_OF.isoformat()))


def get_source_date_format(spark: SparkSession) -> str:
    """Return the Spark datetime pattern of the date strings in the sources."""
    return spark.conf.get(DATE_FORMAT_SETTING, ISO_FORMAT)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
