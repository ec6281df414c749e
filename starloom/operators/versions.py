"""Effective-dated (SCD Type 2) records: setting end dates and selecting the current versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.ranking import first_per_key, sort_columns

# Maximum number of salt buckets for versions that share a key and a start date.
_NUM_SPLITS = 1024


def set_version_end_dates(
    versions: DataFrame,
    key: str,
    start_col: str,
    tiebreakers: Sequence[str],
    end_col: str,
) -> DataFrame:
    """Set ``end_col`` to the day before the start date of the key's next version.

    Versions are ordered by ``start_col``, then ``tiebreakers``, nulls last. The end date is null if there is no
    next version, if the next version has no start date, or if the key is null.

    A single window per key would put a hot key in one task, so each day's versions are salted first. A version
    superseded on the same day within its salt bucket already has a known end date. Only the last version of each
    bucket enters the per-key window, whose size is therefore bounded by the number of dates.
    """
    has_key_and_start = F.expr(f"`{key}` IS NOT NULL AND `{start_col}` IS NOT NULL")
    bucket_window = Window.partitionBy(key, start_col, "_piece").orderBy(
        *map(F.desc_nulls_first, tiebreakers)
    )
    flagged = versions.withColumn(
        "_piece", F.spark_partition_id() % _NUM_SPLITS
    ).withColumn(
        "_goes_on", has_key_and_start & (F.row_number().over(bucket_window) == 1)
    )
    resolved_salt = F.when(~F.col("_goes_on"), F.struct(start_col, "_piece"))
    key_window = Window.partitionBy(key, resolved_salt).orderBy(
        *sort_columns([start_col, *tiebreakers])
    )
    next_start = F.when(F.col("_goes_on"), F.lead(start_col).over(key_window)).when(
        has_key_and_start, F.col(start_col)
    )
    return flagged.withColumn(end_col, F.date_sub(next_start, 1)).drop(
        "_piece", "_goes_on"
    )


def get_current_versions(
    versions: DataFrame, key: str, start_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the versions that ``set_version_end_dates`` would leave open-ended, without sorting each key's full history."""
    has_key_and_start = F.expr(f"`{key}` IS NOT NULL AND `{start_col}` IS NOT NULL")
    latest = first_per_key(
        versions.filter(has_key_and_start),
        [key],
        map(F.desc_nulls_first, [start_col, *tiebreakers]),
    )
    return latest.unionByName(versions.filter(~has_key_and_start))
