"""Deterministic, exact-size random samples that depend only on the row values and the seed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ranking import top_n_per_key


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int, place: str
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows per stratum (all rows of a smaller one), numbered in the column ``place``.

    Each row gets an exponentially distributed arrival time from a hash of its values, and the earliest rows are
    selected. Duplicate rows need separate times. For n duplicates these are generated as order statistics, the k-th
    adding an exponential increment with rate n - k + 1, so only the first ``sample_size`` are ever computed.
    """
    row_counts = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    # xxhash64 skips nulls, so without the null flags, swapping a value with a null could give the same hash.
    row_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    uniform_sql = f"(shiftrightunsigned(xxhash64(_identity, k), 11) + 1) / {2**53}D"
    arrival_time_sql = f"aggregate(sequence(1, _copy), 0D, (wait, k) -> wait - ln({uniform_sql}) / (_copies - k + 1))"
    candidates = (
        row_counts.withColumn("_identity", row_hash)
        .selectExpr(
            "*", f"explode(sequence(1, least(_copies, {sample_size}))) AS _copy"
        )
        .selectExpr("*", f"{arrival_time_sql} AS _time")
    )
    return top_n_per_key(
        candidates, strata, ["_time", "_identity"], sample_size, place
    ).select(place, *df.columns)
