"""As-of joins. Both sides are unioned and sorted by time, which avoids a per-key Cartesian product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import (
    JoinKeys,
    build_join_condition,
    find_hot_keys,
    normalize_join_keys,
)
from starloom.operators.ranking import first_per_key
from starloom.scratch import checkpoint

# Number of time buckets per ``span`` in ``join_first_event_within``.
_NUM_TIME_RANGES = 8


def as_of_join(
    df: DataFrame, versions: DataFrame, on: JoinKeys, at: str, since: str
) -> DataFrame:
    """Join each row to the latest version of its key whose ``since`` is at or before the row's ``at``.

    Every input row is returned once. The added columns are null if no version matches or the key or time is null.
    ``versions`` must have at most one row per key and ``since``. Hot keys are salted, and their versions are
    replicated for each salt value.
    """
    join_keys = normalize_join_keys(on)
    value_cols = [name for name in versions.columns if name not in join_keys.values()]
    versions = versions.dropna(subset=[*join_keys.values(), since]).select(
        *[F.col(right).alias(left) for left, right in join_keys.items()],
        F.col(since).alias("_time"),
        F.struct(*value_cols).alias("_version"),
    )

    aliases = {name: f"_hot{i}" for i, name in enumerate(join_keys)}
    hot_keys = F.broadcast(
        checkpoint(
            find_hot_keys(df.select(*join_keys)).toDF(*aliases.values(), "_pieces")
        )
    )
    salted_df = df.join(hot_keys, build_join_condition(aliases), "left").selectExpr(
        "*", f"`{at}` AS _time", "spark_partition_id() % coalesce(_pieces, 1) AS _piece"
    )
    replicated_versions = versions.join(
        hot_keys, build_join_condition(aliases), "left"
    ).selectExpr("*", "explode(sequence(0, coalesce(_pieces, 1) - 1)) AS _piece")

    is_left_row = F.isnull("_version")
    window = Window.partitionBy(*join_keys, "_piece").orderBy("_time", is_left_row)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        salted_df.unionByName(replicated_versions, allowMissingColumns=True)
        .withColumn("_latest", F.last("_version", ignorenulls=True).over(window))
        .filter(is_left_row)
        .select(*df.columns, "_latest.*")
    )


def join_first_event_within(
    df: DataFrame, events: DataFrame, on: JoinKeys, start: str, at: str, span: int
) -> DataFrame:
    """Join each row to the first event of its key whose ``at`` is between ``start`` and ``start + span``, inclusive.

    Times are integers, and ``events`` must have at most one row per key and time. Time is split into buckets
    that are searched independently, so a key may be hot on both sides. Each bucket also gets a copy of the first
    event of every later bucket in range, for rows that have no match in their own bucket.
    """
    join_keys = normalize_join_keys(on)
    bucket_width = span // _NUM_TIME_RANGES + 1

    def add_time_buckets(
        input_df: DataFrame, time_col: str, negated_time_col: str
    ) -> DataFrame:
        bucket_expr = (
            f"(`{time_col}` - pmod(`{time_col}`, {bucket_width})) DIV {bucket_width}"
        )
        return input_df.selectExpr(
            "*", f"{bucket_expr} AS _stretch", f"-`{time_col}` AS {negated_time_col}"
        )

    bucketed_events = add_time_buckets(events, at, "_event_countdown")
    lookahead_events = first_per_key(
        bucketed_events, [*join_keys.values(), "_stretch"], [at]
    ).withColumn(
        "_stretch",
        F.expr(f"explode(sequence(_stretch - {_NUM_TIME_RANGES}, _stretch - 1))"),
    )
    matched = as_of_join(
        add_time_buckets(df, start, "_countdown"),
        bucketed_events.unionByName(lookahead_events),
        join_keys | {"_stretch": "_stretch"},
        at="_countdown",
        since="_event_countdown",
    )
    value_cols = [name for name in events.columns if name not in join_keys.values()]
    within_span = F.col(at) <= F.col(start) + span
    return matched.select(
        *df.columns,
        *[F.when(within_span, F.col(name)).alias(name) for name in value_cols],
    )
