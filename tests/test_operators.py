"""Tests that compare the operators with naive reference implementations on skewed data."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from starloom.errors import StarloomError
from starloom.operators.asof import as_of_join, join_first_event_within
from starloom.operators.components import find_connected_components
from starloom.operators.joins import get_broadcast_threshold, lookup, sized
from starloom.operators.key_filter import KeyBloomFilter
from starloom.operators.ordering import add_row_numbers, add_running_totals
from starloom.operators.ranking import first_per_key
from starloom.operators.sampling import stratified_sample
from starloom.operators.similarity import find_similar_texts
from starloom.operators.versions import set_version_end_dates, get_current_versions
from starloom.scratch import get_shared_folder
from tests.naive import connected_components, edit_distance
from tests.support import collect_multiset, get_executed_plan, create_df, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        yield


def generate_df(spark, num_rows, *exprs):
    return spark.range(0, num_rows, numPartitions=16).selectExpr(*exprs)


def largest_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [True, False])
def test_skew_join_matches_plain_join(spark, no_broadcast, how, nulls_match):
    # Keys 1, 2 and null are hot on the left, where 2 has no match. Key 5 is hot on the right.
    left_df = generate_df(
        spark,
        20_000,
        "id",
        "CASE id % 4 WHEN 0 THEN 1 WHEN 2 THEN 2 WHEN 1 THEN id END AS key",
    )
    right_key_expr = (
        "CASE WHEN id > 3000 THEN 5 WHEN id > 1 THEN id - id % 3 - 2 END AS other"
    )
    right_df = generate_df(spark, 9000, "id AS value", right_key_expr)
    condition = F.expr("key <=> other" if nulls_match else "key = other")
    joined_df = lookup(
        left_df, right_df, {"key": "other"}, how, nulls_match=nulls_match
    )
    assert "_right_row" in get_executed_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(right_df, condition, how).drop("other")
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_join_spreads_hot_key_across_partitions(spark, no_broadcast, hot_side):
    skewed_df = generate_df(spark, 100_000, "IF(id % 10 > 0, 0, id) AS key")
    uniform_df = generate_df(spark, 100_000, "id AS key")
    joined_df = (
        lookup(skewed_df, uniform_df, "key", "inner")
        if hot_side == "left"
        else lookup(uniform_df, skewed_df, "key", "inner")
    )
    assert largest_partition_fraction(joined_df) < 0.35


def test_broadcast_requires_measured_size_below_threshold(spark):
    wide_df = generate_df(spark, 100_000, "id", "repeat('x', 100) AS text")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert get_broadcast_threshold(spark) == 1024**2
        assert not sized(wide_df).small
        assert sized(wide_df.filter("id % 100 = 0")).small
        assert "BroadcastExchange" not in get_executed_plan(
            lookup(spark.range(10), wide_df, "id")
        )


def test_highly_compressed_table_is_not_broadcast(spark, tmp_path):
    generate_df(
        spark, 400_000, "id DIV 20000 AS key", "repeat('x', 30) AS text"
    ).write.parquet(str(tmp_path / "dense"))
    compressed_df = spark.read.parquet(str(tmp_path / "dense"))
    assert not sized(compressed_df, ["key"]).small
    joined_df = lookup(spark.range(19, 21).toDF("key"), compressed_df, "key")
    assert not re.search(
        r"BroadcastHashJoin \[key#.*_key0", get_executed_plan(joined_df)
    )
    assert joined_df.count() == 20_001


@pytest.mark.parametrize("values", ["id", "0"], ids=["distinct", "copies"])
@pytest.mark.parametrize(
    "is_hot", ["id % 16 = 0", "id < 3000"], ids=["scattered", "clustered"]
)
def test_skew_join_spreads_key_hot_on_both_sides_regardless_of_layout(
    spark, no_broadcast, is_hot, values
):
    skewed_df = generate_df(
        spark, 48_000, f"IF({is_hot}, -1, id) AS key", f"{values} AS value"
    )
    joined_df = lookup(
        skewed_df, skewed_df.withColumnRenamed("value", "other"), "key", "inner"
    )
    assert joined_df.count() == 3000 * 3000 + 45_000
    assert largest_partition_fraction(joined_df) < 0.4


def test_high_fan_out_key_in_broadcast_table_is_spread_across_partitions(spark):
    lookup_df = generate_df(spark, 20_000, "IF(id < 1000, 0, id) AS key", "id AS value")
    df = generate_df(spark, 16_000, "IF(id < 1000, 0, id) AS key")
    assert sized(lookup_df, ["key"]).fan_out == 1000
    assert largest_partition_fraction(lookup(df, lookup_df, "key")) < 0.2


def test_filters_are_pushed_down_through_skew_join(spark, no_broadcast, tmp_path):
    generate_df(spark, 50_000, "id", "id % 2 * id AS key").write.parquet(
        str(tmp_path / "rows")
    )
    joined_df = lookup(
        spark.read.parquet(str(tmp_path / "rows")),
        generate_df(spark, 9, "id AS key", "id AS value"),
        "key",
    )
    plan = get_executed_plan(joined_df.filter("id > 49000"))
    assert "_right_row" in plan and "GreaterThan(id,49000)" in plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = generate_df(spark, 200_000, "nullif(id, 0) AS id", "string(id % 7) AS kind")
    bloom_filter = KeyBloomFilter(df.filter("id IS NULL OR id % 10 = 0"))
    assert (
        bloom_filter.stopped(df, "id", "kind")
        .filter("id IS NULL OR id % 10 = 0")
        .isEmpty()
    )
    assert 20_000 <= bloom_filter.passed(df, "id", "kind").count() < 20_010


def test_first_per_key_reduces_before_shuffle(spark):
    plan = get_executed_plan(
        first_per_key(generate_df(spark, 100, "id % 2 AS key", "id"), ["key"], ["id"])
    )
    assert "Partial" in plan.split("Exchange")[-1]


def test_row_numbers_are_ordered_and_consecutive_with_balanced_partitions(spark):
    df = generate_df(
        spark, 30_000, "CASE id % 3 WHEN 0 THEN hash(id) WHEN 1 THEN 7 END AS value"
    )
    numbered_df = add_row_numbers(df, ["value"], "number", start=11)
    sorted_values = sorted(
        (row.value for row in df.collect()), key=lambda value: (value is None, value)
    )
    assert sorted(map(tuple, numbered_df.collect())) == list(
        enumerate(sorted_values, 11)
    )
    assert largest_partition_fraction(numbered_df) < 0.25


def test_running_totals_match_window_function(spark):
    df = generate_df(
        spark,
        5000,
        "CASE id % 3 WHEN 0 THEN id % 50 WHEN 1 THEN 7 END AS key",
        "id",
        "hash(id) AS x",
    )
    expected_df = df.selectExpr(
        "*",
        "sum(x) OVER (PARTITION BY key ORDER BY id)",
        "sum(x) OVER (PARTITION BY key)",
    )
    assert collect_multiset(
        add_running_totals(df, ["id"], ["x"], keys=["key"])
    ) == collect_multiset(expected_df)


def test_version_end_dates_match_window_function(spark):
    versions_df = generate_df(
        spark,
        20_000,
        "nullif(IF(id % 3 = 0, id % 100, 1), 0) AS key",
        "DATE '2024-01-01' + nullif(pmod(hash(id), 9), 0) * 10 AS start",
        "nullif(pmod(hash(id, 1), 4), 0) AS tie",
    )
    next_start_expr = (
        "lead(start) OVER (PARTITION BY key ORDER BY start NULLS LAST, tie NULLS LAST)"
    )
    expected_df = versions_df.selectExpr(
        "*", f"IF(key IS NULL, NULL, {next_start_expr} - 1) AS until"
    )
    result_df = set_version_end_dates(versions_df, "key", "start", ["tie"], "until")
    assert collect_multiset(result_df) == collect_multiset(expected_df)
    assert collect_multiset(
        get_current_versions(versions_df, "key", "start", ["tie"])
    ) == collect_multiset(expected_df.filter("until IS NULL").drop("until"))
    assert largest_partition_fraction(result_df.filter("until IS NOT NULL")) < 0.3


@pytest.fixture
def timed(spark):
    key_expr = "nullif(IF(id % 3 = 0, id % 9, 3), 0) AS key"
    at_expr = "nullif(id % 700 - 350, 0) AS at"
    df = generate_df(spark, 6000, "id", key_expr, at_expr)
    events_df = generate_df(
        spark, 40, "nullif(id % 4, 0) AS key", "pmod(hash(id), 700) - 350 AS time"
    ).distinct()
    event_times = [(key, time) for key, time in events_df.collect() if key is not None]
    return (
        df,
        events_df,
        lambda row: [
            time for key, time in event_times if key == row.key and row.at is not None
        ],
    )


def test_as_of_join_finds_latest_version(timed):
    df, events_df, get_event_times = timed
    expected = [
        (
            *row,
            max(
                (time for time in get_event_times(row) if time <= row.at), default=None
            ),
        )
        for row in df.collect()
    ]
    assert collect_multiset(
        as_of_join(df, events_df, "key", at="at", since="time")
    ) == Counter(expected)


@pytest.mark.parametrize("span", [0, 47, 48])
def test_join_first_event_within_finds_earliest_event_in_span(timed, span):
    df, events_df, get_event_times = timed
    expected = [
        (
            *row,
            min(
                (
                    time
                    for time in get_event_times(row)
                    if row.at <= time <= row.at + span
                ),
                default=None,
            ),
        )
        for row in df.collect()
    ]
    assert collect_multiset(
        join_first_event_within(df, events_df, "key", start="at", at="time", span=span)
    ) == Counter(expected)


@pytest.mark.parametrize("max_edits", [1, 2])
@pytest.mark.parametrize("two_sided", [True, False])
def test_similar_texts_match_brute_force_edit_distance(spark, max_edits, two_sided):
    rng = random.Random(max_edits)
    texts = sorted(
        {"".join(rng.choices("aab\U0001d400", k=rng.randrange(12))) for _ in range(300)}
    )
    left, right = (texts[::2], texts[::3]) if two_sided else (texts, texts)
    expected = Counter(
        (a, b, distance)
        for a, b in product(left, right)
        if (two_sided or (-len(a), a) <= (-len(b), b))
        and (distance := edit_distance(a, b)) <= max_edits
    )
    left, right = (
        create_df(spark, {"text": "string"}, [(text,) for text in [*side, None]])
        for side in (left, right)
    )
    assert (
        collect_multiset(
            find_similar_texts(left, right if two_sided else None, "text", max_edits)
        )
        == expected
    )


def test_similar_texts_respect_blocking_key_regardless_of_block_size(spark):
    rng = random.Random(7)
    blocks = [0] * 20 + [1] * 20 + [2] * 110
    rows = sorted(
        {(block, "".join(rng.choices("ab", k=rng.randint(5, 9)))) for block in blocks}
    )
    expected = Counter(
        (block, a, b, distance)
        for (block, a), (other_block, b) in product(rows, rows)
        if block == other_block
        and (-len(a), a) <= (-len(b), b)
        and (distance := edit_distance(a, b)) <= 2
    )
    texts_df = create_df(
        spark, {"block": "int", "text": "string"}, [*rows, (None, "ababa")]
    )
    assert (
        collect_multiset(find_similar_texts(texts_df, None, "text", 2, block=["block"]))
        == expected
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(2**63 - 1, leaf) for leaf in range(1000, 1300)],
        (500, 500),
        (601, 600),
    ]
    expected = {
        node: root for node, root in connected_components(edges).items() if node != root
    }
    assert collect_multiset(
        find_connected_components(
            create_df(spark, {"a": "bigint", "b": "bigint"}, edges)
        )
    ) == Counter(expected.items())


def test_duplicate_rows_are_sampled_at_same_rate_as_distinct_rows(spark):
    # Each stratum has 30 identical rows and 70 distinct rows.
    df = generate_df(
        spark,
        40_000,
        "id DIV 100 AS stratum",
        "IF(id % 100 < 30, NULL, id % 100) AS value",
    )
    sample_df = stratified_sample(df, ["stratum"], 10, seed=3, place="draw")
    sample = collect_multiset(sample_df)
    assert {(draw, stratum) for draw, stratum, _ in sample} == set(
        product(range(1, 11), range(400))
    )
    assert sum(value is None for _, _, value in sample) / 4000 == pytest.approx(
        0.3, abs=0.025
    )
    assert (
        collect_multiset(
            stratified_sample(
                df.orderBy(F.desc("value")), ["stratum"], 10, seed=3, place="draw"
            )
        )
        == sample
    )
    assert (
        collect_multiset(stratified_sample(df, ["stratum"], 10, seed=4, place="draw"))
        != sample
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(StarloomError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
