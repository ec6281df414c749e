from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starloom.llm.mixing import assign_cyclic_weights, plan_mix, source_mix
from tests.llm.corpus import DOCUMENTS, EIGHT_PARTITION_CONF, table, words
from tests.support import collect_multiset, get_executed_plan, create_df, settings


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def assert_valid_mix(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        epochs = {row.taken / row.size for row in source_rows if row.size}
        assert epochs <= {0, 1} or epochs <= {1, 2}
    assert sum(row.taken for row in rows) <= 1.5 * sum(sizes.values())


def test_mix_meets_targets_on_edge_case_rows(spark, corpus_dir):
    rows = source_mix(spark, corpus_dir).collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (row[0], len(words(row[1]))) for row in DOCUMENTS
    )
    assert_valid_mix(rows)


def test_mix_meets_targets_on_medium_corpus(spark, medium_dir, no_broadcast):
    assert_valid_mix(source_mix(spark, medium_dir).collect())


def test_stream_matches_report_regardless_of_partitioning(docs):
    mix = plan_mix(docs, assign_cyclic_weights(docs))
    stream = mix.documents().orderBy("word_offset").collect()
    assert list(stream[0].asDict()) == [*docs.columns, "epoch", "word_offset"]
    assert [row.word_offset for row in stream] == [
        0,
        *accumulate(len(words(row.text)) for row in stream[:-1]),
    ]
    sampled_word_counts = Counter()
    for row in stream:
        sampled_word_counts[row.doc_id] += len(words(row.text))
    assert sampled_word_counts == +Counter(
        dict(mix.report().groupBy("doc_id").sum("taken").collect())
    )
    assert collect_multiset(
        plan_mix(docs.repartition(5), assign_cyclic_weights(docs)).report()
    ) == collect_multiset(mix.report())


def test_stream_interleaves_sources_in_proportion_to_weights(spark):
    docs = table(
        spark,
        "documents",
        [(index, "two words", "abc"[index % 3]) for index in range(600)],
    )
    weights = create_df(
        spark,
        {"source": "string", "weight": "double"},
        [("a", 0.75), ("b", 0.25), ("c", None)],
    )

    def collect_stream(seed):
        return (
            plan_mix(docs, weights, budget_share=0.4, seed=seed)
            .documents()
            .orderBy("word_offset")
            .collect()
        )

    baseline = collect_stream(seed=0)
    assert "".join(row.source for row in baseline) == "aaab" * 60
    assert [row.doc_id for row in baseline] != [
        row.doc_id for row in collect_stream(seed=1)
    ]


def test_texts_are_shuffled_once(docs):
    assert (
        get_executed_plan(
            plan_mix(docs, assign_cyclic_weights(docs)).documents()
        ).count("Exchange hashpartitioning")
        == 2
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark, no_broadcast):
    docs = spark.range(20_000).selectExpr(
        "least(id, 99) AS doc_id", "'word' AS text", "'a' AS source"
    )
    with settings(spark, EIGHT_PARTITION_CONF):
        stream_df = plan_mix(docs, assign_cyclic_weights(docs)).documents()
        partition_sizes = [
            size
            for _, size in stream_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000
