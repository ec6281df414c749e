import random

import pytest
from pyspark.sql import functions as F

from starloom.llm.substrings import remove_duplicate_substrings, repeated_passages
from tests.llm.corpus import (
    EIGHT_PARTITION_CONF,
    PASSAGE,
    assert_matches_reference_sql,
    table,
    words,
)
from tests.support import settings


def test_repeated_passages_match_reference_sql(spark, corpus_dir, medium_dir):
    for data_dir in (corpus_dir, medium_dir):
        assert_matches_reference_sql(
            repeated_passages(spark, data_dir), "repeated_passages", data_dir
        )


@pytest.mark.parametrize("window", [1, 8, 13])
def test_anchor_search_matches_brute_force_on_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(50))) for _ in range(150)]
    docs = table(
        spark,
        "documents",
        [(index, " ".join(text)) for index, text in enumerate(texts)],
    )
    for row in remove_duplicate_substrings(docs, window, shard_bytes=1500).collect():
        text, preceding_text = texts[row.doc_id], " ".join(texts[: row.doc_id])
        starts = [
            start
            for start in range(len(text) - window + 1)
            if text[start : start + window] in preceding_text
        ]
        removed_positions = sorted(
            {start + offset for start in starts for offset in range(window)}
        )
        assert [
            position for span in row.spans for position in range(*span)
        ] == removed_positions
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in zip(row.spans, row.spans[1:])
        )
        assert words(row.cleaned_text) == [
            word
            for position, word in enumerate(text)
            if position not in removed_positions
        ]


def test_removes_full_window_at_any_offset_but_keeps_shorter_matches(spark):
    source_words = [f"w{index}" for index in range(40)]
    excerpts = [
        source_words[start : start + length]
        for length in (13, 12)
        for start in range(14)
    ]
    rows = [
        (1, f"  a{index}\n{' '.join(excerpt)} z{index}\n")
        for index, excerpt in enumerate(excerpts)
    ]
    cleaned_df = remove_duplicate_substrings(
        table(spark, "documents", [(0, " ".join(source_words)), *rows]), shard_bytes=300
    )
    expected = [f"  a{index}\nz{index}\n" for index in range(14)] + [
        text for _, text in rows[14:]
    ]
    assert sorted(
        row.cleaned_text for row in cleaned_df.filter("doc_id = 1").collect()
    ) == sorted(expected)


def test_texts_without_duplicate_substrings_are_unchanged(docs, results_of):
    rows = results_of(docs, remove_duplicate_substrings(docs))
    assert all(row.cleaned_text == row.text for row in rows if not row.n_removed)
    assert {row.n_removed for row in rows if row.doc_id in (None, -7, 500)} == {0}


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).select(
        F.expr("least(id, 1) AS doc_id"), F.lit(PASSAGE).alias("text")
    )
    with settings(spark, EIGHT_PARTITION_CONF):
        partition_stats = (
            remove_duplicate_substrings(duplicates_df)
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("n_removed"))
            .collect()
        )
    assert sum(row[2] for row in partition_stats) == 7999 * 60
    assert max(row[1] for row in partition_stats) <= 5000
