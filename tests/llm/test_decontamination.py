import random
from itertools import groupby

import pytest

from starloom.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
)
from starloom.llm.tables import read_benchmark
from tests.llm.corpus import DOCUMENTS, assert_matches_reference_sql, table


def test_benchmark_overlap_matches_reference_sql(spark, corpus_dir, medium_dir):
    for data_dir in (corpus_dir, medium_dir):
        assert_matches_reference_sql(
            benchmark_overlap(spark, data_dir), "benchmark_overlap", data_dir
        )


@pytest.mark.parametrize(
    ("window", "gram", "lengths"),
    [(10, 5, [10, 25, 40]), (8, 3, [6, 7, 30]), (5, 9, [4, 5])],
)
def test_winnowing_matches_brute_force_on_two_word_vocabulary(
    spark, window, gram, lengths
):
    rng = random.Random(window)
    items = [rng.choices("ab", k=length) for length in lengths]
    texts = [rng.choices("ab", k=rng.randrange(80)) for _ in range(150)]
    docs = table(
        spark,
        "documents",
        [(index, " ".join(text)) for index, text in enumerate(texts)],
    )
    benchmark = table(
        spark,
        "benchmark",
        [(index, " ".join(item)) for index, item in enumerate(items)],
    )

    for row in find_contamination(docs, benchmark, window, gram).collect():
        text, hit_positions, matched_item_ids = texts[row.doc_id], set(), set()
        for index, item in enumerate(items):
            length = min(window, len(item))
            for start in range(len(text) - length + 1):
                if "".join(text[start : start + length]) in "".join(item):
                    hit_positions |= set(range(start, start + length))
                    matched_item_ids.add(str(index))
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(text)), hit_positions.__contains__)
            if is_hit
        ]
        assert (row.n_hit, row.item_ids) == (
            len(hit_positions),
            sorted(matched_item_ids),
        )
        assert list(map(tuple, row.spans)) == [(run[0], run[-1] + 1) for run in runs]


def test_drops_only_contaminated_documents(spark, docs, corpus_dir, no_broadcast):
    clean_df = drop_contaminated(docs, read_benchmark(spark, corpus_dir))
    assert clean_df.columns == docs.columns
    remaining_ids = [row.doc_id for row in clean_df.collect()]
    assert len(remaining_ids) == len(DOCUMENTS) - 3 and not {601, 602, 603} & set(
        remaining_ids
    )


def test_empty_benchmark_flags_no_documents(spark, docs, no_corpus_dir, results_of):
    rows = results_of(
        docs, find_contamination(docs, read_benchmark(spark, no_corpus_dir))
    )
    assert all(
        (row.n_hit, row.spans, row.item_ids, row.contaminated) == (0, [], [], False)
        for row in rows
    )
