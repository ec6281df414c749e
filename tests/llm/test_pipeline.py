import pytest

import corpus_pipeline
from starloom.llm.decontamination import benchmark_overlap
from starloom.llm.extraction import page_texts
from starloom.llm.line_dedup import site_line_removals
from starloom.llm.mixing import source_mix
from starloom.llm.quality import quality_verdicts
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.substrings import repeated_passages
from starloom.llm.tokens import token_counts
from starloom.llm.toxicity import toxicity_scores
from starloom.llm.urls import url_verdicts
from tests.llm.corpus import DOCUMENTS, FOOTER

JOBS = [
    near_duplicate_groups,
    source_mix,
    repeated_passages,
    page_texts,
    token_counts,
    benchmark_overlap,
    quality_verdicts,
    url_verdicts,
    toxicity_scores,
    site_line_removals,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result(spark, no_corpus_dir, job):
    assert job(spark, no_corpus_dir).collect() == []


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES[:2], ids=["quality", "lines"]
)
def test_cleaning_stages_accept_raw_rows_and_preserve_schema(
    spark, docs, corpus_dir, name, stage
):
    result_df = stage(spark, docs, corpus_dir)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert len(rows) == len(DOCUMENTS) - (8 if name == "quality_rules" else 0)


def test_final_mix_reflects_all_stages(spark, docs, corpus_dir):
    mix_df = corpus_pipeline.run(spark, corpus_dir)
    rows = mix_df.collect()
    assert mix_df.columns == [*docs.columns, "epoch", "word_offset"]
    assert not any(FOOTER in row.text for row in rows)

    sampled_ids = {row.doc_id for row in rows}
    too_short_ids = range(700, 707)
    duplicate_ids = [*range(294, 301), *range(400, 404)]
    contaminated_ids = [601, 602, 603]
    assert sampled_ids.isdisjoint([*too_short_ids, *duplicate_ids, *contaminated_ids])
    assert sampled_ids >= {-7, *range(201, 209)}
    assert {row.epoch for row in rows} == {0, 1}
    assert len({(row.text, row.epoch) for row in rows}) == len(rows)
