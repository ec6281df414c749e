from pyspark.sql import functions as F

from starloom.llm.line_dedup import drop_site_lines, mark_site_lines, site_line_removals
from starloom.llm.urls import url_host
from tests.llm.corpus import FOOTER, assert_matches_reference_sql, table
from tests.support import get_executed_plan


def test_site_line_removals_match_reference_sql(spark, corpus_dir, medium_dir):
    for data_dir in (corpus_dir, medium_dir):
        assert_matches_reference_sql(
            site_line_removals(spark, data_dir), "site_line_removals", data_dir
        )


def test_removes_footer_but_preserves_duplicate_and_empty_texts(docs, results_of):
    for row in results_of(docs, mark_site_lines(docs)):
        if row.source != "é":
            assert row.cleaned_text == (
                row.text and row.text.removesuffix(f"\n{FOOTER}")
            )


def test_line_frequency_threshold_applies_per_host(spark):
    def make_site_rows(url, n_pages, n_pages_with_line):
        return [
            (
                doc_id,
                f"own {doc_id}" + "\n menu\r\n\nmenu" * (doc_id < n_pages_with_line),
                url,
            )
            for doc_id in range(n_pages)
        ]

    rows = (
        make_site_rows("http://above.example/a", 9, 5)
        + make_site_rows("http://at.example/a", 10, 5)
        + make_site_rows("http://few.example", 2, 2)
    )
    cleaned_df = drop_site_lines(
        table(spark, "documents", rows), url_host("source"), max_share=0.5, min_pages=3
    )
    assert dict(
        cleaned_df.filter("doc_id = 0").select(url_host("source"), "text").collect()
    ) == {
        "above.example": "own 0\n",
        "at.example": "own 0\n menu\r\n\nmenu",
        "few.example": "own 0\n menu\r\n\nmenu",
    }


def test_skewed_site_is_split_when_broadcast_is_disabled(spark, no_broadcast):
    pages = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('menu\n', id) AS text", "'big' AS source"
    )
    mismatched_df = drop_site_lines(pages).filter(
        F.col("text") != F.col("doc_id").cast("string")
    )
    assert "_right_row" in get_executed_plan(mismatched_df)
    assert mismatched_df.isEmpty()
