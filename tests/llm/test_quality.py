"""Tests for the quality rules. All spam and boilerplate samples are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from starloom.llm.quality import (
    QualityRules,
    assess_quality,
    first_failed_rule,
    filter_quality,
    quality_verdicts,
)
from starloom.llm.tables import read_labels
from tests.llm.corpus import generate_text, table, words
from tests.support import get_executed_plan

LINE_CASES = {
    "A plain sentence.": None,
    'He said: "Stop!" and left': None,
    "It costs $5 & more!": None,
    "これは文です。": None,
    "NATO and the UN met.": None,
    "Cats | dogs: which are better?": None,
    " \t": None,
    "Our privacy policy was the subject of a long debate. " * 5: None,
    "Home | News | About us": "navigation",
    "Shop > Tents > Two people.": "navigation",
    "» Read more…": "navigation",
    "© Example. All Rights Reserved.": "boilerplate",
    "This site uses cookies": "boilerplate",
    "cheap tents best tents 3.5 stars": "punctuation",
    "buy*** now### today.$$$ Yes.": "punctuation",
    "Wow!!! Really?!": "punctuation",
    "THIS IS VERY IMPORTANT.": "punctuation",
}


def compute_reference_metrics(text):
    tokens = words(text)
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force(docs, results_of):
    for row in results_of(docs, assess_quality(docs)):
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert actual == compute_reference_metrics(row.text)
        assert row.kept == (not row.base_failed)
        assert words(row.text) or (row.cleaned_text, row.lost_share) == (row.text, 0)


def test_first_failed_rule_returns_expected_rule_per_line(spark):
    lines_df = table(spark, "documents", list(enumerate(LINE_CASES)))
    assert (
        dict(lines_df.select("text", first_failed_rule(F.col("text"))).collect())
        == LINE_CASES
    )


def test_removes_failing_lines_then_drops_documents_over_max_lost_share(spark):
    body = generate_text(1, 100).replace("\n", " ")[:599] + "."
    rows = [
        (1, f"Home | News | Shop\n{body}\n\nAll rights reserved."),
        (2, body + "\n" + "x" * 400),
    ]
    docs = table(spark, "documents", [*rows, (3, body + "\n" + "x" * 401)]).withColumn(
        "n_chars", F.lit(0)
    )
    filtered_df = filter_quality(docs).select("doc_id", "text", "n_chars")
    assert sorted(map(tuple, filtered_df.collect())) == [
        (1, body + "\n", 601),
        (2, body, 600),
    ]
    assert (
        filter_quality(
            docs, QualityRules(max_lost_share=0.5, boilerplate_phrases=())
        ).count()
        == 3
    )


def test_thresholds_are_inclusive(spark):
    unique_words = [f"w{index}." for index in range(100)]
    texts = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:25] + unique_words[:75],
        unique_words[:25] + unique_words[:74],
    ]
    docs = table(
        spark,
        "documents",
        [(index, " ".join(text)) for index, text in enumerate(texts)],
    )
    assert [row.kept for row in assess_quality(docs).orderBy("doc_id").collect()] == [
        False,
        True,
        True,
        False,
    ]


def test_output_column_overwrites_input_column_with_same_name(spark):
    assessed_df = assess_quality(
        table(spark, "documents", [(1, "x")]).withColumn("KEPT", F.lit("mine"))
    )
    assert assessed_df.select("kept").first().kept is False


def test_verdicts_match_labels_without_shuffle(spark, medium_dir):
    verdicts_df = quality_verdicts(spark, medium_dir)
    labeled_rows = (
        verdicts_df.filter("NOT base_failed")
        .join(read_labels(spark, medium_dir), "doc_id")
        .collect()
    )
    assert {(row.quality, row.kept) for row in labeled_rows} == {(0, False), (1, True)}
    assert "Exchange" not in get_executed_plan(verdicts_df)
