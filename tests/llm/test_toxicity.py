"""Tests for toxicity scoring. Made-up nonsense words stand in for toxic terms."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.kneser_ney import (
    BigramCounts,
    TwoClassKneserNey,
    Vocabulary,
    iter_batch_slices,
)
from starloom.llm.tables import read_labels
from starloom.llm.toxicity import (
    TrainingConfig,
    score_toxicity,
    toxicity_scores,
    train_toxicity,
)
from tests.llm.corpus import LONG_TEXT, generate_text, table, write_corpus
from tests.support import collect_multiset


def example(number):
    """Build a (doc_id, text) row. Every third is toxic, marked by a word with a rare suffix or a reversed word pair."""
    variant = number % 6
    marker = (
        f"Zorg{number}!"
        if variant == 0
        else "yon, blip" if variant == 3 else "blip yon"
    )
    return number, f"{generate_text(number, 15)} {marker} {generate_text(-number, 15)}"


EXAMPLES = list(map(example, range(600)))
LABELS = [(number, int(number % 3 == 0)) for number in range(600)]


def build_kneser_ney_pair(bigrams_by_class, vocab_size, frequent):
    def count_by_key(key_fn, n_bins):
        return np.array(
            [
                np.bincount(
                    [key_fn(*bigram) for bigram in class_bigrams], minlength=n_bins
                )
                for class_bigrams in bigrams_by_class
            ]
        )

    codes = np.array(
        [context * vocab_size + word for context, word in frequent], np.int64
    )
    counts = count_by_key(
        lambda context, word: context * vocab_size + word, vocab_size**2
    )[:, codes]
    return TwoClassKneserNey(
        BigramCounts(
            codes,
            counts,
            count_by_key(lambda context, word: context, vocab_size),
            count_by_key(lambda context, word: word, vocab_size),
        )
    )


def test_probabilities_match_hand_computed_example():
    models = build_kneser_ney_pair(
        [[(0, 1)] * 3 + [(0, 0), (1, 1)], [(1, 0)] * 2], 2, frequent=[(0, 1), (1, 0)]
    )
    # Continuation counts are 1 and 1.75 in the first class, and 0.75 and 0 in the second.
    shared_prob = 2.75 / 5.5
    unigram_prob = 1 / 2.75 + 1.5 / 2.75 * shared_prob
    assert models.probabilities(np.array([1]))[:, 0] == pytest.approx(
        [2.25 / 4 + 1.75 / 4 * unigram_prob, shared_prob]
    )


def test_probabilities_are_positive_and_sum_to_one_per_class_and_context():
    rng = np.random.default_rng(1)
    bigrams_by_class = [
        list(map(tuple, rng.integers(0, n_words, (count, 2))))
        for n_words, count in ((9, 300), (5, 20))
    ]
    frequent = [
        bigram
        for bigram, count in Counter(bigrams_by_class[0] + bigrams_by_class[1]).items()
        if count >= 4
    ]
    probabilities = (
        build_kneser_ney_pair(bigrams_by_class, 10, frequent)
        .probabilities(np.arange(100))
        .reshape(2, 10, 10)
    )
    assert probabilities.min() > 0 and probabilities.sum(axis=2) == pytest.approx(
        np.ones((2, 10))
    )


def test_vocabulary_lookup_falls_back_to_stem_then_unknown():
    vocabulary = Vocabulary(pa.array(["école"]), pa.array(["écol"]))
    text_indices, bigrams = vocabulary.bigrams(
        pa.array(["ÉCOLE, écoliers…x", None, "?", " école"])
    )
    assert text_indices.tolist() == [0, 0, 0, 3]
    assert [divmod(code, 4) for code in bigrams] == [(0, 2), (2, 3), (3, 1), (0, 2)]


def test_batch_slices_cover_every_text_once():
    texts = pa.array([LONG_TEXT * 9, None, LONG_TEXT * 20, "", LONG_TEXT * 9, "x"])
    assert [
        index
        for batch_slice in iter_batch_slices(texts)
        for index in range(6)[batch_slice]
    ] == list(range(6))
    assert len(list(iter_batch_slices(texts))) > 1 and not list(
        iter_batch_slices(texts[:0])
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_docs = [
        (700, None),
        (701, ""),
        (None, "blip"),
        *[example(1)] * 2,
        (702, "blip yon"),
    ]
    edge_case_labels = [
        (700, 0),
        (701, 0),
        (None, 1),
        (1, 0),
        (2, None),
        (702, 0),
        (702, 1),
        (999, 1),
    ]
    return train_toxicity(
        table(spark, "documents", EXAMPLES + edge_case_docs),
        table(spark, "labels", LABELS + edge_case_labels),
    )


def test_detects_toxicity_from_word_order_and_words_with_unseen_suffixes(spark, model):
    scored_rows = score_toxicity(
        table(spark, "documents", list(map(example, range(1000, 1120)))), model
    ).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 3 == 0) for row in scored_rows)


def test_scores_every_row_on_its_full_text(spark, docs, model, results_of):
    rows = results_of(docs, score_toxicity(docs, model))
    assert all(0 <= row.score <= 1 for row in rows)
    flagged_ids = [row.doc_id for row in rows if row.score >= 0.3]
    assert len(flagged_ids) <= 0.02 * len(rows) and not set(flagged_ids) & set(
        range(700, 707)
    )
    assert {row.evidence for row in rows if not row.text} == {0}
    baseline_evidence, toxic_tail_evidence = model.evidence(
        pa.array([LONG_TEXT, LONG_TEXT + " zorgle" * 2000])
    )
    assert toxic_tail_evidence > baseline_evidence + 0.01


def test_training_respects_size_limits(spark):
    config = TrainingConfig(max_examples=7, max_words=20, max_bigrams=10, min_texts=1)
    small_model = train_toxicity(
        table(spark, "documents", EXAMPLES), table(spark, "labels", LABELS), config
    )
    assert len(small_model.vocabulary.words) == len(small_model.vocabulary.stems) == 20


def test_large_non_toxic_vocabulary_does_not_evict_toxic_words_or_bigrams(spark):
    filler = " ".join(f"w{index}" for index in range(251_000))
    texts = list(
        enumerate(
            [f"yon blip {index}" for index in range(8)]
            + [f"{filler} {suffix}" for suffix in "abcdefghi"]
        )
    )
    labels = [(doc_id, int(doc_id < 8)) for doc_id, _ in texts]
    large_model = train_toxicity(
        table(spark, "documents", texts), table(spark, "labels", labels)
    )
    _, toxic_probs = large_model.models.probabilities(
        large_model.vocabulary.bigrams(pa.array(["yon blip"]))[1]
    )
    assert toxic_probs[1] > 0.9
    assert len(large_model.vocabulary.words) == 251_002


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(labels):
        return toxicity_scores(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("toxic"), documents=EXAMPLES, labels=labels
            ),
        )

    baseline = collect_multiset(
        compute_scores(LABELS).selectExpr("doc_id", "held_out", "round(score, 9)")
    )
    held_out_ids = {row[0] for row in baseline if row[1]}
    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out_ids else toxic)
        for doc_id, toxic in LABELS
    ]
    assert 100 < len(held_out_ids) < 200
    assert (
        collect_multiset(
            compute_scores(flipped_labels).selectExpr(
                "doc_id", "held_out", "round(score, 9)"
            )
        )
        == baseline
    )


def test_scores_default_to_one_half_without_labels(spark, corpus_dir):
    assert {row.score for row in toxicity_scores(spark, corpus_dir).collect()} == {0.5}


def test_held_out_f1_score_exceeds_threshold(spark, medium_dir):
    held_out_df = (
        toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(read_labels(spark, medium_dir), "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in held_out_df.collect()
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.8
    )
