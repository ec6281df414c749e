"""Toxicity scoring with class-conditional Kneser-Ney models.

One bigram model is trained on toxic texts and one on non-toxic texts. A text's evidence is its per-word
log-likelihood ratio, which a logistic regression fitted on held-out examples calibrates into a score.

Spark computes the counts. The model contains every word and bigram with a high enough document frequency. Its size
depends on the number of training examples, which is capped, rather than on the corpus, so it is shipped to every
task and scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.frames import pack_columns, eager_shuffle_cleanup, unpack_columns
from starloom.llm.kneser_ney import (
    STEM_LETTERS,
    BigramCounts,
    TwoClassKneserNey,
    Vocabulary,
    iter_batch_slices,
    split_words,
)
from starloom.llm.tables import read_documents, read_labels
from starloom.operators.joins import lookup, sized
from starloom.operators.ranking import first_per_key
from starloom.scratch import Scratch

TOXICITY_THRESHOLD = 0.3

# One in this many examples is held out for calibration.
_CALIBRATION_PARTS = 4
# Bigram count columns: one per class for the training split, then one per class for the calibration split.
_COUNT_GROUPS = ("ordinary", "toxic", "held_ordinary", "held_toxic")
# Expected order of magnitude of the logistic regression slope, for evidence measured in nats per word.
_SLOPE_SCALE = 100.0
# Smoothing added to each text's word count, so that one unusual word can't flag a very short text as toxic.
_NEUTRAL_WORDS = 30
# Longer words are replaced by their stem, which bounds the vocabulary's size in bytes.
_MAX_WORD_LETTERS = 40


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        max_examples: maximum number of labelled texts to use. Larger inputs are sampled by text hash.
        max_words: if set, keep only this many of the most frequent words, and the same number of stems.
        max_bigrams: the same limit for bigrams. Both limits hurt the minority class most, so they are off by default.
        min_texts: minimum document frequency. Rarer words are replaced by their stem, and rarer stems are treated
            as unknown. The counts of rarer bigrams go to the backoff distribution.
        toxic_share: weight of the toxic model when it is interpolated with the non-toxic one to get the toxic
            likelihood. Even toxic texts are mostly ordinary words, and interpolating keeps topic differences from
            outweighing the few toxic terms.
    """

    max_examples: int = 200_000
    max_words: int | None = None
    max_bigrams: int | None = None
    min_texts: int = 8
    toxic_share: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic regression parameters that calibrate their evidence."""

    vocabulary: Vocabulary
    models: TwoClassKneserNey
    toxic_share: float
    slope: float = _SLOPE_SCALE
    intercept: float = 0.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio of toxic to non-toxic, or 0 if it has no words."""
        mean_log_ratios = np.zeros(len(texts))
        for batch_slice in iter_batch_slices(texts):
            text_indices, bigrams = self.vocabulary.bigrams(texts[batch_slice])
            non_toxic_probs, toxic_probs = self.models.probabilities(bigrams)
            log_ratios = np.log(
                self.toxic_share * toxic_probs / non_toxic_probs + 1 - self.toxic_share
            )
            lengths = np.bincount(
                text_indices, minlength=batch_slice.stop - batch_slice.start
            )
            mean_log_ratios[batch_slice] = np.bincount(
                text_indices, log_ratios, len(lengths)
            ) / (lengths + _NEUTRAL_WORDS)
        return mean_log_ratios


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null labels are ignored, as are conflicting labels for the same id or the same text. Duplicate texts count as
    one example, and a bigram is counted once per example. Unless both classes are present, the model cannot
    discriminate: every text then scores roughly the fraction of toxic examples, or 0.5 if there are no examples.
    """
    with eager_shuffle_cleanup(docs.sparkSession), Scratch(
        docs.sparkSession
    ) as scratch:
        examples = _select_training_examples(docs, labels, config.max_examples, scratch)
        vocabulary = _vocabulary(examples, config, scratch)
        counts = _count_bigrams(examples, vocabulary, config, scratch)

        train_counts = BigramCounts(
            counts.bigrams, *[group_counts[:2] for group_counts in counts[1:]]
        )
        uncalibrated_model = ToxicityModel(
            vocabulary, TwoClassKneserNey(train_counts), config.toxic_share
        )
        calibration_data = (
            examples.filter("held_back")
            .select(_compute_evidence(uncalibrated_model), "toxic")
            .toArrow()
        )
    full_counts = BigramCounts(
        counts.bigrams,
        *[group_counts[:2] + group_counts[2:] for group_counts in counts[1:]],
    )
    coefficients = _fit_logistic_regression(
        *[column.to_numpy() for column in calibration_data.columns]
    )
    return ToxicityModel(
        vocabulary, TwoClassKneserNey(full_counts), config.toxic_share, *coefficients
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``evidence``, computed over the full ``text``, and ``score``, the estimated probability that it is toxic.

    The score depends only on the text. A text that is null or has no words gets evidence 0 and the matching score.
    """
    packed = pack_columns(docs, evidence=_compute_evidence(model))
    return unpack_columns(
        packed,
        evidence="evidence",
        score=1 / (1 + F.exp(-model.slope * packed.evidence - model.intercept)),
    )


def _compute_evidence(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def evidence_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.evidence(texts))

    return evidence_udf(F.make_valid_utf8("text"))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, scratch: Scratch
) -> DataFrame:
    """Return up to ``max_examples`` distinct texts, each with its ``toxic`` label and ``held_back`` flag."""

    def drop_conflicting_labels(df: DataFrame, key: str) -> DataFrame:
        label_ranges = df.groupBy(key).agg(
            F.min("toxic").alias("toxic"), F.max("toxic").alias("highest")
        )
        return label_ranges.filter("toxic = highest").drop("highest")

    labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.make_valid_utf8("text").alias("text"),
    )
    labelled = lookup(
        texts.drop("text"),
        sized(drop_conflicting_labels(labels, "doc_id")),
        "doc_id",
        "inner",
        spread_by=["text_hash"],
    )
    sampled = scratch.keep(
        drop_conflicting_labels(labelled, "text_hash")
        .orderBy("text_hash")
        .limit(max_examples)
    )
    examples = first_per_key(
        texts.join(F.broadcast(sampled), "text_hash"), ["text_hash"], ["doc_id"]
    )
    return scratch.keep(
        examples.selectExpr(
            "text", "toxic", f"text_hash % {_CALIBRATION_PARTS} = 0 AS held_back"
        )
    )


def _filter_frequent(
    counts: DataFrame,
    key: str,
    doc_frequency: Column,
    min_texts: int,
    limit: int | None,
) -> DataFrame:
    """Keep rows with a document frequency of at least ``min_texts``, capped at the ``limit`` most frequent if set."""
    frequent = counts.filter(doc_frequency >= min_texts)
    return (
        frequent
        if limit is None
        else frequent.orderBy(doc_frequency.desc(), key).limit(limit)
    )


def _vocabulary(
    examples: DataFrame, config: TrainingConfig, scratch: Scratch
) -> Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                occurrences = pa.table(
                    list(split_words(batch["text"][batch_slice])), ["text", "word"]
                )
                distinct_pairs = occurrences.group_by(
                    ["text", "word"], use_threads=False
                ).aggregate([])
                yield from distinct_pairs.group_by("word", use_threads=False).aggregate(
                    [("text", "count")]
                ).to_batches()

    def select_frequent_words(counts: DataFrame) -> DataFrame:
        frequent = _filter_frequent(
            counts, "word", F.col("texts"), config.min_texts, config.max_words
        )
        return scratch.keep(frequent.select("word"))

    counts = examples.select("text").mapInArrow(
        count_words, "word string, text_count bigint"
    )
    counts = scratch.keep(
        counts.groupBy("word").agg(F.sum("text_count").alias("texts"))
    )
    words = select_frequent_words(counts.filter(F.length("word") <= _MAX_WORD_LETTERS))
    oov_stems = counts.join(F.broadcast(words), "word", "anti").withColumn(
        "word", F.substring("word", 1, STEM_LETTERS)
    )
    stems = select_frequent_words(
        oov_stems.groupBy("word").agg(F.sum("texts").alias("texts"))
    )
    return Vocabulary(
        *[df.toArrow()["word"].combine_chunks().sort() for df in (words, stems)]
    )


def _count_bigrams(
    examples: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig,
    scratch: Scratch,
) -> BigramCounts:
    """Count the examples that contain each bigram. Each count array has one row per entry in ``_COUNT_GROUPS``."""
    vocab_size = vocabulary.size

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                chunk = batch[batch_slice]
                text_indices, bigrams = vocabulary.bigrams(chunk["text"])
                pair_keys = np.sort(bigrams * len(chunk) + text_indices)
                bigrams, text_indices = np.divmod(
                    pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(chunk)
                )
                distinct, bigram_indices = np.unique(bigrams, return_inverse=True)
                group_counts = np.zeros((len(_COUNT_GROUPS), len(distinct)), np.int64)
                np.add.at(
                    group_counts,
                    (chunk["tally"].to_numpy()[text_indices], bigram_indices),
                    1,
                )
                yield pa.record_batch(
                    [distinct, *group_counts], ["bigram", *_COUNT_GROUPS]
                )

    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_GROUPS]
    schema = ", ".join(f"{name} bigint" for name in ("bigram", *_COUNT_GROUPS))
    counts = examples.selectExpr(
        "text", "toxic + 2 * int(held_back) AS tally"
    ).mapInArrow(count_bigrams, schema)
    counts = scratch.keep(counts.groupBy("bigram").agg(*sum_exprs))

    def collect_counts(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        keys, *group_counts = [column.to_numpy() for column in df.toArrow().columns]
        return keys, np.stack(group_counts)

    def sum_counts_by(id_expr: str) -> np.ndarray:
        totals = np.zeros((len(_COUNT_GROUPS), vocab_size), np.int64)
        ids, group_counts = collect_counts(
            counts.groupBy(F.expr(id_expr)).agg(*sum_exprs)
        )
        totals[:, ids] = group_counts
        return totals

    frequent = _filter_frequent(
        counts,
        "bigram",
        F.expr(" + ".join(_COUNT_GROUPS)),
        config.min_texts,
        config.max_bigrams,
    )
    return BigramCounts(
        *collect_counts(frequent),
        sum_counts_by(f"bigram DIV {vocab_size}"),
        sum_counts_by(f"bigram % {vocab_size}"),
    )


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. A weak L2 penalty keeps both finite on separable classes."""
    features, weights = np.column_stack(
        [evidence * _SLOPE_SCALE, np.ones(len(evidence))]
    ), np.zeros(2)
    l2_penalty = 0.1

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ candidate)).sum()
            + l2_penalty * candidate @ candidate / 2
        )

    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * probs * (1 - probs) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - l2_penalty * weights
        )
        weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=compute_loss
        )
    return float(weights[0] * _SLOPE_SCALE), float(weights[1])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter of the ids are ``held_out`` from training for evaluation."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_toxicity(
        docs, train_toxicity(docs, read_labels(spark, data_dir).filter(~is_held_out))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
