"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker 1989).

Each source queues its documents in a shuffled order for each epoch. A document's virtual finish time is its
source's cumulative word count, including the document, divided by the source's target weight. Sorting by finish
time and truncating at the budget gives a stream with the target proportions, overall and in any contiguous range.

Both sorts are range-partitioned and carry sizes rather than texts, so they tolerate any skew between sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.frames import pack_columns, eager_shuffle_cleanup, unpack_columns
from starloom.llm.tables import read_documents
from starloom.llm.text import text_digest, word_count
from starloom.operators.joins import find_hot_keys, lookup, sized
from starloom.operators.ordering import add_row_numbers, add_running_totals
from starloom.operators.ranking import first_per_key
from starloom.operators.stacking import union_all
from starloom.scratch import checkpoint, counted, observe_metrics

WEIGHT_CYCLE = (3, 1, 2)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a training mix.

    Attributes:
        docs: the input documents.
        offered: one row per input document, keyed by ``entry``, with its size and its source's size and target.
        schedule: one row for each time a document is sampled.
    """

    docs: DataFrame
    offered: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        sampled_words = sized(
            self.schedule.groupBy("entry").agg(F.sum("size").alias("taken"))
        )
        joined = lookup(self.offered, sampled_words, "entry", spread_by=["entry"])
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the training stream, with one row for each time a document is sampled.

        Adds a zero-based ``epoch`` and ``word_offset``, the number of preceding words. Order by it for training.
        """
        texts = pack_columns(
            self.docs,
            identity=F.struct("doc_id", "source", text_digest("text").alias("digest")),
        )
        samples = self.schedule.select(
            F.struct("doc_id", "source", "digest").alias("identity"),
            "epoch",
            "word_offset",
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            return first_per_key(
                df, ["identity"], [F.xxhash64(F.col("row").cast("string"))]
            )

        # There are fewer hot keys than shuffle partitions, which bounds the size of this broadcast.
        hot_keys, num_hot_keys = counted(
            find_hot_keys(samples.select("identity")).select("identity")
        )
        hot_keys, parts = F.broadcast(hot_keys), []
        if num_hot_keys:
            hot_samples, hot_texts = (
                df.join(hot_keys, "identity", "semi") for df in (samples, texts)
            )
            parts.append(
                lookup(
                    hot_samples,
                    sized(deduplicate(hot_texts)),
                    "identity",
                    spread_by=["word_offset"],
                )
            )
            samples = samples.join(hot_keys, "identity", "anti")
        # The join reuses the deduplication shuffle, so the texts are shuffled only once.
        parts.append(samples.join(deduplicate(texts).hint("merge"), "identity"))
        return unpack_columns(
            union_all(parts), epoch="epoch", word_offset="word_offset"
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan which documents to sample for a training mix, how often and in which order.

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the source's size,
    and the excess is redistributed to the other sources. Documents are never split, so each source ends up within
    one of its own documents of its target, and the total never exceeds the budget.

    A document's size is its word count; null and blank texts have size 0 and are never sampled. A null source is
    treated like any other, and a source without a positive weight has target 0. Every row is queued, even if its
    id is null or duplicated; rows with the same id, source and text are interchangeable. Ties in finish time are
    broken by source. The mix depends only on the rows and the seed, not on row order or partitioning.

    Args:
        docs: rows with ``doc_id``, ``source`` and ``text``.
        weights: rows with ``source`` and ``weight``. Multiple weights for the same source are summed.
        budget_share: the word budget, as a multiple of the total word count of ``docs``.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be 1 or more")
    sizes = docs.select(
        "doc_id",
        "source",
        text_digest("text").alias("digest"),
        word_count("text").alias("size"),
        F.monotonically_increasing_id().alias("entry"),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        sizes, corpus_metrics = observe_metrics(sizes, words="coalesce(sum(size), 0)")
        sizes = checkpoint(sizes)
        budget = float(budget_share * corpus_metrics.get["words"])
        targets = sized(_allocate_source_budgets(sizes, weights, budget, max_epochs))
        candidates = checkpoint(
            lookup(sizes, targets, "source", nulls_match=True, spread_by=["entry"])
        )
        return MixPlan(
            docs,
            candidates,
            checkpoint(_build_schedule(candidates, budget, max_epochs, seed)),
        )


def _allocate_source_budgets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and its ``target`` in words.

    Uses water-filling: sources reach their caps in order of cap per unit of weight. For each source, assuming that
    all earlier ones are capped gives the words per unit of weight for the rest. The actual rate is the maximum.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = lookup(
        sources, sized(weights), "source", nulls_match=True, spread_by=["source"]
    ).fillna(0, ["weight"])
    sources = checkpoint(sources.withColumn("cap", F.col("source_size") * max_epochs))
    cumulative = add_running_totals(
        sources,
        [F.try_divide("cap", "weight").asc_nulls_last(), "source"],
        ["cap", "weight"],
    )
    remaining_budget = budget - F.expr("running_cap - cap")
    remaining_weight = F.greatest(
        F.expr("total_weight - running_weight + weight"), "weight"
    )
    words_per_weight = (
        cumulative.filter("weight > 0")
        .agg(F.max(remaining_budget / remaining_weight))
        .first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        F.least("cap", F.col("weight") * words_per_weight).alias("target"),
    )


def _build_schedule(
    candidates: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    queued = candidates.filter("size > 0 AND target > 0").withColumn("epoch", epochs)
    random_order = [
        "epoch",
        F.xxhash64(F.lit(seed), "epoch", "doc_id", "digest"),
        "doc_id",
        "digest",
        "entry",
    ]
    cumulative = add_running_totals(queued, random_order, ["size"], keys=["source"])

    columns = ["entry", "doc_id", "digest", "source", "size", "epoch"]
    target_weight = F.col("target") / budget
    # Stop each source at its target, so it can't consume budget left unused by another source's long document.
    eligible = cumulative.filter("running_size - size < target")
    eligible = checkpoint(
        eligible.select(
            *columns, (F.col("running_size") / target_weight).alias("finish")
        )
    )
    stream = add_running_totals(eligible, ["finish", "source"], ["size"]).filter(
        F.col("running_size") <= budget
    )
    return stream.select(*columns, F.expr("running_size - size").alias("word_offset"))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, in code point order with nulls last."""
    sources = add_row_numbers(
        checkpoint(docs.select("source").distinct()), ["source"], "place", start=0
    )
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return sources.select(
        "source", weights[(F.col("place") % len(cycle)).cast("int")].alias("weight")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a budget of 150% of the corpus and cyclic source weights 3, 1, 2."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs)).report()
