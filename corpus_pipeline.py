"""Build a training mix from raw documents: clean, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages except the last preserve their input columns. Handling of nulls,
empty texts, ties and duplicate rows is documented on each operator in ``starloom.llm``.

    python corpus_pipeline.py /data/tables /data/training-mix
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.frames import eager_shuffle_cleanup
from starloom.llm.line_dedup import drop_site_lines
from starloom.llm.mixing import assign_cyclic_weights, plan_mix
from starloom.llm.quality import filter_quality
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.tables import read_benchmark, read_documents
from starloom.scratch import new_scratch_path
from starloom.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, empty, short, repetitive or badly corrupted."""
    return filter_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines. No documents are dropped, and null sources form their own group."""
    return drop_site_lines(docs, site="source")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Texts with no words are kept; an empty benchmark drops nothing."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Texts with no words are excluded.

    Adds ``epoch`` and ``word_offset``, the position in the training stream.
    """
    return plan_mix(docs, assign_cyclic_weights(docs)).documents()


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory for the next."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with eager_shuffle_cleanup(spark):
            result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the mix, whose files are in training order"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).orderBy("word_offset").write.parquet(
        arguments.output
    )
