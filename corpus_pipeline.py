"""Prepare a corpus: filter by quality, drop near copies, remove benchmark leaks and secrets, mix sources.

Each stage takes the documents that the one before it wrote. Run all of them with
``run(spark, folder)``, where the folder holds documents.parquet and
benchmark.parquet; the last stage's rows are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.benchmark_overlap import without_benchmark
from snapdiff.llm.jaccard_join import one_of_each_group
from snapdiff.llm.quality_ledger import passing_documents
from snapdiff.llm.secret_findings import redact_secrets, starter_findings, train_forest
from snapdiff.llm.source_mix import mix, mixed_rows
from snapdiff.session import new_state_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return passing_documents(docs, "standard-1")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    text = redact_secrets(F.col("text"), train_forest(starter_findings(spark)))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the mix: a row for each time that a document is taken, with its output shard."""
    return mixed_rows(mix(docs, keep=tuple(docs.columns)))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_leaks),
    ("secrets", secrets),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result to the shared folder."""
    folder = new_state_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
