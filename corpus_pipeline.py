"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization.

`sf_dir` is a directory containing the Parquet tables `documents`, `labels` and `benchmark`. Each stage consumes the
full output of the previous stage, and all but the last preserve every input column, regardless of its name. Null text
is treated as empty, so one such document is retained. Duplicate rows are deduplicated. Rows with a null id can be
rejected as toxic, but are never compared with other rows or benchmark items. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.queries import read_table, tokenized, toxicity_chain
from tillroll.llm.toxicity import drop_rejected
from tillroll.sources.scratch import IterationCheckpoints


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier chain on the labelled documents and drop every document it rejects. No-op without labels."""
    return drop_rejected(
        docs, toxicity_chain(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the largest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with digests of the ids and the decoded text."""
    return tokenized(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the documents, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = IterationCheckpoints()
    for _, stage in STAGES:
        docs = checkpoints.advance(stage(spark, docs, sf_dir))
    return docs
