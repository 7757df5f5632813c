"""Queries that run the operators on a directory of `documents`, `pages`, `labels` and `benchmark` Parquet tables.

Each query applies one operator to a full table and returns counts and digests instead of text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tillroll.llm import bpe, secret_scan, toxicity, warc
from tillroll.llm.decontamination import detect_contamination
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tillroll.llm.near_dedup import find_near_duplicates
from tillroll.llm.substring_dedup import remove_repeated_spans
from tillroll.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from tillroll.llm.vocabulary import Vocabulary
from tillroll.sources.scratch import scratch_folder

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the named Parquet table from the `source` directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, source, "documents"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Apply `URL_RULES` and return each page's allow or block decision with the matching rule."""
    return apply_url_rules(
        read_table(spark, source, "pages"), build_rule_table(spark, URL_RULES)
    )


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Report each document's secrets, detected by rules and a neural network trained on labelled `findings`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.scan_secrets(
        docs, secret_scan.fit_secret_model(findings)
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*secret_scan.RULE_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ClassifierChain:
    """Fit a classifier chain that predicts the `junk` label followed by the `toxic` label."""
    categories = labels.select("doc_id", (col("quality") == 0).alias("junk"), "toxic")
    return toxicity.fit_chain(docs, categories, ["junk", "toxic"])


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return whether each document is rejected as `toxic`, with its toxic and junk probabilities."""
    docs = read_table(spark, source, "documents")
    scored = toxicity.score(
        docs, toxicity_chain(docs, read_table(spark, source, "labels"))
    )
    return scored.select("doc_id", col("rejected").alias("toxic"), "p_toxic", "p_junk")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 35-word windows and return each document's removed word count and a digest of the remaining words."""
    cleaned = remove_repeated_spans(read_table(spark, source, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "longest_window")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts of contaminated words and matched benchmark items, using ten-word windows."""
    contamination = detect_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archive_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to a new `target` or scratch directory, then read them back and index them."""
    archive_dir = target or f"{scratch_folder(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, source, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir)).drop(
        "file", "start", "end"
    )


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate lines across documents and return dropped line counts and digests of the remaining text."""
    docs = read_table(spark, source, "documents")
    cleaned = apply_keep_bitmaps(docs, build_keep_bitmaps(docs))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each document's packed token `ids`, with digests of the ids and the decoded text.

    `tokenizer_file` defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """
    vocabulary = Vocabulary(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    decoded = bpe.round_trip(docs, vocabulary)
    digests = sha2("ids", 256).alias("ids_sha256"), sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests, "ids")


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenized(read_table(spark, source, "documents"), tokenizer_file).drop("ids")


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and the id of the document to keep."""
    return exact_duplicates(read_table(spark, source, "documents")).drop("text_hash")
