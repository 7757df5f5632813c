"""Test the pipeline against per-stage brute-force references, and on edge-case and empty inputs."""

import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_df, read_sample_rows
from tests.support import rows, get_sample_dir, sorted_rows
from tillroll.llm.queries import toxicity_scores
from tillroll.sources.scratch import materialize


def test_pipeline_matches_reference_stages_applied_in_order(spark):
    toxicity_flags = dict(
        rows(toxicity_scores(spark, get_sample_dir("sf0.001")), "doc_id", "toxic")
    )
    docs, items = read_sample_rows("documents", "doc_id", "text"), read_sample_rows(
        "benchmark", "item_id", "text"
    )
    for compute_keep_flags in (
        lambda docs: {
            doc_id: not is_toxic for doc_id, is_toxic in toxicity_flags.items()
        },
        lambda docs: {
            doc_id: row[2]
            for doc_id, row in support.reference_exact_duplicates(docs).items()
        },
        lambda docs: {
            doc_id: row[2]
            for doc_id, row in support.reference_near_duplicates(docs).items()
        },
        lambda docs: {
            doc_id: not row[3]
            for doc_id, row in support.reference_contamination(docs, items).items()
        },
    ):
        keep_flags = compute_keep_flags(docs)
        assert not all(keep_flags.values())
        docs = [(doc_id, text) for doc_id, text in docs if keep_flags[doc_id]]
    result = corpus_pipeline.run(spark, get_sample_dir("sf0.001"))
    assert sorted_rows(result, "doc_id", "decoded_sha256") == sorted(
        (doc_id, support.digest(text)) for doc_id, text in docs
    )


@pytest.mark.parametrize(
    ("records", "kept"),
    [
        (
            [
                *enumerate(EDGE_CASE_TEXTS),
                (5, EDGE_CASE_TEXTS[5]),
                (8, "two words"),
                (None, "one"),
            ],
            [None, 1, 2, 4, 5, 6, 7],
        ),
        ([], []),
    ],
    ids=["odd", "empty"],
)
def test_filter_stages_preserve_all_columns(spark, tmp_path, records, kept):
    schemas = {
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    docs = input_docs = make_df(spark, records)
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes and set(rows(docs)) <= set(
            rows(input_docs)
        )
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert sorted_rows(docs, "doc_id") == [(doc_id,) for doc_id in kept]
