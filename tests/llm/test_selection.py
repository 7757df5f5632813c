"""Test that selecting documents by id returns the same rows regardless of Bloom filter saturation."""

import pytest

from tests.llm.support import make_df
from tests.support import sorted_rows
from tillroll.llm import bloom
from tillroll.llm.selection import select_by_ids, exclude_documents


@pytest.mark.parametrize(
    "cells", [1 << 22, 4, 1], ids=["roomy", "many false positives", "no filter"]
)
def test_bloom_filter_size_does_not_affect_results(spark, monkeypatch, cells):
    monkeypatch.setattr(bloom, "_MOST_CELLS", cells)
    docs = make_df(spark, [(doc_id, "text") for doc_id in [None, 1, *range(300)]])
    selected_ids = spark.range(0, 300, 3).toDF("doc_id")
    assert sorted_rows(select_by_ids(docs, selected_ids), "doc_id") == [
        (doc_id,) for doc_id in range(0, 300, 3)
    ]
    expected_remaining = [(None,), *((doc_id,) for doc_id in range(300) if doc_id % 3)]
    assert (
        sorted_rows(exclude_documents(docs, selected_ids, once=True), "doc_id")
        == expected_remaining
    )
