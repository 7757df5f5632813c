"""Test exact and line deduplication against brute-force references, including edge cases and skewed data."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_df, generate_words
from tests.support import settings, sorted_rows
from tillroll.llm import exact_dedup
from tillroll.llm.exact_dedup import (
    build_chunk_recipes,
    find_chunk_boundaries,
    exact_duplicates,
)
from tillroll.llm.line_dedup import (
    apply_keep_bitmaps,
    build_keep_bitmaps,
    decode_keep_bitmap,
)

LONG_TEXT = " ".join(generate_words(1, 3000))
# Use small range partitions and Arrow batches so that rows for the same line span many boundaries.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def without_lines(docs):
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs))


@pytest.mark.parametrize(
    ("chunk_bytes", "memory"), [(2048, 1 << 24), (64, 1000)], ids=["usual", "forgetful"]
)
def test_exact_dedup_matches_reference(spark, monkeypatch, chunk_bytes, memory):
    monkeypatch.setattr(exact_dedup, "_MEMORY_BYTES", memory)
    texts = [
        *EDGE_CASE_TEXTS,
        "Ä",
        "ä",
        "x" * 99_999,
        LONG_TEXT,
        LONG_TEXT.upper(),
        LONG_TEXT + " ",
        LONG_TEXT[5000:] + LONG_TEXT[:5000],
    ]
    docs = list(enumerate(texts * 2 + ["hot"] * 600, start=-20))
    result = exact_duplicates(make_df(spark, docs), chunk_bytes=chunk_bytes)
    assert collect_by_id(
        result, "keep_id", "group_size", "kept", "text_sha256"
    ) == support.reference_exact_duplicates(docs)


def test_chunk_ids_are_distinct_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0).cast("long"))
    result = exact_duplicates(make_df(spark, [(1, "one"), (2, "two"), (3, "one")]))
    assert collect_by_id(result, "keep_id") == {1: (3,), 2: (2,), 3: (3,)}


def test_insertion_changes_only_nearby_chunks(spark):
    sizes = [
        end - start
        for start, end in pairwise(find_chunk_boundaries(LONG_TEXT.encode(), 256))
    ]
    assert sum(sizes) == len(LONG_TEXT) and all(
        64 <= size <= 1024 for size in sizes[:-1]
    )
    recipes = collect_by_id(
        build_chunk_recipes(
            make_df(spark, [(1, LONG_TEXT), (2, "new " + LONG_TEXT)]), chunk_bytes=256
        ),
        "recipe",
    )
    assert (
        recipes[1][0][0] != recipes[2][0][0]
        and recipes[1][0][-90:] == recipes[2][0][-90:]
    )


def test_exact_dedup_handles_duplicate_rows_and_null_ids(spark):
    docs = make_df(spark, [(1, "a"), (1, "a"), (1, "b"), (2, "A"), (None, "a")])
    assert sorted_rows(exact_duplicates(docs), "doc_id", "keep_id", "group_size") == [
        (1, 1, 1),
        (1, 2, 2),
        (2, 2, 2),
    ]
    assert exact_duplicates(docs, ignore_case=False).filter("NOT kept").isEmpty()


@pytest.mark.parametrize(
    "layout", [{}, SMALL_PARTITIONS_CONF], ids=["one range", "many ranges"]
)
def test_line_dedup_matches_reference(spark, layout):
    rng = Random(2)
    lines = [
        "123456789",
        "1234567890",
        " 1234567890\r",
        "ääääääääää",
        "ÄÄÄÄÄÄÄÄÄÄ",
        "äääää",
        "",
        "\xa01234567890",
    ]
    lines += [
        *["A very common line", "a VERY common line\t"] * 5,
        *(f"rare line {i}" for i in range(60)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(150)]
    docs = list(
        enumerate([*texts, *EDGE_CASE_TEXTS * 2, "only in this one\n" * 40], start=-5)
    )
    with settings(spark, layout):
        result = collect_by_id(
            without_lines(make_df(spark, docs)), "n_lines", "n_dropped", "text"
        )
    assert result == support.reference_line_dedup(docs)


def test_keep_bitmap_is_compressed(spark):
    docs = make_df(
        spark, [(1, "the shared line"), (2, "the shared line\n" * 20_000 + "own")]
    )
    (bitmap,) = build_keep_bitmaps(docs).collect()
    assert (bitmap.doc_id, bitmap.n_dropped) == (2, 20_000) and len(
        bitmap.keep_bitmap
    ) < 100
    assert decode_keep_bitmap(bitmap.keep_bitmap, bitmap.n_lines).tolist() == [
        False
    ] * 20_000 + [True]


def test_line_dedup_handles_duplicate_rows_and_null_ids(spark):
    line = "the shared line"
    docs = make_df(
        spark,
        [(1, line), (1, line), (2, line), (2, line), (2, f"own\n{line}"), (None, line)],
    )
    expected = [(None, line), (1, line), (1, line), (2, ""), (2, ""), (2, "own")]
    assert sorted_rows(without_lines(docs), "doc_id", "text") == expected


@pytest.mark.parametrize("operator", [exact_duplicates, without_lines])
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(make_df(spark, [])).collect() == []
