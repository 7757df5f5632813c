"""Test near-duplicate detection against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_df, generate_words
from tests.support import settings
from tillroll.llm.batches import select_docs_with_id
from tillroll.llm.lsh_forest import (
    ForestConfig,
    find_candidate_pairs,
    compute_region_depths,
)
from tillroll.llm.near_dedup import find_near_duplicates
from tillroll.llm.shingles import compute_minhash_sketches


def generate_near_duplicates(seed, count, n_words, edit_counts):
    """Yield variants of one text, each with randomly chosen words replaced."""
    rng = Random(seed)
    base_words = generate_words(seed, n_words)
    for variant_id in range(count):
        edit_positions = set(rng.sample(range(n_words), rng.choice(edit_counts)))
        yield " ".join(
            f"{word}-{variant_id}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )


def groups(spark, docs, **options):
    return collect_by_id(
        find_near_duplicates(make_df(spark, docs), **options),
        "n_shingles",
        "component_id",
        "kept",
    )


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    at_threshold = generate_words(1, 104)
    below_threshold = generate_words(2, 104)
    chain_words = generate_words(3, 400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *map(
            " ".join,
            [at_threshold, at_threshold[:79], below_threshold, below_threshold[:78]],
        ),
        "a b c d e " * 2,
        "A b c d e " * 5000,
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    docs = list(zip(Random(4).sample(range(-500, 500), len(texts)), texts))
    assert groups(spark, docs) == support.reference_near_duplicates(docs)


def test_dense_clusters_near_threshold_match_reference(spark):
    boilerplate = generate_words(7, 60)
    texts = [
        *generate_near_duplicates(5, 250, 100, [0, 1, 2, 3, 4]),
        *generate_near_duplicates(6, 120, 80, [2, 3]),
        " ".join(generate_words(6, 80)),
    ]
    texts += [
        " ".join(boilerplate + generate_words(100 + i, i % 30)) for i in range(120)
    ]
    docs = list(enumerate(texts))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        assert groups(
            spark, docs, forest=ForestConfig(region_size=2)
        ) == support.reference_near_duplicates(docs)


def test_candidate_count_is_bounded_in_dense_cluster(spark):
    forest = ForestConfig(trees=4)
    docs = select_docs_with_id(
        make_df(spark, list(enumerate(generate_near_duplicates(8, 1500, 100, [1]))))
    )
    candidate_pairs = find_candidate_pairs(
        compute_minhash_sketches(docs, 5, forest.digits), forest
    )
    assert 1500 < candidate_pairs.count() < 1500 * forest.trees * forest.region_size


def test_region_depth_adapts_to_cluster_size():
    common_prefix_lengths = np.array([0, 2, 1, 3, 2, 4, 4, 4, 0])
    depths = compute_region_depths(
        common_prefix_lengths, ForestConfig(min_depth=2, max_depth=4, region_size=2)
    )
    assert depths.tolist() == [2, 2, 2, 3, 3, 5, 5, 5, 5, 2]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    docs = [
        (5, "a b"),
        (5, "a b"),
        (5, "c d e f g h"),
        (6, "c d e f g h"),
        (4, "a b"),
        (None, "z"),
        (7, "z"),
    ]
    assert groups(spark, docs) == {
        4: (1, 4, True),
        5: (2, 4, False),
        6: (2, 4, False),
        7: (1, 7, True),
    }


def test_empty_input_returns_empty_result(spark):
    assert groups(spark, []) == {}


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(make_df(spark, []), threshold=0)
    with pytest.raises(ValueError, match="trees"):
        ForestConfig(trees=0)
