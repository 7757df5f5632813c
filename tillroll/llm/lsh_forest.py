"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005), using sorting instead of tries.

Each tree derives a document's label by reading its signature from a different starting digit. Sorting by label
makes the documents with the longest common prefix adjacent. A region is a run of labels that share a prefix.
Its depth is adaptive: the length of the shortest prefix, at least `min_depth` digits, shared by at most
`region_size` documents. This limits each document to a bounded number of its nearest candidates per tree.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, least, lit, posexplode, substring

from tillroll.llm.batches import Columns, flatten_to_bytes, map_slices
from tillroll.llm.shingles import DIGIT_BYTES, meets_jaccard_threshold

# Maximum probability that the signature prefilter rejects a pair whose similarity is exactly at the threshold.
_MAX_FALSE_NEGATIVE_RATE = Fraction(1, 10**6)


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters. All trees miss a pair of similarity s with probability (1 - s ** min_depth) ** trees.

    With the defaults, this is 5e-6 at s = 0.75 and 5e-8 at s = 0.8.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 10
    region_size: int = 8

    def __post_init__(self):
        if not (
            1 <= self.trees <= 256
            and 1 <= self.min_depth <= self.max_depth <= self.digits
        ):
            raise ValueError(
                "A forest has 1 to 256 trees, and depths between 1 and the length of the signature."
            )

    @property
    def digits(self) -> int:
        """The signature length. Trees use disjoint digits for their first `min_depth` levels."""
        return self.trees * self.min_depth


def find_candidate_pairs(sketches: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return distinct candidate pairs of document ids, with the smaller in `left` and the larger in `right`.

    A null `right` flags a `crowded` document: one that may share `min_depth` digits with documents that are not
    among its candidates, because its region was split beyond `min_depth` or touches a batch boundary.
    """
    doubled_signature = concat("signature", "signature")
    stride = forest.min_depth * DIGIT_BYTES
    trees = posexplode(lit([bytes([tree]) for tree in range(forest.trees)])).alias(
        "tree", "root"
    )
    label = concat(
        "root",
        substring("ring", col("tree") * stride + 1, forest.max_depth * DIGIT_BYTES),
    )
    leaves = (
        sketches.select("doc_id", doubled_signature.alias("ring"))
        .select("*", trees)
        .select(label.alias("label"), "doc_id")
    )
    sorted_leaves = leaves.repartitionByRange("label", "doc_id").sortWithinPartitions(
        "label", "doc_id"
    )
    return map_slices(
        sorted_leaves,
        partial(_sweep_regions, forest=forest),
        "left long, right long",
        None,
    ).distinct()


def prefilter_pairs(
    pairs: DataFrame, sketches: DataFrame, threshold: Fraction, forest: ForestConfig
) -> DataFrame:
    """Keep `pairs` whose set sizes and full signatures could meet `threshold`. `agreement` counts matching digits."""
    for side in ("left", "right"):
        sketch = sketches.select("doc_id", "n_shingles", "signature").toDF(
            side, f"{side}_size", f"{side}_signature"
        )
        pairs = pairs.join(sketch, side)
    sizes = col("left_size"), col("right_size")
    pairs = pairs.filter(
        meets_jaccard_threshold(least(*sizes), *sizes, threshold)
    ).drop(*sizes)
    scored_pairs = map_slices(
        pairs, _compare_signatures, "left long, right long, agreement int", None
    )
    return scored_pairs.filter(
        col("agreement") >= min_signature_agreement(forest.digits, threshold)
    )


def min_signature_agreement(digits: int, threshold: Fraction) -> int:
    """Return how many matching digits can be required without exceeding `_MAX_FALSE_NEGATIVE_RATE`."""
    binomial_pmf = (
        comb(digits, n) * threshold**n * (1 - threshold) ** (digits - n)
        for n in range(digits + 1)
    )
    return sum(
        cumulative_prob <= _MAX_FALSE_NEGATIVE_RATE
        for cumulative_prob in accumulate(binomial_pmf)
    )


def compute_region_depths(
    prefix_lengths: np.ndarray, forest: ForestConfig
) -> np.ndarray:
    """Compute each sorted label's region depth from the common prefix lengths of adjacent labels.

    Labels in a region that is still oversized at `max_depth` get depth `max_depth + 1`, at which no labels match.
    """
    depths = np.full(len(prefix_lengths) + 1, forest.min_depth)
    for depth in range(forest.min_depth, forest.max_depth + 1):
        region_ids = np.cumsum(np.append(0, prefix_lengths < depth))
        depths += np.bincount(region_ids)[region_ids] > forest.region_size
    return depths


def _sweep_regions(leaves: pa.RecordBatch, forest: ForestConfig) -> Columns:
    doc_ids = leaves["doc_id"].to_numpy()
    labels = flatten_to_bytes(leaves["label"])[0].reshape(len(leaves), -1)
    mismatches = np.column_stack(
        [labels[1:] != labels[:-1], np.ones(len(leaves) - 1, bool)]
    )
    prefix_lengths = (mismatches.argmax(axis=1) - 1) // DIGIT_BYTES
    depths = compute_region_depths(prefix_lengths, forest)

    # Pair adjacent labels even across the boundary of a split region, so that dense clusters stay connected.
    match_indices = np.flatnonzero(prefix_lengths >= forest.min_depth)
    first_indices = [match_indices]
    second_indices = [match_indices + 1]
    pair_prefix_lengths = prefix_lengths
    for distance in range(2, forest.region_size):
        pair_prefix_lengths = np.minimum(
            pair_prefix_lengths[:-1], prefix_lengths[distance - 1 :]
        )
        match_indices = np.flatnonzero(
            pair_prefix_lengths >= depths[: len(pair_prefix_lengths)]
        )
        first_indices.append(match_indices)
        second_indices.append(match_indices + distance)
    pairs = np.sort(
        [
            doc_ids[np.concatenate(first_indices)],
            doc_ids[np.concatenate(second_indices)],
        ],
        axis=0,
    )

    root_region_ids = np.cumsum(np.append(0, prefix_lengths < forest.min_depth))
    crowded_ids = doc_ids[
        (depths > forest.min_depth)
        | (root_region_ids == 0)
        | (root_region_ids == root_region_ids[-1])
    ]
    right = pa.concat_arrays(
        [pa.array(pairs[1]), pa.nulls(len(crowded_ids), pa.int64())]
    )
    return {"left": np.concatenate([pairs[0], crowded_ids]), "right": right}


def _compare_signatures(pairs: pa.RecordBatch) -> Columns:
    left, right = (
        flatten_to_bytes(pairs[f"{side}_signature"])[0].view(np.uint16)
        for side in ("left", "right")
    )
    agreement = (left == right).reshape(len(pairs), -1).sum(axis=1)
    return {"left": pairs["left"], "right": pairs["right"], "agreement": agreement}
