"""Word shingling utilities: shingle sets, MinHash signatures, and exact Jaccard similarity."""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, bit_count, size
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillroll.llm.batches import (
    Columns,
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    map_slices,
    find_run_offsets,
)
from tillroll.llm.words import WordBatch, mix64, window_hashes

DIGIT_BYTES = 2
_PARITY_WORDS = 16


def compute_minhash_sketches(
    texts: DataFrame, shingle_words: int, digits: int
) -> DataFrame:
    """Compute each text's `n_shingles`, 128-bit `set_hash`, and `signature` of `digits` 16-bit MinHash values."""
    sketch_fn = partial(_sketch_batch, shingle_words=shingle_words, digits=digits)
    return map_slices(
        texts,
        sketch_fn,
        "doc_id long, n_shingles long, set_hash binary, signature binary",
    )


def compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace each `text` with its distinct `shingles`, as sorted 64-bit hashes, and their `parity` bitmap."""
    ddl = (
        f"{texts.drop('text').schema.toDDL()}, shingles array<long>, parity array<long>"
    )
    return map_slices(texts, partial(_shingle_batch, shingle_words=shingle_words), ddl)


def verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (`left`, `right`) document pairs whose exact Jaccard similarity is at least `threshold`."""
    shingle_sets = shingle_sets.select("doc_id", "shingles")
    joined_df = pairs.join(shingle_sets.toDF("left", "left_set"), "left").join(
        shingle_sets.toDF("right", "right_set"), "right"
    )
    overlap = size(array_intersect("left_set", "right_set"))
    return joined_df.filter(
        meets_jaccard_threshold(overlap, size("left_set"), size("right_set"), threshold)
    ).select("left", "right")


def meets_jaccard_threshold(
    overlap: Column, left_size: Column, right_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets of the given sizes with `overlap` common elements meet the Jaccard `threshold`."""
    overlap_factor = threshold.numerator + threshold.denominator
    return (
        overlap.cast("long") * overlap_factor
        >= (left_size.cast("long") + right_size) * threshold.numerator
    )


def min_symmetric_difference(left_parity: Column, right_parity: Column) -> Column:
    """Return a lower bound on the size of the symmetric difference of two shingle sets.

    Each shingle flips one bit in its set's parity bitmap. Shared shingles cancel out under XOR, so each differing
    bit implies at least one unshared shingle (Sandes, Teodoro and Melo, 2020).
    """
    return sum(
        bit_count(left_parity[i].bitwiseXOR(right_parity[i]))
        for i in range(_PARITY_WORDS)
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingle hashes. Texts shorter than `shingle_words` yield one, or none if they have no words."""
    words = WordBatch(texts, lower=True)
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(sorted_shingles[find_run_offsets(sorted_shingles)[:-1]])
        else:
            shingle_sets.append(
                np.array(
                    [xxh3_64_intdigest(word_hashes[start:end])] if end > start else [],
                    np.uint64,
                )
            )
    return shingle_sets


def _shingle_batch(texts: pa.RecordBatch, shingle_words: int) -> Columns:
    shingle_sets = _hash_shingles(texts["text"], shingle_words)
    shingle_lists = to_list_array(
        np.concatenate(shingle_sets).view(np.int64),
        sizes_to_offsets(list(map(len, shingle_sets))),
    )
    n_bits = 64 * _PARITY_WORDS
    bitmaps = [
        np.packbits(np.bincount(hashes.view(np.int64) % n_bits, minlength=n_bits) & 1)
        for hashes in shingle_sets
    ]
    parity = to_list_array(
        np.concatenate(bitmaps).view(np.int64),
        np.arange(len(shingle_sets) + 1) * _PARITY_WORDS,
    )
    return dict(
        zip(texts.schema.names, texts.columns), shingles=shingle_lists, parity=parity
    )


def _sketch_batch(texts: pa.RecordBatch, shingle_words: int, digits: int) -> Columns:
    shingle_sets = _hash_shingles(texts["text"], shingle_words)
    sizes = np.array(list(map(len, shingle_sets)))
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    min_hashes = np.zeros((digits, len(starts)), np.uint32)
    permuted = np.empty_like(shingles)
    # Multiplying by an odd number permutes the 32-bit integers.
    for i, multiplier in enumerate(
        mix64(np.arange(1, digits + 1)).astype(np.uint32) | 1
    ):
        min_hashes[i] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    signatures = np.zeros((len(shingle_sets), digits), np.uint16)
    signatures[sizes > 0] = mix64(min_hashes).T
    return {
        "doc_id": texts["doc_id"],
        "n_shingles": sizes,
        "set_hash": list(map(xxh3_128_digest, shingle_sets)),
        "signature": to_binary_array(
            signatures.ravel(), np.arange(len(shingle_sets) + 1) * digits
        ),
    }
