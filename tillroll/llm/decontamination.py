"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, the k-gram with the smallest hash is selected as a fingerprint. Selection depends only on
the window's words, so a window shared by a document and a benchmark item yields the same fingerprint at the same
offset in both, and no shared window is missed. Both sides are joined on the fingerprint, and each match is extended
to every window containing its k-gram. Extensions that also occur in an item are merged into maximal shared spans.

Items are aggregated before the join, so a phrase shared by many documents and many items, such as a common
question prefix, produces one row per occurrence rather than one per document-item pair.

Each fingerprint carries the 64-bit hashes of its context words, so no text is shuffled. A size-bounded Bloom filter
prunes fingerprints absent from the benchmark. It is only an optimization and does not limit the benchmark size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    inline,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.batches import (
    Columns,
    sizes_to_offsets,
    select_docs_with_id,
    to_list_array,
    map_slices,
    find_run_offsets,
    sanitize_text,
)
from tillroll.llm.bloom import build_bloom_filter, might_contain
from tillroll.llm.selection import exclude_documents
from tillroll.llm.words import PUNCTUATION, WordBatch, window_hashes
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize

# `before` holds the preceding word hashes in reverse order; `onward` holds the k-gram's and the following ones.
_FINGERPRINT_FIELDS = "fingerprint: long, window: int, position: int, before: array<long>, onward: array<long>"
_FINGERPRINTS_SCHEMA = (
    f"n_words long, fingerprints array<struct<{_FINGERPRINT_FIELDS}>>"
)
_EXTENSION_KEYS = ["fingerprint", "extension"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Return one row per `doc_id` with `n_words`, matched word `spans`, `n_hit`, `item_ids` and `contaminated`.

    Text is split on non-alphanumeric ASCII characters, and A-Z are lowercased. A word matches if it is part of a
    sequence equal to `window` consecutive words of a `benchmark` item, or to an entire shorter item. `item_ids`
    lists the matching items, sorted as strings. `gram` trades fingerprint count against spurious candidate matches
    and does not affect the result.

    Items without words never match. Items with a null id match but are not listed. Duplicate rows count once on
    either side. Documents with a null id are excluded; spans from different texts with the same id are merged.
    """
    if min(window, gram) < 1:
        raise ValueError("Windows and k-grams need at least one word.")
    items = benchmark.select(
        col("item_id").cast("string").alias("id"), sanitize_text().alias("text")
    )
    items = map_slices(
        items,
        partial(_winnow_items, window=window, gram=gram),
        f"id string, {_FINGERPRINTS_SCHEMA}",
    )
    items = _extend_fingerprints(
        items.select(col("id").alias("item_id"), inline("fingerprints"))
    )
    items = materialize(items.select("item_id", "window", *_EXTENSION_KEYS).distinct())
    n_fingerprints, windows = items.agg(
        count_distinct("fingerprint"), collect_set("window")
    ).first()

    item_fingerprints = items.select("fingerprint")
    winnow_batch = partial(
        _winnow_documents,
        windows=windows or [window],
        gram=gram,
        cells=build_bloom_filter(item_fingerprints, n_fingerprints),
    )
    doc_fingerprints = materialize(
        map_slices(
            select_docs_with_id(docs).toDF("id", "text"),
            winnow_batch,
            f"id long, {_FINGERPRINTS_SCHEMA}",
        )
    )
    matches = lookup(
        doc_fingerprints.select("id", inline("fingerprints")),
        item_fingerprints.distinct(),
        "fingerprint",
    )

    # `item_set` is a 64-bit hash identifying the set of items that share an extension.
    item_sets = materialize(
        items.groupBy(*_EXTENSION_KEYS).agg(
            bit_xor(xxhash64("item_id")).alias("item_set")
        )
    )
    shared_spans = materialize(_find_shared_spans(matches, item_sets))
    item_set_members = (
        items.join(item_sets, _EXTENSION_KEYS).select("item_set", "item_id").distinct()
    )
    matched_items = shared_spans.select(
        "id", explode("item_sets").alias("item_set")
    ).join(item_set_members, "item_set")
    matched_items = matched_items.groupBy("id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = doc_fingerprints.groupBy("id").agg(F.max("n_words").alias("n_words"))
    return word_counts.join(
        shared_spans.join(matched_items, "id"), "id", "left"
    ).select(
        col("id").alias("doc_id"),
        "n_words",
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by `detect_contamination`, preserving all columns. Rows with a null id are kept."""
    return exclude_documents(
        docs, detect_contamination(docs, benchmark, window).filter("contaminated")
    )


def winnow(
    gram_hashes: np.ndarray, window_starts: np.ndarray, grams_per_window: int
) -> np.ndarray:
    """Return the distinct indices of each window's minimum hash, choosing the rightmost on ties."""
    min_hashes = gram_hashes.copy()
    offsets = np.zeros(len(gram_hashes), np.int32)
    for offset in range(1, grams_per_window):
        np.maximum(
            offsets[:-offset],
            (gram_hashes[offset:] <= min_hashes[:-offset]) * offset,
            out=offsets[:-offset],
        )
        np.minimum(min_hashes[:-offset], gram_hashes[offset:], out=min_hashes[:-offset])
    indices = window_starts + offsets[window_starts]
    return indices[find_run_offsets(indices)[:-1]]


def _extend_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into the windows containing its k-gram, adding `start` and an `extension` hash."""
    lead, window = col("lead"), col("window")
    words = concat(F.slice("before", 1, lead), F.slice("onward", 1, window - lead))
    aligned = fingerprints.withColumn(
        "lead", explode(sequence(window - size("onward"), size("before")))
    )
    return aligned.withColumns(
        {"start": col("position") - lead, "extension": xxhash64(lead, words)}
    )


def _find_shared_spans(matches: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Return merged `spans`, `n_hit` and `item_sets` for each document that shares an extension with an item."""
    span = struct("start", (col("start") + col("window")).alias("end"))
    shared = (
        _extend_fingerprints(matches).join(item_sets, _EXTENSION_KEYS).groupBy("id")
    )
    shared = shared.agg(
        sort_array(collect_set(span)).alias("spans"),
        collect_set("item_set").alias("item_sets"),
    )
    return map_slices(
        shared,
        _merge_spans,
        f"id long, spans {_SPANS_TYPE}, n_hit long, item_sets array<long>",
        None,
    )


def _winnow_items(texts: pa.RecordBatch, window: int, gram: int) -> Columns:
    words = WordBatch(texts["text"], PUNCTUATION, lower=True)
    hashes = words.hashes()
    remaining = words.remaining()
    item_windows = words.counts.clip(1, window)
    selected = [
        _select_fingerprints(
            hashes,
            (remaining >= length) & words.per_word(item_windows == length),
            length,
            gram,
        )
        for length in set(item_windows.tolist())
    ]
    return _with_context(texts, words, hashes, np.concatenate(selected, axis=1), gram)


def _winnow_documents(
    texts: pa.RecordBatch, windows: list[int], gram: int, cells: Broadcast
) -> Columns:
    words = WordBatch(texts["text"], PUNCTUATION, lower=True)
    hashes = words.hashes()
    remaining = words.remaining()
    selected = (
        _select_fingerprints(hashes, remaining >= length, length, gram)
        for length in windows
    )
    candidates = [
        fingerprints[:, might_contain(cells.value, fingerprints[0])]
        for fingerprints in selected
    ]
    return _with_context(texts, words, hashes, np.concatenate(candidates, axis=1), gram)


def _select_fingerprints(
    hashes: np.ndarray, is_window_start: np.ndarray, window: int, gram: int
) -> np.ndarray:
    """Return a 3-row array for one window length: fingerprints, the window length and batch-wide word indices."""
    gram_hashes = window_hashes(hashes, min(gram, window))
    word_indices = winnow(
        gram_hashes, np.flatnonzero(is_window_start), window - min(gram, window) + 1
    )
    return np.array(
        [
            gram_hashes[word_indices].view(np.int64),
            np.full(len(word_indices), window),
            word_indices,
        ]
    )


def _with_context(
    texts: pa.RecordBatch,
    words: WordBatch,
    hashes: np.ndarray,
    selected: np.ndarray,
    gram: int,
) -> Columns:
    """Attach the word hashes covering every window around each fingerprint's k-gram, and group the results by text."""
    fingerprints, windows, word_indices = selected[
        :, np.argsort(selected[2], kind="stable")
    ]
    text_indices = np.searchsorted(words.bounds, word_indices, side="right") - 1
    positions = word_indices - words.bounds[text_indices]

    def gather_hashes(
        starts: np.ndarray, sizes: np.ndarray, direction: int
    ) -> pa.Array:
        offsets = sizes_to_offsets(sizes)
        steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
        return to_list_array(
            hashes[np.repeat(starts, sizes) + direction * steps].view(np.int64), offsets
        )

    fields = {
        "fingerprint": fingerprints,
        "window": windows.astype(np.int32),
        "position": positions.astype(np.int32),
        "before": gather_hashes(
            word_indices - 1, np.minimum(positions, (windows - gram).clip(0)), -1
        ),
        "onward": gather_hashes(
            word_indices,
            np.minimum(words.bounds[text_indices + 1] - word_indices, windows),
            1,
        ),
    }
    fingerprints_by_text = to_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.searchsorted(word_indices, words.bounds),
    )
    return {
        "id": texts["id"],
        "n_words": words.counts,
        "fingerprints": fingerprints_by_text,
    }


def _merge_spans(documents: pa.RecordBatch) -> list[tuple]:
    rows = []
    for doc_id, spans, item_sets in zip(*documents.to_pydict().values()):
        merged = spans[:1]
        for span in spans[1:]:
            if span["start"] > merged[-1]["end"]:
                merged.append(span)
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        rows.append(
            (
                doc_id,
                merged,
                sum(span["end"] - span["start"] for span in merged),
                item_sets,
            )
        )
    return rows
