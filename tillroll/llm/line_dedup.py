"""Deduplicate lines across documents with a single range-partitioned sort of line hashes.

Each line becomes a (128-bit hash, document, position) row, range-partitioned and sorted on all three. The first row
for a hash therefore identifies its owner, the document that keeps the line, and hot keys are spread across tasks.
Tasks stream through the sorted rows. Only a batch's first and last hash can have an owner in another batch, and
these few boundary rows are resolved afterwards. The result is one compressed bitmap per document, computed without
shuffling any text.
"""

import zlib
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from xxhash import xxh3_128_digest

from tillroll.llm.batches import (
    Columns,
    select_id_and_text,
    select_docs_with_id,
    map_slices,
    find_run_offsets,
    with_text_hash,
)
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import IterationCheckpoints

_HASH_COLUMNS = ["hash_high", "hash_low"]
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_LINES_SCHEMA = "hash_high long, hash_low long, doc_id long, text_hash long, position int, n_lines int"
_BITMAPS_SCHEMA = (
    "doc_id long, text_hash long, n_lines long, n_dropped long, keep_bitmap binary"
)
_TEXTS_SCHEMA = (
    "doc_id long, text string, n_lines long, n_dropped long, keep_bitmap binary"
)


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return `keep_bitmap`, `n_lines` and `n_dropped` for each document with at least one line to drop.

    Texts are split on line feeds. The deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. A key of at least `min_chars` code points is kept only in the smallest `doc_id` containing it, which
    retains every occurrence. Rows with the same id are not deduplicated against each other; `text_hash`
    distinguishes their texts. Rows with a null id are ignored. Use `decode_keep_bitmap` to read a bitmap.
    """
    checkpoints = IterationCheckpoints()
    texts = with_text_hash(select_docs_with_id(docs))
    lines = checkpoints.advance(
        map_slices(texts, partial(_hash_lines, min_chars=min_chars), _LINES_SCHEMA)
    )
    sort_keys = [*_HASH_COLUMNS, "doc_id", "position"]
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    marked_lines = checkpoints.advance(
        map_slices(
            sorted_lines,
            _mark_duplicate_lines,
            f"{_LINES_SCHEMA}, dropped boolean",
            None,
        )
    )

    boundary_lines = marked_lines.filter(~col("dropped"))
    owners = boundary_lines.groupBy(*_HASH_COLUMNS).agg(F.min("doc_id").alias("owner"))
    boundary_duplicates = (
        lookup(boundary_lines, owners, _HASH_COLUMNS)
        .filter(col("doc_id") > col("owner"))
        .drop("owner")
    )
    duplicates = marked_lines.filter("dropped").unionByName(boundary_duplicates)
    positions = duplicates.groupBy(*_DOCUMENT_KEYS, "n_lines").agg(
        collect_set("position").alias("positions")
    )
    return map_slices(positions, _pack_bitmaps, _BITMAPS_SCHEMA, None)


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the filtered `text`, `n_lines`, `n_dropped` and `keep_bitmap` for each row of `docs`.

    Documents without a bitmap keep all their lines. A null or empty text counts as one empty line.
    """
    docs_with_bitmaps = with_text_hash(select_id_and_text(docs)).join(
        bitmaps.select(*_DOCUMENT_KEYS, "keep_bitmap"), _DOCUMENT_KEYS, "left"
    )
    return map_slices(docs_with_bitmaps, _filter_lines, _TEXTS_SCHEMA)


def decode_keep_bitmap(keep_bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a zlib-compressed bitmap (one bit per line, most significant first) into a mask of lines to keep."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(keep_bitmap), np.uint8), count=n_lines
    ).view(bool)


def _hash_lines(texts: pa.RecordBatch, min_chars: int) -> Columns:
    lines = pc.split_pattern(texts["text"], "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    digests = b"".join(
        map(
            xxh3_128_digest,
            keys.take(eligible_indices)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False),
        )
    )
    hashes = np.frombuffer(digests, np.int64)
    offsets = lines.offsets.to_numpy()
    text_indices = np.searchsorted(offsets, eligible_indices, side="right") - 1
    return {
        "hash_high": hashes[0::2],
        "hash_low": hashes[1::2],
        "doc_id": texts["doc_id"].take(text_indices),
        "text_hash": texts["text_hash"].take(text_indices),
        "position": eligible_indices - offsets[text_indices],
        "n_lines": np.diff(offsets)[text_indices],
    }


def _mark_duplicate_lines(lines: pa.RecordBatch) -> Columns:
    """Return a sorted batch's known duplicates as `dropped`, plus the unresolved rows of its first and last hash."""
    high, low, doc_ids = (lines[name].to_numpy() for name in (*_HASH_COLUMNS, "doc_id"))
    run_offsets = np.union1d(find_run_offsets(high), find_run_offsets(low))
    is_duplicate = doc_ids != np.repeat(doc_ids[run_offsets[:-1]], np.diff(run_offsets))
    output_mask = is_duplicate.copy()
    output_mask[: run_offsets[1]] = output_mask[run_offsets[-2] :] = True
    return dict(
        zip(lines.schema.names, lines.filter(output_mask).columns),
        dropped=is_duplicate[output_mask],
    )


def _pack_bitmaps(documents: pa.RecordBatch) -> list[tuple]:
    rows = []
    for doc_id, text_hash, n_lines, positions in zip(*documents.to_pydict().values()):
        keep_mask = np.ones(n_lines, bool)
        keep_mask[positions] = False
        rows.append(
            (
                doc_id,
                text_hash,
                n_lines,
                len(positions),
                zlib.compress(np.packbits(keep_mask)),
            )
        )
    return rows


def _filter_lines(texts: pa.RecordBatch) -> list[tuple]:
    rows = []
    for doc_id, text, bitmap in zip(
        texts["doc_id"].to_pylist(),
        texts["text"].cast(pa.binary()).to_pylist(),
        texts["keep_bitmap"].to_pylist(),
    ):
        lines = text.split(b"\n")
        retained_lines = (
            lines
            if bitmap is None
            else list(compress(lines, decode_keep_bitmap(bitmap, len(lines))))
        )
        rows.append(
            (
                doc_id,
                b"\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
                bitmap,
            )
        )
    return rows
