"""Exact deduplication using content-defined chunking.

Chunk boundaries are chosen by hashing a sliding eight-byte window, so identical content is split identically.
Each chunk is assigned an id, and each text is represented by its recipe: the ordered list of its chunk ids. Two
texts are equal if and only if their recipes are equal.

A chunk's bytes are shuffled at most once; later stages shuffle only 16 bytes per chunk. Hashes are used only to
co-locate chunks. Two chunks share an id only after a byte comparison, so a hash collision cannot merge
different texts.
"""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.batches import select_docs_with_id, map_slices, with_text_hash
from tillroll.llm.selection import exclude_documents
from tillroll.llm.words import ODD_MULTIPLIER
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize_and_clean_shuffles

_CHUNKS_SCHEMA = "doc_id long, text_hash long, text_sha256 string, position int, task int, number long, chunk binary"
# Size limit for each of the two generations in a task's cache of emitted chunks.
_MEMORY_BYTES = 16 << 20
_BYTES_PER_ENTRY = 128


def exact_duplicates(
    docs: DataFrame, ignore_case: bool = True, chunk_bytes: int = 2048
) -> DataFrame:
    """Group identical texts and return each document's `keep_id`, `group_size`, `kept` and `text_sha256`.

    `keep_id` is the largest id in the group. With `ignore_case`, A-Z are lowercased before comparison and hashing.
    Null and empty texts are treated as equal. Duplicate rows count once, an id with multiple texts gets one row per
    text (distinguished by `text_hash`), and rows with a null id are excluded. `chunk_bytes` is the target chunk size
    and does not affect the result.
    """
    recipes = materialize_and_clean_shuffles(
        build_chunk_recipes(docs, ignore_case, chunk_bytes)
    )
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_canonical = (col("doc_id") == col("keep_id")).alias("kept")
    return lookup(recipes, groups, "recipe").select(
        "doc_id", "keep_id", "group_size", is_canonical, "text_sha256", "text_hash"
    )


def drop_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Keep one row per `exact_duplicates` group, preserving all columns. Rows with a null id are kept."""
    return exclude_documents(
        docs, exact_duplicates(docs, ignore_case).filter(~col("kept")), once=True
    )


def build_chunk_recipes(
    docs: DataFrame, ignore_case: bool = True, chunk_bytes: int = 2048
) -> DataFrame:
    """Return each document's `recipe`, its ordered list of chunk ids. Ids are comparable only within one result."""
    if chunk_bytes < 32:
        raise ValueError("Chunks need at least 32 bytes.")
    # Sort so that chunk numbering is deterministic across task retries.
    texts = with_text_hash(select_docs_with_id(docs)).sortWithinPartitions(
        "doc_id", "text_hash"
    )
    chunks = map_slices(
        texts, _Chunker(ignore_case, chunk_bytes).cut_texts, _CHUNKS_SCHEMA
    )

    # Chunks already emitted by the same task have no payload, so partition them by document and position instead.
    partition_key = when(col("chunk").isNotNull(), xxhash64("chunk")).otherwise(
        xxhash64("doc_id", "position")
    )
    canonical_id = F.min(struct("task", "number")).over(
        Window.partitionBy(partition_key, "chunk")
    )
    chunks = materialize_and_clean_shuffles(
        chunks.withColumn("chunk", when(col("chunk").isNotNull(), canonical_id))
    )

    chunk_ids = chunks.filter(col("chunk").isNotNull()).select(
        "task", "number", "chunk"
    )
    resolved_chunks = chunks.drop("chunk").join(chunk_ids, ["task", "number"])
    return resolved_chunks.groupBy("doc_id", "text_hash").agg(
        F.max("text_sha256").alias("text_sha256"),
        sort_array(collect_set(struct("position", "chunk")))["chunk"].alias("recipe"),
    )


def find_chunk_boundaries(data: bytes, chunk_bytes: int) -> list[int]:
    """Return the chunk boundary offsets of `data`. Every chunk but the last is 0.25 to 4 times `chunk_bytes` long."""
    min_size = chunk_bytes // 4
    max_size = chunk_bytes * 4
    boundaries = [0]
    if len(data) > min_size:
        hashes = np.ndarray(len(data) - 8, "<u8", data, strides=(1,)) * ODD_MULTIPLIER
        candidates = np.flatnonzero(hashes < (1 << 64) // (chunk_bytes - min_size)) + 8
        for offset in [*candidates.tolist(), len(data)]:
            boundaries.extend(range(boundaries[-1] + max_size, offset, max_size))
            if boundaries[-1] + min_size <= offset < len(data):
                boundaries.append(offset)
    return [*boundaries, len(data)]


class _Chunker:
    """Chunks one task's texts and numbers distinct chunks using a bounded cache. Frequent chunks are never evicted."""

    def __init__(self, ignore_case: bool, chunk_bytes: int):
        self._ignore_case = ignore_case
        self._chunk_bytes = chunk_bytes
        self._recent: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}
        self._bytes = self._count = 0

    def cut_texts(self, texts: pa.RecordBatch) -> list[tuple]:
        partition_id = TaskContext.get().partitionId()
        rows = []
        for doc_id, text_hash, data in zip(
            texts["doc_id"].to_pylist(),
            texts["text_hash"].to_pylist(),
            texts["text"].cast(pa.binary()).to_pylist(),
        ):
            data = data.lower() if self._ignore_case else data
            for position, (start, end) in enumerate(
                pairwise(find_chunk_boundaries(data, self._chunk_bytes))
            ):
                digest = None if position else sha256(data).hexdigest()
                rows.append(
                    (
                        doc_id,
                        text_hash,
                        digest,
                        position,
                        partition_id,
                        *self._number(data[start:end]),
                    )
                )
        return rows

    def _number(self, chunk: bytes) -> tuple[int, bytes | None]:
        """Return the chunk's sequence number and payload. The payload is None on a cache hit."""
        if chunk in self._recent:
            return self._recent[chunk], None
        if self._bytes > _MEMORY_BYTES:
            self._older, self._recent, self._bytes = self._recent, {}, 0
        self._count += 1
        self._bytes += len(chunk) + _BYTES_PER_ENTRY
        number = self._recent[chunk] = self._older.get(chunk, self._count)
        return number, chunk if number == self._count else None
