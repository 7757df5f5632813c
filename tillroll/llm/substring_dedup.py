"""Find and remove duplicate substrings using prefix doubling.

A window of words can only repeat if both of its halves do (Karp, Miller and Rosenberg, 1972), so only the shortest
windows are counted over the whole corpus. Repeated windows are paired into windows of twice the length,
fingerprinted with a 64-bit hash of their halves' fingerprints, and counted again until no candidates remain. One
level uses overlapping halves to reach the requested length exactly: 9, 18, 35, 70, 140 and so on.

Text is read only to build the first level and to remove the spans. In between, windows are shuffled in serialized
blocks (the `parcel` column) of about nine bytes per window: bucketed by fingerprint for counting, then by document
for extension. The bucket count scales with the window count, so bucket size does not grow with the corpus. To keep
blocks from shrinking as the corpus grows, each sender has a bounded fan-out and reaches the remaining buckets
through additional shuffle hops.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from tillroll.llm.batches import (
    arrow_schema,
    sizes_to_offsets,
    select_id_and_text,
    select_docs_with_id,
    map_slices,
    find_run_offsets,
    to_record_batch,
)
from tillroll.llm.words import ODD_MULTIPLIER, WordBatch, mix64, window_hashes
from tillroll.operators.frames import union_all
from tillroll.sources.scratch import IterationCheckpoints, materialize

_SHUFFLE_BLOCKS_SCHEMA = "bucket int, n_windows long, parcel binary"
_SPANS_SCHEMA = "doc_id long, start int, end int"
_TEXTS_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, longest_window int"
)
_WINDOWS_PER_BUCKET = 1_000_000
_MIN_WINDOWS_PER_BUCKET = 200_000
# Each sender holds about one bucket of windows, so this fan-out yields roughly 100 windows per block.
_FAN_OUT = 8192
_BYTES_PER_WORD = 6
_SLICE_BYTES = 4 << 20


def find_repeated_spans(
    docs: DataFrame, min_words: int = 35, seed_words: int = 9
) -> DataFrame:
    """Return the word spans [`start`, `end`) covered by repeated windows of `window_words` words.

    Spans are reported for `min_words` and for each doubling of it that still has repeats. A window is repeated if
    the same word sequence, split on ASCII whitespace, starts at any other position in any document, including its
    own. Rows with the same ID are treated as one document and share its spans, so duplicate rows count once. Rows
    with a null ID are ignored. `seed_words` caps the first level's window length and does not affect the result.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    texts = select_docs_with_id(docs)
    checkpoints = IterationCheckpoints()
    span_dfs = []
    route = _plan_shuffle_route(
        spark,
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / _BYTES_PER_WORD,
    )
    seed_fn = partial(
        _build_seed_windows,
        length=next(window_lengths(min_words, seed_words)),
        route=route,
    )
    # Sort the input so that a retried task routes every window to the same bucket.
    blocks = map_slices(
        texts.sortWithinPartitions("doc_id", "text"),
        seed_fn,
        _SHUFFLE_BLOCKS_SCHEMA,
        slice_bytes=_SLICE_BYTES,
    )
    by_fingerprint = _shuffle_to_buckets(blocks, route, _partition_by_fingerprint)

    level_ddl = f"{_SHUFFLE_BLOCKS_SCHEMA}, {_SPANS_SCHEMA}"
    for level_idx, (length, next_length) in enumerate(
        pairwise(window_lengths(min_words, seed_words))
    ):
        repeated_df = by_fingerprint.applyInArrow(
            _make_repeat_filter(route), _SHUFFLE_BLOCKS_SCHEMA
        )
        if not level_idx:
            # The first shuffle is by far the largest. Checkpoint to free its disk space before the next one starts.
            repeated_df = checkpoints.advance(repeated_df)
        by_document = _shuffle_to_buckets(repeated_df, route, _partition_by_document)
        level_df = checkpoints.advance(
            by_document.applyInArrow(
                _make_window_extender(length, next_length, route), level_ddl
            )
        )
        if level_idx and length >= min_words:
            spans_df = level_df.filter(col("doc_id").isNotNull())
            span_dfs.append(
                materialize(
                    spans_df.select(
                        "doc_id", "start", "end", lit(length).alias("window_words")
                    )
                )
            )
        n_candidates = level_df.agg(F.sum("n_windows")).first()[0]
        if not n_candidates:
            break
        blocks = level_df.filter(col("bucket").isNotNull()).select(
            "bucket", "n_windows", "parcel"
        )
        by_fingerprint = _shuffle_to_buckets(blocks, route, _partition_by_fingerprint)
        route = _plan_shuffle_route(spark, n_candidates)
    return (
        union_all(span_dfs)
        if span_dfs
        else spark.createDataFrame([], f"{_SPANS_SCHEMA}, window_words int")
    )


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 35, seed_words: int = 9
) -> DataFrame:
    """Return each row's `text` without the spans from `find_repeated_spans`, plus total and removed word counts.

    All occurrences are removed, including the first. Repeats are detected on the original input, not on the
    remaining text. Whitespace between retained words is preserved. `longest_window` is the window length of the
    last level at which the document had a repeat, or 0. Nothing is removed from texts that are null, empty or
    shorter than `min_words`.
    """
    min_window_span = when(col("window_words") == min_words, struct("start", "end"))
    spans = find_repeated_spans(docs, min_words, seed_words).groupBy("doc_id")
    spans = spans.agg(
        sort_array(collect_list(min_window_span)).alias("spans"),
        F.max("window_words").alias("longest"),
    )
    return map_slices(
        select_id_and_text(docs).join(spans, "doc_id", "left"),
        _remove_spans,
        _TEXTS_SCHEMA,
    )


def window_lengths(min_words: int, seed_words: int) -> Iterator[int]:
    """Yield window lengths that start at or below `seed_words`, at most double each time, and include `min_words`.

    The sequence is infinite. The first level only generates candidates, so a level always precedes `min_words`.
    """
    lengths = [min_words, ceil(min_words / 2)]
    while lengths[-1] > seed_words:
        lengths.append(ceil(lengths[-1] / 2))
    yield from reversed(lengths)
    while True:
        min_words *= 2
        yield min_words


class _ShuffleRoute(NamedTuple):
    """A multi-hop shuffle plan over `fan_out ** hops` buckets, where `hop` is the index of the next hop.

    A bucket ID has one base-`fan_out` digit per hop. Each hop takes its digit from the partition key and the rest
    from the sender's ID, so intermediate buckets match the final ones in both count and size.
    """

    fan_out: int
    hops: int
    hop: int = 0

    def digits(self, keys: np.ndarray | int) -> np.ndarray | int:
        return keys // self.fan_out**self.hop % self.fan_out

    def bucket(self, sender: int, digit: int) -> int:
        return (
            sender + (digit - self.digits(sender)) * self.fan_out**self.hop
        ) % self.fan_out**self.hops


class _Windows(NamedTuple):
    """A batch of equal-length windows: document IDs, start positions, and fingerprints (`names`)."""

    doc_ids: np.ndarray
    positions: np.ndarray
    names: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Windows":
        return _Windows(*(column[indexer] for column in self))

    def parcels(
        self, keys: np.ndarray, route: _ShuffleRoute, sender: int
    ) -> list[tuple]:
        """Serialize one block per next-hop bucket of `keys`. Locations are delta-encoded so they compress well."""
        digits = route.digits(keys).astype(np.min_scalar_type(route.fan_out))
        order = np.argsort(digits, kind="stable")
        digits = digits[order]
        windows = self.take(order)
        compressor = zstandard.ZstdCompressor(1)
        rows = []
        for start, end in pairwise(find_run_offsets(digits).tolist()):
            locations = np.array(
                [windows.doc_ids[start:end], windows.positions[start:end]], np.int64
            )
            locations[:, 1:] = np.diff(locations)
            byte_planes = (
                locations.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).tobytes()
            )
            block = windows.names[start:end].tobytes() + compressor.compress(
                byte_planes
            )
            rows.append((route.bucket(sender, int(digits[start])), end - start, block))
        return rows


_Partitioner = Callable[[_Windows, _ShuffleRoute, int], list[tuple]]


def _deserialize_windows(blocks: pa.Table) -> _Windows:
    decompressor = zstandard.ZstdDecompressor()
    locations = []
    fingerprints = []
    for size, block in zip(
        blocks["n_windows"].to_pylist(), blocks["parcel"].to_pylist()
    ):
        fingerprints.append(np.frombuffer(block, np.uint64, size))
        byte_planes = np.frombuffer(
            decompressor.decompress(block[8 * size :]), np.uint8
        ).reshape(2, 8, size)
        locations.append(
            byte_planes.transpose(0, 2, 1).copy().view(np.int64)[..., 0].cumsum(axis=1)
        )
    return _Windows(*np.concatenate(locations, axis=1), np.concatenate(fingerprints))


def _get_bucket_id(blocks: pa.Table) -> int:
    return blocks["bucket"][0].as_py()


def _plan_shuffle_route(spark: SparkSession, windows: float) -> _ShuffleRoute:
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(windows / _MIN_WINDOWS_PER_BUCKET)
    )
    n_buckets = max(ceil(windows / _WINDOWS_PER_BUCKET), parallelism, 1)
    hops = next(hops for hops in count(1) if _FAN_OUT**hops >= n_buckets)
    return _ShuffleRoute(ceil(n_buckets ** (1 / hops)), hops)


def _shuffle_to_buckets(
    blocks: DataFrame, route: _ShuffleRoute, partitioner: _Partitioner
) -> GroupedData:
    """Run the remaining hops of `route` and group by bucket. `partitioner` must already have routed the first hop."""
    for hop in range(1, route.hops):
        blocks = blocks.groupBy("bucket").applyInArrow(
            _make_repartitioner(route._replace(hop=hop), partitioner),
            _SHUFFLE_BLOCKS_SCHEMA,
        )
    return blocks.groupBy("bucket")


def _build_seed_windows(
    texts: pa.RecordBatch, length: int, route: _ShuffleRoute
) -> list[tuple]:
    words = WordBatch(texts["text"])
    doc_ids = texts["doc_id"].to_numpy()
    windows = _Windows(
        words.per_word(doc_ids),
        words.positions(),
        window_hashes(words.hashes(), length),
    )
    return _partition_by_fingerprint(
        windows.take(words.remaining() >= length), route, int(mix64(doc_ids[:1])[0])
    )


def _partition_by_fingerprint(
    windows: _Windows, route: _ShuffleRoute, sender: int
) -> list[tuple]:
    """Partition windows by fingerprint for counting, salting hot keys to avoid skew.

    Each sender routes at most three occurrences of a fingerprint unsalted. For a hot key, two are enough for its
    bucket to detect the repeat. The rest share a per-sender salt, so they land together and are still detected.
    """
    order = np.argsort(windows.names)
    run_offsets = find_run_offsets(windows.names[order])
    run_lengths = np.diff(run_offsets)
    # Sort tie order varies by CPU. Leave the two earliest occurrences unsalted so every machine picks the same ones.
    is_hot_key = np.repeat(run_lengths >= 4, run_lengths)
    hot_indices = order[is_hot_key]
    run_lengths = run_lengths[run_lengths >= 4]
    hot_indices = (
        np.sort(np.repeat(np.arange(len(run_lengths)), run_lengths) << 32 | hot_indices)
        & 0xFFFFFFFF
    )
    run_starts = sizes_to_offsets(run_lengths)[:-1]
    keys = windows.names.copy()
    keys[np.delete(hot_indices, np.concatenate([run_starts, run_starts + 1]))] ^= mix64(
        ~np.array([sender], np.uint64)
    )
    return windows.parcels(keys, route, sender)


def _partition_by_document(
    windows: _Windows, route: _ShuffleRoute, sender: int
) -> list[tuple]:
    return windows.parcels(mix64(windows.doc_ids), route, sender)


def _make_repartitioner(route: _ShuffleRoute, partitioner: _Partitioner):
    schema = arrow_schema(_SHUFFLE_BLOCKS_SCHEMA)

    def repartition_blocks(blocks: pa.Table) -> pa.Table:
        """Route blocks to the next hop, sorting first so task retries are deterministic regardless of arrival order."""
        return pa.table(
            to_record_batch(
                partitioner(
                    _deserialize_windows(blocks.sort_by("parcel")),
                    route,
                    _get_bucket_id(blocks),
                ),
                schema,
            )
        )

    return repartition_blocks


def _make_repeat_filter(route: _ShuffleRoute):
    schema = arrow_schema(_SHUFFLE_BLOCKS_SCHEMA)

    def filter_repeated_windows(blocks: pa.Table) -> pa.Table:
        windows = _deserialize_windows(blocks)
        order = np.argsort(windows.names)
        duplicate_indices = np.flatnonzero(np.diff(windows.names[order]) == 0)
        is_repeated = np.zeros(len(order), bool)
        is_repeated[order[duplicate_indices]] = is_repeated[
            order[duplicate_indices + 1]
        ] = True
        return pa.table(
            to_record_batch(
                _partition_by_document(
                    windows.take(is_repeated), route, _get_bucket_id(blocks)
                ),
                schema,
            )
        )

    return filter_repeated_windows


def _make_window_extender(length: int, next_length: int, route: _ShuffleRoute):
    block_schema = arrow_schema(_SHUFFLE_BLOCKS_SCHEMA)
    span_schema = arrow_schema(_SPANS_SCHEMA)
    shift = next_length - length

    def extend_repeated_windows(blocks: pa.Table) -> pa.Table:
        """Return next-level candidate blocks, then merged spans, given all repeated windows of a bucket's documents."""
        windows = _deserialize_windows(blocks)
        locations = (
            pc.dictionary_encode(windows.doc_ids).indices.to_numpy().astype(np.int64)
            << 32
            | windows.positions
        )
        order = np.argsort(locations)
        run_starts = find_run_offsets(locations[order])[:-1]
        fingerprints = np.minimum.reduceat(windows.names[order], run_starts)
        doc_ids, positions, locations = (
            column[order[run_starts]]
            for column in (windows.doc_ids, windows.positions, locations)
        )

        left_indices = np.flatnonzero(
            locations[shift:] - locations[: max(len(locations) - shift, 0)] == shift
        )
        pair_fingerprints = mix64(
            fingerprints[left_indices] * ODD_MULTIPLIER
            + fingerprints[left_indices + shift]
        )
        candidates = _Windows(
            doc_ids[left_indices], positions[left_indices], pair_fingerprints
        )
        last_indices = np.flatnonzero(
            np.diff(locations, append=locations[-1] + length + 1) > length
        )
        first_indices = np.append(0, last_indices[:-1] + 1)
        spans = {
            "doc_id": doc_ids[first_indices],
            "start": positions[first_indices],
            "end": positions[last_indices] + length,
        }
        batches = to_record_batch(
            _partition_by_fingerprint(candidates, route, _get_bucket_id(blocks)),
            block_schema,
        ), to_record_batch(spans, span_schema)
        return pa.concat_tables(map(pa.table, batches), promote_options="default")

    return extend_repeated_windows


def _remove_spans(texts: pa.RecordBatch) -> list[tuple]:
    words, rows = WordBatch(texts["text"]), []
    columns = (texts[name].to_pylist() for name in ("doc_id", "spans", "longest"))
    for doc_idx, (doc_id, spans, longest_window) in enumerate(zip(*columns)):
        word_starts = words.starts[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
        cursor = words.text_starts[doc_idx]
        text_end = words.text_starts[doc_idx + 1] - 1
        segments = []
        n_removed = 0
        for span in (span for span in spans or [] if span["start"] < len(word_starts)):
            segments.append(words.data[cursor : word_starts[span["start"]]])
            cursor = (
                word_starts[span["end"]] if span["end"] < len(word_starts) else text_end
            )
            n_removed += min(span["end"], len(word_starts)) - span["start"]
        rows.append(
            (
                doc_id,
                b"".join([*segments, words.data[cursor:text_end]]),
                len(word_starts),
                n_removed,
                longest_window or 0,
            )
        )
    return rows
