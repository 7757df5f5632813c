"""Byte-level BPE encoding and decoding using forced-boundary splitting.

If a byte pair never occurs within a vocabulary token, no merge can join it, so the text can safely be split between
the two bytes. These splits, together with the pre-tokenizer's word boundaries, produce short fragments. Each distinct
fragment in a slice of texts is encoded once, independently of the others, and the ids are reassembled in order.
No shuffle is needed; the fixed-size vocabulary is serialized with the task closure.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from tillroll.llm.batches import (
    Columns,
    to_binary_array,
    flatten_to_bytes,
    select_id_and_text,
    to_list_array,
    map_slices,
)
from tillroll.llm.vocabulary import Vocabulary, PreTokenizer


def encode(docs: DataFrame, vocabulary: Vocabulary, packed: bool = False) -> DataFrame:
    """Tokenize each row of `docs` into `doc_id`, `n_tokens` and `ids`, keeping duplicates and null `doc_id` rows.

    The ids match those of the tokenizers library without added special tokens; a special token that appears in the
    text is encoded as its id. Null or empty text produces no tokens. With `packed`, `ids` is a binary column of
    little-endian unsigned 32-bit integers, the format used in training shards, instead of an array.
    """
    encoder = partial(
        _encode_texts, vocabulary=vocabulary, splitter=PreTokenizer(), packed=packed
    )
    ddl = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_slices(select_id_and_text(docs), encoder, ddl)


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row of `tokens` into `doc_id`, `n_tokens`, `ids` and `text`. Accepts packed or array `ids`.

    A null `ids` value is treated as empty. Null and unknown token ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ids_type = dict(tokens.dtypes)["ids"]
    empty_ids = lit(b"") if ids_type == "binary" else array().cast(ids_type)
    df = tokens.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("ids", empty_ids).alias("ids"),
    )
    ddl = f"doc_id long, n_tokens long, ids {ids_type}, text string"
    return map_slices(
        df,
        partial(_decode_ids, vocabulary=vocabulary),
        ddl,
        "ids" if ids_type == "binary" else None,
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode `docs` to packed ids and decode them in one pass, so each task needs one Python worker instead of two."""
    round_trip_fn = partial(
        _encode_and_decode, vocabulary=vocabulary, splitter=PreTokenizer()
    )
    return map_slices(
        select_id_and_text(docs),
        round_trip_fn,
        "doc_id long, n_tokens long, ids binary, text string",
    )


def find_forced_splits(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask over adjacent byte pairs that is true where no token contains the pair."""
    return ~vocabulary.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]


def find_fragment_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    vocabulary: Vocabulary,
    splitter: PreTokenizer,
) -> np.ndarray:
    """Return the fragment offsets for the texts delimited by `offsets`. Each special token is a single fragment."""
    special_spans = vocabulary.find_specials(data, offsets)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_forced_splits(data, vocabulary)
    is_boundary[splitter.word_bounds(data, np.union1d(offsets, special_spans))] = True
    for start, end in special_spans.tolist():
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _encode_texts(
    texts: pa.RecordBatch, vocabulary: Vocabulary, splitter: PreTokenizer, packed: bool
) -> Columns:
    data, offsets = flatten_to_bytes(texts["text"])
    split_offsets = find_fragment_offsets(data, offsets, vocabulary, splitter)
    fragments = pc.dictionary_encode(to_binary_array(data, split_offsets))
    encoded = vocabulary.encode_fragments(fragments.dictionary).take(fragments.indices)
    ids = encoded.flatten().to_numpy()
    id_offsets = encoded.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)]
    ids_column = (
        to_binary_array(ids.astype("<u4"), id_offsets)
        if packed
        else to_list_array(ids, id_offsets)
    )
    return {
        "doc_id": texts["doc_id"],
        "n_tokens": np.diff(id_offsets),
        "ids": ids_column,
    }


def _decode_ids(tokens: pa.RecordBatch, vocabulary: Vocabulary) -> Columns:
    if pa.types.is_list(tokens["ids"].type):
        ids = tokens["ids"].flatten().fill_null(-1).to_numpy()
        offsets = tokens["ids"].offsets.to_numpy()
    else:
        data, offsets = flatten_to_bytes(tokens["ids"])
        if (offsets % 4).any():
            raise ValueError("Packed ids have four bytes each.")
        ids, offsets = data.view("<i4"), offsets // 4
    token_bytes = vocabulary.spellings
    data, byte_offsets = flatten_to_bytes(
        token_bytes.take(ids.clip(-1, len(token_bytes) - 2) + 1)
    )
    texts = to_binary_array(data, byte_offsets[offsets - offsets[0]]).to_pylist()
    decoded = [text.decode(errors="replace") for text in texts]
    return {
        "doc_id": tokens["doc_id"],
        "n_tokens": np.diff(offsets),
        "ids": tokens["ids"],
        "text": decoded,
    }


def _encode_and_decode(
    texts: pa.RecordBatch, vocabulary: Vocabulary, splitter: PreTokenizer
) -> Columns:
    return _decode_ids(
        pa.record_batch(_encode_texts(texts, vocabulary, splitter, packed=True)),
        vocabulary,
    )
