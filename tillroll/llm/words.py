"""Split batches of texts into words, and compute 64-bit hashes of words and word n-grams."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillroll.llm.batches import flatten_to_bytes

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

# The golden ratio constant and the two multipliers of the SplitMix64 generator.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of `length` words starting at each word. Only windows within a single text are valid."""
    rolling_hashes = hashes.copy()
    for offset in range(1, length):
        rolling_hashes *= ODD_MULTIPLIER
        rolling_hashes[:-offset] += hashes[offset:]
    return mix64(rolling_hashes)


class WordBatch:
    """The words of a batch of texts, flattened into one sequence.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `text_starts[t]`, is followed by one space,
    and contains the words from `bounds[t]` to `bounds[t + 1]` (exclusive). Lowercasing applies only to A-Z.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        text_bytes, text_offsets = flatten_to_bytes(texts)
        padded = np.insert(text_bytes, text_offsets, ord(" ")).tobytes() + b" " * 8
        self.data = padded.lower() if lower else padded
        is_word_byte = np.frombuffer(
            padded.translate(bytes(code not in separators for code in range(256))), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = text_offsets + np.arange(1, len(text_offsets) + 1)
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Repeat one value per text for each of its words."""
        return np.repeat(values, self.counts)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.starts)) - self.per_word(self.bounds[:-1])

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.per_word(self.bounds[1:]) - np.arange(len(self.starts))

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first `prefix_bytes` bytes. Words are read in eight-byte chunks."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        seeds = lengths.astype(np.uint64) * ODD_MULTIPLIER
        hashes = mix64(
            seeds + (chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_chunks = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + next_chunks)
            pending = pending[remaining_bytes > 8]
        for index in pending.tolist():
            hashes[index] = xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes
