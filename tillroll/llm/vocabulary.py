"""What a task needs of a byte-level BPE tokenizer: its tokens, its merges and its word boundaries."""

import heapq
import json
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.batches import sizes_to_offsets, flatten_to_bytes, to_list_array

# Longer fragments are merged one by one through a heap, which gives the same ids in O(n log n).
_MAX_VECTORIZED_LENGTH = 48
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# The English endings that the byte-level word pattern keeps with their apostrophe.
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")


class Vocabulary:
    """A byte-level BPE tokenizer, from a JSON file of the tokenizers library. Other kinds are refused."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        ids = spec["model"]["vocab"]
        byte_of = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], dtype="int64"
        )
        self._merged = np.array([ids[left + right] for left, right in merges], np.int32)
        self._byte_ids = np.array(
            [ids[letter] for letter in sorted(byte_of, key=byte_of.get)], np.int32
        )
        self._specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

        special_ids = {number: token for token, number in self._specials.items()}
        tokens = {
            number: bytes(map(byte_of.get, token))
            for token, number in ids.items()
            if number not in special_ids
        }
        # Whether some token has these two bytes in a row, by first byte * 256 + second byte.
        self.joinable = np.zeros(1 << 16, bool)
        self.joinable[
            list(
                {
                    first << 8 | second
                    for token in tokens.values()
                    for first, second in pairwise(token)
                }
            )
        ] = 1
        tokens |= special_ids
        # The bytes of each id from -1 to one beyond the last; those two are empty.
        self.spellings = pa.array(
            [tokens.get(number, b"") for number in range(-1, max(tokens) + 2)],
            pa.large_binary(),
        )

    def find_specials(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The start and end of each special token's string, leftmost and longest first, inside the given texts."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
        )
        texts = pairwise(bounds.tolist()) if self._specials else []
        spans = [
            found.span()
            for start, end in texts
            for found in pattern.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """The list of ids of each fragment."""
        data, bounds = flatten_to_bytes(fragments)
        ids = self._byte_ids[data]
        starts = bounds[:-1]
        counts = np.diff(bounds)
        is_special = pc.is_in(
            fragments, pa.array(list(self._specials), fragments.type)
        ).to_numpy(zero_copy_only=False)
        singly = is_special | (counts > _MAX_VECTORIZED_LENGTH)
        self._merge_in_step(ids, starts, counts, np.where(singly, 0, counts))
        for number in np.flatnonzero(singly).tolist():
            own = ids[bounds[number] : bounds[number + 1]]
            merged = (
                [self._specials[fragments[number].as_py()]]
                if is_special[number]
                else self._merge_one(own)
            )
            own[: len(merged)], counts[number] = merged, len(merged)
        kept = sizes_to_offsets(counts)
        return to_list_array(
            ids[np.arange(kept[-1]) + np.repeat(starts - kept[:-1], counts)], kept
        )

    def _merge_in_step(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge all fragments of one length as a matrix. One merge later they join those that are one shorter."""
        longest = int(lengths.max(initial=0))
        rows, symbols, ranks = (
            np.zeros(0, int),
            np.zeros((0, longest), np.int32),
            np.zeros((0, longest), np.int32),
        )
        for length in range(longest, 0, -1):
            columns = np.arange(length)
            fresh = np.flatnonzero(lengths == length)
            entering = ids[starts[fresh, None] + columns]
            following = np.column_stack([entering[:, 1:], np.full(len(fresh), -1)])
            rows, symbols = np.concatenate([rows, fresh]), np.concatenate(
                [symbols, entering]
            )
            ranks = np.concatenate([ranks, self._ranks(entering, following)])

            place = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), place]
            done = best == len(self._merged)
            ids[starts[rows[done], None] + columns], counts[rows[done]] = (
                symbols[done],
                length,
            )

            staying = (columns != place[:, None] + 1) & ~done[:, None]
            rows, place, merged = rows[~done], place[~done], self._merged[best[~done]]
            symbols, ranks = (
                matrix[staying].reshape(len(rows), length - 1)
                for matrix in (symbols, ranks)
            )
            symbols[np.arange(len(rows)), place], ranks[np.arange(len(rows)), place] = (
                merged,
                len(self._merged),
            )
            for left in (place - 1, place):
                row = np.flatnonzero((left >= 0) & (left < length - 2))
                ranks[row, left[row]] = self._ranks(
                    symbols[row, left[row]], symbols[row, left[row] + 1]
                )

    def _merge_one(self, ids: np.ndarray) -> list[int]:
        symbols = [*ids.tolist(), -1]
        ranks = [*self._ranks(ids[:-1], ids[1:]).tolist(), None]
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids)))
        queue = sorted(
            (rank, place)
            for place, rank in enumerate(ranks[:-1])
            if rank < len(self._merged)
        )
        while queue:
            rank, place = heapq.heappop(queue)
            if ranks[place] != rank:
                continue
            gone = after[place]
            symbols[place], symbols[gone], ranks[gone] = (
                int(self._merged[rank]),
                -1,
                None,
            )
            after[place], before[after[gone]] = after[gone], place
            for left in {before[place], place} - {-1}:
                pair = symbols[left] << 32 | symbols[after[left]]
                ranks[left] = self._pairs.get_loc(pair) if pair in self._pairs else None
                if ranks[left] is not None:
                    heapq.heappush(queue, (ranks[left], left))
        return [symbol for symbol in symbols if symbol >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair among the merges, or their number if it is none of them."""
        found = self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).astype(np.int32)
        return np.where(found < 0, len(self._merged), found).reshape(left.shape)


class PreTokenizer:
    """The word boundaries of byte-level tokenizers, for many texts at once.

    A word is a contraction, a run of letters, of numbers or of other signs with one space before it, or the white
    space left over. The tokenizers library is asked once what kind each character is, so the two agree whichever
    Unicode version it knows.
    """

    def __init__(self):
        self._kinds = np.zeros(0, np.uint8)

    def word_bounds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The byte offsets at which words begin in the texts between `bounds`, and the end of `data`."""
        text = data.tobytes().decode()
        offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kinds = self._kinds_of(codes)
        opens_text = np.zeros(len(offsets), bool)
        opens_text[np.searchsorted(offsets, bounds)] = True
        opens_word = opens_text.copy()
        opens_word[1:-1] |= kinds[1:] != kinds[:-1]

        last_spaces = np.flatnonzero(
            (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~opens_text[1:-1]
        )
        opens_word[last_spaces] = True
        opens_word[last_spaces[codes[last_spaces] == ord(" ")] + 1] = False

        start, end = (
            np.array(
                [found.span() for found in _CONTRACTION_PATTERN.finditer(text)],
                np.int64,
            )
            .reshape(-1, 2)
            .T
        )
        whole = opens_word[start] & ~opens_text[start + 1] & ~opens_text[end - 1]
        opens_word[start[whole] + 1], opens_word[end[whole]] = False, True
        return offsets[opens_word]

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        self._kinds = np.pad(
            self._kinds, (0, max(int(codes.max(initial=0)) + 1 - len(self._kinds), 0))
        )
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in pd.unique(codes[self._kinds[codes] == _UNKNOWN]).tolist():
            examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            joined = (
                kind
                for kind, example in examples.items()
                if len(split(example + chr(code))) == 1
            )
            self._kinds[code] = next(joined, _SPACE)
        return self._kinds[codes]


def _byte_alphabet() -> dict[str, int]:
    """The byte that each letter of a token stands for. Unprintable bytes are written from U+0100 on."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + unprintable.index(byte) if byte in unprintable else byte): byte
        for byte in range(256)
    }


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    splitter = spec.get("pre_tokenizer") or {}
    options = [
        spec.get("normalizer"),
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or splitter.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers that leave the text as it is are supported."
        )
