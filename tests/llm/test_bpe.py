"""Test BPE encoding and decoding against the tokenizers library."""

import os
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_df
from tests.support import sorted_rows
from tillroll.llm.bpe import decode, encode, find_forced_splits, round_trip
from tillroll.llm.vocabulary import Vocabulary

TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c'''stremvld1²!é世😀",
    "  ",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
    "<|",
    "aaa",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(get_tokenizer_path())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def test_token_ids_match_reference_and_decode_to_original_text(
    spark, vocabulary, tokenizer
):
    rng = Random(1)
    code_points = [code for code in range(0x32000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)
    ]
    texts += [
        "".join(chr(code) + rng.choice("a1! ") for code in rng.sample(code_points, 50))
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "".join(rng.choices("etaoin", k=20_000)),
        "-" * 3001,
        " " * 500 + "a",
        "7" * 777,
    ]
    result = decode(
        encode(make_df(spark, list(enumerate(texts))), vocabulary), vocabulary
    )
    expected = [
        (tokenizer.encode(text or "", add_special_tokens=False).ids, text or "")
        for text in texts
    ]
    assert collect_by_id(result, "ids", "text") == dict(enumerate(expected))


def test_splits_are_forced_only_at_byte_pairs_absent_from_all_tokens(vocabulary):
    assert find_forced_splits(
        np.frombuffer(b" the\x01q", np.uint8), vocabulary
    ).tolist() == [False, False, False, True, True]


def test_decode_matches_reference_for_arbitrary_ids(spark, vocabulary, tokenizer):
    rng = Random(2)
    sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=rng.randint(0, 6))
        for _ in range(500)
    ]
    tokens = spark.createDataFrame(
        [*enumerate(sequences), (-1, None), (-2, [None, 64, -7])],
        "doc_id long, ids array<int>",
    )
    expected = {
        doc_id: (tokenizer.decode(ids, skip_special_tokens=False),)
        for doc_id, ids in enumerate(sequences)
    }
    assert collect_by_id(decode(tokens, vocabulary), "text") == expected | {
        -1: ("",),
        -2: ("a",),
    }


def test_encode_preserves_rows_with_duplicate_or_null_ids(spark, vocabulary):
    docs = make_df(spark, [(1, "a"), (1, "a"), (None, None)])
    assert sorted_rows(encode(docs, vocabulary, packed=True)) == [
        (None, 0, b""),
        *[(1, 1, b"@\0\0\0")] * 2,
    ]
    assert decode(encode(make_df(spark, []), vocabulary), vocabulary).collect() == []


def test_round_trip_matches_encode_then_decode(spark, vocabulary):
    docs = make_df(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a")])
    expected = decode(encode(docs, vocabulary, packed=True), vocabulary)
    assert sorted_rows(round_trip(docs, vocabulary)) == sorted_rows(expected)
    assert round_trip(make_df(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(get_tokenizer_path("word_bpe_49k.json"))
