"""Test each query against its reference implementation on the sample tables."""

import os
import struct
from collections import defaultdict
from hashlib import sha1, sha256

from tokenizers import Tokenizer

from tests.llm import support
from tests.llm.support import collect_by_id, digest, read_sample_rows
from tests.support import get_sample_dir
from tillroll.llm import queries
from tillroll.llm.__main__ import main


def documents():
    return read_sample_rows("documents", "doc_id", "text")


def test_exact_duplicate_groups(spark):
    result = queries.exact_duplicate_groups(spark, get_sample_dir("sf0.001"))
    assert collect_by_id(
        result, "keep_id", "group_size", "kept", "text_sha256"
    ) == support.reference_exact_duplicates(documents())


def test_near_duplicate_groups(spark):
    result = queries.near_duplicate_groups(spark, get_sample_dir("sf0.001"))
    assert collect_by_id(
        result, "n_shingles", "component_id", "kept"
    ) == support.reference_near_duplicates(documents())


def test_repeated_passages(spark):
    result = queries.repeated_passages(spark, get_sample_dir("sf0.001"))
    expected = {
        doc_id: (*counts, digest(text))
        for doc_id, (*counts, text) in support.reference_substring_dedup(
            documents()
        ).items()
    }
    assert collect_by_id(result, "n_words", "n_removed", "kept_sha256") == expected


def test_repeated_lines(spark):
    result = queries.repeated_lines(spark, get_sample_dir("sf0.001"))
    reference = support.reference_line_dedup(documents())
    expected = {
        doc_id: (*counts, digest(text)) for doc_id, (*counts, text) in reference.items()
    }
    assert collect_by_id(result, "n_lines", "n_dropped", "kept_sha256") == expected


def test_benchmark_overlap(spark):
    result = queries.benchmark_overlap(spark, get_sample_dir("sf0.001"))
    reference = support.reference_contamination(
        documents(), read_sample_rows("benchmark", "item_id", "text")
    )
    expected = {
        doc_id: (*counts, len(ids), digest(",".join(ids)), contaminated)
        for doc_id, (*counts, ids, contaminated) in reference.items()
    }
    assert (
        collect_by_id(
            result, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert any(row[-1] for row in expected.values())


def test_url_verdicts(spark):
    result = queries.url_verdicts(spark, get_sample_dir("sf0.001"))
    expected = {
        page_id: support.reference_url_verdict(url, queries.URL_RULES)
        for page_id, url in read_sample_rows("pages", "page_id", "url")
    }
    assert collect_by_id(result, "host", "path", "rule", "verdict") == expected


def test_archive_round_trip(spark):
    ids_by_payload, expected = defaultdict(list), {}
    for page_id, html in read_sample_rows("pages", "page_id", "html"):
        ids_by_payload[(html or "").encode()].append(page_id)
    for payload, ids in ids_by_payload.items():
        for page_id in ids:
            record_fields = (
                ("revisit", max(ids))
                if len(payload) >= 1000 and page_id < max(ids)
                else ("response", None)
            )
            expected[page_id] = len(payload), sha1(payload).hexdigest(), *record_fields
    result = queries.archive_round_trip(spark, get_sample_dir("sf0.001"))
    assert (
        collect_by_id(
            result, "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
        == expected
    )


def test_token_round_trip(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = {}
    for doc_id, text in documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc_id] = len(ids), sha256(packed).hexdigest(), digest(decoded)
    result = queries.token_round_trip(spark, get_sample_dir("sf0.001"))
    assert collect_by_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_cli_runs_query(spark, tmp_path):
    main(
        [
            "exact_duplicate_groups",
            "--source",
            get_sample_dir("sf0.001"),
            "--output",
            str(tmp_path / "groups"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "groups")).count() == len(documents())
