"""Tests for WARC round trips and recovery from corrupt archives, using synthetic pages and corruption."""

import gzip
from hashlib import sha1
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest

from tests.llm.support import make_df, generate_words
from tests.support import sorted_rows
from tillroll.llm.warc import (
    build_page_index,
    get_quarantined_gaps,
    read_archives,
    write_archives,
)
from tillroll.llm.warc_records import Gap, Record, build_record_member, recover_records

PAGES_SCHEMA = (("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()))


def member(record_id, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return build_record_member(
        fields, block or " ".join(generate_words(record_id, 40)).encode()
    )


def summarize_archive(archive):
    entries = recover_records(archive)
    return [
        tuple(entry) if isinstance(entry, Gap) else int(entry.fields["warc-record-id"])
        for entry in entries
    ]


def test_round_trip_stores_large_duplicates_as_revisit_records(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    warc_like = "\r\n\r\nWARC/1.1\r\n\0"
    htmls = [large, large, large, small, small, None, warc_like, "y" * (17 << 20)]
    pages = [
        (page_id, "http://a.example/é\r\nb: c", html)
        for page_id, html in enumerate(htmls)
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        make_df(spark, [*pages, pages[0], (None, None, large)], schema=PAGES_SCHEMA),
        str(archive_dir),
        records_per_file=4,
    )

    entries = read_archives(spark, str(archive_dir))
    payloads = {
        page_id: (html or "").encode()
        for page_id, html in [*enumerate(htmls), (None, large)]
    }
    assert sorted_rows(
        build_page_index(entries),
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
    ) == [
        (
            page_id,
            len(payloads[page_id]),
            sha1(payloads[page_id]).hexdigest(),
            2 if page_id in (0, 1) else None,
        )
        for page_id in [None, 0, *range(len(htmls))]
    ]
    assert sorted_rows(entries.filter("page_id = 6"), "url", "payload") == [
        ("http://a.example/%C3%A9%0D%0Ab:%20c", warc_like.encode())
    ]
    assert get_quarantined_gaps(entries).isEmpty()
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC-Type: revisit") == 3
        and decompressed.count(large.encode()) == 2
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_df(spark, [], schema=PAGES_SCHEMA), str(tmp_path / "archives"))
    assert (
        build_page_index(read_archives(spark, str(tmp_path / "archives"))).collect()
        == []
    )


def test_gaps_are_quarantined_with_file_and_byte_range(spark, tmp_path):
    (tmp_path / "damaged.warc.gz").write_bytes(member(1) + b"junk" + member(2))
    entries = read_archives(spark, str(tmp_path))
    ((file, *gap),) = sorted_rows(get_quarantined_gaps(entries))
    assert file.endswith("damaged.warc.gz") and gap == [
        len(member(1)),
        len(member(1)) + 4,
        "no version line",
    ]
    assert sorted_rows(entries, "record_id") == [(None,), ("1",), ("2",)]


@pytest.mark.parametrize(
    "spell", [bytes, gzip.decompress], ids=["gzip members", "plain"]
)
def test_recovery_skips_only_corrupt_record_and_accounts_for_all_bytes(spell):
    rng = Random(1)
    records = [spell(member(record_id)) for record_id in range(5)]
    for _ in range(300):
        corrupt_index = rng.randrange(5)
        offset = rng.randrange(
            len(records[corrupt_index]) // 2, len(records[corrupt_index]) - 12
        )
        head = records[corrupt_index][:offset]
        tail = records[corrupt_index][offset:]
        corrupted = rng.choice(
            [
                head,
                tail,
                head + bytes([tail[0] ^ 0xFF]) + tail[1:],
                head + b"\x1f\x8b\x08?" + tail,
            ]
        )
        parts = [*records[:corrupt_index], corrupted, *records[corrupt_index + 1 :]]
        entries = list(recover_records(b"".join(parts)))
        assert [isinstance(entry, Record) for entry in entries] == [
            index != corrupt_index for index in range(5)
        ]
        assert [entry.end for entry in entries] == list(accumulate(map(len, parts)))


def test_recovers_record_with_digest_when_gzip_trailer_is_truncated():
    assert summarize_archive(member(1)[:-5]) == [
        1,
        (0, len(member(1)) - 5, "truncated gzip member"),
    ]


def test_detects_corrupt_record_inside_valid_gzip_member():
    records = [gzip.decompress(member(record_id)) for record_id in range(3)]
    archive = gzip.compress(records[0] + records[1].replace(b" w", b" v") + records[2])
    assert summarize_archive(archive) == [0, (0, len(archive), "wrong block digest"), 2]


def test_recovers_complete_records_from_truncated_gzip_member():
    archive = gzip.compress(
        b"".join(gzip.decompress(member(record_id)) for record_id in range(9))
    )[:-100]
    assert summarize_archive(archive) == [
        *range(8),
        (0, len(archive), "truncated gzip member"),
    ]


def test_archive_nested_in_valid_record_is_treated_as_payload():
    assert summarize_archive(
        gzip.decompress(member(1, gzip.decompress(member(2)) + member(3)))
    ) == [1]
