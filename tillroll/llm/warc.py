"""Write web pages to WARC archives and read them back, skipping corrupt data.

Archives are standard `.warc.gz` files with one gzip member per record. I/O uses Spark's built-in file writer and
reader, so it works on any file system Spark supports, and failed or retried tasks leave no orphaned files.
"""

import string
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct, unhex, when

from tillroll.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    limit_arrow_batch_size,
    map_slices,
    to_record_batch,
    sanitize_text,
)
from tillroll.llm.warc_records import (
    Gap,
    Record,
    build_empty_member,
    labelled_digest,
    build_record_member,
    recover_records,
)
from tillroll.operators.joins import lookup
from tillroll.sources.filesystem import Folder
from tillroll.sources.scratch import materialize

_ENTRIES_SCHEMA = (
    "file string, start long, end long, problem string, record_id string, record_type string, page_id string,"
    " url string, refers_to_record string, headers map<string, string>, payload binary, payload_digest string"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# The standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    records_per_file: int = 5000,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to archives in a new `output_dir`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` is written as a response, and
    the others as revisits that refer to it. Null html becomes empty and a null URL becomes `about:blank`. Duplicate
    rows are preserved, a row without an id is always a response, and no other columns are read. Empty input produces
    an archive with no records. Duplicate payloads are detected by digest, and pages are shuffled only by their id.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url"),
        sanitize_text("html").cast("binary"),
    )
    pages = pages.toDF("page_id", "url", "payload").withColumn(
        "digest", unhex(sha2("payload", 256))
    )
    dedup_candidates = pages.filter(length("payload") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    dedup_candidates = materialize(
        dedup_candidates.filter(col("page_id").isNotNull()).distinct()
    )
    responses = dedup_candidates.groupBy("digest").agg(
        F.max("page_id").alias("response_id")
    )
    revisits = lookup(dedup_candidates, responses, "digest").filter(
        col("page_id") != col("response_id")
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages_with_response_ids = pages.join(revisits, ["page_id", "digest"], "left")
    members = map_slices(
        pages_with_response_ids,
        partial(_build_members, date=date),
        "member binary",
        "payload",
    )
    # The text writer appends a separator to every row, which here restores the gzip member's last byte.
    writer = members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    folder = Folder(pages.sparkSession, output_dir)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all valid records and quarantined gaps from the `.warc` and `.warc.gz` files at `path`.

    Each row has its source `file` and byte range [`start`, `end`). Gaps additionally set only `problem`, which is
    null for records. Corruption never fails the job or drops later records. Each task holds one archive in memory,
    and Spark cannot read archives larger than 2 GiB.
    """
    schema = arrow_schema(_ENTRIES_SCHEMA)

    def parse_archives(batches):
        rows, buffered_bytes = [], 0
        for file, content in (
            pair
            for batch in batches
            for pair in zip(batch["path"].to_pylist(), batch["content"])
        ):
            for entry in recover_records(content.as_py()):
                rows.append(_entry_to_row(file, entry))
                buffered_bytes += 1000 + len(getattr(entry, "payload", b""))
                if buffered_bytes > SLICE_BYTES:
                    yield to_record_batch(rows, schema)
                    rows, buffered_bytes = [], 0
        yield to_record_batch(rows, schema)

    limit_arrow_batch_size(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    entries = files.select("path", "content").mapInArrow(
        parse_archives, _ENTRIES_SCHEMA
    )
    return entries.withColumn("page_id", col("page_id").try_cast("long"))


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that `read_archives` skipped, with the reason for each."""
    return entries.filter(col("problem").isNotNull()).select(
        "file", "start", "end", "problem"
    )


def build_page_index(entries: DataFrame) -> DataFrame:
    """Index each response and revisit with its location and the size and hex SHA-1 of its full payload.

    A revisit takes its size and digest from the referenced response, and `refers_to` holds that response's
    `page_id`. All three are null if the response is missing.
    """
    records = entries.filter(col("record_type").isin("response", "revisit"))
    records = records.withColumn("payload_bytes", length("payload").cast("long"))
    records = materialize(records.drop("problem", "headers", "payload"))
    metadata = struct("page_id", "payload_bytes", "payload_digest")
    is_response = col("record_type") == "response"
    responses = (
        records.filter(is_response)
        .groupBy(col("record_id").alias("key"))
        .agg(F.max(metadata).alias("response"))
    )
    keyed_records = records.withColumn(
        "key", when(is_response, col("record_id")).otherwise(col("refers_to_record"))
    )
    return lookup(keyed_records, responses, "key", "left").select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        when(~is_response, col("response.page_id")).alias("refers_to"),
        "url",
        "file",
        "start",
        "end",
    )


def _build_members(pages: pa.RecordBatch, date: str) -> list[tuple]:
    rows = []
    for page in pages.to_pylist():
        payload = page["payload"]
        is_revisit = page["response_id"] is not None
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
            "WARC-Date": date,
            "WARC-Target-URI": quote(page["url"], string.punctuation) or "about:blank",
            "WARC-Payload-Digest": labelled_digest(payload),
            "Content-Type": "application/http; msgtype=response",
        }
        if page["page_id"] is not None:
            headers["Page-ID"] = page["page_id"]
        if is_revisit:
            headers["WARC-Profile"] = _REVISIT_PROFILE
            headers["WARC-Refers-To"] = _record_id(page["response_id"], page["digest"])
        member = build_record_member(
            headers,
            _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
            + (b"" if is_revisit else payload),
        )
        # A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB. Append an empty member
        # to larger ones so that the stripped byte is always zero.
        rows.append(((member + build_empty_member() if member[-1] else member)[:-1],))
    return rows


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest.hex()}').urn}>"


def _entry_to_row(file: str, entry: Record | Gap) -> tuple:
    if isinstance(entry, Gap):
        return file, *entry, *[None] * 8
    header_values = map(
        entry.fields.get,
        ("warc-record-id", "warc-type", "page-id", "warc-target-uri", "warc-refers-to"),
    )
    return (
        file,
        entry.start,
        entry.end,
        None,
        *header_values,
        entry.fields,
        entry.payload,
        sha1(entry.payload).hexdigest(),
    )
