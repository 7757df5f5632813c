"""Tests comparing branch file parsing with Python's CSV reader. The malformed files are synthetic."""

import csv
import io
import re
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import make_input_df, rows, get_sample_dir, sorted_rows
from tillroll.plans.intake import load_branch_files
from tillroll.quality.files import branch_file_report
from tillroll.schemas import BRANCH_DATASETS, DATE, MONEY, SALES
from tillroll.sources.branch_files import read_folder, standardize_headers
from tillroll.sources.exports import read_branch_files

EDGE_CASE_FILES = [
    ("sales", b""),
    ("sales", b"\xef\xbb\xbf\r\n\r\n"),
    (
        "sales",
        b'\xef\xbb\xbf\n"Quantity",, ,"A ""b"", c", ORDER DATE \r\n\r\n +2 ,,,,1/5/2025\r\n""\n \n3,,,,,\nx',
    ),
    (
        "products",
        'Product Name,ProductKey\n"two\r\nlines, ""€""",1\n"",2\n padded ,3'.encode(),
    ),
    (
        "products",
        b'Product Name,Unit Cost USD\n"'
        + b'a"",\n' * 20_000
        + b'","$1,000.005"\nfree,gratis\n',
    ),
    (
        "customers",
        "Name,Zip Code,State Code,Birthday\nZoë\x85,01234,NA,soon\n,\xa0\n".encode(
            "latin-1"
        ),
    ),
    ("products", b""),
    ("sales", b""),
    ("returns", b"Reason\nbroken"),
]


def make_files_df(spark, contents):
    records = [
        {
            "file_id": -index,
            "file_name": "odd.csv",
            "dataset": dataset,
            "content": content,
        }
        for index, (dataset, content) in enumerate(contents, start=1)
    ]
    return make_input_df(spark, "export_files", records)


@pytest.fixture(scope="module")
def files(spark):
    return read_branch_files(spark, get_sample_dir("sf0.1")).union(
        make_files_df(spark, EDGE_CASE_FILES)
    )


def reference_parse_records(file):
    text = bytes(file.content).decode(
        "latin-1" if file.dataset == "customers" else "utf-8-sig"
    )
    return [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]


def reference_parse_value(text, dtype, strict):
    if dtype == "string" or not text:
        return text or None
    text = text.strip(" ")
    if not text:
        return None
    if dtype == DATE:
        try:
            return datetime.strptime(
                text, "%m/%d/%Y" if "/" in text else "%Y-%m-%d"
            ).date()
        except ValueError:
            if strict:
                raise
            return None
    if dtype == MONEY:
        return Decimal(re.sub("[$,]", "", text)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    if int(text).bit_length() > (31 if dtype == "int" else 63):
        raise OverflowError(text)
    return int(text)


def reference_parse_typed_rows(file, spec):
    """Yield the typed values of each record, or None if the record is malformed."""
    header, *records = reference_parse_records(file)
    for record in records:
        raw_values = dict(
            zip((name.strip().lower() for name in header), record, strict=False)
        )
        try:
            values = [
                reference_parse_value(raw_values.get(name.lower()), dtype, spec.strict)
                for _, dtype, name in spec.fields
            ]
        except (ValueError, ArithmeticError):
            values = None
        yield values if len(record) <= len(header) else None


def test_headers_match_reference_parser(files):
    def normalize_header(header):
        name = header.strip().lower().replace(" ", "_")
        return re.sub(
            r"\A(customer|store|product|subcategory|category)key\Z", r"\1_key", name
        )

    expected = [
        (
            file.file_id,
            position,
            header or None,
            normalize_header(header) if header else None,
        )
        for file in files.collect()
        for position, header in enumerate(reference_parse_records(file)[0], start=1)
    ]
    assert Counter(rows(standardize_headers(files))) == Counter(expected)


@pytest.mark.parametrize("spec", BRANCH_DATASETS, ids=lambda spec: spec.name)
def test_records_match_reference_parser(files, warehouse, spec):
    valid_rows, invalid_ids = Counter(), []
    for file in files.filter(files.dataset == spec.name).collect():
        for record_number, values in enumerate(
            reference_parse_typed_rows(file, spec), start=1
        ):
            if values is None:
                invalid_ids.append((file.file_id, record_number))
            else:
                valid_rows[file.file_id, *values] += 1

    assert (
        Counter(
            rows(load_branch_files(files, spec, warehouse), "file_id", *spec.columns)
        )
        == valid_rows
    )
    quarantine = warehouse.read(f"branch_{spec.name}_quarantine")
    assert invalid_ids and sorted_rows(
        quarantine, "file_id", "record_number"
    ) == sorted(invalid_ids)


def test_file_report_matches_reference_parser(files):
    specs = {spec.name: spec for spec in BRANCH_DATASETS}
    first_file_ids = {}
    expected = []
    for file in files.orderBy("file_id").collect():
        spec = specs.get(file.dataset)
        records = list(reference_parse_typed_rows(file, spec)) if spec else []
        spec_headers = (
            {field.header.lower() for field in spec.fields} if spec else set()
        )
        file_headers = {
            name.strip().lower() for name in reference_parse_records(file)[0]
        }
        missing = ", ".join(sorted(spec_headers - file_headers))
        extra = ", ".join(sorted(file_headers - spec_headers))
        file_stats = [len(records), records.count(None), missing, extra]
        dedup_key = (file.dataset, bytes(file.content))
        expected.append(
            (
                file.file_id,
                file.file_name,
                file.dataset,
                *file_stats,
                first_file_ids.get(dedup_key),
            )
        )
        first_file_ids.setdefault(dedup_key, file.file_id)
    assert sorted_rows(branch_file_report(files)) == expected


def test_malformed_records_are_quarantined_with_raw_text_and_reason(
    spark, warehouse, tmp_path
):
    content = b"Order Date,Delivery Date,Quantity\n1/1/2025,1/4/2025,1\n1/1/2025,,one\n1/1/2025,,1,\n,never\n"
    (tmp_path / "north.csv").write_bytes(content)
    loaded_df = load_branch_files(
        read_folder(spark, str(tmp_path), SALES), SALES, warehouse
    )
    assert rows(loaded_df, "order_date", "delivery_time", "delivered") == [
        (date(2025, 1, 1), 3, True)
    ]
    assert sorted_rows(
        warehouse.read("branch_sales_quarantine"), "record_number", "reason", "record"
    ) == [
        (2, "unreadable_quantity", "1/1/2025,,one"),
        (3, "too_many_fields", "1/1/2025,,1,"),
        (4, "unreadable_delivery_date", ",never"),
    ]
