"""Tests that CSV parsing is consistent across file sizes. The edge-case files are synthetic."""

import csv
import io
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import make_input_df, rows, settings
from tillroll.schemas import PRODUCTS
from tillroll.sources.branch_files import read_records
from tillroll.sources.csv import read_csv

MANY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_file(directory, text, name="export.csv"):
    (directory / name).write_bytes(text.encode())
    return str(directory / name)


@pytest.mark.parametrize(
    ("rest", "note"),
    [
        ("VRN\r\n", "VRN"),
        ('VR"N\n', 'VR"N'),
        ('"a, ""b"""\n', 'a, "b"'),
        ('"a\r\n\nb"\n', "a\r\n\nb"),
    ],
    ids=["mixed line ends", "stray quote", "quoted comma", "quoted line breaks"],
)
def test_record_parses_identically_in_single_and_multi_split_files(
    spark, tmp_path, rest, note
):
    assert rows(
        read_csv(spark, write_file(tmp_path, f"Number,Note\n0,{rest}", "tiny.csv"))
    ) == [("0", note)]
    path = write_file(
        tmp_path, "Number,Note\n" + "".join(f"{number},{rest}" for number in range(400))
    )
    with settings(spark, MANY_SPLITS_CONF):
        actual = rows(read_csv(spark, path).withColumn("task", spark_partition_id()))
    assert sorted((int(number), text) for number, text, _ in actual) == [
        (number, note) for number in range(400)
    ]
    assert len({partition_id for *_, partition_id in actual}) > 1


@pytest.mark.parametrize("records", [1, 400])
@pytest.mark.parametrize(
    "broken", ["   \n", '1,"never closed\n'], ids=["line of spaces", "open quote"]
)
def test_malformed_record_raises_regardless_of_file_size(
    spark, tmp_path, records, broken
):
    path = write_file(
        tmp_path, "Number,Note\n" + "1,a\n" * records + broken + "2,b\n" * records
    )
    with settings(spark, MANY_SPLITS_CONF), pytest.raises(Exception, match="MALFORMED"):
        rows(read_csv(spark, path))


def test_records_spanning_splits_match_python_csv(spark, tmp_path):
    rng, buffer = Random(5), io.StringIO()
    fields = (
        "".join(rng.choices('a,"\n', k=rng.choice([0, 1, 2, 5, 9, 1500])))
        for _ in range(120)
    )
    records = [(str(number), next(fields), next(fields)) for number in range(60)]
    csv.writer(buffer).writerows([("Num\nber", "One", "Two"), *records])
    with settings(spark, MANY_SPLITS_CONF):
        df = read_csv(spark, write_file(tmp_path, buffer.getvalue()))
        assert df.columns == ["Num\nber", "One", "Two"]
        assert Counter(rows(df)) == Counter(
            tuple(field or None for field in record) for record in records
        )


def test_files_in_directory_require_matching_headers(spark, tmp_path):
    write_file(tmp_path, "\nA,B\n1,2\n", "one.csv")
    write_file(tmp_path, '"A",B\r\n3,4', "two.csv")
    assert sorted(rows(read_csv(spark, str(tmp_path)))) == [("1", "2"), ("3", "4")]
    write_file(tmp_path, "B,A\n5,6\n", "three.csv")
    with pytest.raises(ValueError, match="same header"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("name", ['Pan 9" deep', '"Pan'])
def test_unbalanced_quote_does_not_drop_branch_file_records(spark, name):
    content = f"ProductKey,Product Name\n0,{name}\n" + "".join(
        f"{key},Pot\n" for key in range(1, 100)
    )
    files = make_input_df(
        spark,
        "export_files",
        [{"file_id": 1, "dataset": "products", "content": content.encode()}],
    )
    actual = rows(
        read_records(files, PRODUCTS), "product_key", "product_name", "reason"
    )
    assert sorted(actual) == [
        (0, name, None),
        *((key, "Pot", None) for key in range(1, 100)),
    ]
