"""Read many small CSV files whose headers differ.

Spark's CSV source applies one header to all files, but branches reorder, drop and add columns. Here
each file is a row with binary content (`file_id`, `dataset`, `content`) and is parsed against its own
header using built-in functions. For large exports, use `tillroll.sources.csv`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    decode,
    get,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from tillroll.functions.parsing import is_unparseable, parse_as
from tillroll.functions.records import RECORD_PATTERN, split_raw_fields, unquoted
from tillroll.functions.text import strip
from tillroll.schemas import CUSTOMERS, DATE, KEY_RENAMES, TableSpec


def read_folder(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read one dataset's CSV files from `folder` as binary, one row per file. `file_id` is a hash of the path."""
    return spark.read.load(folder, format="binaryFile", pathGlobFilter="*.csv").select(
        xxhash64("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        lit(spec.name).alias("dataset"),
        "content",
    )


def standardize_headers(files_df: DataFrame) -> DataFrame:
    """Return one row per file and header field, with its `position`, `raw_header` and warehouse `column_name`."""
    headers_df = files_df.select("file_id", _extract_header().alias("header"))
    fields_df = headers_df.select(
        "file_id", posexplode(_parse_fields(col("header"))).alias("index", "field")
    )
    raw_header = nullif("field", lit(""))
    return fields_df.select(
        "file_id",
        (col("index") + 1).alias("position"),
        raw_header.alias("raw_header"),
        translate(lower(strip(raw_header)), " ", "_").alias("column_name"),
    ).replace(KEY_RENAMES, subset=["column_name"])


def with_header_names(files_df: DataFrame) -> DataFrame:
    """Add `names`, each file's header fields normalized for column lookup; empty if the file has no header."""
    with_header_df = files_df.withColumn("names", _extract_header())
    return with_header_df.withColumn(
        "names", coalesce(_parse_header_names(col("names")), array())
    )


def read_records(files_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse one dataset's files into typed records, with a rejection `reason` for each invalid record.

    Columns are matched by their expected header, ignoring case and surrounding spaces. Missing columns and
    the missing fields of a short record are null. A record is invalid if it has more fields than its header
    or contains an unparseable value, except for dates in non-strict tables. `record` and `record_number`
    preserve the original so that it can be corrected.
    """
    # Rebalance first: parsing a file costs far more than shuffling it, and one Parquet row group may hold thousands.
    raw_df = _extract_text_fields(
        files_df.filter(col("dataset") == spec.name).hint("rebalance"), spec
    )
    typed_df = raw_df.withColumns(
        {name: parse_as(col(f"text.{name}"), dtype) for name, dtype, _ in spec.fields}
    )
    reason = when(col("too_long"), "too_many_fields")
    for name, dtype, _ in spec.fields:
        if dtype != "string" and (spec.strict or dtype != DATE):
            reason = reason.when(
                is_unparseable(f"text.{name}", col(name)), f"unreadable_{name}"
            )
    return typed_df.select(
        "file_id", "record_number", "record", reason.alias("reason"), *spec.columns
    )


def _extract_text_fields(files_df: DataFrame, spec: TableSpec) -> DataFrame:
    contents_df = files_df.select(
        "file_id",
        regexp_extract_all(_decode_content(), lit(RECORD_PATTERN), 0).alias("records"),
    )
    with_header_df = contents_df.withColumn(
        "header", _parse_header_names(get("records", 0))
    )
    column_indices = array(
        *(array_position("header", field.header.lower()) - 1 for field in spec.fields)
    )
    indexed_df = with_header_df.withColumns(
        {"width": size("header"), "places": column_indices.cast("array<int>")}
    )
    # Use an outer explode: with an inner one, Spark would split every file again just to check that it has records.
    records_df = (
        indexed_df.select(
            "file_id",
            "width",
            "places",
            posexplode_outer("records").alias("record_number", "record"),
        )
        .filter(col("record_number") > 0)
        .withColumn("fields", _parse_fields(col("record")))
    )
    text_columns = (
        nullif(get("fields", col("places")[index]), lit("")).alias(name)
        for index, name in enumerate(spec.columns)
    )
    return records_df.withColumns(
        {"too_long": size("fields") > col("width"), "text": struct(*text_columns)}
    )


def _decode_content() -> Column:
    utf8 = regexp_replace(
        make_valid_utf8(col("content").cast("string")), r"\A\ufeff", ""
    )
    return when(
        col("dataset") == CUSTOMERS.name, decode("content", CUSTOMERS.encoding)
    ).otherwise(utf8)


def _extract_header() -> Column:
    return nullif(regexp_extract(_decode_content(), RECORD_PATTERN, 0), lit(""))


def _parse_header_names(header: Column) -> Column:
    return transform(_parse_fields(header), lambda name: lower(strip(name)))


def _parse_fields(record: Column) -> Column:
    return transform(split_raw_fields(record), unquoted)
