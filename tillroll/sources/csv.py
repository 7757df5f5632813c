"""Read the five CSV exports. Each can be a single file or a directory of files with the same header.

Files of any size are split at line feeds and parsed with the grammar in `tillroll.functions.records`. A first pass
validates the headers and detects line breaks inside quotes. Any such multiline records are then reassembled, also
in parallel.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    decode,
    format_string,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions.parsing import fail_if_unparseable
from tillroll.functions.records import ends_inside_quotes, split_raw_fields, unquoted
from tillroll.operators.cleaning import standardize_columns, tokens_to_null
from tillroll.operators.frames import quoted
from tillroll.schemas import TABLES, Field, TableSpec
from tillroll.sources.scratch import materialize


def read_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read CSV with a header into string columns, avoiding type inference and preserving leading zeros.

    Only empty fields and `null_tokens` are null; by default the state code `NA` is a value. Empty lines and
    repeated headers are skipped. The job fails on an unclosed quote or a record with the wrong number of fields,
    including a line of only spaces. The `encoding` must be ASCII-compatible.
    """
    lines_df = _read_lines(spark, path, encoding)
    records_df = _strip_line_endings(lines_df)
    headers, has_multiline_records = _inspect_headers_and_quotes(records_df)
    if has_multiline_records:
        records_df = _strip_line_endings(_merge_multiline_records(lines_df))
        headers, _ = _inspect_headers_and_quotes(records_df)
    if len({tuple(header.names) for header in headers}) != 1:
        raise ValueError(f"The files at {path} do not have one and the same header.")

    names = headers[0].names
    is_data = ~col("text").isin([header.text for header in headers])
    fields_df = records_df.filter(is_data).select(
        "text", split_raw_fields(col("text")).alias("fields")
    )
    malformed_error = raise_error(
        format_string(f"MALFORMED record without {len(names)} fields: '%s'", "text")
    )
    validated_df = fields_df.select(
        when(size("fields") == len(names), col("fields"))
        .otherwise(malformed_error)
        .alias("fields")
    )
    values_df = validated_df.select(
        *(
            unquoted(col("fields")[index]).alias(f"_{index}")
            for index in range(len(names))
        )
    )
    nullable_columns = (
        when(~value.isin("", *null_tokens), value)
        for value in map(col, values_df.columns)
    )
    return values_df.select(*nullable_columns).toDF(*names)


def read_csv_text(
    spark: SparkSession, folder: str, spec: TableSpec, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Read one export as strings, mapping its headers, in any order, to warehouse column names."""
    raw_df = read_csv(spark, f"{folder}/{spec.file_name}", spec.encoding, null_tokens)
    raw_df = standardize_columns(
        raw_df, {field.header.lower(): field.name for field in spec.fields}
    )
    if missing_headers := [
        field.header for field in spec.fields if field.name not in raw_df.columns
    ]:
        raise ValueError(
            f"{spec.file_name} has no column {', '.join(missing_headers)}."
        )
    return raw_df


def read_csv_export(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    null_tokens: Sequence[str] = (),
    noting: bool = False,
) -> DataFrame:
    """Read one export, casting numeric columns to their declared types.

    Dates and monetary amounts remain strings. Extra columns come last, also as strings.
    If `noting` is set, the `NULLED` column lists the declared fields that contained one of the `null_tokens`.
    """
    if noting:
        raw_df = tokens_to_null(
            read_csv_text(spark, folder, spec), null_tokens, spec.columns
        )
    else:
        raw_df = read_csv_text(spark, folder, spec, null_tokens)
    extra_columns = [
        quoted(name) for name in raw_df.columns if name not in spec.columns
    ]
    return raw_df.select(*map(_cast_to_export_type, spec.fields), *extra_columns)


def read_csv_exports(
    spark: SparkSession, folder: str, null_tokens: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Read all five exports concurrently and return them keyed by table name."""
    read_table = partial(read_csv_export, spark, folder, null_tokens=null_tokens)
    return run_concurrently(
        {name: partial(read_table, spec) for name, spec in TABLES.items()}
    )


def _cast_to_export_type(field: Field) -> Column:
    if field.export_type == "string":
        return col(field.name)
    return fail_if_unparseable(
        field.name, col(field.name).try_cast(field.export_type)
    ).alias(field.name)


def _read_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read each line's `text` with its position: `file`, split offset (`block`) and an increasing `number`.

    Spark's line reader drops a file's byte order mark.
    """
    is_utf8 = encoding.upper() == "UTF-8"
    text = (
        make_valid_utf8("value")
        if is_utf8
        else decode(col("value").cast("binary"), encoding)
    )
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
        text.alias("text"),
    )


def _strip_line_endings(records_df: DataFrame) -> DataFrame:
    text = col("text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records_df.filter(~text.isin("", "\r")).withColumn("text", stripped_text)


def _inspect_headers_and_quotes(records_df: DataFrame) -> tuple[list, bool]:
    """Return the distinct file headers and whether any record ends inside quotes."""
    first_record = min_by("text", struct("block", "number")).alias("text")
    # Including `collect_set` makes Spark use hash-based aggregation instead of sorting all lines.
    files_df = records_df.groupBy("file").agg(
        first_record, collect_set(ends_inside_quotes(col("text"))).alias("goes_on")
    )
    header = struct(
        "text", transform(split_raw_fields(col("text")), unquoted).alias("names")
    )
    return files_df.agg(collect_set(header), bool_or(array_max("goes_on"))).first()


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records, each positioned at its first line. No task needs more than one block of a file.

    Whether a line ends inside quotes depends only on its text and on whether it starts inside them. The same holds
    for a block of lines, so each block is summarized for both initial states, and its actual initial state is then
    resolved from the preceding blocks.
    """
    text = col("text")
    block_keys = ["file", "block"]
    end_states = {
        "from_outside": ends_inside_quotes(text),
        "from_inside": ends_inside_quotes(text, starts_inside=True),
    }
    block_window = Window.partitionBy(*block_keys).orderBy("number")
    file_window = Window.partitionBy("file").orderBy("block")
    lines_df = materialize(
        _accumulate_quote_states(lines_df.withColumns(end_states), block_window)
    )

    blocks_df = lines_df.groupBy(*block_keys).agg(
        *(max_by(name, "number").alias(name) for name in end_states),
        *(count_if(~col(name)).alias(f"records_{name}") for name in end_states),
    )
    blocks_df = _accumulate_quote_states(blocks_df, file_window).withColumn(
        "starts_inside", lag("from_outside", 1, False).over(file_window)
    )
    record_count = when(col("starts_inside"), col("records_from_inside")).otherwise(
        col("records_from_outside")
    )
    has_unclosed_quote = col("from_outside") & lead("block").over(file_window).isNull()
    record_offset = F.sum(record_count).over(file_window) - record_count
    blocks_df = materialize(
        blocks_df.select(
            *block_keys,
            "starts_inside",
            record_offset.alias("earlier"),
            has_unclosed_quote.alias("unclosed"),
        )
    )
    if malformed_block := blocks_df.filter("unclosed").first():
        raise ValueError(
            f"MALFORMED record in {malformed_block.file}: a quote is never closed."
        )

    ends_record = (
        ~when(col("starts_inside"), col("from_inside")).otherwise(col("from_outside"))
    ).cast("long")
    record_index = col("earlier") + F.sum(ends_record).over(block_window) - ends_record
    grouped_lines = (
        lines_df.join(blocks_df, block_keys)
        .withColumn("record", record_index)
        .groupBy("file", "record")
    )
    grouped_lines = grouped_lines.agg(
        sort_array(collect_list(struct("block", "number", "text"))).alias("parts")
    )
    position_columns = (
        col("parts")[0][name].alias(name) for name in ("block", "number")
    )
    return materialize(
        grouped_lines.select(
            "file", *position_columns, array_join("parts.text", "\n").alias("text")
        )
    )


def _accumulate_quote_states(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace each row's `from_outside` and `from_inside` with the cumulative quote states up to and including it.

    Each transition resets the state to a fixed value, preserves it, or toggles it. The cumulative state is therefore
    the value of the last reset, or the initial state if there is none, inverted once for each subsequent toggle.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    parity_df = transitions_df.withColumn(
        "flipped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    toggle_parity = col("flipped")
    last_reset_df = parity_df.withColumn(
        "anchor",
        last(
            when(from_outside == from_inside, from_outside != toggle_parity), True
        ).over(window),
    )
    initial_states = {"from_outside": False, "from_inside": True}
    end_states = {
        name: coalesce("anchor", lit(state)) != toggle_parity
        for name, state in initial_states.items()
    }
    return last_reset_df.withColumns(end_states).drop("flipped", "anchor")
