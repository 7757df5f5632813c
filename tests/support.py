"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll import Star
from tillroll.operators.cleaning import clean
from tillroll.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "decimal(18,6)": pa.decimal128(18, 6),
}
_EXPORT_FIELDS = {
    name: [(field.name, _ARROW_TYPES[field.export_type]) for field in spec.fields]
    for name, spec in TABLES.items()
}
_ENVELOPE_FIELDS = [("message_id", pa.int64()), ("sent_at", pa.timestamp("us"))]
INPUT_FIELDS = {
    **_EXPORT_FIELDS,
    "sales_feed": [
        *_ENVELOPE_FIELDS,
        ("cancelled", pa.bool_()),
        *_EXPORT_FIELDS["sales"],
    ],
    "customer_feed": [*_ENVELOPE_FIELDS, *_EXPORT_FIELDS["customers"]],
    "export_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("dataset", pa.string()),
        ("content", pa.binary()),
    ],
}


def get_sample_dir(name: str) -> str:
    """Return the path of a sample dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_sale(**changes) -> dict:
    return {
        "order_number": 1,
        "line_item": 1,
        "order_date": "1/15/2020",
        "delivery_date": None,
        "customer_key": 1,
        "store_key": 1,
        "product_key": 1,
        "quantity": 1,
        "currency_code": "USD",
    } | changes


def make_product(**changes) -> dict:
    """Build a product priced at one dollar by default, so a sale's revenue equals its quantity."""
    return {
        "product_key": 1,
        "product_name": "Kettle",
        "unit_cost_usd": "$0.40",
        "unit_price_usd": "$1.00",
        "category": "Kitchen",
    } | changes


def make_customer(**changes) -> dict:
    return {"customer_key": 1} | changes


def store(**changes) -> dict:
    defaults = {
        "store_key": 1,
        "country": "North",
        "state": "Hill",
        "square_meters": 10.0,
        "open_date": "1/1/2010",
    }
    return defaults | changes


def make_exchange_rate(
    rate_date: str | None, currency: str | None, exchange: str | None
) -> dict:
    return {
        "rate_date": rate_date,
        "currency": currency,
        "exchange": exchange and Decimal(exchange),
    }


def make_sales_message(
    message_id: int, hour: int, cancelled: bool = False, **changes
) -> dict:
    """Build a sales feed message sent `hour` hours after the start of 2025."""
    return {
        "message_id": message_id,
        "sent_at": at_hour(hour),
        "cancelled": cancelled,
    } | make_sale(**changes)


def at_hour(hour: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=hour)


def make_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), pa.schema(INPUT_FIELDS[name]))


def make_input_df(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the raw schema of the named export or feed."""
    return spark.createDataFrame(make_arrow_table(name, records))


def make_star(
    spark: SparkSession, sales: Iterable[dict], **other_tables: Iterable[dict]
) -> Star:
    """Build a cleaned star schema. Defaults to one product, one store, and no customers or exchange rates."""
    records = {
        "sales": sales,
        "products": [make_product()],
        "stores": [store()],
    } | other_tables
    return Star(
        lambda name: clean(
            make_input_df(spark, name, records.get(name, [])), TABLES[name]
        )
    )


def write_source(source_dir: Path, **inputs: Iterable[dict]) -> str:
    """Write a directory of Parquet exports. Omitted inputs are written as empty tables."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_FIELDS:
        pq.write_table(
            make_arrow_table(name, inputs.get(name, [])),
            source_dir / f"{_file_stem(name)}.parquet",
        )
    return str(source_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(
        rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as `explain` prints it. After an action, it includes adaptive execution changes."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def list_sql_queries(package: str) -> list[str]:
    """List the names of a package's queries that have a plain SQL implementation."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(package).joinpath("sql").iterdir()
    )


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a directory of Parquet exports."""
    with duckdb.connect() as connection:
        for stem in map(_file_stem, INPUT_FIELDS):
            connection.read_parquet(f"{source_dir}/{stem}.parquet").create_view(stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_result(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert _schema_string(actual) == _schema_string(
        expected
    ), f"{_schema_string(actual)} != {_schema_string(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(
        _sorted_arrow_rows(actual), _sorted_arrow_rows(expected), strict=True
    ):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _file_stem(name: str) -> str:
    return f"raw_{name}" if name in TABLES else name


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _sorted_arrow_rows(table: pa.Table) -> list[tuple]:
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    values = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        values,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-10)
    return got == wanted
