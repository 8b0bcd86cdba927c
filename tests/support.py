"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import MESSAGES, RAW_TICKS, TableSpec

MARKET_OPEN = datetime(2024, 3, 14, 9, 30, tzinfo=UTC)


def time_after_open(
    seconds: float = 0, minutes: float = 0, days: float = 0
) -> datetime:
    """Return a timestamp offset from the market open on 14 March 2024."""
    return MARKET_OPEN + timedelta(days=days, minutes=minutes, seconds=seconds)


def create_arrow_table(ddl: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from row dicts. Missing columns are null, and decimals may be given as strings."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    columns = [
        pa.array(
            [row.get(field.name) for row in rows],
            pa.string() if pa.types.is_decimal(field.type) else field.type,
        )
        for field in schema
    ]
    return pa.table(columns, schema.names).cast(schema)


def create_df(
    spark: SparkSession, spec: TableSpec | str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(spec if isinstance(spec, str) else spec.ddl, rows)
    )


def make_tick_rows(
    prices, symbol: str = "AAA", start: datetime = MARKET_OPEN, volume: int | None = 100
) -> list[dict]:
    """Build one tick per price, spaced one millisecond apart."""
    return [
        {
            "symbol": symbol,
            "event_time": start + timedelta(milliseconds=index),
            "price": price,
            "volume": volume,
        }
        for index, price in enumerate(prices)
    ]


def create_ticks_df(spark: SparkSession, prices, **kwargs) -> DataFrame:
    return create_df(spark, RAW_TICKS, make_tick_rows(prices, **kwargs))


def make_message(
    seq: int,
    event_time: datetime,
    price: float | None,
    symbol: str = "AAA",
    volume: int | None = 100,
) -> dict:
    body = {
        "symbol": symbol,
        "timestamp": event_time.isoformat(),
        "price": price,
        "volume": volume,
        "bid": None,
        "ask": None,
    }
    return {"seq": seq, "arrived_at": event_time, "payload": json.dumps(body).encode()}


def create_messages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, MESSAGES, list(rows)).coalesce(1)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ordered: bool = False,
    abs_tol: float = 1e-10,
) -> None:
    """Assert that columns, types and rows match. Doubles must agree to nine significant digits or within ``abs_tol``."""
    actual, expected = (
        _normalize_timestamps(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    if not ordered:
        actual_rows, expected_rows = sorted(actual_rows, key=_approx_sort_key), sorted(
            expected_rows, key=_approx_sort_key
        )
    assert [
        (left, right)
        for left, right in zip(actual_rows, expected_rows, strict=False)
        if not _values_match(left, right, abs_tol)
    ][:2] == []
    assert len(actual_rows) == len(expected_rows)


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_list(data_type):
            return pa.list_(data_type.value_type)
        return (
            pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sort_key(row) -> list:
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]


def _approx_sort_key(row: tuple) -> list:
    non_floats = [None if isinstance(value, float) else value for value in row]
    return _sort_key(
        [
            *non_floats,
            *(
                float(f"{value:.8g}") if isinstance(value, float) else None
                for value in row
            ),
        ]
    )


def _values_match(left, right, abs_tol: float) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(
            _values_match(*pair, abs_tol) for pair in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=abs_tol) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
