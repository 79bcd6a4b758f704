"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import io
import json
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dockcast.schemas import FORM_FIELDS, TABLES, TRIP_FIELDS

Record = dict[str, Any]

TOLERANCE = 1e-9

_ARROW_SCALAR_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_type(name: str, dtype: str) -> pa.DataType:
    if name == "form":
        return pa.struct(
            {
                field: _ARROW_SCALAR_TYPES[field_type]
                for field, field_type in FORM_FIELDS.items()
            }
        )
    if name == "features":
        return pa.list_(pa.string())
    if dtype.startswith("array<struct<"):
        fields = (
            part.split(":")
            for part in dtype.removeprefix("array<struct<")[:-2].split(",")
        )
        return pa.list_(
            pa.struct(
                {field: _ARROW_SCALAR_TYPES[field_type] for field, field_type in fields}
            )
        )
    return _ARROW_SCALAR_TYPES[dtype]


def write_rows(path: Path, table: str, rows: Sequence[Record]) -> None:
    """Write rows to a Parquet file using the table's schema. Missing fields are null."""
    schema = pa.schema(
        {name: _to_arrow_type(name, dtype) for name, dtype in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Sequence[Record]) -> str:
    """Write every input table to ``data_dir``. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[Record]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the DuckDB query's schema and rows, ignoring row order."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(run_sql(data_dir, sql))
    assert actual.schema == expected.schema
    if not all(map(_columns_match, actual.columns, expected.columns)):
        assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = [
        f'"{field.name}"' for field in table.schema if field.type != pa.float64()
    ]
    float_keys = [
        f'round("{field.name}", 6)'
        for field in table.schema
        if field.type == pa.float64()
    ]
    with duckdb.connect() as conn:
        return (
            conn.from_arrow(table)
            .order(", ".join(exact_keys + float_keys))
            .to_arrow_table()
        )


def _columns_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> bool:
    if actual.type != pa.float64():
        return actual.equals(expected)
    return actual.is_null().equals(expected.is_null()) and np.allclose(
        actual, expected, rtol=TOLERANCE, atol=TOLERANCE, equal_nan=True
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Record],
    expected: DataFrame | Iterable[Record],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that rows match in any order, using an absolute or relative tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"\n{row}\ninstead of\n{expected_row}"


def _sort_key(row: Record) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [value for value in values if not isinstance(value, float)]
    float_values = [
        value if value == value else math.inf
        for value in values
        if isinstance(value, float)
    ]
    return repr(exact_values), [round(value, 6) for value in float_values]


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[k], right[k], tolerance) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def add_row_numbers(rows: Iterable[Record], column: str = "line_no") -> list[Record]:
    return [{**row, column: row_no} for row_no, row in enumerate(rows, start=1)]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def trip(ride_id: str | None = "r1", **changes: Any) -> Record:
    """Build a raw trip record, defaulting to a valid ten-minute trip."""
    return {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": "2024-01-10 08:10:00",
        "ended_at": "2024-01-10 08:20:00",
        "start_station_name": "Mill Lane",
        "start_station_id": "007",
        "end_station_name": "Quay",
        "end_station_id": "Q1",
        "start_lat": 44.6,
        "start_lng": -96.3,
        "end_lat": 44.61,
        "end_lng": -96.31,
        "member_casual": "member",
        "source_file": "202401-tripdata.csv",
    } | changes


def make_ride(started_at: str | None = "2023-02-01 08:10", **changes: Any) -> Record:
    """Build a ``training_input`` record without ``line_no``."""
    return {
        "dataset": "training",
        "started_at": started_at and at(started_at),
        "start_station_name": "Mill Lane",
        "start_station_id": "007",
        "month": 2,
        "hour": 8,
        "day_name": "Wednesday",
        "duration": 10.0,
        "distance_km": 1.5,
        "temperature_f": 30.0,
        "humidity": 60.0,
        "wind_speed": 5.0,
        "precip": 0.0,
        "condition": "Clear",
        "bike_undocked": 1,
        "member_casual": "member",
        "rideable_type": "classic_bike",
    } | changes


def make_weather_report(date_str: str, time_str: str | None, **changes: Any) -> Record:
    """Build an unparsed ``weather_raw`` record without ``line_no``."""
    return {
        "site_id": "WS01",
        "obs_date": date_str,
        "obs_time": time_str,
        "temperature": "31 °F",
        "dew_point": "-3 °F",
        "humidity": "65 %",
        "wind": "NW",
        "wind_speed": "12 mph",
        "wind_gust": "0 mph",
        "pressure": "29.92 in",
        "precip": "0.1 in",
        "condition": "Fog",
    } | changes


def make_fetch(
    feed: str, stations: Any, snapshot: str = "2024-05-01 10:00", **changes: Any
) -> Record:
    """Build a fetch record for the ``information`` or ``status`` feed, without ``fetch_id``."""
    return {
        "system_id": "north",
        "snapshot_ts": at(snapshot),
        "feed": f"station_{feed}",
        "received_at": at(snapshot),
        "http_status": 200,
        "body": json.dumps({"ttl": 60, "data": {"stations": stations}}),
    } | changes


def make_csv_text(*trips: Record) -> str:
    lines = [
        ",".join(TRIP_FIELDS),
        *(",".join(str(t[name]) for name in TRIP_FIELDS) for t in trips),
    ]
    return "\n".join(lines) + "\n"


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_archive_record(
    file_name: str, fetched_at: str, *trips: Record, **changes: Any
) -> Record:
    """Build a ``trip_archives`` record with one CSV member, without ``archive_id``."""
    content = make_zip({"trips.csv": make_csv_text(*trips)})
    return {
        "file_name": file_name,
        "fetched_at": at(fetched_at),
        "content": content,
    } | changes
