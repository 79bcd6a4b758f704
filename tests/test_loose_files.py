"""Tests that standalone trip CSVs, in a folder or a table, are parsed using each file's header."""

from __future__ import annotations

import csv
import io

from pyspark.sql.functions import spark_partition_id

from dockcast.plans import trips
from dockcast.schemas import TRIP_COORDINATES, TRIP_FIELDS
from tests.plain_readers import DECIMAL_PATTERN, NULL_MARKERS
from tests.support import (
    assert_same_rows,
    configured,
    make_csv_text,
    add_row_numbers,
    read_rows,
    trip,
    write_tables,
)


def reference_rows(content: str | None) -> dict[int, dict]:
    header, *lines = csv.reader(io.StringIO((content or "\n").replace("\ufeff", "")))
    rows = {}
    for line_no, fields in enumerate(lines, start=2):
        if 0 < len(fields) <= len(header) and fields != header:
            record = {
                name: value
                for name, value in zip(header, fields)
                if value not in NULL_MARKERS
            }
            for name in TRIP_COORDINATES:
                record[name] = (
                    float(record[name])
                    if DECIMAL_PATTERN.fullmatch(record.get(name, ""))
                    else None
                )
            rows[line_no] = {name: record.get(name) for name in TRIP_FIELDS}
    return rows


def make_csv_with_columns(names: list[str], *rows: dict) -> str:
    lines = [names, *(map(row.get, names) for row in rows)]
    return "\n".join(",".join(map(str, line)) for line in lines)


def make_ragged_files() -> list[dict]:
    header, line = make_csv_text(trip()).splitlines()
    bom_header = f"\ufeff{header}"
    contents = [
        "\r\n".join([bom_header, line, "", f"{line},", '"a,""b",NA', bom_header, line]),
        make_csv_with_columns(
            list(TRIP_FIELDS)[::-1], trip(), trip(start_lat="1d", end_lat="Infinity")
        ),
        make_csv_with_columns(
            ["bike_id", *TRIP_FIELDS], *(trip(n, bike_id=n) for n in range(9000))
        ),
        make_csv_with_columns(list(TRIP_FIELDS)[2:], trip()),
        header,
        "",
    ]
    return [
        {"file_name": f"202401-{n}.csv", "content": text}
        for n, text in enumerate(contents)
    ]


def assert_scan_matches_reference(spark, input_dir):
    expected = [
        {
            "file_id": file["file_id"],
            "file_name": file["file_name"],
            "line_no": line_no,
            **row,
        }
        for file in read_rows(input_dir, "trip_files")
        for line_no, row in reference_rows(file["content"]).items()
    ]
    assert_same_rows(trips.csv_scan_tolerant(spark, input_dir), expected)


def test_tolerant_scan_matches_python_csv_reader(spark, sample_dir, empty_dir):
    assert_scan_matches_reference(spark, sample_dir)
    assert_scan_matches_reference(spark, empty_dir)


def test_scan_handles_reordered_extra_and_missing_columns(
    spark, tmp_path, many_partitions
):
    input_dir = write_tables(
        tmp_path, trip_files=add_row_numbers(make_ragged_files(), "file_id")
    )
    assert_scan_matches_reference(spark, input_dir)
    large_file_df = trips.csv_scan_tolerant(spark, input_dir).filter("file_id = 3")
    assert large_file_df.select(spark_partition_id()).distinct().count() > 1


def test_folder_scan_applies_each_file_header_across_splits(spark, tmp_path):
    expected = []
    for file in make_ragged_files():
        (tmp_path / file["file_name"]).write_bytes(file["content"].encode())
        rows = reference_rows(file["content"]).values()
        expected += [row | {"source_file": file["file_name"]} for row in rows]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        assert_same_rows(trips.scan_ragged_trips(spark, str(tmp_path)), expected)
