"""Tests that multiline CSV files parse to the same rows regardless of input split boundaries."""

from __future__ import annotations

import csv
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql.functions import spark_partition_id

from dockcast.plans import demand
from dockcast.sources import csv_records
from dockcast.sources.csv_files import CsvHeaderReader, write_csv
from dockcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    configured,
    add_row_numbers,
    make_ride,
    write_tables,
)


def reference_parse_csv(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text + "\n", newline="")))


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(st.text('a,""', max_size=5), st.integers(0, 3)),
        min_size=1,
        max_size=9,
    )
)
def test_records_match_sequential_reader_for_any_splits_and_batches(
    lines_with_boundaries,
):
    batches, split_start = [], 0
    for line_no, (line, boundary_type) in enumerate(lines_with_boundaries):
        split_start = line_no if boundary_type == 0 else split_start
        if boundary_type < 2 or not batches:
            batches.append([])
        batches[-1].append(
            {"file": 1, "start": split_start, "path": "", "line": line.encode()}
        )
    batches = list(map(pa.RecordBatch.from_pylist, batches))
    splits = [Row(**batch.to_pylist()[0]) for batch in csv_records._summaries(batches)]
    records, previous_start = [], None
    for batch in csv_records._iter_record_fragments(
        batches, csv_records._find_record_start_splits(splits)
    ):
        for fragment in batch.to_pylist():
            if fragment["begun"] is None or fragment["begun"] != previous_start:
                records.append([])
            records[-1].append(fragment["record"].decode())
            previous_start = fragment["begun"]
    expected = reference_parse_csv("\n".join(line for line, _ in lines_with_boundaries))
    assert [reference_parse_csv("\n".join(fragments)) for fragments in records] == [
        [row] for row in expected
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_file_is_read_in_parallel_after_partition_size_changes(
    spark, tmp_path, line_end
):
    rng = random.Random(7)
    tokens = ['"', ",", "\n", "\r\n", "é🚲", " ", "1,x\n2,y"]
    rows = [
        (str(n), "x" + "".join(rng.choices(tokens, k=8)), "z") for n in range(1_500)
    ]
    rows[700] = ("700", "a value, longer than a split\n" * 300, "z")
    with open(tmp_path / "rides.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "text", "ex\ntra"), *rows]
        )
    raw_df = CsvHeaderReader.scan(
        spark, str(tmp_path), ["text", "id"], split_bytes=2_001
    ).texts
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "777"}):
        actual = raw_df.select("id", "text", spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in rows)
    assert len({row[2] for row in actual}) > 20


def test_malformed_input_is_reported_without_failing_load(spark, tmp_path, caplog):
    # Deliberately malformed for the test.
    files = {
        "a.csv": 'id,name,size,share\n1,5" rack,3.0,1d\n\n2,"NA",2.5,Infinity\n3, x ,+7,-.5e1,more',
        "b.csv": f"share,id,other\r\nNaN,4,x\r\nshare,id,other\r\n1e2,{10**20}\r\n0.1\r\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text, newline="")
    schema = "id bigint, name string, size int, share double"
    loaded_df = demand.load_trainer_csv(spark, f"{tmp_path}/in", str(tmp_path), schema)
    assert sorted(loaded_df.collect(), key=str) == [
        (1, '5" rack', 3, None, ["share"]),
        (2, None, None, None, ["share", "size"]),
        (3, " x ", 7, -5.0, []),
        (4, None, None, None, []),
        (None, None, None, 0.1, []),
        (None, None, None, 100.0, ["id"]),
    ]
    report_df = spark.read.parquet(f"{tmp_path}/reports/files_with_absent_columns")
    ((path, missing_columns),) = report_df.collect()
    assert path.endswith("b.csv") and missing_columns == ["name", "size"]
    assert spark.read.parquet(f"{tmp_path}/reports/overlong_records").first().id == "3"
    assert "files with absent columns: 1" in caplog.text


def test_training_rides_round_trip_through_csv(spark, tmp_path):
    rides = add_row_numbers(
        [
            make_ride(start_station_name=' Mill\n"Lane", '),
            make_ride(None, condition=None),
        ]
    )
    rides_df = read_table(
        spark, write_tables(tmp_path, training_input=rides), "training_input"
    )
    write_csv(rides_df.select(rides_df.columns[::-1]), f"{tmp_path}/in")
    demand.load_trainer_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(demand.read_trainer_rides(spark, f"{tmp_path}/out"), rides)
