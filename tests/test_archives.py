"""Tests for reading and loading zipped trip files."""

from __future__ import annotations

import re
import zipfile
from collections import Counter
from datetime import date, datetime
from urllib.parse import quote_plus

import pyarrow as pa
import pytest

from dockcast.operators.delivered_trips import RawTripStore
from dockcast.plans import ingest
from dockcast.plans.trips_sql import CLEAN_TRIPS
from dockcast.schemas import TRIP_COORDINATES, TRIP_FIELDS, TRIP_TIMES
from dockcast.sources import unzip
from dockcast.sources.archives import Unpacked, read_landed_archives
from dockcast.sources.store import PartitionedTable
from dockcast.sources.tables import read_table
from tests import plain_readers as plain
from tests.support import (
    assert_same_rows,
    make_csv_text,
    make_archive_record,
    add_row_numbers,
    read_rows,
    records,
    run_sql,
    trip,
    write_tables,
    make_zip,
)


def reference_clean_trips(deliveries, data_dir):
    raw_rows = [
        row | {"source_file": d["file_name"]}
        for d in deliveries
        for row in plain.read_typed_archive_rows(d)
    ]
    return run_sql(write_tables(data_dir, trips_raw=raw_rows), CLEAN_TRIPS).to_pylist()


def is_due(file_name, cutoff_month):
    return (
        re.match(r"\d{4}(0[1-9]|1[0-2])", file_name) and file_name[:6] <= cutoff_month
    )


def write_landing_archives(deliveries, landing_dir):
    landing_dir.mkdir(exist_ok=True)
    for d in deliveries:
        name = f"{d['archive_id']}@{d['fetched_at']:%Y%m%dT%H%M%S.%f}@{quote_plus(d['file_name'])}"
        (landing_dir / name).write_bytes(d["content"] or b"")
    return str(landing_dir)


def get_latest_archive_rows(deliveries):
    latest = plain.get_latest_readable_archives(deliveries)
    return [
        row | {"file_name": d["file_name"]}
        for d in latest
        for row in plain.read_typed_archive_rows(d)
    ]


def assert_unreadable_reported(spark, output_dir, deliveries):
    report_df = spark.read.parquet(f"{output_dir}/reports/unreadable_archives").select(
        "archive_id"
    )
    unreadable = [d for d in deliveries if not plain.open_archive(d["content"])]
    assert_same_rows(report_df, [{"archive_id": d["archive_id"]} for d in unreadable])


def test_scan_reads_every_line_and_reports_unreadable_archives(
    spark, data_dir, tmp_path
):
    deliveries = read_rows(data_dir, "trip_archives")
    scanned_df = ingest.zip_csv_scan(spark, data_dir, str(tmp_path))
    assert_same_rows(
        scanned_df,
        [row for d in deliveries for row in plain.read_typed_archive_rows(d)],
    )
    assert_unreadable_reported(spark, tmp_path, deliveries)


def test_audit_counts_members_and_lines_by_category(spark, data_dir):
    count_columns = (
        "csv_members",
        "other_members",
        "blank_lines",
        "short_lines",
        "full_lines",
        "long_lines",
    )
    expected = []
    for d in read_rows(data_dir, "trip_archives"):
        row = {"status": "unreadable", **dict.fromkeys(count_columns)}
        if archive := plain.open_archive(d["content"]):
            members, non_csv_count = archive
            counts = Counter(csv_members=len(members), other_members=non_csv_count)
            for member in members:
                for line in member.lines:
                    field_count_diff = len(line) - len(member.header)
                    category = (
                        "short"
                        if field_count_diff < 0
                        else "long" if field_count_diff else "full"
                    )
                    counts[f"{category if line else 'blank'}_lines"] += 1
            row = {
                "status": "ok" if members else "no_csv",
                **{n: counts[n] for n in count_columns},
            }
        expected.append(
            {"archive_id": d["archive_id"], "file_name": d["file_name"], **row}
        )
    assert_same_rows(ingest.archive_audit(spark, data_dir), expected)


def test_header_validation_reports_missing_and_extra_columns(spark, data_dir):
    expected = [
        {
            "archive_id": d["archive_id"],
            "member_no": member_no,
            "member_name": member.name,
            "missing_columns": sorted(set(TRIP_FIELDS) - set(member.header)),
            "extra_columns": sorted(set(member.header) - set(TRIP_FIELDS)),
            "passed": set(TRIP_FIELDS) <= set(member.header),
        }
        for d in read_rows(data_dir, "trip_archives")
        if (archive := plain.open_archive(d["content"]))
        for member_no, member in enumerate(archive[0], start=1)
    ]
    assert_same_rows(ingest.required_columns(spark, data_dir), expected)


def test_type_conformance_counts_invalid_values(spark, data_dir):
    def is_timestamp(text):
        format_match = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text)
        try:
            return format_match and datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False

    results_by_month_column = {}
    for d in read_rows(data_dir, "trip_archives"):
        for row in plain.read_raw_archive_rows(d):
            for name in (*TRIP_TIMES, *TRIP_COORDINATES):
                results = results_by_month_column.setdefault(
                    (d["file_name"][:6], name), []
                )
                if row[name] is not None:
                    validator = (
                        is_timestamp
                        if name in TRIP_TIMES
                        else plain.DECIMAL_PATTERN.fullmatch
                    )
                    results.append(bool(validator(row[name])))
    expected = [
        {
            "year_month": month,
            "column_name": name,
            "expected_type": "timestamp" if name in TRIP_TIMES else "double",
            "checked": len(results),
            "failed": results.count(False),
            "passed": all(results),
        }
        for (month, name), results in results_by_month_column.items()
    ]
    assert_same_rows(ingest.type_conformance(spark, data_dir), expected)


def test_large_members_decompress_in_bounded_batches_without_data_loss():
    lines = [f"{row_id},é{'x' * 200}" for row_id in range(100_000)]
    content = make_zip({"big.csv": "\r\n".join(["id,text", *lines])})
    batches = list(
        unzip.unpack_batches(
            [pa.record_batch({"id": [1], "content": [content]})], lines=True
        )
    )
    assert len(batches) > 1
    assert max(batch.nbytes for batch in batches) < 2 * unzip.BATCH_BYTES
    blocks = [part for batch in batches for part in batch.to_pylist() if part["lines"]]
    actual = [
        entry
        for part in blocks
        for entry in enumerate(part["lines"], part["first_line_no"])
    ]
    assert actual == list(enumerate(lines, start=2))


def test_checksum_failure_discards_previously_read_lines(spark, tmp_path):
    valid_zip = make_zip(
        {"a.csv": make_csv_text(*map(trip, range(20_000)))}, zipfile.ZIP_STORED
    )
    # Deliberately corrupt one ride ID near the end so that checksum validation fails.
    corrupt_archive = make_archive_record(
        "202401-a.zip", "2024-02-01", content=valid_zip.replace(b"19999", b"19998")
    )
    input_dir = write_tables(
        tmp_path, trip_archives=add_row_numbers([corrupt_archive], "archive_id")
    )
    assert ingest.zip_csv_scan(spark, input_dir).isEmpty()
    assert ingest.required_columns(spark, input_dir).isEmpty()
    assert ingest.archive_audit(spark, input_dir).select(
        "status", "full_lines"
    ).collect() == [("unreadable", None)]


@pytest.mark.parametrize(
    "job",
    [
        ingest.zip_csv_scan,
        ingest.incremental_month_load,
        ingest.redelivered_archive_upsert,
    ],
)
def test_archive_is_decompressed_once_per_job(spark, tmp_path, monkeypatch, job):
    unzip_count = spark.sparkContext.accumulator(0)
    original_parts = unzip._parts
    monkeypatch.setattr(
        unzip, "_parts", lambda *args: unzip_count.add(1) or original_parts(*args)
    )
    archives = add_row_numbers(
        [make_archive_record("202401-a.zip", "2024-02-01", trip())], "archive_id"
    )
    assert job(spark, write_tables(tmp_path, trip_archives=archives)).count() == 1
    assert unzip_count.value == 1


def test_month_filter_prunes_files_before_reading(spark, tmp_path):
    deliveries = [
        make_archive_record(f"{month}-a+ %.zip", "2024-07-01", trip())
        for month in (202401, 202406)
    ]
    archives_df = read_landed_archives(
        spark,
        write_landing_archives(add_row_numbers(deliveries, "archive_id"), tmp_path),
    )
    next(tmp_path.glob("2@*")).unlink()
    due_deliveries = ingest.filter_due_deliveries(
        archives_df, date(2024, 7, 2)
    ).collect()
    assert [(row.file_name, row.content) for row in due_deliveries] == [
        ("202401-a+ %.zip", deliveries[0]["content"])
    ]


def test_monthly_load_writes_due_months_idempotently(spark, data_dir, tmp_path):
    deliveries = read_rows(data_dir, "trip_archives")
    landing_dir = write_landing_archives(deliveries, tmp_path / "landing")
    due_deliveries = [d for d in deliveries if is_due(d["file_name"], "202404")]
    for _ in range(2):
        stored_df = ingest.load_landed_archives(
            spark, landing_dir, f"{tmp_path}/out", date(2024, 6, 15)
        )
        assert_same_rows(
            stored_df,
            reference_clean_trips(
                plain.get_latest_readable_archives(due_deliveries), tmp_path
            ),
        )
        assert_unreadable_reported(spark, tmp_path / "out", due_deliveries)


def test_range_reads_load_trips_and_report_unreadable_archives(
    spark, odd_dir, tmp_path
):
    deliveries = read_rows(odd_dir, "trip_archives")
    deliveries.append(
        make_archive_record("202401-a+ %é.zip", "2024-02-01", trip(), archive_id=900)
    )
    due_deliveries = [d for d in deliveries if is_due(d["file_name"], "202404")]
    landing_dir = write_landing_archives(deliveries, tmp_path / "landing")
    output_dir = tmp_path / "out"
    stored_df = ingest.load_landed_archives(
        spark, landing_dir, str(output_dir), date(2024, 6, 15), whole_bytes=0
    )
    assert_same_rows(
        stored_df,
        reference_clean_trips(
            plain.get_latest_readable_archives(due_deliveries), tmp_path
        ),
    )
    assert_unreadable_reported(spark, output_dir, due_deliveries)


def test_archive_over_two_gigabytes_uses_one_task_per_member(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    with open(tmp_path / "landing/202401-a.zip", "wb") as sparse_file:
        sparse_file.seek(5 * 2**30)
        with zipfile.ZipFile(sparse_file, "w", zipfile.ZIP_DEFLATED) as archive:
            for name in "abc":
                archive.writestr(f"{name}.csv", make_csv_text(trip(name)))
    unpacked = Unpacked.of(
        read_landed_archives(spark, f"{tmp_path}/landing"), str(tmp_path)
    )
    trips_df = unpacked.trip_rows(unpacked.readable()).select("member_no", "ride_id")
    assert sorted(trips_df.collect()) == [(1, "a"), (2, "b"), (3, "c")]
    output_files_df = unpacked.parts.dropna(subset="lines").select(
        "_metadata.file_name"
    )
    assert output_files_df.distinct().count() == 3


def test_storage_error_is_not_treated_as_archive_corruption(tmp_path):
    with pytest.raises(unzip.StorageError):
        list(
            unzip.list_members(
                [pa.record_batch({"uri": [f"file://{tmp_path}/gone.zip"]})]
            )
        )


def test_monthly_load_overwrites_only_affected_partitions_even_when_empty(
    spark, tmp_path
):
    initial_deliveries = [
        make_archive_record(f"{month}-a.zip", "2025-01-02", trip(month))
        for month in ("202410", "202411", "202412")
    ]
    corrections = [
        make_archive_record(
            "202411-a.zip", "2025-01-09", trip("incomplete", member_casual="")
        )
    ]
    for name, deliveries, expected_months in [
        ("a", initial_deliveries, {"202410", "202411"}),
        ("b", corrections, {"202410"}),
    ]:
        landing_dir = write_landing_archives(
            add_row_numbers(deliveries, "archive_id"), tmp_path / name
        )
        stored_df = ingest.load_landed_archives(
            spark, landing_dir, f"{tmp_path}/out", date(2025, 1, 15)
        )
        assert {row["year_month"] for row in records(stored_df)} == expected_months


def test_loads_files_without_metadata_prefix(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/202401-trips.zip").write_bytes(
        make_archive_record("", "2024-02-01", trip())["content"]
    )
    stored_df = ingest.load_landed_archives(spark, f"{tmp_path}/landing")
    assert [(row.year_month, row.ride_id) for row in stored_df.collect()] == [
        ("202401", "r1")
    ]


def test_each_month_is_loaded_by_first_eligible_run(spark, data_dir, tmp_path):
    deliveries = read_rows(data_dir, "trip_archives")
    cutoff_months = ("202311", "202312", "202402", "202402", "202405")
    ledger, loaded_archives = {}, []
    for run_no, (run_date, cutoff_month) in enumerate(
        zip(ingest.SCHEDULED_RUNS, cutoff_months), 1
    ):
        available_archives = plain.get_latest_readable_archives(
            [d for d in deliveries if d["fetched_at"].date() < run_date]
        )
        due_months = {
            d["file_name"][:6]
            for d in available_archives
            if is_due(d["file_name"], cutoff_month)
        }
        for month in due_months - set(ledger):
            files = [d for d in available_archives if d["file_name"][:6] == month]
            loaded_archives += files
            ledger[month] = {
                "year_month": month,
                "run_no": run_no,
                "run_date": run_date,
                "files": len(files),
                "raw_rows": sum(len(plain.read_typed_archive_rows(d)) for d in files),
                "clean_rows": len(reference_clean_trips(files, tmp_path)),
            }
    output_dir = f"{tmp_path}/out"
    assert_same_rows(
        ingest.incremental_month_load(spark, data_dir, output_dir), ledger.values()
    )
    assert_same_rows(
        ingest.clean_trips_table(spark, output_dir).read(),
        reference_clean_trips(loaded_archives, tmp_path),
    )


def test_retry_after_failed_ledger_write_reloads_month_without_duplicates(
    spark, tmp_path, monkeypatch
):
    archives = add_row_numbers(
        [make_archive_record("202401-a.zip", "2024-02-01", trip())], "archive_id"
    )
    job_args = (
        write_tables(tmp_path, trip_archives=archives),
        f"{tmp_path}/out",
        [date(2024, 4, 1)],
    )
    original_replace = PartitionedTable.replace

    def fail_on_ledger_write(table, *args):
        if table.path.endswith("ledger"):
            raise InterruptedError
        original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", fail_on_ledger_write)
        ingest.incremental_month_load(spark, *job_args)
    ledger_df = ingest.incremental_month_load(spark, *job_args)
    assert [row.clean_rows for row in ledger_df.collect()] == [1]


def test_redelivered_archive_replaces_previous_version(spark, data_dir):
    expected = get_latest_archive_rows(read_rows(data_dir, "trip_archives"))
    assert_same_rows(ingest.redelivered_archive_upsert(spark, data_dir), expected)


def test_upsert_handles_replayed_and_out_of_order_batches(spark, odd_dir, tmp_path):
    deliveries_df = read_table(spark, odd_dir, "trip_archives")
    table = RawTripStore(spark, str(tmp_path))
    for batch_filter in (
        "fetched_at >= '2024-05-01'",
        "fetched_at < '2024-05-01'",
        "archive_id IN (1, 7, 8, 10)",
    ):
        table.apply(deliveries_df.filter(batch_filter))
    assert_same_rows(
        table.read(), get_latest_archive_rows(read_rows(odd_dir, "trip_archives"))
    )
