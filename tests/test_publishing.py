"""Tests that partitions publish atomically, even if interrupted, and changes are logged exactly once."""

from __future__ import annotations

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from types import SimpleNamespace

import pytest

from dockcast.plans import ingest
from dockcast.sources import folders, published
from dockcast.sources.folders import read_text_file, write_text_atomic
from dockcast.sources.published import PublishedTable
from tests.support import assert_same_rows, make_archive_record, add_row_numbers, trip
from tests.test_archives import reference_clean_trips, write_landing_archives

SCHEMA = "part string, value int"
OLD_ROWS = [("a", 1), ("a", 1), ("a", 1), ("a", None), ("b", 2), ("c", 3)]
NEW_ROWS = [("a", 1), ("a", None), ("a", 4), ("c", 3), ("d/:", 5)]
EXPECTED_CHANGES = [("removed", "a", 1)] * 2 + [
    ("added", "a", 4),
    ("removed", "b", 2),
    ("added", "d/:", 5),
]
PARTITION_VALUES = ["a", "b", "c", "d/:"]


def reference_changes(before, after):
    old, new = (Counter(tuple(row.items()) for row in rows) for rows in (before, after))
    differences = {"removed": old - new, "added": new - old}
    return [
        dict(row, change=change_type)
        for change_type, counts in differences.items()
        for row in counts.elements()
    ]


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def read_raw_row_counts(table) -> Counter:
    return counted(table.spark.read.parquet(table.path).select("part", "value"))


def assert_partitions_are_atomic(table):
    visible_rows = list(counted(table.read()).elements())
    for partition in PARTITION_VALUES:
        actual, old, new = (
            Counter(r for r in rows if r[0] == partition)
            for rows in (visible_rows, OLD_ROWS, NEW_ROWS)
        )
        assert actual in (old, new)


@pytest.fixture
def rows_of(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows_of):
    table = PublishedTable(spark, f"{tmp_path}/table", SCHEMA, "part")
    table.revise(rows_of(OLD_ROWS), [], "first")
    return table


def test_reads_during_replace_see_complete_partitions(table, rows_of, monkeypatch):
    original_place_folder = published.place_folder
    monkeypatch.setattr(
        published,
        "place_folder",
        lambda *args: assert_partitions_are_atomic(table)
        or original_place_folder(*args),
    )
    table.replace(rows_of(NEW_ROWS), PARTITION_VALUES)
    assert counted(table.read()) == read_raw_row_counts(table) == Counter(NEW_ROWS)
    assert table.read(["b"]).isEmpty()


def test_revise_preserves_open_snapshot_and_retire_preserves_change_log(table, rows_of):
    snapshot_df = table.read()
    table.revise(rows_of(NEW_ROWS), PARTITION_VALUES, "second")
    assert counted(snapshot_df) == Counter(OLD_ROWS)
    table.retire()
    assert read_raw_row_counts(table) == Counter(NEW_ROWS)
    assert counted(table.changes()) == Counter(
        [("added", *row) for row in OLD_ROWS] + EXPECTED_CHANGES
    )


@pytest.mark.parametrize("renames", [1, 2, 4])
def test_interrupted_revision_is_atomic_per_partition_and_retry_logs_changes_once(
    table, rows_of, monkeypatch, renames
):
    remaining_renames = iter(range(renames))
    original_place_folder = published.place_folder

    def place_folder_or_interrupt(*args):
        if next(remaining_renames, None) is None:
            raise InterruptedError
        return original_place_folder(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(published, "place_folder", place_folder_or_interrupt)
        table.revise(rows_of(NEW_ROWS), PARTITION_VALUES, "second")
    assert_partitions_are_atomic(table)
    table.revise(rows_of(NEW_ROWS), PARTITION_VALUES, "second")
    assert counted(table.read()) == Counter(NEW_ROWS)
    assert counted(table.changes("second")) == Counter(EXPECTED_CHANGES)


def test_unchanged_partitions_are_skipped_and_change_log_replay_matches_table(
    table, rows_of
):
    assert table.revise(rows_of(NEW_ROWS), PARTITION_VALUES, "second") == [
        "a",
        "b",
        "d/:",
    ]
    assert table.revise(rows_of(NEW_ROWS), PARTITION_VALUES, "third") == []
    assert table.superseded() == [
        f"{table.path}/part={partition}/v1" for partition in "ab"
    ]
    changes_df = table.changes()
    added_df, removed_df = (
        changes_df.filter(changes_df.change == change_type).drop("change")
        for change_type in ("added", "removed")
    )
    assert counted(added_df) - counted(removed_df) == Counter(NEW_ROWS)
    assert table.changes("third").isEmpty()


def test_atomic_write_never_exposes_empty_or_partial_file(spark, tmp_path):
    path = f"{tmp_path}/note"
    texts = ["old" * 9_000, "new" * 9_000]
    done = threading.Event()
    write_text_atomic(spark, path, texts[0])

    def read_until_done() -> set[str]:
        return {read_text_file(spark, path) for _ in iter(done.is_set, True)}

    with ThreadPoolExecutor() as pool:
        reader_future = pool.submit(read_until_done)
        try:
            for text in texts * 40:
                write_text_atomic(spark, path, text)
        finally:
            done.set()
    assert reader_future.result() == set(texts) and [
        file.name for file in tmp_path.iterdir()
    ] == ["note"]


def test_atomic_write_overwrites_file_when_filesystem_rename_fails(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/note"
    write_text_atomic(spark, path, "old")
    fs, hadoop_path = folders._locate_note(spark, path)
    delegated_methods = {
        name: getattr(fs, name) for name in ("create", "getUri", "getConf")
    }
    failing_rename_fs = SimpleNamespace(rename=lambda *_: False, **delegated_methods)
    with monkeypatch.context() as patch:
        patch.setattr(
            folders, "_locate_note", lambda *_: (failing_rename_fs, hadoop_path)
        )
        write_text_atomic(spark, path, "new")
    assert read_text_file(spark, path) == "new"


def test_corrected_archives_republish_only_changed_months(spark, tmp_path, monkeypatch):
    initial_archives = [
        make_archive_record("202401-a.zip", "2024-02-01", trip("kept"), trip("moved")),
        make_archive_record("202402-a.zip", "2024-03-01", trip("sent twice")),
        make_archive_record("202403-a.zip", "2024-04-01", trip("withdrawn")),
    ]
    reformatted_trip = trip("kept", started_at="2024-01-10 08:10:00.000")
    later_archives = [
        make_archive_record(
            "202401-a.zip",
            "2024-05-01",
            reformatted_trip,
            trip("moved", end_station_name="quay"),
        ),
        initial_archives[1],
        make_archive_record("202403-a.zip", "2024-05-01"),
        make_archive_record("202404-a.zip", "2024-05-01", trip("new")),
        make_archive_record("202404-a.zip", "2024-05-02", content=b""),
        make_archive_record("202405-a.zip", "2024-06-01", trip("held back")),
    ]
    archives = add_row_numbers(initial_archives + later_archives, "archive_id")
    store_dir = f"{tmp_path}/store"
    job_args = (
        spark,
        write_landing_archives(archives[:3], tmp_path / "landing"),
        store_dir,
        date(2024, 6, 15),
    )
    before = reference_clean_trips(archives[:3], tmp_path)
    after = reference_clean_trips(archives[3:7], tmp_path)
    assert_same_rows(ingest.republish_months(*job_args), reference_changes([], before))
    write_landing_archives(archives, tmp_path / "landing")
    assert len(expected := reference_changes(before, after)) == 4
    assert_same_rows(ingest.republish_months(*job_args), expected)

    monkeypatch.delattr(ingest.archives, "Unpacked")
    assert_same_rows(ingest.republish_months(*job_args, retire=True), expected)
    assert spark.read.parquet(f"{store_dir}/clean_trips").count() == len(after)
    trips_table = ingest.clean_trips_table(spark, store_dir)
    assert_same_rows(trips_table.read(), after)
    latest_versions = {
        month: max(versions) for month, versions in trips_table.versions().items()
    }
    assert latest_versions == {"202401": 2, "202402": 1, "202403": 2, "202404": 1}
    assert (
        spark.read.parquet(f"{store_dir}/reports/unreadable_archives")
        .first()
        .archive_id
        == 8
    )
