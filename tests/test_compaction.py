"""Tests that compaction bounds file counts in streaming sinks and loses no data if interrupted."""

from __future__ import annotations

import pytest

from dockcast.sources import folders
from dockcast.sources.append_log import AppendLog
from dockcast.sources.store import UpsertTable

SCHEMA = "part string, value bigint"


def make_batch(spark, value: int, *partitions: str):
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode(split('{' '.join(partitions)}', ' ')) AS part",
        f"{value} + id AS value",
    )


def count_parquet_files(directory) -> int:
    return len(list(directory.rglob("*.parquet")))


def spans(log: AppendLog) -> dict[str, list[tuple[int, int]]]:
    return {
        partition: [segment[:2] for segment in segments]
        for partition, segments in log.pieces().items()
    }


def test_append_log_compaction_bounds_file_count(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), SCHEMA, "part", fan_in=8)
    file_counts = []
    for batch_id in range(100):
        log.append(make_batch(spark, batch_id, f"period{batch_id // 40}"), batch_id)
        file_counts.append(count_parquet_files(tmp_path))
    assert max(file_counts) <= 2 * 8 + 5
    assert spans(log)["period0"] == [(0, 39)] and spans(log)["period1"] == [(40, 79)]
    assert sorted(log.read().collect()) == [(f"period{n // 40}", n) for n in range(100)]


def test_upsert_table_compaction_bounds_file_count(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["part"], fan_in=5)
    file_counts = []
    for batch_id in range(100):
        table.upsert(make_batch(spark, batch_id, str(batch_id % 7)), batch_id)
        file_counts.append(count_parquet_files(tmp_path))
    assert max(file_counts) <= 16
    assert sorted(row.value for row in table.read().collect()) == list(range(93, 100))


def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    log, resumed_log = (
        AppendLog(spark, str(tmp_path), SCHEMA, "part", fan_in=2) for _ in range(2)
    )
    for batch_id in (0, 1, 1):
        log.append(make_batch(spark, batch_id, "a", "b"), batch_id)
    snapshot_df = log.read()
    original_place_folder = folders.place_folder

    def fail_on_second_partition(session, source_path, target_path):
        if "part=b" in target_path:
            raise InterruptedError
        return original_place_folder(session, source_path, target_path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "place_folder", fail_on_second_partition)
        log.append(make_batch(spark, 2, "a", "b"), 2)
    assert spans(resumed_log) == {"a": [(0, 1)], "b": [(0, 0), (1, 1)]}
    for batch_id in range(2, 7):
        resumed_log.append(make_batch(spark, batch_id, "a", "b"), batch_id)
    assert sorted(resumed_log.read().collect()) == [
        (partition, n) for partition in "ab" for n in range(7)
    ]

    # The resumed run lists the first run's files as superseded but must not delete them.
    assert snapshot_df.count() == 4
    assert f"{tmp_path}/part=a/batches=0_1" in resumed_log.superseded()
    assert not (tmp_path / "part=a/batches=2_2").exists()


def test_compaction_skips_large_segments(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), SCHEMA, "part", fan_in=3, small_bytes=10_000)
    log.append(spark.range(5_000).selectExpr("'a' AS part", "xxhash64(id) AS value"), 0)
    for batch_id in (1, 2, 3):
        log.append(make_batch(spark, batch_id, "a"), batch_id)
    assert spans(log) == {"a": [(0, 0), (1, 2), (3, 3)]}


def test_snapshot_remains_readable_after_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["part"], fan_in=2)
    table.upsert(make_batch(spark, 0, "a"), 0)
    snapshot_df = table.read()
    for _ in range(3):
        table.upsert(make_batch(spark, 1, "a"), 1)
    assert (snapshot_df.collect(), table.read().collect()) == ([("a", 0)], [("a", 1)])
    assert table.superseded() == [f"{tmp_path}/1"]
