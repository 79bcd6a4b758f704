"""Tests that per-step Spark config overrides do not leak into the caller's session."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dockcast.frames import SHUFFLE_CLEANUP_SETTING, rebind_to_session, scratch_tables
from dockcast.session import clone_session
from dockcast.sources.csv_records import CsvRecords
from tests.support import configured

PARTITIONS = "spark.sql.shuffle.partitions"
ADAPTIVE = "spark.sql.adaptive.enabled"


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in disk_manager.localDirs()
        for file in Path(local_dir.getPath()).glob("*/shuffle_*")
    }


def test_cloned_session_inherits_config_and_applies_overrides(spark):
    with configured(spark, {ADAPTIVE: "false"}):
        original_conf = spark.conf.getAll
        cloned_session = clone_session(spark, {PARTITIONS: 3})
        assert spark.conf.getAll == original_conf
    assert cloned_session.conf.getAll == original_conf | {PARTITIONS: "3"}
    counts_df = rebind_to_session(
        cloned_session,
        spark.range(50).selectExpr("id % 5 AS key").groupBy("key").count(),
    )
    assert counts_df.rdd.getNumPartitions() == 3
    assert sorted(counts_df.collect()) == [(key, 10) for key in range(5)]


def test_csv_scan_works_in_reused_session_with_application_config(spark, tmp_path):
    # Mimic how getOrCreate applies builder options to an existing session.
    options = {"spark.executor.memory": "3g", "fs.example.region": "north"}
    reused_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), options
    )
    assert clone_session(reused_session, {}).conf.get("fs.example.region") == "north"
    (tmp_path / "rides.csv").write_text('name\n"two\nlines"\n')
    records = CsvRecords.scan(reused_session, str(tmp_path)).records.collect()
    assert {row.record for row in records} == {"name", '"two\nlines"'}


@pytest.mark.parametrize("release", [False, True])
def test_shuffle_files_are_released_only_on_request(spark, release):
    files_before = list_shuffle_files(spark)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with scratch_tables(spark, release_shuffles=release) as materialize:
        materialized_df = materialize(spark.range(100).repartition(4))
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
        assert sorted(row.id for row in materialized_df.collect()) == list(range(100))
        assert (list_shuffle_files(spark) <= files_before) == release
