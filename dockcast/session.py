"""Spark session setup and the shared directory for checkpoints and default outputs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_REJECT_CORE_CONFS_SETTING = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A hub station can be a hot key, so split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams keep state for every key, so store it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cap memory: an executor and its Python worker each hold several copies of a text or ZIP batch.
    BATCH_BYTES_SETTING: str(4 * 2**20),
    # Jobs that iterate over batches reuse the same generated code many times.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("dockcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int | bool]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides, leaving ``spark`` unchanged."""
    session = spark.newSession()
    parent_conf = spark.conf.getAll
    # getOrCreate on a running session leaves core configs in it, such as the checkpoint directory.
    session.conf.set(_REJECT_CORE_CONFS_SETTING, False)
    for key, value in parent_conf.items() - session.conf.getAll.items():
        with suppress(AnalysisException):
            session.conf.set(key, value)
    if _REJECT_CORE_CONFS_SETTING not in parent_conf:
        session.conf.unset(_REJECT_CORE_CONFS_SETTING)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory for ``DataFrame.checkpoint``, setting it if necessary.

    On a cluster, ``spark.checkpoint.dir`` must point to a directory all executors can access. Only
    local sessions may omit it; they fall back to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="dockcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
