"""File system helpers built on the Hadoop API so that any URI Spark supports works.

Output that must appear atomically is written to a temporary path and then renamed. Renames are
atomic on HDFS, POSIX file systems and object stores with a hierarchical namespace.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dockcast.session import resolve_output_dir


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _locate_note(spark: SparkSession, path: str):
    """Like ``_get_filesystem_and_path``, but bypass Hadoop's checksum sidecar for local files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    is_local = fs.getUri().getScheme() == "file"
    return fs.getRawFileSystem() if is_local else fs, hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist and return its path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without passing the list through Python."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    dataset = spark._jsparkSession.createDataset(uris, encoder)
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    fs, hadoop_path = _locate_note(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Readers never see a partial write, even after a crash."""
    fs, hadoop_path = _locate_note(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/.note-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        # On HDFS, only FileContext can rename over an existing file.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(temp_path, hadoop_path, options)


def place_folder(spark: SparkSession, written: str, target: str) -> bool:
    """Atomically rename a fully written folder to ``target``. Return False if ``target`` exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, target)
    if fs.exists(hadoop_path):
        return False
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, written)[1], hadoop_path):
        raise OSError(f"Could not rename {written} to {target}")
    return True


@contextmanager
def scratch_folder(spark: SparkSession, inside: str | None = None) -> Iterator[str]:
    """Yield a unique temporary folder accessible to all executors, and delete it on exit.

    If created ``inside`` a table's folder, it shares that file system and is hidden from readers.
    """
    folder = (
        f"{inside}/_aside-{uuid.uuid4().hex}" if inside else resolve_output_dir(spark)
    )
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


class ManagedFolders:
    """Tracks the folders committed by a running job so that it only ever deletes its own."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._placed: set[str] = set()
        self._retired: set[str] = set()

    def place(self, written: str, target: str) -> None:
        """Commit a folder with ``place_folder`` and track it if ``target`` is new."""
        if place_folder(self._spark, written, target):
            self._placed.add(target)

    def retire(self, folders: Collection[str]) -> None:
        """Mark folders as superseded. Defer deletion to the next call so readers can finish."""
        for folder in self._retired.difference(folders):
            fs, hadoop_path = _get_filesystem_and_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._placed.discard(folder)
        self._retired = self._placed.intersection(folders)
