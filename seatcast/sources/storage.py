"""Helpers for table writes, manifests and scratch directories on Hadoop-compatible file systems."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS = "_SUCCESS"
MANIFEST = "_manifest.json"
# Entries created by a Spark write: data files, partition directories, markers and staging files.
OUTPUT_ENTRY = re.compile(r"part-.*|\w+=.*|_.*|\.spark-staging-.*|\..*\.crc")
# Always overwrite all partitions and write a _SUCCESS marker, regardless of cluster defaults.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# By default, Parquet buffers 100 rows before checking the page size.
LARGE_ROWS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class IncompleteOutputError(RuntimeError):
    """Raised when an output is missing or only partially written."""


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


class ManagedFolders:
    """Tracks the state directories an iterative job creates and restricts deletion to them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: set[str] = set()

    def claim(self, folder: str) -> str:
        """Register a directory as managed before it is written, unless it already exists."""
        if not exists(self.spark, folder):
            self._made.add(folder)
        return folder

    def write(
        self, rows: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Write rows of any size as Parquet to a new scratch directory and return its path."""
        folder = self.claim(new_scratch_dir(self.spark, label))
        rows.write.options(**LARGE_ROWS).partitionBy(*partition_by).parquet(folder)
        return folder

    def append(
        self, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table created by ``write``."""
        rows.write.mode("append").options(**LARGE_ROWS).partitionBy(
            *partition_by
        ).parquet(folder)

    def remove_partition(self, folder: str, partition: str) -> None:
        """Delete a partition if its table directory is managed by this instance."""
        if folder in self._made:
            fs, path = _get_filesystem_and_path(self.spark, f"{folder}/{partition}")
            fs.delete(path, True)

    def keep_only(self, retained_dirs: Collection[str]) -> None:
        """Delete every managed directory that is not in ``retained_dirs``."""
        for folder in self._made.difference(retained_dirs):
            fs, path = _get_filesystem_and_path(self.spark, folder)
            fs.delete(path, True)
            self._made.remove(folder)


def get_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites any complete or partial Spark output in ``folder``.

    Raise ``FileExistsError`` for any other non-empty location, so an incorrect path cannot destroy
    unrelated data.
    """
    fs, path = _get_filesystem_and_path(rows.sparkSession, folder)
    if fs.exists(path) and not is_complete(rows.sparkSession, folder):
        for entry in fs.listStatus(path):
            if not OUTPUT_ENTRY.fullmatch(name := entry.getPath().getName()):
                raise FileExistsError(
                    f"{folder} holds {name}, which is no earlier output"
                )
    return rows.write.mode("overwrite").options(**WRITE_OPTIONS)


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = 0,
) -> DataFrame:
    """Write rows as Parquet, overwriting any previous output, and read the table back."""
    writer = get_overwrite_writer(rows, folder).partitionBy(*partition_by)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(folder)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return written_df.select(*rows.columns) if partition_by else written_df


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS}")


def materialize_once(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> bool:
    """Write ``build()`` unless ``folder`` has a complete table. Return whether it was written.

    An empty or partially written directory is overwritten. If the table is complete, ``build`` is
    never called, so its sources no longer need to exist.
    """
    if is_complete(spark, folder):
        return False
    write_table(build(), folder)
    return True


def write_manifest(spark: SparkSession, folder: str, content: dict) -> None:
    """Write a directory's manifest. It is written after the data and acts as a commit marker."""
    write_text(spark, f"{folder}/{MANIFEST}", json.dumps(content, indent=1))


def find_manifest(spark: SparkSession, folder: str) -> dict | None:
    """Return a directory's manifest, or None if it is missing or truncated."""
    fs, path = _get_filesystem_and_path(spark, f"{folder}/{MANIFEST}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """Return a directory's manifest. Raise ``IncompleteOutputError`` if missing or truncated."""
    manifest = find_manifest(spark, folder)
    if manifest is None:
        raise IncompleteOutputError(
            f"{folder} is missing or was not written completely"
        )
    return manifest


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, path = _get_filesystem_and_path(spark, file)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="seatcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")
