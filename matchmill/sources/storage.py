"""Shared cluster storage: working folders, reliable checkpoints and file system operations."""

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="matchmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/matchmill/{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    path = resolve_output_folder(spark, None)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, using a reliable checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like ``materialize``, but write a Parquet table so that Spark plans joins with its actual size.

    Iterative jobs need this. A checkpoint keeps its plan's size estimate, which the joins in each iteration
    multiply until query planning hangs.
    """
    path = resolve_output_folder(df.sparkSession, path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class DataFile(NamedTuple):
    path: str
    modified: int
    size: int


class Folder:
    """A folder on any Hadoop-compatible file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def describe(self, path: str) -> DataFile:
        """Return the path, modification time (epoch milliseconds) and size of a file on this file system."""
        status = self._files.getFileStatus(self._path_type(path))
        return DataFile(path, status.getModificationTime(), status.getLen())

    def data_files(self) -> list[DataFile]:
        """List the Spark part files directly in this folder, ordered by task number."""
        names = sorted(
            self.matching("part-*"), key=lambda name: int(name.split("-")[1])
        )
        return [self.describe(f"{self._root.toString()}/{name}") for name in names]

    def stamp_in_order(self, after_ms: int) -> None:
        """Set the data files' modification times one second apart, all later than both now and ``after_ms``."""
        start_ms = max(after_ms, time.time_ns() // 10**6)
        for index, file in enumerate(self.data_files(), 1):
            self._files.setTimes(
                self._path_type(file.path), start_ms + 1000 * index, -1
            )

    def contains(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._root, name))

    def matching(self, pattern: str) -> list[str]:
        """Return the names of the files and folders under this folder that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path_type(self._root, pattern))
        ]

    def numbered(self, prefix: str) -> list[int]:
        """Return the numbers of the entries named ``<prefix>=<number>``, in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in self.matching(f"{prefix}=*")
        )

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or subfolder to its final name, making it visible to readers atomically."""
        source = self._path_type(self._root, old_name)
        target = self._path_type(self._root, new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(
                f"could not rename {source.toString()} to {target.toString()}"
            )
