"""Parquet sinks that are idempotent across job reruns and micro-batch retries."""

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from matchmill.session import session_defaults
from matchmill.sources.storage import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep a DataFrame cached while several outputs are written from it."""
    if rows.is_cached:
        yield rows
        return
    # Without this setting, even a small input would be cached with the full number of shuffle partitions.
    with session_defaults(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _create_overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str], overwrite_mode: str = "static"
) -> DataFrameWriter:
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(*partition_by)
    )


def rebalance(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that a small partition is written as one file and a large one is split across tasks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and return the written rows."""
    _create_overwrite_writer(rows, partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


def distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as dates or hash buckets, for scan pruning."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def filter_by_values(
    rows: DataFrame, column: str, values: Collection[object]
) -> DataFrame:
    """Return the rows where ``column`` is in ``values``. A ``None`` value matches nulls."""
    condition = col(column).isin([value for value in values if value is not None])
    return rows.filter(
        condition | col(column).isNull() if None in values else condition
    )


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in ``other``, comparing the join keys with null-safe equality."""
    other_keys = other.selectExpr(*(f"{key} AS known_{key}" for key in keys))
    return rows.join(
        other_keys,
        expr(" AND ".join(f"{key} <=> known_{key}" for key in keys)),
        "left_anti",
    )


class ParquetFolder:
    """A Parquet folder with a declared schema. A missing folder reads as empty; an unreadable one raises an error."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        return self._scan(".")

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the stream to this folder with exactly-once semantics."""
        return (
            stream.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", self.path)
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rebalance(rows.selectExpr(*self.schema.names), self.partition_by)

    def _scan(self, *subfolders: str, **options: str) -> DataFrame:
        """Read the given subfolders, skipping any that do not exist."""
        paths = [
            f"{self.path}/{subfolder}"
            for subfolder in subfolders
            if self.folder.contains(subfolder)
        ]
        if not paths:
            columns = (
                f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            )
            return self.spark.range(0).filter("false").selectExpr(*columns)
        return (
            self.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*paths)
            .selectExpr(*self.schema.names)
        )


class BatchStore(ParquetFolder):
    """An append-only folder with one ``batch_id=N`` subfolder per batch.

    Each batch is written to a hidden staging folder and committed atomically by renaming it.
    A committed batch is never rewritten. Only the latest batch can be retried.
    """

    def has_batch(self, batch_id: int) -> bool:
        return self.folder.contains(f"batch_id={batch_id}")

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there is none."""
        return max(self.folder.numbered("batch_id"), default=-1)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id + 1):
            raise RuntimeError(
                f"{self.path} is ahead of batch {batch_id}; it belongs to another checkpoint"
            )
        if self.has_batch(batch_id):
            return
        staging_folder = f"_pending-{uuid.uuid4().hex}"
        _create_overwrite_writer(self._laid_out(rows), self.partition_by).parquet(
            f"{self.path}/{staging_folder}"
        )
        self._finish(staging_folder, batch_id)

    def _finish(self, staging_folder: str, batch_id: int) -> None:
        self.folder.rename(staging_folder, f"batch_id={batch_id}")

    def read(self, max_batch_id: int | None = None) -> DataFrame:
        """Read all batches, or only those up to and including ``max_batch_id``."""
        batch_ids = (
            batch_id
            for batch_id in self.folder.numbered("batch_id")
            if max_batch_id is None or batch_id <= max_batch_id
        )
        return self._scan(
            *(f"batch_id={batch_id}" for batch_id in batch_ids), basePath=self.path
        )


class MergeOnReadStore(ParquetFolder):
    """A table where each batch adds only its own changes, which ``combine`` merges with earlier ones at read time.

    ``combine`` must return the same result whether or not its input has already been combined. Compaction is tiered:
    every 8th batch is merged with the previous 7, every 64th with the previous 63, and so on. Write amplification
    and the folder count therefore grow only logarithmically with the number of batches. A batch never writes to a
    folder that holds the previous state, so it is safe to retry. Batch IDs must be consecutive.
    """

    _BASE = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self._combine = combine

    def _layers(self, max_batch_id: int) -> list[str]:
        """Return the layer folders that hold the batches up to and including ``max_batch_id``, oldest first."""
        layers, count, level = [], max_batch_id + 1, 0
        while count:
            count, num_slots = divmod(count, self._BASE)
            layers, level = [
                *(f"layer-{level}-{slot}" for slot in range(num_slots)),
                *layers,
            ], level + 1
        return layers

    def add(self, changes: DataFrame, batch_id: int) -> None:
        *unchanged_layers, target_layer = self._layers(batch_id)
        rows_to_compact = self._read_layers(
            self._layers(batch_id - 1)[len(unchanged_layers) :]
        )
        merged_df = self._combine(
            rows_to_compact.union(changes.selectExpr(*self.schema.names))
        )
        _create_overwrite_writer(self._laid_out(merged_df), self.partition_by).parquet(
            f"{self.path}/{target_layer}"
        )
        Folder(self.spark, f"{self.path}/{target_layer}/_through-{batch_id}").create()

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(
            (
                int(name.rpartition("-")[2])
                for name in self.folder.matching("layer-*/_through-*")
            ),
            default=-1,
        )

    def unmerged(self, max_batch_id: int) -> DataFrame:
        """Read the unmerged rows as of ``max_batch_id``, for callers that filter before combining.

        ``max_batch_id`` must be the latest batch or the one before it.
        """
        return self._read_layers(self._layers(max_batch_id))

    def read(self) -> DataFrame:
        return self._combine(self.unmerged(self.last_batch()))

    def _read_layers(self, layers: Sequence[str]) -> DataFrame:
        if not self.partition_by:
            return self._scan(*layers)
        return reduce(DataFrame.union, map(self._scan, layers), self._scan())


class BatchStateStore(ParquetFolder):
    """State passed from one batch to the next.

    Writes alternate between two folders, so a retried batch can still read its input state and
    rows evicted from the state do not accumulate in storage.
    """

    def put(self, rows: DataFrame, batch_id: int) -> None:
        _create_overwrite_writer(self._laid_out(rows), ()).parquet(
            f"{self.path}/slot={batch_id % 2}"
        )

    def left_by(self, batch_id: int) -> DataFrame:
        return self._scan(f"slot={batch_id % 2}") if batch_id >= 0 else self._scan()


class PartitionedTable(ParquetFolder):
    """A plain partitioned Parquet table, updated by overwriting only the partitions that change."""

    def replace_partitions(self, rows: DataFrame) -> None:
        _create_overwrite_writer(
            self._laid_out(rows), self.partition_by, "dynamic"
        ).parquet(self.path)

    def merge(
        self,
        changes: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``combine(existing rows, changes)``.

        The result is staged before the table is modified. A retried batch republishes the staged result,
        so changes are never applied twice and a failure during the overwrite loses no data.
        """
        staging = ParquetFolder(self.spark, f"{self.path}_staged", self.schema)
        batch_folder = f"batch_id={batch_id}"
        with cached(changes):
            # This also consumes the whole micro-batch, which a stateful stream needs in order to commit its state.
            affected_partitions = self._folders_of(changes)
            if not affected_partitions:
                return
            if not (
                staging.folder.contains("_SUCCESS")
                and staging.folder.contains(batch_folder)
            ):
                merged_df = combine(
                    self._scan(*affected_partitions, basePath=self.path), changes
                )
                batch_df = merged_df.selectExpr(
                    *self.schema.names, f"{batch_id} AS batch_id"
                )
                _create_overwrite_writer(batch_df, ["batch_id"]).parquet(staging.path)
        self.replace_partitions(staging._scan(batch_folder))

    def _folders_of(self, rows: DataFrame) -> list[str]:
        """Collect the partition folders that the rows belong to.

        Spark has to list the same partitions for a write anyway. Partition values are assumed not to need escaping.
        """
        segment_exprs = (
            f"concat('{name}=', coalesce(string({name}), '{_NULL_PARTITION}'))"
            for name in self.partition_by
        )
        folders = (
            rows.select(*self.partition_by)
            .distinct()
            .selectExpr(f"concat_ws('/', {', '.join(segment_exprs)})")
        )
        return [folder for (folder,) in folders.collect()]

    def upsert(self, changes: DataFrame, batch_id: int, keys: Sequence[str]) -> None:
        """Insert ``changes``, replacing existing rows that have the same keys."""

        def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return null_safe_anti_join(existing, updates, keys).unionByName(
                updates.selectExpr(*self.schema.names)
            )

        self.merge(changes, batch_id, apply_updates)


class ReleaseStore:
    """Sets of tables published atomically as ``release=N``. Readers use the latest release, which is always complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.folder = Folder(spark, path)

    def publish(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        staging_folder = f"_pending-{uuid.uuid4().hex}"
        writes = (
            partial(
                _create_overwrite_writer(
                    rebalance(rows, partition_by), partition_by
                ).parquet,
                f"{self.path}/{staging_folder}/{name}",
            )
            for name, rows in tables.items()
        )
        run_concurrently(self.spark, *writes)
        self.folder.rename(
            staging_folder,
            f"release={max(self.folder.numbered('release'), default=0) + 1}",
        )

    def current(self, table_name: str) -> str:
        """Return the path of a table in the latest release."""
        releases = self.folder.numbered("release")
        if not releases:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return f"{self.path}/release={releases[-1]}/{table_name}"
