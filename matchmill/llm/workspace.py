"""Intermediate tables in the cluster's shared storage, and partitioning helpers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id, zeroifnull

from matchmill.session import session_defaults
from matchmill.sources.storage import Folder, materialize_to_table, scratch_folder

# A step's shuffle files are not needed once it is materialized, so executors can clean them up immediately.
_WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_ROW_GROUP_BYTES = 128 << 20


class Workspace:
    """Materializes an operator's intermediate results so that each is computed once and survives executor loss."""

    def __init__(self, folder: str):
        self._paths = (f"{folder}/{index}" for index in count())

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a temporary table scoped to the workspace."""
        return materialize_to_table(df, next(self._paths))

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a table that outlives the workspace, so the operator's result can read from it."""
        return materialize_to_table(df)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    with scratch_folder(spark) as folder, session_defaults(spark, _WRITE_SETTINGS):
        yield Workspace(folder)


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``. An explicit partition count stops AQE from coalescing small, compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def repartition_single_file(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is one file no larger than a row group, which a single task would read."""
    spark, files = df.sparkSession, df.inputFiles()
    is_single_split = (
        len(files) == 1
        and Folder(spark, path := unquote(files[0])).describe(path).size
        <= _ROW_GROUP_BYTES
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if is_single_split else df
    )


def with_exclusive_prefix_sum(
    ws: Workspace,
    df: DataFrame,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows when sorted by ``order_by``.

    Rows are range-partitioned and the partitions are summed in parallel, so tasks stay balanced
    even when the leading sort columns are skewed.
    """
    partitioned = ws.save(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum(value).alias("_sum"))
        .select(
            "_range",
            F.sum("_sum")
            .over(Window.orderBy("_range").rowsBetween(*preceding_frame))
            .alias("_offset"),
        )
    )
    local_sum = F.sum(value).over(
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    # Safe to broadcast: there is only one offset row per shuffle partition.
    with_offsets = partitioned.join(broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (zeroifnull("_offset") + zeroifnull(local_sum)).alias(output_col)
    )
