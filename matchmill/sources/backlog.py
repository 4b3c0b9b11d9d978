"""Read stored tables as streams, so that streaming jobs can process a backlog."""

from pyspark.sql import DataFrame, SparkSession

from matchmill.sources.tables import Table
from matchmill.sources.topics import spread, stream_folder

# Bytes to read from a stored table per micro-batch. Defaults to one full input split per core.
MICRO_BATCH_BYTES_SETTING = "spark.matchmill.microBatchBytes"
_BYTES_PER_CORE = 128 * 2**20
# Approximate size of one event in a stored table.
_BYTES_PER_ROW = 40


def _get_micro_batch_bytes(spark: SparkSession) -> int:
    default_bytes = _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(MICRO_BATCH_BYTES_SETTING, str(default_bytes)))


def get_micro_batch_rows(spark: SparkSession) -> int:
    """Return the target number of decoded events per micro-batch."""
    return max(1, _get_micro_batch_bytes(spark) // _BYTES_PER_ROW)


def stream_all_available(
    spark: SparkSession, data_dir: str, table: Table, **options: object
) -> DataFrame:
    """Stream a table's files, reading all unprocessed files in each micro-batch."""
    stream = stream_folder(spark, table.path(data_dir), table.schema, **options)
    return (
        spread(stream, table.read(spark, data_dir))
        if "payload" in stream.columns
        else stream
    )


def stream_rate_limited(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Stream a table's files, limiting each micro-batch to the configured size in bytes."""
    return stream_all_available(
        spark, data_dir, table, maxBytesPerTrigger=_get_micro_batch_bytes(spark)
    )
