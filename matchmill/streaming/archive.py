"""Archive the clean topic as a typed table that supports partition pruning by date and event type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.types import StructType

from matchmill.operators.aggregates import sum_columns
from matchmill.operators.decode import ALL_FIELDS, decode_fields
from matchmill.sources.sinks import BatchStateStore, PartitionedTable, cached
from matchmill.sources.tables import CLEAN_TOPIC, POSITION_COLUMNS
from matchmill.streaming.job import MicroBatchJob, run_rate_limited_job
from matchmill.wire import EVENT_TYPES

TARGET_FILE_ROWS = 500_000

_PARTITION_COLUMNS = ("event_date", "event_type")


class Archiver(MicroBatchJob):
    """Archives each message exactly once as a typed row. Unrecognized messages keep their payload, as type 'other'.

    Each date and event type is subpartitioned by ``volume``. New rows are compacted with the latest volume's small file
    until the row count reaches a multiple of ``full_file_rows``. Compaction never rereads or rewrites earlier volumes.
    """

    def __init__(
        self,
        clean: DataFrame,
        output: str,
        checkpoint: str,
        full_file_rows: int = TARGET_FILE_ROWS,
    ):
        is_event = f"event_type IN {EVENT_TYPES}"
        decoded = decode_fields(clean).selectExpr(
            *POSITION_COLUMNS,
            "broker_ts",
            "msg_key",
            *ALL_FIELDS,
            f"IF({is_event}, ts, NULL) AS ts",
            f"IF({is_event}, NULL, payload) AS unreadable_payload",
            f"IF({is_event}, event_date, NULL) AS event_date",
            f"IF({is_event}, event_type, 'other') AS event_type",
        )
        super().__init__(decoded, checkpoint)
        self._full_file_rows = full_file_rows
        schema = StructType(list(decoded.schema)).add("volume", "long")
        self.archive = PartitionedTable(
            self.spark, f"{output}/archive", schema, [*_PARTITION_COLUMNS, "volume"]
        )
        counts_schema = (
            "shelf struct<event_date date, event_type string>, messages bigint"
        )
        self._counts = BatchStateStore(
            self.spark, f"{checkpoint}/counts", counts_schema
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_counts = self._counts.left_by(batch_id - 1)
        with_counts = batch.withColumn("shelf", struct(*_PARTITION_COLUMNS)).join(
            previous_counts, "shelf", "left"
        )
        with cached(
            with_counts.selectExpr(
                "*", f"zeroifnull(messages) DIV {self._full_file_rows} AS volume"
            )
        ) as rows:
            self.archive.merge(
                rows,
                batch_id,
                lambda existing, new: existing.union(new.select(existing.columns)),
            )
            updated_counts = (
                previous_counts.union(rows.selectExpr("shelf", "1L"))
                .groupBy("shelf")
                .agg(*sum_columns("messages"))
            )
            self._counts.put(updated_counts, batch_id)

    def manifest(self) -> DataFrame:
        return (
            self.archive.read()
            .groupBy(*_PARTITION_COLUMNS)
            .agg(
                count("*").alias("messages"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.max("broker_ts").alias("last_arrival"),
            )
        )


def clean_archive_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    full_file_rows: int = TARGET_FILE_ROWS,
) -> DataFrame:
    """Archive the clean topic as a typed, compacted table by day and event type, and return its manifest."""
    return run_rate_limited_job(
        Archiver, spark, data_dir, output, CLEAN_TOPIC, full_file_rows=full_file_rows
    ).manifest()
