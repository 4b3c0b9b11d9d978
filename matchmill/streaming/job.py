"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchmill.operators.aggregates import with_window_date, with_day_slot
from matchmill.session import session_defaults
from matchmill.sources.backlog import stream_rate_limited
from matchmill.sources.sinks import PartitionedTable
from matchmill.sources.storage import resolve_output_folder
from matchmill.sources.tables import Table

# Keep operator state off the heap, and upload only its changelog after each micro-batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """One or more streaming queries that resume from ``checkpoint``. Outputs are tied to that checkpoint."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.checkpoint = checkpoint

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint subfolder name."""

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        """Start processing the available input, or run indefinitely given a trigger interval such as '30 seconds'."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        defaults = dict(_STATE_STORE_SETTINGS)
        if self.spark.sparkContext.master.startswith("local"):
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with session_defaults(self.spark, defaults):
            return [
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.checkpoint}/{name}")
                .start()
                for name, writer in self.writers().items()
            ]

    def run(self, trigger_interval: str | None = None) -> None:
        await_all(self.start(trigger_interval))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch with ``foreachBatch``. Processing must be idempotent."""

    output_mode = "append"

    def __init__(self, source: DataFrame, checkpoint: str):
        super().__init__(source.sparkSession, checkpoint)
        self.source = source

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def producer_name(self) -> str:
        """Return a producer name that is stable for the lifetime of the checkpoint. Only valid within ``process``."""
        return f"{type(self).__name__}-{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "main": self.source.writeStream.outputMode(self.output_mode).foreachBatch(
                self.process
            )
        }


class DatedTableJob(MicroBatchJob):
    """Upserts the updated rows of an aggregation into a table. Rows must have an ``event_date`` column."""

    output_mode = "update"

    def __init__(
        self, aggregates: DataFrame, path: str, checkpoint: str, keys: Sequence[str]
    ):
        super().__init__(with_day_slot(aggregates), checkpoint)
        self.keys = keys
        self.table = PartitionedTable(
            self.spark, path, self.source.schema, ["day_slot"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id, self.keys)

    def result(self) -> DataFrame:
        return self.table.read().drop("day_slot")


class WindowTableJob(DatedTableJob):
    """Upserts the updated rows of a windowed aggregation into a table."""

    def __init__(
        self,
        windows: DataFrame,
        path: str,
        checkpoint: str,
        keys: Sequence[str] = ("window_start",),
    ):
        super().__init__(with_window_date(windows), path, checkpoint, keys)

    def result(self) -> DataFrame:
        return super().result().drop("event_date")


def get_max_timestamp_literals(df: DataFrame, *timestamp_exprs: str) -> list[str]:
    """Return the maximum of each timestamp expression as a SQL literal, which is null if there are no values."""
    max_micros = df.selectExpr(
        *(f"unix_micros(max({expr}))" for expr in timestamp_exprs)
    ).first()
    return [
        "timestamp(NULL)" if micros is None else f"timestamp_micros({micros})"
        for micros in max_micros
    ]


def run_rate_limited_job[Job: StreamJob](
    job_type: type[Job],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    table: Table,
    **options: object,
) -> Job:
    """Run and return ``job_type(stream, output, checkpoint, **options)``, streaming a table's files as stored."""
    output = resolve_output_folder(spark, output)
    stream = stream_rate_limited(spark, data_dir, table)
    job = job_type(
        stream, output, f"{output}/checkpoints/{job_type.__name__}", **options
    )
    job.run()
    return job
