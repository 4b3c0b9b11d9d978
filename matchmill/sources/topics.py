"""Kafka and Parquet-backed message topics, exposed through the same five-column schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod
from pyspark.sql.types import StructType

from matchmill.operators.ordered import RunningAggregate, with_ordered_window
from matchmill.sources.sinks import BatchStore, null_safe_anti_join, write_table
from matchmill.sources.storage import Folder, materialize_to_table
from matchmill.sources.tables import (
    POSITION_COLUMNS,
    TOPIC_COLUMNS,
    TOPIC_SCHEMA,
    Table,
)

KAFKA_PREFIX = "kafka://"
SOURCE_POSITION_COLUMNS = ("source_partition", "source_offset")

_RESENT_SCHEMA = f"{TOPIC_SCHEMA}, source_partition int, source_offset bigint"
# High enough to avoid collisions with real broker partition ids.
_FIRST_PRODUCER_PARTITION = 2**30
_MAX_BROADCAST_POSITIONS = 2_000_000
# By default, a file stream ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def spread(messages: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition an input with few partitions across all cores before decoding. Larger inputs are not shuffled.

    For a streaming or derived input, pass the underlying table as ``source_df`` to use its partition count.
    """
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        messages if source_df is None else source_df
    ).rdd.getNumPartitions()
    return (
        messages.repartition(parallelism)
        if 2 * num_partitions < parallelism
        else messages
    )


def with_producer_partitions(messages: DataFrame, producer: str | Column) -> DataFrame:
    """Assign producer-specific topic partitions so that messages are not mistaken for duplicates of others.

    Offsets are unchanged, and the original position is kept in ``source_partition`` and ``source_offset``.
    """
    shifted = pmod(
        F.hash(lit(producer)) + col("topic_partition").cast("long"),
        lit(_FIRST_PRODUCER_PARTITION),
    )
    return _with_source_positions(messages).withColumn(
        "topic_partition", (_FIRST_PRODUCER_PARTITION + shifted).cast("int")
    )


def _with_source_positions(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {
            source: col(name)
            for source, name in zip(SOURCE_POSITION_COLUMNS, POSITION_COLUMNS)
        }
    )


def restore_source_positions(messages: DataFrame) -> DataFrame:
    """Restore the original partition and offset of resent messages."""
    return messages.drop(*POSITION_COLUMNS).withColumnsRenamed(
        dict(zip(SOURCE_POSITION_COLUMNS, POSITION_COLUMNS))
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Each producer appends to its own subfolder, exactly once per batch id."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages, repartitioning them for decoding if needed."""
        return spread(self.scan(spark))

    def scan(self, spark: SparkSession) -> DataFrame:
        return self.scan_with_sources(spark).drop(*SOURCE_POSITION_COLUMNS)

    def scan_with_sources(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(_RESENT_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_folder(spark, self.path, TOPIC_SCHEMA)

    def publish(self, messages: DataFrame, producer: str, batch_id: int) -> None:
        """Append messages, preserving their partitions and offsets from the upstream topic."""
        BatchStore(
            messages.sparkSession, f"{self.path}/{producer}", TOPIC_SCHEMA
        ).append(messages, batch_id)

    def send(self, messages: DataFrame, producer: str, batch_id: int) -> None:
        """Append messages at new positions, in producer-specific partitions."""
        self._own(messages, producer).append(
            with_producer_partitions(messages, producer), batch_id
        )

    def publish_new(self, messages: DataFrame, producer: str) -> None:
        """Like ``send``, but for batch jobs: skip messages that previous runs already sent."""
        store = self._own(messages, producer)
        store.append(
            null_safe_anti_join(
                with_producer_partitions(messages, producer),
                store.read(),
                POSITION_COLUMNS,
            ),
            store.last_batch() + 1,
        )

    def _own(self, messages: DataFrame, producer: str) -> BatchStore:
        return BatchStore(
            messages.sparkSession, f"{self.path}/{producer}", _RESENT_SCHEMA
        )


@dataclass(frozen=True)
class SequentialOffsetTopic(FolderTopic):
    """A folder topic that assigns sequential offsets like a broker. Only one producer may write at a time.

    Pass the other producers' highest offset per partition as ``last_offsets`` to avoid scanning their messages.
    """

    last_offsets: Mapping[int, int] | None = None

    def send(self, messages: DataFrame, producer: str, batch_id: int) -> None:
        """Append messages to their partitions, ordered by their original offsets."""
        store = self._own(messages, producer)
        max_offsets = (
            self._taken(store)
            .groupBy("topic_partition")
            .agg(F.max("msg_offset").alias("end"))
        )
        ranked = with_ordered_window(
            messages,
            ["topic_partition"],
            ["msg_offset"],
            POSITION_COLUMNS,
            place=RunningAggregate("sum", "1"),
        )
        # Safe to broadcast: one row per topic partition.
        joined = _with_source_positions(ranked).join(
            broadcast(max_offsets), "topic_partition", "left"
        )
        with_offsets = joined.withColumn(
            "msg_offset", expr("coalesce(end, -1) + place")
        )
        store.append(with_offsets, batch_id)

    def _taken(self, store: BatchStore) -> DataFrame:
        """Return positions already in use, including the highest offset of each partition."""
        if not self.last_offsets:
            return self.scan(store.spark)
        sent_positions = store.read().select(*POSITION_COLUMNS)
        other_positions = pa.table(
            [list(self.last_offsets), list(self.last_offsets.values())],
            names=POSITION_COLUMNS,
        )
        return sent_positions.union(
            store.spark.createDataFrame(other_positions, sent_positions.schema)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from its earliest offsets and written with at-least-once delivery.

    ``options``, such as ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``, are passed to Spark's connector.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def read_options(self) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return {**defaults, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        return spread(
            from_kafka_records(
                spark.read.format("kafka").options(**self.read_options).load()
            )
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options).load()
        )

    def publish(self, messages: DataFrame, producer: str, batch_id: int) -> None:
        self.publish_new(messages, producer)

    send = publish

    def publish_new(self, messages: DataFrame, producer: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()


Topic = FolderTopic | KafkaTopic


def open_topic(location: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name[?option=value&...]``, otherwise a folder topic."""
    if not location.startswith(KAFKA_PREFIX):
        return FolderTopic(location)
    address, _, query_string = location.removeprefix(KAFKA_PREFIX).partition("?")
    servers, _, name = address.partition("/")
    if not (servers and name):
        raise ValueError(f"expected {KAFKA_PREFIX}host:port/topic, got {address!r}")
    return KafkaTopic(servers, name, dict(parse_qsl(query_string)))


def create_topic(spark: SparkSession, path: str) -> FolderTopic:
    """Create a folder topic that is readable before anything is published to it."""
    Folder(spark, path).create()
    return FolderTopic(path)


def read_messages(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a topic table from ``data_dir``, repartitioning it for decoding if needed."""
    return spread(table.read(spark, data_dir))


def read_unique_messages(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Like ``read_messages``, but deduplicate by partition and offset.

    Duplicates are detected from the two key columns. If their keys are few enough to broadcast, only
    their payloads are shuffled. Duplicate rows are identical, so they are combined map-side before the shuffle.
    """
    messages = table.read(spark, data_dir)
    duplicate_keys = materialize_to_table(
        messages.groupBy(*POSITION_COLUMNS)
        .count()
        .filter("count > 1")
        .select(*POSITION_COLUMNS)
    )
    if duplicate_keys.count() > _MAX_BROADCAST_POSITIONS:
        return spread(messages.distinct(), messages)
    unique_rows, duplicate_rows = (
        messages.join(broadcast(duplicate_keys), list(POSITION_COLUMNS), how)
        for how in ("left_anti", "left_semi")
    )
    return spread(
        unique_rows.union(duplicate_rows.distinct()).select(*messages.columns), messages
    )


def write_by_status(messages: DataFrame, path: str, *extra_columns: str) -> DataFrame:
    """Write messages in one pass, partitioned into ``status=<value>`` topic folders, and return the written rows."""
    return write_table(
        messages.selectExpr(*TOPIC_COLUMNS, *extra_columns, "status"), path, ["status"]
    )


def stream_folder(
    spark: SparkSession, path: str, schema: str | StructType, **options: object
) -> DataFrame:
    """Stream Parquet files recursively from a folder."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, **options
    )
    return reader.parquet(path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "offset AS msg_offset",
        "partition AS topic_partition",
        "timestamp AS broker_ts",
        "string(key) AS msg_key",
        "value AS payload",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.selectExpr("msg_key AS key", "payload AS value")
