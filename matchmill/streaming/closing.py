"""Signal to downstream jobs when an hour of a topic is complete, regardless of partition lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr, lit, unix_micros

from matchmill.functions.clock import HOUR_MS, floor_time
from matchmill.monitoring import report
from matchmill.operators.aggregates import sum_columns
from matchmill.operators.decode import decode_fields
from matchmill.operators.ordered import RunningAggregate, with_ordered_window
from matchmill.sources.sinks import BatchStateStore, cached, distinct_values
from matchmill.sources.tables import CLEAN_TOPIC, POSITION_COLUMNS
from matchmill.streaming.ordering import SettlingJob, run_in_arrival_order
from matchmill.wire import INIT, MATCH, PURCHASE

_METRIC_COLUMNS = ("messages", "inits", "matches", "purchases", "revenue")
_HOUR_SCHEMA = "hour_start timestamp, messages bigint, inits bigint, matches bigint, purchases bigint, revenue double"


class HourlyTotalsPublisher(SettlingJob):
    """Publishes control totals once per arrival hour, after all ``partitions`` have advanced past that hour.

    A message's ``clock`` is its partition's watermark: the running maximum arrival time by offset. State for an open
    hour is one row per buyer plus one for all other messages. Unlisted partitions are tracked from their
    first message. If that message falls in an already closed hour, the job fails rather than restate the totals.
    """

    def __init__(
        self, clean: DataFrame, output: str, checkpoint: str, partitions: Sequence[int]
    ):
        is_purchase = f"event_type <=> '{PURCHASE}'"
        messages = decode_fields(clean, ["user_id", "purchase_value"]).selectExpr(
            *POSITION_COLUMNS,
            "broker_ts",
            "1L AS messages",
            f"bigint(event_type <=> '{INIT}') AS inits",
            f"bigint(event_type <=> '{MATCH}') AS matches",
            f"bigint({is_purchase}) AS purchases",
            f"IF({is_purchase}, purchase_value, NULL) AS revenue",
            f"IF({is_purchase}, user_id, NULL) AS buyer",
        )
        schemas = f"{_HOUR_SCHEMA}, buyers bigint", f"{_HOUR_SCHEMA}, buyer string"
        ordered = self.in_order(messages, "msg_offset", checkpoint)
        super().__init__(ordered, f"{output}/closed_hours", checkpoint, *schemas)
        self._partitions = set(partitions)
        progress_schema = (
            "topic_partition int, last_offset bigint, last_clock timestamp"
        )
        self._progress = BatchStateStore(
            self.spark, f"{output}/partition_progress", progress_schema
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Safe to broadcast: one progress row per topic partition.
        previous_progress = self._progress.left_by(batch_id - 1)
        with cached(batch):
            self._refuse_closed_hours(
                batch.join(
                    broadcast(previous_progress), "topic_partition", "left_anti"
                ),
                batch_id,
            )
            watermark_micros = self._advance(
                previous_progress.union(batch.select(*POSITION_COLUMNS, "broker_ts")),
                batch_id,
            )
            running_max_ts = RunningAggregate("max", "broker_ts")
            with_clock = with_ordered_window(
                batch,
                ["topic_partition"],
                ["msg_offset"],
                POSITION_COLUMNS,
                clock=running_max_ts,
            )
            with_clock = with_clock.join(
                broadcast(previous_progress), "topic_partition", "left"
            )
            hourly = with_clock.withColumn(
                "hour_start", floor_time("greatest(clock, last_clock)", HOUR_MS)
            )
            pending = self.carried_into(batch_id)
            totals = (
                pending.union(hourly.select(pending.columns))
                .groupBy("hour_start", "buyer")
                .agg(*sum_columns(*_METRIC_COLUMNS))
            )
            is_closed = unix_micros("hour_start") + 1000 * HOUR_MS <= lit(
                watermark_micros
            )
            self.write(
                totals.withColumn("settled", coalesce(is_closed, lit(False))), batch_id
            )

    def _refuse_closed_hours(
        self, new_partition_messages: DataFrame, batch_id: int
    ) -> None:
        first_arrivals = new_partition_messages.groupBy("topic_partition").agg(
            expr("unix_millis(min_by(broker_ts, msg_offset))")
        )
        if start_ms_by_partition := dict(first_arrivals.collect()):
            (closed_until_ms,) = (
                self.settled.read(batch_id - 1)
                .selectExpr(f"unix_millis(max(hour_start)) + {HOUR_MS}")
                .first()
            )
            if late_partitions := sorted(
                partition
                for partition, start_ms in start_ms_by_partition.items()
                if closed_until_ms is not None and start_ms < closed_until_ms
            ):
                raise ValueError(
                    f"partitions {late_partitions} begin in hours that were closed without waiting for them"
                )

    def _advance(self, progress_updates: DataFrame, batch_id: int) -> int | None:
        """Save and report partition progress. Return the minimum watermark, or None until all partitions have data."""
        max_exprs = (F.max(name).alias(name) for name in ("last_offset", "last_clock"))
        self._progress.put(
            progress_updates.groupBy("topic_partition").agg(*max_exprs), batch_id
        )
        columns = (
            "topic_partition",
            "last_offset",
            "unix_micros(last_clock) AS clock_micros",
        )
        progress = self._progress.left_by(batch_id).selectExpr(*columns).collect()
        report(
            "hour_closer",
            {
                "batch_id": batch_id,
                "partitions": [row.asDict() for row in sorted(progress)],
            },
        )
        has_all_partitions = self._partitions <= {
            row.topic_partition for row in progress
        }
        return (
            min((row.clock_micros for row in progress), default=None)
            if has_all_partitions
            else None
        )

    def output_rows(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour_start").agg(
            *sum_columns(*_METRIC_COLUMNS), count("buyer").alias("buyers")
        )

    def result(self) -> DataFrame:
        closed_hours, open_hours = self.settled_and_provisional()
        hours = closed_hours.withColumn("closed", lit(True)).union(
            open_hours.withColumn("closed", lit(False))
        )
        return hours.select("hour_start", "closed", *_METRIC_COLUMNS, "buyers")


def hourly_close_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: Sequence[int] | None = None,
) -> DataFrame:
    """Compute hourly control totals for the clean topic, closing each hour once every partition has passed it.

    ``partitions`` lists the partitions to wait for, and defaults to those present in the table.
    """
    partitions = partitions or distinct_values(
        CLEAN_TOPIC.read(spark, data_dir), "topic_partition"
    )
    return run_in_arrival_order(
        HourlyTotalsPublisher,
        spark,
        data_dir,
        output,
        CLEAN_TOPIC,
        partitions=partitions,
    ).result()
