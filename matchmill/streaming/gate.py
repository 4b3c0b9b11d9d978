"""Streaming data quality gate, reject rate monitoring and dead-letter replay."""

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window

from matchmill.functions import tokens
from matchmill.monitoring import report
from matchmill.operators import gate
from matchmill.operators.aggregates import flatten_window
from matchmill.operators.dead_letters import parse_dead_letters, original_json, resent
from matchmill.operators.decode import PAYLOAD_TEXT, decode_fields
from matchmill.operators.rules import Rule, build_default_rules
from matchmill.operators.validate import failure_counts, validate
from matchmill.sources.backlog import stream_rate_limited
from matchmill.sources.sinks import cached, run_concurrently
from matchmill.sources.storage import resolve_output_folder
from matchmill.sources.tables import (
    CLEAN_TOPIC,
    COUNTRY_LOOKUP,
    DLQ_TOPIC,
    POSITION_COLUMNS,
    RAW_TOPIC,
    TOPIC_COLUMNS,
)
from matchmill.sources.topics import Topic, restore_source_positions, create_topic
from matchmill.streaming.job import MicroBatchJob, WindowTableJob, run_rate_limited_job
from matchmill.wire import WIRE_SCHEMAS, Schemas

ALERT_WINDOW = "10 minutes"
ALERT_MIN_PROCESSED = 20
ALERT_PERCENT = 20


class QualityGate(MicroBatchJob):
    """Routes each raw message to the clean or dead-letter topic, and logs failure counts by cause.

    In a folder topic, messages keep their raw position and arrival time so that downstream stages can
    detect redeliveries. ``last_offsets`` holds the highest offset this instance has read in each partition.
    """

    def __init__(
        self,
        raw: DataFrame,
        clean: Topic,
        dead_letters: Topic,
        checkpoint: str,
        rules: Sequence[Rule],
        schemas: Schemas = WIRE_SCHEMAS,
    ):
        cause_expr = "concat(stage, ': ', coalesce(fault, concat('rule ', failed_rule))) AS cause"
        routed = gate.outgoing(gate.run_quality_checks(raw, rules, schemas)).selectExpr(
            *TOPIC_COLUMNS, "status", cause_expr
        )
        super().__init__(routed, checkpoint)
        self.clean = clean
        self.dead_letters = dead_letters
        self.counters = Counter(processed=0, clean=0, dead_letter=0)
        self.last_offsets: dict[int, int] = {}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Safe to collect: each topic partition has only a few possible failure causes.
            batch_stats = batch.groupBy("cause", "topic_partition").agg(
                F.count("*"), F.max("msg_offset")
            )
            counts_by_cause = Counter()
            for cause, partition, count, offset in batch_stats.collect():
                counts_by_cause[cause] += count
                if offset is not None:
                    self.last_offsets[partition] = max(
                        offset, self.last_offsets.get(partition, offset)
                    )
            passed_count = counts_by_cause.pop(None, 0)
            failed_count = sum(counts_by_cause.values())
            events, dlq_records = gate.split_by_status(batch)
            run_concurrently(
                self.spark,
                partial(self.clean.publish, events, self.producer_name(), batch_id),
                partial(
                    self.dead_letters.publish,
                    dlq_records,
                    self.producer_name(),
                    batch_id,
                ),
            )
        self.counters.update(
            processed=passed_count + failed_count,
            clean=passed_count,
            dead_letter=failed_count,
        )
        report("quality_gate", {"batch_id": batch_id, **self.counters})
        report("quality_gate_failures", {"batch_id": batch_id, **counts_by_cause})


def dq_gate_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw topic through the quality gate, and return every written record with its status."""
    output = resolve_output_folder(spark, output)
    raw = stream_rate_limited(spark, data_dir, RAW_TOPIC)
    clean_topic = create_topic(spark, CLEAN_TOPIC.path(output))
    dlq_topic = create_topic(spark, DLQ_TOPIC.path(output))
    rules = build_default_rules(COUNTRY_LOOKUP.read(spark, data_dir))
    QualityGate(raw, clean_topic, dlq_topic, f"{output}/checkpoints/gate", rules).run()

    record_expr = f"{PAYLOAD_TEXT} AS record_json"
    dlq_records = parse_dead_letters(dlq_topic.scan(spark)).selectExpr(
        *POSITION_COLUMNS,
        f"'{gate.DEAD_LETTER}' AS status",
        "substring_index(reason, ':', 1) AS stage",
        "reason",
        record_expr,
    )
    events = clean_topic.scan(spark).selectExpr(
        *POSITION_COLUMNS, f"'{gate.OK}' AS status", record_expr
    )
    return dlq_records.unionByName(events, allowMissingColumns=True)


class Replay(MicroBatchJob):
    """Replays dead letters' original payloads unchanged to the raw topic, skipping any that are not JSON objects.

    Progress is checkpointed, so each run replays only the records added since the previous run. Replayed
    messages get new positions, so downstream stages do not treat them as duplicates of the failed messages.
    """

    def __init__(
        self,
        dead_letters: DataFrame,
        raw: Topic,
        checkpoint: str,
        skipped: Topic | None = None,
    ):
        dlq_records = parse_dead_letters(dead_letters).select(
            *TOPIC_COLUMNS, original_json().alias("original_json")
        )
        super().__init__(dlq_records, checkpoint)
        self.raw = raw
        self.skipped = skipped
        self.counters = Counter(replayed=0, skipped=0)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            counts = batch.selectExpr(
                "count(original_json) AS replayed",
                "count_if(original_json IS NULL) AS skipped",
            )
            self.counters.update(counts.first().asDict())
            original_messages = resent(
                batch.filter("original_json IS NOT NULL"), col("original_json")
            )
            self.raw.send(original_messages, self.producer_name(), batch_id)
            if self.skipped:
                self.skipped.publish(
                    batch.filter("original_json IS NULL"),
                    self.producer_name(),
                    batch_id,
                )
        report("replay", {"batch_id": batch_id, **self.counters})


def dlq_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all pending dead letters to a raw topic, then stop and return the replay result for each record."""
    output = resolve_output_folder(spark, output)
    raw_topic = create_topic(spark, RAW_TOPIC.path(output))
    skipped_topic = create_topic(spark, f"{output}/skipped_letters")
    Replay(
        stream_rate_limited(spark, data_dir, DLQ_TOPIC),
        raw_topic,
        f"{output}/checkpoints/replay",
        skipped_topic,
    ).run()

    keys = tokens.member_keys(tokens.parse(PAYLOAD_TEXT, tokens.MEMBER_MAP_TYPE))
    replayed_records = decode_fields(
        restore_source_positions(raw_topic.scan_with_sources(spark)), fields=()
    ).selectExpr(
        *POSITION_COLUMNS,
        "true AS replayed",
        "event_type",
        f"size(array_distinct({keys})) AS field_count",
        f"{PAYLOAD_TEXT} AS original_json",
    )
    skipped_records = skipped_topic.scan(spark).selectExpr(
        *POSITION_COLUMNS, "false AS replayed"
    )
    return replayed_records.unionByName(skipped_records, allowMissingColumns=True)


class RejectRateMonitor(WindowTableJob):
    """Counts validation results in ten-minute arrival-time windows, and logs those above the reject rate threshold.

    There is no watermark, because a redelivered row counts in its original window however late it arrives.
    State grows by 144 counter rows per day.
    """

    def __init__(self, raw: DataFrame, output: str, checkpoint: str):
        alert_condition = f"processed >= {ALERT_MIN_PROCESSED} AND (processed - clean) * 100 > processed * {ALERT_PERCENT}"
        windows = (
            validate(raw)
            .groupBy(window("broker_ts", ALERT_WINDOW))
            .agg(
                F.count("*").alias("processed"),
                expr("count_if(stage IS NULL) AS clean"),
                *failure_counts(),
            )
            .selectExpr(
                "*",
                "(processed - clean) / processed AS reject_rate",
                f"{alert_condition} AS alert",
            )
        )
        super().__init__(flatten_window(windows), f"{output}/reject_rates", checkpoint)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            for alert in (
                batch.filter("alert")
                .selectExpr("string(window_start)", "processed", "reject_rate")
                .collect()
            ):
                report("reject_rate_alert", alert.asDict())
            super().process(batch, batch_id)


def reject_rate_alerts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the gate's reject rate in ten-minute windows, and alert when over 20% of at least 20 messages fail."""
    return run_rate_limited_job(
        RejectRateMonitor, spark, data_dir, output, RAW_TOPIC
    ).result()
