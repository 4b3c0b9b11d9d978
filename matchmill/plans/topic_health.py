"""Topic health reports: offset gaps, load, hot keys, resent events and late arrivals."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr, lit

from matchmill.functions.clock import MINUTE_MS, floor_time, utc_date
from matchmill.operators.aggregates import sum_columns
from matchmill.operators.decode import clean_events
from matchmill.sources.sinks import write_table
from matchmill.sources.storage import resolve_output_folder
from matchmill.sources.tables import CLEAN_TOPIC, DLQ_TOPIC, RAW_TOPIC, TOPIC_COLUMNS
from matchmill.sources.topics import read_messages
from matchmill.wire import PURCHASE

LATENESS_LIMITS_SECONDS = (1, 10, 60, 600, 3600, 21600, 86400)
HOT_KEY_SHARE = 0.01

_TOPICS = {"raw": RAW_TOPIC, "clean": CLEAN_TOPIC, "dlq": DLQ_TOPIC}
_MINUTES_PER_DAY = 1440
_PURCHASE_VALUE = f"IF(event_type = '{PURCHASE}', coalesce(purchase_value, 0D), 0D)"


def _read_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: table.read(spark, data_dir) for name, table in _TOPICS.items()}


def _union_topics(topic_dfs: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' AS topic", "*") for name, df in topic_dfs.items()),
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each topic partition for missing offsets, redelivered messages and load skew.

    A topic partition is far too large for one task, so gaps are detected in two stages: first within
    blocks of offsets, then between the aggregated blocks.
    """
    partition_keys = ["topic", "topic_partition"]

    def merge_offset_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
        gap_expr = f"first_offset - lag(last_offset) OVER (PARTITION BY {', '.join(keys)} ORDER BY first_offset) - 1"
        return (
            ranges.selectExpr("*", f"coalesce({gap_expr}, 0) AS gap")
            .groupBy(*keys)
            .agg(
                *sum_columns("messages", "redelivered"),
                expr("min(first_offset) AS first_offset"),
                expr("max(last_offset) AS last_offset"),
                expr("sum(gaps + int(gap > 0)) AS gaps"),
                expr("sum(missing_offsets + gap) AS missing_offsets"),
                expr("max(greatest(largest_gap, gap)) AS largest_gap"),
                *sum_columns("payload_bytes"),
            )
        )

    offsets = (
        _union_topics(_read_topics(spark, data_dir))
        .groupBy(*partition_keys, "msg_offset")
        .agg(
            expr("count(*) - 1 AS redelivered"),
            expr("coalesce(max(octet_length(payload)), 0) AS payload_bytes"),
        )
        .selectExpr(
            "*",
            "shiftright(msg_offset, 16) AS block",
            "msg_offset AS first_offset",
            "msg_offset AS last_offset",
            "1 AS messages",
            "0 AS gaps",
            "0 AS missing_offsets",
            "0 AS largest_gap",
        )
    )
    partition_stats = merge_offset_ranges(
        merge_offset_ranges(offsets, [*partition_keys, "block"]), partition_keys
    )
    return partition_stats.selectExpr(
        "*", "messages / sum(messages) OVER (PARTITION BY topic) AS topic_share"
    )


def peak_load_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak and average message rates per topic and day, to size consumers for the peak."""
    p95_rank = _MINUTES_PER_DAY - _MINUTES_PER_DAY * 95 // 100 + 1
    rank_expr = "row_number() OVER (PARTITION BY topic, arrival_date ORDER BY load DESC, minute) AS place"
    return (
        _union_topics(_read_topics(spark, data_dir))
        .groupBy("topic", floor_time("broker_ts", 1000).alias("second"))
        .agg(count("*").alias("load"))
        .groupBy(
            "topic",
            utc_date("second").alias("arrival_date"),
            floor_time("second", MINUTE_MS).alias("minute"),
        )
        .agg(F.sum("load").alias("load"), F.max("load").alias("peak_second"))
        .selectExpr("*", rank_expr)
        .groupBy("topic", "arrival_date")
        .agg(
            expr("sum(load) AS messages"),
            expr("max(IF(place = 1, minute, NULL)) AS peak_minute"),
            expr("max(load) AS peak_minute_messages"),
            expr("max(peak_second) AS peak_second_messages"),
            expr(f"max(IF(place = {p95_rank}, load, 0)) AS p95_minute_messages"),
            expr(f"max(load) * {_MINUTES_PER_DAY} / sum(load) AS peak_to_mean"),
        )
    )


def hot_keys_approx(
    spark: SparkSession, data_dir: str, share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find the keys with at least ``share`` (1% by default) of a topic's keyed messages, in bounded memory.

    ``freqItems`` returns at most 2 / share candidates per topic, and a second pass counts only those
    individually, so no stage holds all keys.
    """
    keys_by_topic = {
        name: df.select("msg_key").dropna()
        for name, df in _read_topics(spark, data_dir).items()
    }
    frequent_items = {
        name: df.freqItems(["msg_key"], share / 2) for name, df in keys_by_topic.items()
    }
    candidates = _union_topics(frequent_items).selectExpr(
        "topic", "explode(msg_key_freqItems) AS msg_key", "true AS is_candidate"
    )
    return (
        _union_topics(keys_by_topic)
        .join(broadcast(candidates), ["topic", "msg_key"], "left")
        .groupBy("topic", expr("IF(is_candidate, msg_key, NULL) AS msg_key"))
        .agg(count("*").alias("approx_messages"))
        .selectExpr(
            "*", "sum(approx_messages) OVER (PARTITION BY topic) AS keyed_messages"
        )
        .filter(f"msg_key IS NOT NULL AND approx_messages >= keyed_messages * {share}")
    )


def resent_event_inflation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure how much resent payloads inflate daily counts and revenue, and write the deduplicated topic.

    Events have no ID, so byte-identical payloads are treated as duplicates and the earliest message is kept.
    """
    unique_messages = (
        CLEAN_TOPIC.read(spark, data_dir)
        .groupBy("payload")
        .agg(
            expr(
                "min(struct(broker_ts, topic_partition, msg_offset, msg_key)) AS first"
            ),
            count("*").alias("copies"),
        )
        .select("first.*", "payload", "copies")
    )
    events = clean_events(unique_messages, ["purchase_value"]).selectExpr(
        *TOPIC_COLUMNS,
        "event_date",
        "event_type",
        "copies",
        f"{_PURCHASE_VALUE} AS value",
    )
    return (
        write_table(events, f"{resolve_output_folder(spark, output)}/unique_events")
        .groupBy("event_date", "event_type")
        .agg(
            expr("sum(copies) AS messages"),
            expr("count(*) AS unique_events"),
            expr("max(copies) AS most_copies"),
            expr("sum(value * copies) AS reported_revenue"),
            expr("sum(value) AS unique_revenue"),
        )
    )


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and revenue that each lateness limit would drop, to help choose a watermark."""
    limits = LATENESS_LIMITS_SECONDS
    when_clauses = " ".join(
        f"WHEN delay > {limit * 1_000_000} THEN {limit}"
        for limit in sorted(limits, reverse=True)
    )
    return (
        clean_events(read_messages(spark, data_dir, CLEAN_TOPIC), ["purchase_value"])
        .filter("ts IS NOT NULL")
        .selectExpr(
            "event_type",
            f"{_PURCHASE_VALUE} AS value",
            "unix_micros(broker_ts) - unix_micros(ts) AS delay",
        )
        .groupBy(
            "event_type", expr(f"CASE {when_clauses} ELSE 0 END AS largest_exceeded")
        )
        .agg(
            expr("count(*) AS events"),
            expr("count_if(delay < 0) AS early"),
            *sum_columns("value"),
        )
        .withColumn("limit_seconds", explode(lit(list(limits))))
        .selectExpr("*", "IF(limit_seconds <= largest_exceeded, events, 0) AS late")
        .groupBy("event_type", "limit_seconds")
        .agg(
            expr("sum(events) AS total_events"),
            expr("sum(early) AS early_events"),
            expr("sum(late) AS late_events"),
            expr("sum(late) / sum(events) AS late_share"),
            expr("sum(IF(late > 0, value, 0D)) AS late_revenue"),
        )
    )
