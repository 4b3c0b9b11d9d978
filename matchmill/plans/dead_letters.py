"""Dead letter queue (DLQ) jobs: analyze failures, repair and replay events, and verify recovery."""

import hashlib
import json
from decimal import MAX_EMAX, MAX_PREC, Context, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, udf

from matchmill.functions.clock import millis_between
from matchmill.monitoring import count_by, report
from matchmill.operators import gate
from matchmill.operators.dead_letters import parse_dead_letters, original_json, resent
from matchmill.operators.decode import PAYLOAD_TEXT, decode_fields, with_fields
from matchmill.operators.ordered import RunningAggregate, as_of_join
from matchmill.operators.rules import build_default_rules
from matchmill.operators.salvage import repair_dead_letters
from matchmill.operators.validate import STAGES, validate
from matchmill.sources.sinks import write_table
from matchmill.sources.storage import materialize, resolve_output_folder
from matchmill.sources.tables import (
    CLEAN_TOPIC,
    COUNTRY_LOOKUP,
    DLQ_TOPIC,
    POSITION_COLUMNS,
    TOPIC_COLUMNS,
)
from matchmill.sources.topics import (
    SOURCE_POSITION_COLUMNS,
    restore_source_positions,
    read_messages,
    with_producer_partitions,
    write_by_status,
)
from matchmill.wire import EVENT_TYPES, MATCH, WIRE_SCHEMAS, Schemas, with_constraint

# The wire schemas, relaxed to allow the lower game tiers.
ALL_TIERS_ALLOWED = with_constraint(WIRE_SCHEMAS, MATCH, "game-tier", minimum=1)

_BUSINESS_KEY = ["event_type", "time_ms", "user_id"]


def _read_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dead_letters(read_messages(spark, data_dir, DLQ_TOPIC))


def dlq_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dead letters by exact failure reason, to decide what to fix before a replay."""
    stage_cases = " ".join(
        f"WHEN startswith(reason, '{name}:') THEN '{name}'" for name in STAGES
    )
    return (
        _read_dead_letters(spark, data_dir)
        .groupBy("reason")
        .agg(
            expr(f"CASE {stage_cases} ELSE 'other' END AS stage"),
            count("*").alias("letters"),
            count_if("replayable").alias("replayable"),
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
        )
    )


def dlq_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dead letters by root cause, masking ``<values>`` and numbers and splitting reasons into single errors."""
    # The second alternative consumes a tail without any '>' at once, which keeps the scan linear.
    masked_reason = "regexp_replace(parts[1], '<(?:[^>]*+(>)|([^>]*+))', '<$1$2')"
    causes = f"array_distinct(array_remove(split(regexp_replace({masked_reason}, '[0-9]+', '#'), '; '), ''))"
    return (
        _read_dead_letters(spark, data_dir)
        .filter("contains(reason, ': ')")
        .selectExpr("msg_key", "broker_ts", "split(reason, ': ', 2) AS parts")
        .selectExpr("*", f"explode(array({causes})) AS causes")
        .selectExpr("*", "parts[0] AS stage", "explode(causes) AS cause")
        .groupBy("stage", "cause")
        .agg(
            count("*").alias("letters"),
            expr("count_if(size(causes) = 1) AS sole_cause"),
            count_distinct("msg_key").alias("senders"),
            F.max("broker_ts").alias("last_seen"),
        )
    )


def dlq_fix_and_reprocess(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schemas: Schemas = ALL_TIERS_ALLOWED,
) -> DataFrame:
    """Reprocess the original DLQ payloads through the quality gate with corrected ``schemas``.

    Recovered events are written as clean, those that still fail as new dead letters, and records
    without a JSON object as skipped. Returns the outcome for each dead letter.
    """
    dlq_df = _read_dead_letters(spark, data_dir)
    retry_df = dlq_df.select(
        "*",
        expr(
            "IF(contains(reason, ':'), substring_index(reason, ':', 1), NULL) AS old_stage"
        ),
        expr("IF(replayable, NULL, payload) AS skipped_letter"),
    ).transform(resent, original_json())
    rules = build_default_rules(COUNTRY_LOOKUP.read(spark, data_dir))
    checked_df = gate.run_quality_checks(
        retry_df.select(*TOPIC_COLUMNS, "replayable", "old_stage", "skipped_letter"),
        rules,
        schemas,
    )
    routed_df = with_fields(
        gate.outgoing(checked_df), ["platform", "a_platform", "country_name"]
    ).withColumns(
        {
            "payload": expr("IF(replayable, payload, skipped_letter)"),
            "status": expr("IF(replayable, status, 'skipped')"),
        }
    )
    detail_exprs = {
        "old_stage": "old_stage",
        "outcome": "IF(replayable, coalesce(stage, 'clean'), 'skipped')",
        "event_type": "IF(stage IS NULL, event_type, NULL)",
        "platform": "IF(stage IS NULL, coalesce(platform, a_platform), NULL)",
        "country_name": "IF(stage IS NULL, country_name, NULL)",
    }
    path = f"{resolve_output_folder(spark, output)}/reprocessed"
    columns = (f"{sql} AS {name}" for name, sql in detail_exprs.items())
    written_df = write_by_status(
        with_producer_partitions(routed_df, "reprocess"),
        path,
        *SOURCE_POSITION_COLUMNS,
        *columns,
    )
    report(
        "dlq_fix_and_reprocess",
        count_by(written_df, "outcome", ["clean", "schema", "transform", "skipped"]),
    )
    return restore_source_positions(written_df).select(*POSITION_COLUMNS, *detail_exprs)


def _json_fingerprint(json_text: Column) -> Column:
    """Hash the canonical form of a JSON value, ignoring key order, whitespace, escaping and number formatting."""

    def normalize_number(number: str) -> list:
        """Return the sign, significant digits and exponent in a list tagged with NaN, which JSON cannot contain."""
        mantissa, _, exponent = number.lower().partition("e")
        integer_part, _, fractional_part = mantissa.partition(".")
        digits = (integer_part + fractional_part).rstrip("0")
        scale = Context(prec=MAX_PREC, Emax=MAX_EMAX).add(
            Decimal(exponent or 0), len(integer_part) - len(digits)
        )
        return [
            float("nan"),
            *(
                [number[0] == "-", digits.lstrip("-0"), str(scale)]
                if digits.lstrip("-0")
                else []
            ),
        ]

    @udf("binary", useArrow=True)
    def fingerprint(text):
        value = json.loads(
            text, parse_int=normalize_number, parse_float=normalize_number
        )
        return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).digest()

    return fingerprint(json_text)


def dlq_replay_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate dead-lettered events and replay each once. A high ``letters`` count indicates a retry loop.

    Events have no id, so original payloads are considered duplicates if they are equal as JSON values.
    """
    replayable_df = (
        _read_dead_letters(spark, data_dir)
        .filter("replayable")
        .withColumn("original_json", original_json())
    )
    deduped_df = (
        # Deduplicate identical strings first, so the Python UDF processes each only once.
        replayable_df.groupBy("original_json")
        .agg(
            expr(
                "min(struct(broker_ts, topic_partition, msg_offset, msg_key)) AS letter"
            ),
            count("*").alias("letters"),
            F.max("broker_ts").alias("last_seen"),
        )
        .groupBy(_json_fingerprint(col("original_json")))
        .agg(
            expr("min(struct(letter.*, original_json)) AS first"),
            F.sum("letters").alias("letters"),
            F.max("last_seen").alias("last_seen"),
        )
        .selectExpr("first.*", "letters", "first.broker_ts AS first_seen", "last_seen")
    )
    replay_df = resent(deduped_df, col("original_json")).select(
        *TOPIC_COLUMNS, "letters", "first_seen", "last_seen"
    )
    path = f"{resolve_output_folder(spark, output)}/replayed"
    written_df = restore_source_positions(
        write_table(with_producer_partitions(replay_df, "deduplicated replay"), path)
    )

    num_replayed, num_replayable = written_df.selectExpr(
        "count(*)", "coalesce(sum(letters), 0)"
    ).first()
    num_skipped = DLQ_TOPIC.read(spark, data_dir).count() - num_replayable
    report(
        "dlq_replay_dedup",
        {
            "replayed": num_replayed,
            "duplicate": num_replayable - num_replayed,
            "skipped": num_skipped,
        },
    )
    return written_df.selectExpr(
        *POSITION_COLUMNS,
        "letters",
        "first_seen",
        "last_seen",
        f"{PAYLOAD_TEXT} AS original_json",
    )


def _with_business_key(messages_df: DataFrame) -> DataFrame:
    known_types = ", ".join(f"'{name}'" for name in EVENT_TYPES)
    return decode_fields(messages_df, ["user_id", "user_a"]).selectExpr(
        *POSITION_COLUMNS,
        "broker_ts",
        f"IF(event_type IN ({known_types}), event_type, NULL) AS event_type",
        "time_ms",
        f"IF(event_type = '{MATCH}', user_a, user_id) AS user_id",
    )


def dlq_recovery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify which dead-lettered events have since reached the clean topic, and how long that took.

    Events are matched on their business key: event type, time and user (``user_a`` for match events).
    """
    dlq_df = materialize(
        _with_business_key(
            _read_dead_letters(spark, data_dir).withColumn("payload", original_json())
        )
    )
    clean_df = materialize(
        _with_business_key(read_messages(spark, data_dir, CLEAN_TOPIC))
    )
    earliest_ts = RunningAggregate("min", "broker_ts")
    joined_df = as_of_join(
        dlq_df,
        clean_df,
        _BUSINESS_KEY,
        "broker_ts",
        earliest_ts,
        POSITION_COLUMNS,
        looking_ahead=True,
    )
    return joined_df.select(
        *POSITION_COLUMNS,
        expr(
            """CASE WHEN event_type IS NULL OR time_ms IS NULL OR user_id IS NULL THEN 'no_key'
                       WHEN found IS NULL THEN 'open' ELSE 'recovered' END AS recovery"""
        ),
        col("found").alias("recovered_at"),
        millis_between("broker_ts", "found").alias("wait_ms"),
    )


def dlq_salvage_malformed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover events from non-replayable dead letters: truncated, concatenated, wrapped, misquoted or misencoded.

    Returns one row per extracted JSON object. Objects that pass validation are 'salvaged' and written
    to ``status=salvaged`` for replay; the rest are 'still_invalid', with the failure reason. A dead
    letter with no object is 'unreadable'.
    """
    malformed_df = (
        _read_dead_letters(spark, data_dir)
        .filter("NOT replayable")
        .select(*POSITION_COLUMNS, "msg_key", "original")
    )
    validated_df = validate(
        resent(repair_dead_letters(malformed_df), col("candidate")).drop(
            "original", "candidate"
        )
    )
    status = "CASE WHEN stage IS NULL THEN 'salvaged' WHEN stage = 'decode' THEN 'unreadable' ELSE 'still_invalid' END"
    producer = expr("concat('salvage ', coalesce(part_no, 1))")
    routed_df = with_producer_partitions(
        validated_df.withColumn("status", expr(status)), producer
    )
    path = f"{resolve_output_folder(spark, output)}/salvage"
    written_df = write_by_status(
        routed_df,
        path,
        *SOURCE_POSITION_COLUMNS,
        "part_no",
        "repairs",
        "event_type",
        "reason",
    )
    return restore_source_positions(written_df).selectExpr(
        *POSITION_COLUMNS,
        "coalesce(part_no, 1) AS part_no",
        "status AS outcome",
        "array_join(repairs, ', ') AS repairs",
        "event_type",
        f"IF(status = 'unreadable', NULL, {PAYLOAD_TEXT}) AS event_json",
        "IF(status = 'still_invalid', reason, NULL) AS reason",
    )
