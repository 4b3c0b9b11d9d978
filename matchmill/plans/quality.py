"""Batch jobs that run the quality gate on the raw backlog and validate events before publishing."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from matchmill.functions.clock import utc_date
from matchmill.monitoring import count_by, report
from matchmill.operators import gate
from matchmill.operators.dead_letters import NOW_MS, READABLE_PAYLOAD, envelope_sql
from matchmill.operators.decode import ALL_FIELDS, PAYLOAD_TEXT, with_fields
from matchmill.operators.encode import encode
from matchmill.operators.rules import build_default_rules
from matchmill.operators.validate import validate, violated_path_sql
from matchmill.plans.daily import publish_daily_users
from matchmill.sources.sinks import PartitionedTable, cached, write_table
from matchmill.sources.storage import resolve_output_folder
from matchmill.sources.tables import (
    COUNTRY_LOOKUP,
    INIT_LOG,
    MATCH_LOG,
    POSITION_COLUMNS,
    PURCHASE_LOG,
    RAW_TOPIC,
    TOPIC_COLUMNS,
)
from matchmill.sources.topics import (
    FolderTopic,
    Topic,
    read_messages,
    read_unique_messages,
    write_by_status,
)
from matchmill.wire import INIT, MATCH, PURCHASE


class InvalidEventsError(ValueError):
    """Raised when events fail wire schema validation while publishing in strict mode."""


def clean_events_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a typed, cleaned event table from the raw backlog, partitioned by day and event type.

    Redelivered messages are deduplicated, and rejected messages go to ``dead_letters``, partitioned by
    arrival date. Each run overwrites only the partitions it has rows for.
    """
    output = resolve_output_folder(spark, output)
    rules = build_default_rules(COUNTRY_LOOKUP.read(spark, data_dir))
    validated = with_fields(
        gate.run_quality_checks(read_unique_messages(spark, data_dir, RAW_TOPIC), rules)
    )
    columns = [*POSITION_COLUMNS, "event_type", "event_date", "ts", *ALL_FIELDS]
    dead_letter_sql = (
        f"binary(IF(status = '{gate.OK}', NULL, {envelope_sql()})) AS payload"
    )
    with cached(
        validated.selectExpr(
            *columns, "status", "broker_ts", "msg_key", dead_letter_sql
        )
    ) as cached_df:
        events, rejected = gate.split_by_status(cached_df)
        schema = events.selectExpr(*columns).schema
        table = PartitionedTable(
            spark, f"{output}/clean_events", schema, ["event_date", "event_type"]
        )
        table.replace_partitions(events)
        dead_letters = rejected.select(
            *TOPIC_COLUMNS, utc_date("broker_ts").alias("arrival_date")
        )
        PartitionedTable(
            spark, f"{output}/dead_letters", dead_letters.schema, ["arrival_date"]
        ).replace_partitions(dead_letters)
    return table.read()


def dead_letter_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a queryable quarantine table with the original payload and failure reason of each rejected message."""
    rejected = validate(read_messages(spark, data_dir, RAW_TOPIC)).filter(
        "fault IS NOT NULL"
    )
    records = rejected.selectExpr(
        *POSITION_COLUMNS,
        "stage",
        "fault",
        "stage != 'decode' AS original_is_json",
        f"{READABLE_PAYLOAD} AS original_text",
        "reason",
        f"{NOW_MS} AS failed_at",
    )
    return write_table(records, f"{resolve_output_folder(spark, output)}/quarantine")


def raw_to_daily_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the quality gate on the raw topic, then build the daily user report from its clean output.

    The report is published only if the clean and dead-letter counts reconcile with the input count.
    """
    output = resolve_output_folder(spark, output)
    rules = build_default_rules(COUNTRY_LOOKUP.read(spark, data_dir))
    validated = gate.run_quality_checks(
        read_messages(spark, data_dir, RAW_TOPIC), rules
    )
    written = write_by_status(gate.outgoing(validated), f"{output}/gate")

    input_count = RAW_TOPIC.read(spark, data_dir).count()
    status_counts = count_by(written, "status", [gate.OK, gate.DEAD_LETTER])
    report("raw_to_daily_users", {"processed": input_count, **status_counts})
    if sum(status_counts.values()) != input_count:
        raise RuntimeError(
            f"the gate read {input_count} messages but wrote {status_counts}"
        )
    clean_messages, _ = gate.split_by_status(written)
    return publish_daily_users(clean_messages, output)


def publish_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    topic: Topic | None = None,
) -> DataFrame:
    """Encode the server logs as wire-format JSON and publish the events that pass schema validation.

    All events are first staged in an ``outbox``; invalid events stay in its ``status=invalid``
    partition. With ``strict``, a single invalid event fails the run before anything is published.
    Returns the validation result for every event.
    """
    output = resolve_output_folder(spark, output)
    logs = {INIT: INIT_LOG, PURCHASE: PURCHASE_LOG, MATCH: MATCH_LOG}
    messages = reduce(
        DataFrame.union,
        (
            encode(log.read(spark, data_dir), event_type)
            for event_type, log in logs.items()
        ),
    )
    validated = validate(messages).withColumn(
        "status", expr("IF(size(violations) = 0, 'valid', 'invalid')")
    )
    bad_fields_sql = f"sort_array(array_distinct(transform(violations, found -> {violated_path_sql('found')}))) AS bad_fields"
    outbox = write_by_status(
        validated, f"{output}/outbox", "event_type", bad_fields_sql
    )

    if strict and (invalid_row := outbox.filter("status = 'invalid'").first()):
        raise InvalidEventsError(
            f"{invalid_row.event_type} {invalid_row.msg_offset} has bad fields {invalid_row.bad_fields}"
        )
    topic = topic or FolderTopic(RAW_TOPIC.path(output))
    topic.publish_new(outbox.filter("status = 'valid'"), "server_logs")
    return outbox.selectExpr(
        "event_type",
        "msg_offset AS event_id",
        "status = 'valid' AS is_valid",
        "bad_fields",
        f"IF(status = 'valid', {PAYLOAD_TEXT}, NULL) AS payload_json",
    )
