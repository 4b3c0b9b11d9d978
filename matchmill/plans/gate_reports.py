"""Data quality reports on the raw topic: schema violations, schema drift, lookup gaps and counters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if, expr

from matchmill.functions import tokens
from matchmill.functions.sql_text import case_when, literal
from matchmill.operators.decode import PAYLOAD_TEXT, with_fields
from matchmill.operators.gate import DEAD_LETTER, OK
from matchmill.operators.ordered import (
    OffsetFunction,
    RunningAggregate,
    with_ordered_window,
)
from matchmill.operators.validate import (
    STAGES,
    filter_valid_messages,
    failure_counts,
    validate,
    violated_path_sql,
    violated_rule_sql,
)
from matchmill.sources.storage import materialize
from matchmill.sources.tables import COUNTRY_LOOKUP, POSITION_COLUMNS, RAW_TOPIC
from matchmill.sources.topics import read_messages, read_unique_messages
from matchmill.wire import (
    INIT,
    TYPE_KEY,
    WIRE_SCHEMAS,
    get_schemas_for_type,
    walk_fields,
)

PROGRESS_INTERVAL_ROWS = 500


def _validate_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(read_messages(spark, data_dir, RAW_TOPIC))


def _first_and_last_seen() -> list[Column]:
    return [expr("min(broker_ts) AS first_seen"), expr("max(broker_ts) AS last_seen")]


def dq_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quality gate on the raw backlog and count messages by event type, status, stage and fault."""
    status = expr(f"IF(fault IS NULL, '{OK}', '{DEAD_LETTER}') AS status")
    grouped = _validate_raw_topic(spark, data_dir).groupBy(
        "event_type", status, "stage", "fault"
    )
    return grouped.agg(count("*").alias("messages"))


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all schema violations, not just the first, for each message that decodes but fails validation."""
    errors_sql = case_when(
        "fault",
        {
            "not_object": "array('$:type')",
            "unknown_type": f"array('{TYPE_KEY}:unknown')",
        },
    )
    return (
        _validate_raw_topic(spark, data_dir)
        .filter("stage = 'schema'")
        .selectExpr(
            *POSITION_COLUMNS,
            "event_type",
            f"coalesce({errors_sql}, violations) AS errors",
        )
        .selectExpr(
            *POSITION_COLUMNS,
            "event_type",
            "size(errors) AS error_count",
            "array_join(errors, '; ') AS errors",
        )
        .distinct()
    )


def schema_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each violated constraint with message and sender counts and first and last seen times.

    ``sole_cause`` counts the messages that violate only this constraint.
    """
    violations = (
        _validate_raw_topic(spark, data_dir)
        .selectExpr(
            "*", "size(violations) = 1 AS alone", "explode(violations) AS found"
        )
        .select(
            *POSITION_COLUMNS, "msg_key", "broker_ts", "event_type", "alone", "found"
        )
        .distinct()
    )
    return violations.groupBy(
        "event_type",
        expr(violated_path_sql("found")).alias("field_path"),
        expr(violated_rule_sql("found")).alias("broken_rule"),
    ).agg(
        count("*").alias("messages"),
        count_if("alone").alias("sole_cause"),
        count_distinct("msg_key").alias("senders"),
        *_first_and_last_seen(),
    )


def _object_fields_sql(members: str, pointer: str) -> str:
    """Build SQL that maps each member of a JSON object to a (JSON Pointer, token) struct."""
    escaped_key_sql = "replace(replace(member.key, '~', '~0'), '/', '~1')"
    return f"transform({members}, member -> struct(concat({pointer}, '/', {escaped_key_sql}) AS pointer, member.token AS token))"


def _flatten_fields_sql() -> str:
    """Build SQL that flattens a (pointer, token) field into an array of itself and all nested fields.

    Objects are traversed breadth-first within the row. The number of opening braces in a token is an
    upper bound on its nesting depth.
    """
    children_sql = _object_fields_sql(
        tokens.member_entries("parent.token"), "parent.pointer"
    )
    next_level_sql = f"""flatten(transform(filter(walked.level, parent -> {tokens.is_object("parent.token")}),
                                       parent -> {children_sql}))"""
    root_sql = "array(struct(pointer, token))"
    return f"""IF({tokens.is_object("token")},
                  aggregate(split(token, '[{{]'),
                            struct(slice({root_sql}, 1, 0) AS done, {root_sql} AS level),
                            (walked, brace) -> struct(concat(walked.done, walked.level) AS done, {next_level_sql} AS level),
                            walked -> walked.done),
                  {root_sql})"""


def schema_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in payloads, including when undeclared fields appeared.

    Covers every decodable object, valid or not, at any depth; arrays are not traversed.
    """
    type_token_sql = (
        f"get(filter(members, member -> member.key = '{TYPE_KEY}'), 0).token"
    )
    is_declared_by_type = {
        event_type: f"field_pointer IN ({', '.join(literal('/' + '/'.join(path)) for path, _ in walk_fields(fields))})"
        for event_type, fields in WIRE_SCHEMAS.items()
    }
    return (
        read_unique_messages(spark, data_dir, RAW_TOPIC)
        .selectExpr(
            "broker_ts", f"explode(array({tokens.parse(PAYLOAD_TEXT)})) AS sent"
        )
        .filter(tokens.is_object("sent"))
        .selectExpr(
            "broker_ts", f"explode(array({tokens.member_entries('sent')})) AS members"
        )
        .selectExpr("*", f"{tokens.as_string(type_token_sql)} AS event_type")
        .selectExpr(
            "broker_ts",
            "event_type",
            f"inline({_object_fields_sql('members', literal(''))})",
        )
        .selectExpr(
            "broker_ts",
            "event_type",
            f"inline({_flatten_fields_sql()}) AS (field_pointer, value)",
        )
        .groupBy(
            "event_type",
            "field_pointer",
            expr(tokens.json_type("value")).alias("json_type"),
        )
        .agg(
            expr(
                f"coalesce({case_when('event_type', is_declared_by_type)}, false) AS is_declared"
            ),
            count("*").alias("messages"),
            *_first_and_last_seen(),
        )
    )


def country_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country IDs in valid init events that are missing from the lookup table, and count the affected users."""
    inits = with_fields(
        filter_valid_messages(
            read_messages(spark, data_dir, RAW_TOPIC), get_schemas_for_type(INIT)
        ),
        ["user_id", "country"],
    )
    country_stats = materialize(
        inits.select(*POSITION_COLUMNS, "broker_ts", "user_id", "country")
        .distinct()
        .groupBy("country")
        .agg(
            count("*").alias("inits"),
            count_distinct("user_id").alias("distinct_users"),
            *_first_and_last_seen(),
        )
    )
    total_inits = country_stats.select(F.sum("inits")).scalar()
    unmatched = country_stats.join(
        COUNTRY_LOOKUP.read(spark, data_dir), expr("country = country_id"), "left_anti"
    )
    return unmatched.withColumn("init_share", col("inits") / total_inits)


def dq_progress_counters(
    spark: SparkSession, data_dir: str, interval: int = PROGRESS_INTERVAL_ROWS
) -> DataFrame:
    """Report cumulative quality gate counts per topic partition, every ``interval`` rows and at the last row.

    Duplicate messages are aggregated into one row first, so a reporting point can fall within a group of duplicates.
    """
    offset_counts = materialize(
        _validate_raw_topic(spark, data_dir)
        .groupBy(*POSITION_COLUMNS, expr("int(fault IS NULL) AS passes"))
        .agg(count("*").alias("copies"))
    )
    running_counts = with_ordered_window(
        offset_counts,
        ["topic_partition"],
        ["msg_offset"],
        POSITION_COLUMNS,
        seen=RunningAggregate("sum", "copies"),
        passed=RunningAggregate("sum", "copies * passes"),
        has_next=OffsetFunction("lead", "true"),
    )
    first_point_sql = f"(seen - copies) DIV {interval} * {interval} + {interval}"
    report_points_sql = f"""concat(IF({first_point_sql} <= seen, sequence({first_point_sql}, seen, {interval}), array()),
                            IF(has_next IS NULL AND seen % {interval} != 0, array(seen), array()))"""
    clean_count_sql = "passed - (seen - processed) * passes"
    return running_counts.selectExpr(
        "*", f"explode({report_points_sql}) AS processed"
    ).selectExpr(
        "topic_partition",
        "processed",
        f"{clean_count_sql} AS clean",
        f"processed - ({clean_count_sql}) AS dead_letter",
        "msg_offset AS last_offset",
    )


def dq_sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank senders (message keys) by rejected message count, with a breakdown by validation stage."""
    failure_columns = [f"{stage}_failures" for stage in STAGES]
    senders = materialize(
        _validate_raw_topic(spark, data_dir)
        .select(*POSITION_COLUMNS, "msg_key", "broker_ts", "stage")
        .distinct()
        .groupBy("msg_key")
        .agg(
            count("*").alias("messages"),
            *failure_counts(),
            count("stage").alias("rejected"),
            expr("max(broker_ts) FILTER (WHERE stage IS NOT NULL) AS last_rejected_at"),
        )
        .filter("rejected > 0")
    )
    # N rejections yield fewer than sqrt(2N) distinct counts, few enough to rank in a single task and broadcast.
    ranks = (
        senders.groupBy("rejected")
        .agg(count("*").alias("tied"))
        .selectExpr(
            "rejected",
            "sum(tied) OVER (ORDER BY rejected DESC) - tied + 1 AS sender_rank",
        )
    )
    return senders.join(broadcast(ranks), "rejected").selectExpr(
        "msg_key",
        "messages",
        *failure_columns,
        "rejected / messages AS reject_rate",
        "last_rejected_at",
        "sender_rank",
    )
