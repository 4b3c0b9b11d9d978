"""Apply custom rule sets to valid raw events, deduplicated by partition and offset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from matchmill.functions import tokens
from matchmill.operators import gate
from matchmill.operators.decode import PAYLOAD_TEXT, token_at
from matchmill.operators.rules import Rule, apply_rules, load_rules, python_transform
from matchmill.operators.validate import filter_valid_messages
from matchmill.sources.storage import resolve_output_folder
from matchmill.sources.tables import (
    COUNTRY_LOOKUP,
    DQ_RULES,
    POSITION_COLUMNS,
    RAW_TOPIC,
)
from matchmill.sources.topics import read_unique_messages, write_by_status
from matchmill.wire import PURCHASE, get_schemas_for_type


def _trace_configured_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = load_rules(
        DQ_RULES.read(spark, data_dir), COUNTRY_LOOKUP.read(spark, data_dir)
    )
    return apply_rules(
        filter_valid_messages(read_unique_messages(spark, data_dir, RAW_TOPIC)),
        rules,
        trace=True,
    )


def _write_clean_and_dead_letters(
    events: DataFrame, output: str | None, *extra_columns: str
) -> DataFrame:
    """Write the cleaned events, and dead letters for the events that failed a rule."""
    path = f"{resolve_output_folder(events.sparkSession, output)}/cleaned"
    return write_by_status(
        gate.outgoing(gate.with_validation_status(events)), path, *extra_columns
    )


def rules_apply_configured(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean events by applying the rules table in order, and quarantine events that fail a rule.

    Returns each event with the values that the rules wrote, or with the failed rule and the original payload.
    """
    original_payload_expr = f"IF(failed_rule IS NULL, NULL, {PAYLOAD_TEXT}) AS original"
    written_df = _write_clean_and_dead_letters(
        _trace_configured_rules(spark, data_dir).selectExpr("*", original_payload_expr),
        output,
        "event_type",
        "failed_rule",
        "IF(failed_rule IS NULL, array_compact(rule_steps.written), NULL) AS written_values",
        "original",
    )
    event_json_expr = f"coalesce(original, {PAYLOAD_TEXT}) AS event_json"
    return written_df.selectExpr(
        *POSITION_COLUMNS,
        "event_type",
        "status",
        "failed_rule",
        "written_values",
        event_json_expr,
    )


def rules_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped, failed, unchanged and changed events per rule, to preview the rules before a rollout."""
    outcomes = ("skipped", "failed", "unchanged", "changed")
    counts = (
        _trace_configured_rules(spark, data_dir)
        .selectExpr("inline(rule_steps)")
        .groupBy("rule_no")
        .agg(
            count("*").alias("reached"),
            *(expr(f"count_if(outcome = '{name}') AS {name}") for name in outcomes),
        )
    )
    return (
        DQ_RULES.read(spark, data_dir)
        .select("rule_no")
        .join(counts, "rule_no", "left")
        .fillna(0)
    )


def rules_user_function(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive each purchase's product family using a plain Python function as a rule transform.

    The function raises on product IDs that are not in 'family.size' format, and only those purchases
    are dead-lettered. Any other function can be plugged in the same way.
    """

    def text_before(value: str, separator: str) -> str:
        if value.count(separator) != 1:
            raise ValueError(f"expected exactly one <{separator}> in <{value}>")
        return value.partition(separator)[0]

    rule = Rule(
        1,
        PURCHASE,
        "product-id",
        python_transform(text_before, separator="."),
        target="product_family",
    )
    purchases = filter_valid_messages(
        read_unique_messages(spark, data_dir, RAW_TOPIC), get_schemas_for_type(PURCHASE)
    )
    written_df = _write_clean_and_dead_letters(
        apply_rules(purchases, [rule], get_schemas_for_type(PURCHASE)),
        output,
        f"{tokens.as_string(token_at((rule.path,)))} AS product_id",
        f"{tokens.as_string(token_at((rule.target,)))} AS product_family",
        "reason",
    )
    return written_df.selectExpr(
        *POSITION_COLUMNS, "product_id", "status", "product_family", "reason"
    )
