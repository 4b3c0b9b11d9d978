"""Data quality checks: decode, validate, clean and route each message."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from matchmill.operators.dead_letters import envelope_sql
from matchmill.operators.decode import with_sql
from matchmill.operators.rules import Rule, apply_rules
from matchmill.operators.validate import validate
from matchmill.wire import WIRE_SCHEMAS, Schemas

OK = "ok"
DEAD_LETTER = "dead_letter"


def with_validation_status(cleaned_df: DataFrame) -> DataFrame:
    """Derive ``status`` from the validation and rule results, and set ``stage`` and ``reason`` for dead letters."""
    return cleaned_df.withColumns(
        {
            "status": expr(
                f"IF(fault IS NULL AND failed_rule IS NULL, '{OK}', '{DEAD_LETTER}')"
            ),
            "stage": expr("IF(failed_rule IS NULL, stage, 'transform')"),
            "reason": coalesce("rule_error", "reason"),
        }
    )


def run_quality_checks(
    messages: DataFrame, rules: Sequence[Rule], schemas: Schemas = WIRE_SCHEMAS
) -> DataFrame:
    """Return every message with its validation status and, if it passes, its cleaned event."""
    return with_validation_status(
        apply_rules(validate(messages, schemas), rules, schemas)
    )


def outgoing(checked_df: DataFrame) -> DataFrame:
    """Replace each ``payload`` with the output to publish: the cleaned event or the dead-letter envelope."""
    return with_sql(
        checked_df,
        {"payload": f"binary(IF(status = '{OK}', event_json, {envelope_sql()}))"},
    )


def split_by_status(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked messages into valid rows and dead letters."""
    return checked_df.filter(f"status = '{OK}'"), checked_df.filter(
        f"status = '{DEAD_LETTER}'"
    )
