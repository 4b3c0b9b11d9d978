"""Assess the impact of a wire schema change on pending events before it is rolled out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from matchmill.monitoring import report
from matchmill.operators.validate import validate
from matchmill.sources.sinks import write_table
from matchmill.sources.storage import resolve_output_folder
from matchmill.sources.tables import POSITION_COLUMNS, RAW_TOPIC
from matchmill.sources.topics import read_messages
from matchmill.wire import (
    INIT,
    MATCH,
    PURCHASE,
    WIRE_SCHEMAS,
    Schemas,
    from_json_schemas,
    to_json_schemas,
)

_IS_VALID = "fault IS NULL OR fault = 'time_range'"
_MAX_LOGGED_VIOLATIONS = 100


def build_proposed_json_schemas() -> list[dict]:
    """Build the next version of the wire schemas as JSON Schema documents, which the validation gate also accepts."""
    json_schemas = to_json_schemas(WIRE_SCHEMAS)
    init_fields, purchase_fields, match_fields = (
        json_schemas[event_type]["properties"] for event_type in (INIT, PURCHASE, MATCH)
    )
    for fields in (init_fields, purchase_fields, match_fields):
        fields["consent"] = {"type": "boolean"}
    init_fields["platform"]["enum"] = [
        "phone",
        "tablet",
        "browser",
        "desktop",
        "console",
    ]
    purchase_fields["product-id"]["pattern"] = "^[a-z]+[.]"
    match_fields["game-tier"]["minimum"] = 1
    for player in "ab":
        match_fields[f"user-{player}-postmatch-info"]["properties"][
            "coin-balance-after-match"
        ]["maximum"] = (2**31 - 1)
    return list(json_schemas.values())


def schema_change_impact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schemas: Schemas | None = None,
) -> DataFrame:
    """Return the pending events that ``schemas`` would newly reject or newly accept, with the reasons.

    ``schemas`` defaults to those from ``build_proposed_json_schemas``. The ``errors`` column lists an event's
    violations of the schema version that rejects it. Counts per effect and violation are written to
    ``schema_impact_counts``, and the largest are logged.
    """
    output = resolve_output_folder(spark, output)
    current_results = validate(read_messages(spark, data_dir, RAW_TOPIC)).selectExpr(
        *POSITION_COLUMNS,
        "payload",
        f"{_IS_VALID} AS was_valid",
        "event_type AS old_type",
        "violations AS old_violations",
    )
    changed_results = validate(
        current_results, schemas or from_json_schemas(build_proposed_json_schemas())
    ).filter(f"was_valid != ({_IS_VALID})")
    effects = changed_results.selectExpr(
        *POSITION_COLUMNS,
        "coalesce(event_type, old_type) AS event_type",
        "IF(was_valid, 'newly_rejected', 'newly_valid') AS effect",
        "IF(event_type <=> old_type, concat(violations, old_violations), array('event-type:unknown')) AS errors",
    )
    written_df = write_table(effects.distinct(), f"{output}/schema_impact")

    # Append a null violation to every event, so the null group holds the total for each effect.
    violations = written_df.selectExpr(
        "effect", "explode(array_append(errors, NULL)) AS violation"
    )
    counts = violations.groupBy("effect", "violation").agg(count("*").alias("events"))
    for row in (
        write_table(counts, f"{output}/schema_impact_counts")
        .orderBy(desc("events"))
        .take(_MAX_LOGGED_VIOLATIONS)
    ):
        report("schema_change_impact", row.asDict())
    return written_df
