"""Validate raw payloads against the wire schemas in a single shuffle-free projection."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from matchmill.functions import tokens
from matchmill.functions.sql_text import case_when, literal
from matchmill.operators.decode import (
    PAYLOAD_TEXT,
    event_type_sql,
    with_optimizer_barrier,
    decode,
    prefilter_by_event_type,
    object_column,
    token_at,
    valid_time_sql,
)
from matchmill.wire import (
    TYPE_KEY,
    WIRE_SCHEMAS,
    Field,
    Path,
    Scalar,
    Schemas,
    walk_fields,
)

STAGES = ("decode", "schema", "transform")

# Violation for an object that cannot be parsed because it is nested too deeply or a key is too long.
_TOO_LARGE = "$:size"

# Maps each fault to the stage that detects it and the prefix of its dead letter reason.
_FAULTS = {
    "null_payload": ("decode", "payload is null"),
    "bad_utf8": ("decode", "payload is not UTF-8"),
    "bad_json": ("decode", "payload is not exactly one JSON value"),
    "not_object": ("schema", "value is not an object"),
    "unknown_type": ("schema", "unknown event-type "),
    "invalid_fields": ("schema", ""),
    "time_range": ("transform", "time is out of range"),
}


def _payload_keys_sql(path: Path) -> str:
    """Return SQL for an object's actual keys. This reparses it, so it is only evaluated for potentially invalid rows."""
    return tokens.member_keys(tokens.parse_members(token_at(path))) if path else "_keys"


def _may_have_extra_keys_sql(fields: tuple[Field, ...]) -> str:
    """Return a SQL predicate for payloads that may contain undeclared keys.

    Every key is followed by a colon, so a payload with no more colons than non-null members has no extra keys.
    """
    member_count = " + ".join(
        f"int({token_at(path)} IS NOT NULL)" for path, _ in walk_fields(fields)
    )
    return f"octet_length(payload) - octet_length(replace({PAYLOAD_TEXT}, ':')) != {member_count}"


def _out_of_bounds_sql(token: str, op: str, limit: float) -> str:
    """Return a SQL bounds check. Integers up to 64 bits are compared exactly, other numbers as doubles."""
    return f"coalesce({tokens.as_long(token)} {op} {limit}, {tokens.as_double(token)} {op} {float(limit)}D)"


def _equals_sql(token: str, value: Scalar) -> str:
    if isinstance(value, bool):
        return f"{token} = '{str(value).lower()}'"
    if isinstance(value, str):
        return f"{token} = {tokens.string_token(literal(value))}"
    return f"{tokens.as_double(token)} <=> {float(value)}D"


def _build_field_checks(path: Path, field: Field) -> Iterator[str]:
    """Yield a field's SQL checks, each evaluating to a 'path:rule' violation or null."""
    token = token_at(path)

    def violation_sql(rule: str) -> str:
        return literal(f"{'.'.join(path)}:{rule}")

    # A null token means the key is missing, unless the payload has an explicit JSON null for that key.
    is_null = f"contains({PAYLOAD_TEXT}, 'null') AND array_contains({_payload_keys_sql(path[:-1])}, {literal(field.name)})"
    missing_violation = violation_sql("required") if field.required else "NULL"
    cases = [
        f"WHEN {object_column(path[:-1])} IS NULL THEN NULL",
        f"WHEN {token} IS NULL THEN IF({is_null}, {violation_sql('type')}, {missing_violation})",
        f"WHEN NOT ({' OR '.join(tokens.TYPE_TESTS[name](token) for name in field.types)}) THEN {violation_sql('type')}",
    ]
    length = tokens.string_length(token)
    limits = (("<", field.min_length), (">", field.max_length))
    has_invalid_length = " OR ".join(
        f"{length} {op} {limit}" for op, limit in limits if limit is not None
    )
    if has_invalid_length:
        cases.append(
            f"WHEN {tokens.is_string(token)} AND ({has_invalid_length}) THEN {violation_sql('length')}"
        )
    yield f"CASE {' '.join(cases)} END"
    if field.minimum is not None:
        # Only negative numbers can violate a minimum <= 0, so checking for '-' skips the cast for most rows.
        precheck = f"contains({token}, '-')" if field.minimum <= 0 else "true"
        yield f"IF({precheck} AND {_out_of_bounds_sql(token, '<', field.minimum)}, {violation_sql('minimum')}, NULL)"
    if field.maximum is not None:
        yield f"IF({_out_of_bounds_sql(token, '>', field.maximum)}, {violation_sql('maximum')}, NULL)"
    if field.pattern is not None:
        yield f"IF({tokens.as_string(token)} NOT RLIKE {literal(field.pattern)}, {violation_sql('pattern')}, NULL)"
    if field.enum is not None:
        is_allowed = " OR ".join(
            [f"{token} IS NULL", *(_equals_sql(token, value) for value in field.enum)]
        )
        yield f"IF({is_allowed}, NULL, {violation_sql('enum')})"


def _extra_key_violations_sql(fields: tuple[Field, ...]) -> str:
    """Return SQL with a 'path:extra' violation per undeclared key. Rejects payloads whose keys cannot be listed."""
    fields_by_path = {(): fields} | {
        path: field.fields for path, field in walk_fields(fields) if field.fields
    }
    violation_exprs = []
    for path, declared in fields_by_path.items():
        undeclared = f"array_except({_payload_keys_sql(path)}, array({', '.join(literal(f.name) for f in declared)}))"
        prefix = literal("".join(f"{key}." for key in path))
        violation_exprs.append(
            f"coalesce(transform({undeclared}, name -> concat({prefix}, name, ':extra')), array())"
        )
    return f"""CASE WHEN _keys IS NULL THEN array('{_TOO_LARGE}')
                    WHEN size(_keys) = 0 THEN array() ELSE concat({", ".join(violation_exprs)}) END"""


def _violations_sql(fields: tuple[Field, ...]) -> str:
    checks = (
        check
        for path, field in walk_fields(fields)
        for check in _build_field_checks(path, field)
    )
    return f"concat(array({', '.join(checks)}), {_extra_key_violations_sql(fields)})"


def _failure_reason_sql() -> str:
    prefix = case_when(
        "fault", {name: f"'{stage}: {text}'" for name, (stage, text) in _FAULTS.items()}
    )
    details = {
        "unknown_type": f"concat('<', coalesce({tokens.to_json(token_at((TYPE_KEY,)))}, 'null'), '>')",
        "invalid_fields": "array_join(violations, '; ')",
    }
    return f"IF(fault IS NULL, NULL, concat({prefix}, coalesce({case_when('fault', details)}, '')))"


def validate(messages_df: DataFrame, schemas: Schemas = WIRE_SCHEMAS) -> DataFrame:
    """Decode each ``payload`` and add validation result columns. Invalid payloads never raise an error.

    ``event_type``  the event's type, if a schema exists for it
    ``violations``  all schema violations, as sorted 'path:rule' strings
    ``fault``       the first failure, with the ``stage`` that detected it; null if valid
    ``reason``      the stage, a colon and all error messages; null if valid
    """
    known_types = ", ".join(map(literal, schemas))
    checks = case_when(
        "event_type",
        {name: _violations_sql(fields) for name, fields in schemas.items()},
    )
    fault = f"""CASE WHEN event IS NULL THEN
                       CASE WHEN payload IS NULL THEN 'null_payload'
                            WHEN NOT is_valid_utf8({PAYLOAD_TEXT}) THEN 'bad_utf8'
                            WHEN NOT {tokens.is_json(PAYLOAD_TEXT)} THEN 'bad_json'
                            WHEN startswith(ltrim(' \\t\\r\\n', {PAYLOAD_TEXT}), '{{') THEN 'invalid_fields'
                            ELSE 'not_object' END
                     WHEN event_type IS NULL THEN 'unknown_type'
                     WHEN size(violations) > 0 THEN 'invalid_fields'
                     WHEN {valid_time_sql()} IS NULL THEN 'time_range' END"""
    precheck = case_when(
        "event_type",
        {name: _may_have_extra_keys_sql(fields) for name, fields in schemas.items()},
    )
    keys = f"IF({precheck}, {tokens.member_keys(tokens.parse(PAYLOAD_TEXT, tokens.MEMBER_MAP_TYPE))}, array())"
    validated_df = (
        decode(
            messages_df,
            (path for fields in schemas.values() for path, _ in walk_fields(fields)),
        )
        .selectExpr(
            "*",
            f"IF({event_type_sql()} IN ({known_types}), {event_type_sql()}, NULL) AS event_type",
        )
        .selectExpr("*", f"explode(array({keys})) AS _keys")
        .selectExpr("*", f"{checks} AS _checks")
        .selectExpr(
            "*",
            "IF(array_max(_checks) IS NULL, array(), sort_array(array_compact(_checks))) AS violations",
        )
        .selectExpr("*", f"{fault} AS fault")
        .drop("_keys", "_checks")
    )
    stage = case_when(
        "fault", {name: f"'{stage_name}'" for name, (stage_name, _) in _FAULTS.items()}
    )
    violations = f"IF(event IS NULL AND fault = 'invalid_fields', array('{_TOO_LARGE}'), violations)"
    result_df = with_optimizer_barrier(validated_df, "violations", "fault").withColumn(
        "violations", expr(violations)
    )
    return result_df.selectExpr(
        "*", f"{stage} AS stage", f"{_failure_reason_sql()} AS reason"
    )


def filter_valid_messages(
    messages_df: DataFrame, schemas: Schemas = WIRE_SCHEMAS
) -> DataFrame:
    """Return the rows that pass ``validate``. With a subset of schemas, other types are dropped before parsing."""
    if len(schemas) < len(WIRE_SCHEMAS):
        messages_df = prefilter_by_event_type(messages_df, list(schemas))
    return validate(messages_df, schemas).filter("fault IS NULL")


def failure_counts() -> list[Column]:
    """Return aggregates that count rejected rows per stage, aliased as ``<stage>_failures``."""
    return [
        expr(f"count_if(stage = '{stage}') AS {stage}_failures") for stage in STAGES
    ]


def violated_rule_sql(violation: str) -> str:
    return f"substring_index({violation}, ':', -1)"


def violated_path_sql(violation: str) -> str:
    return f"left({violation}, char_length({violation}) - char_length({violated_rule_sql(violation)}) - 1)"
