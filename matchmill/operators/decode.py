"""Decode payload bytes into typed columns. Supports both batch and streaming DataFrames.

A decoded event is a struct of tokens in the ``event`` column. Each nested object is parsed
into a separate column, named by ``object_column``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, timestamp_millis

from matchmill.functions import tokens
from matchmill.functions.clock import MAX_VALID_EPOCH_MS, utc_date
from matchmill.functions.sql_text import quote_identifier, literal
from matchmill.wire import EVENT_TYPES, MATCH, PURCHASE, TYPE_KEY, Path

PAYLOAD_TEXT = "string(payload)"

# Maps each typed column to its JSON path and token converter.
_FIELDS = {
    "user_id": (("user-id",), tokens.as_id),
    "country": (("country",), tokens.as_string),
    "country_name": (("country_name",), tokens.as_string),
    "platform": (("platform",), tokens.as_string),
    "purchase_value": (("purchase_value",), tokens.as_double),
    "product_id": (("product-id",), tokens.as_string),
    "user_a": (("user-a",), tokens.as_string),
    "user_b": (("user-b",), tokens.as_string),
    "winner": (("winner",), tokens.as_string),
    "game_tier": (("game-tier",), tokens.as_long),
    "duration": (("duration",), tokens.as_long),
    "a_coins": (("user-a-postmatch-info", "coin-balance-after-match"), tokens.as_long),
    "a_level": (("user-a-postmatch-info", "level-after-match"), tokens.as_long),
    "a_device": (("user-a-postmatch-info", "device"), tokens.as_string),
    "a_platform": (("user-a-postmatch-info", "platform"), tokens.as_string),
    "b_coins": (("user-b-postmatch-info", "coin-balance-after-match"), tokens.as_long),
    "b_level": (("user-b-postmatch-info", "level-after-match"), tokens.as_long),
    "b_device": (("user-b-postmatch-info", "device"), tokens.as_string),
    "b_platform": (("user-b-postmatch-info", "platform"), tokens.as_string),
}
ALL_FIELDS = tuple(_FIELDS)
APPEARANCE_FIELDS = ("user_id", "user_a", "user_b", "purchase_value")


def object_name(path: Path) -> str:
    return "/".join(("event", *path))


def object_column(path: Path) -> str:
    return quote_identifier(object_name(path))


def token_at(path: Path) -> str:
    return tokens.get_member(object_column(path[:-1]), path[-1])


def keys_by_object(paths: Iterable[Path]) -> dict[Path, list[str]]:
    """Map each object's path to the keys needed to read ``paths``, parent objects first."""
    keys: dict[Path, list[str]] = {}
    for path in sorted(
        {path[: depth + 1] for path in paths for depth in range(len(path))}
    ):
        keys.setdefault(path[:-1], []).append(path[-1])
    return keys


def with_sql(df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expression strings, like ``withColumns``."""
    return df.withColumns({name: expr(sql) for name, sql in column_exprs.items()})


def with_optimizer_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Pass columns through a generator so that predicate pushdown cannot inline and re-evaluate them."""
    other_columns = [
        quote_identifier(name) for name in df.columns if name not in columns
    ]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")


def decode(messages: DataFrame, paths: Iterable[Path]) -> DataFrame:
    """Add a column for each object along ``paths``. ``event`` is null unless the payload is a decodable object."""
    keys = keys_by_object(paths)
    parse_sql = tokens.parse(PAYLOAD_TEXT, tokens.object_type(keys[()]))
    # As in ``with_optimizer_barrier``, the generator keeps the optimizer from parsing a payload once per field.
    df = messages.selectExpr("*", f"explode(array({parse_sql})) AS event")
    for depth in range(1, 1 + max(map(len, keys))):
        paths_at_depth = (path for path in keys if len(path) == depth)
        df = with_sql(
            df,
            {
                object_name(path): tokens.parse_object(token_at(path), keys[path])
                for path in paths_at_depth
            },
        )
    return df


def prefilter_by_event_type(
    messages: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    """Filter out payloads that cannot match any of ``event_types``, without parsing them.

    A matching payload contains either the literal type name or a Unicode escape for one of its characters.
    """
    type_literals = [f'{name}"' for name in event_types]
    escape_prefixes = sorted(
        {f"\\u{ord(char):04x}"[:-1] for name in event_types for char in name}
    )

    def contains_any(substrings: Sequence[str]) -> str:
        return " OR ".join(
            f"contains({PAYLOAD_TEXT}, {literal(substring)})"
            for substring in substrings
        )

    has_backslash = contains_any(["\\"])
    return messages.filter(
        f"{contains_any(type_literals)} OR ({has_backslash} AND ({contains_any(escape_prefixes)}))"
    )


def valid_time_sql() -> str:
    """Return SQL for the event time in epoch milliseconds, which is null if missing or invalid."""
    millis = tokens.as_long(token_at(("time",)))
    return f"IF({millis} >= 0 AND {millis} <= {MAX_VALID_EPOCH_MS}, {millis}, NULL)"


def event_type_sql() -> str:
    """Return SQL for the declared event type, which is null unless it is a string."""
    return tokens.as_string(token_at((TYPE_KEY,)))


def with_fields(decoded_df: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Replace the decoded objects with ``event_type``, ``time_ms``, ``ts``, ``event_date`` and ``fields``.

    A field is null if it is missing, null or of the wrong type.
    """
    column_exprs = {"event_type": event_type_sql(), "time_ms": valid_time_sql()}
    for name in fields:
        path, convert = _FIELDS[name]
        column_exprs[name] = convert(token_at(path))
    object_columns = [
        name for name in decoded_df.columns if name.split("/")[0] == object_name(())
    ]
    typed_df = with_optimizer_barrier(
        with_sql(decoded_df, column_exprs).drop(*object_columns), "time_ms"
    )
    return typed_df.withColumn("ts", timestamp_millis("time_ms")).withColumn(
        "event_date", utc_date("ts")
    )


def decode_fields(messages: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Add typed fields to every message. All are null if the payload is not a decodable object."""
    return with_fields(
        decode(
            messages, [(TYPE_KEY,), ("time",), *(_FIELDS[name][0] for name in fields)]
        ),
        fields,
    )


def clean_events(
    messages: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Decode clean-topic events of the given types without revalidating them. Other messages are dropped."""
    if set(event_types) != set(EVENT_TYPES):
        messages = prefilter_by_event_type(messages, event_types)
    return decode_fields(messages, fields).filter(col("event_type").isin(*event_types))


def explode_appearances(events: DataFrame) -> DataFrame:
    """Return one row per purchase (``user_role`` 'buyer') and two per match ('a' and 'b') in a single scan."""
    roles_sql = f"""inline(IF(event_type = '{MATCH}',
                          array(struct('a' AS role, user_a AS id), struct('b' AS role, user_b AS id)),
                          array(struct('buyer' AS role, user_id AS id)))) AS (user_role, user_id)"""
    return events.filter(col("event_type").isin(PURCHASE, MATCH)).selectExpr(
        "topic_partition",
        "msg_offset",
        "broker_ts",
        "ts",
        "event_date",
        f"IF(event_type = '{PURCHASE}', purchase_value, NULL) AS purchase_value",
        roles_sql,
    )


def decode_appearances(messages: DataFrame, *event_types: str) -> DataFrame:
    """Decode purchases, matches or both from clean-topic messages and apply ``explode_appearances``."""
    return explode_appearances(clean_events(messages, APPEARANCE_FIELDS, event_types))
