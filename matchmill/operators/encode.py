"""Serialize typed server log records to the JSON wire format."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

from matchmill.functions.sql_text import literal
from matchmill.wire import EVENT_TYPES, TYPE_KEY

# Overrides for the default JSON key, which is the column name with underscores replaced by hyphens.
_WIRE_KEYS = {"time_ms": "time", "purchase_value": "purchase_value"}
_SERVER_COLUMNS = ("event_id", "logged_at")


def _wire_value_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"IF({column} IS NULL, NULL, named_struct({_wire_fields_sql(data_type.fields, f'{column}.')}))"
    if isinstance(data_type, DoubleType):
        return f"IF(abs({column}) < double('inf'), {column}, NULL)"
    return column


def _wire_fields_sql(fields: list[StructField], prefix: str = "") -> str:
    return ", ".join(
        f"{literal(_WIRE_KEYS.get(field.name, field.name.replace('_', '-')))}, "
        + _wire_value_sql(prefix + field.name, field.dataType)
        for field in fields
    )


def encode(log: DataFrame, event_type: str, partitions_per_type: int = 8) -> DataFrame:
    """Encode each distinct log event as a topic message, omitting nulls and non-finite numbers.

    Each event type has dedicated topic partitions, so ``event_id`` can serve as the offset.
    """
    fields_sql = _wire_fields_sql(
        [field for field in log.schema if field.name not in _SERVER_COLUMNS]
    )
    event_sql = (
        f"named_struct({literal(TYPE_KEY)}, {literal(event_type)}, {fields_sql})"
    )
    key_column = "user_id" if "user_id" in log.columns else "user_a"
    first_partition = EVENT_TYPES.index(event_type) * partitions_per_type
    return log.distinct().selectExpr(
        "event_id AS msg_offset",
        f"{first_partition} + pmod(hash({key_column}), {partitions_per_type}) AS topic_partition",
        "logged_at AS broker_ts",
        f"{key_column} AS msg_key",
        f"binary(to_json({event_sql}, map('ignoreNullFields', 'true'))) AS payload",
    )
