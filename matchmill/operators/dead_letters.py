"""Serialize and parse the dead-letter envelope, ``{"reason": ..., "original": ..., "failed_at": ...}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr

from matchmill.functions import tokens
from matchmill.operators.decode import PAYLOAD_TEXT, decode, token_at

# The full payload as text, with invalid UTF-8 sequences replaced by U+FFFD.
READABLE_PAYLOAD = f"make_valid_utf8({PAYLOAD_TEXT})"
NOW_MS = "unix_millis(current_timestamp())"


def envelope_sql() -> str:
    """Return SQL that builds the dead-letter envelope from ``payload``, ``stage`` and ``reason``.

    Decodable payloads are embedded verbatim; all others are embedded as JSON strings.
    """
    original = f"IF(stage = 'decode', coalesce({tokens.quote_json_string(READABLE_PAYLOAD)}, 'null'), {PAYLOAD_TEXT})"
    fields = {
        "reason": tokens.quote_json_string("reason"),
        "original": original,
        "failed_at": f"string({NOW_MS})",
    }
    return tokens.object_json(fields)


def parse_dead_letters(messages: DataFrame) -> DataFrame:
    """Parse dead letters, adding ``reason``, ``failed_at``, the ``original`` token and ``replayable``.

    The first three are null if the field is missing or has the wrong type, or if the envelope is
    malformed. Only JSON objects are replayable.
    """
    reason_path, original_path, failed_at_path = paths = [
        ("reason",),
        ("original",),
        ("failed_at",),
    ]
    return decode(messages, paths).selectExpr(
        *messages.columns,
        f"{tokens.as_string(token_at(reason_path))} AS reason",
        f"{tokens.as_long(token_at(failed_at_path))} AS failed_at",
        f"{token_at(original_path)} AS original",
        f"coalesce({tokens.is_object(token_at(original_path))}, false) AS replayable",
    )


def original_json() -> Column:
    """Return the original event as JSON, preserving nulls and number formats, or null if it is not replayable."""
    return expr(f"IF(replayable, {tokens.to_json('original', ['object'])}, NULL)")


def resent(letters: DataFrame, text: Column) -> DataFrame:
    """Prepare dead letters for replay with a new payload and the current ``broker_ts``. Callers must assign new offsets."""
    return letters.withColumns(
        {"broker_ts": current_timestamp(), "payload": text.cast("binary")}
    )
