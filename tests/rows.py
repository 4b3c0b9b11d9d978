"""Builders for small input tables. All players and events in the tests are synthetic."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Monday, 2025-04-07 00:00 UTC.
MONDAY = 1_743_984_000_000

COUNTRIES = {"1": "Aldermere", "2": "Brevonia", "3": 'Île "d\'Or"', "9": "Aldermere"}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TOPIC_FIELDS = {
    "msg_offset": pa.int64(),
    "topic_partition": pa.int32(),
    "broker_ts": _TIMESTAMP_TYPE,
    "msg_key": pa.string(),
}
_LOG_FIELDS = {
    "event_id": pa.int64(),
    "logged_at": _TIMESTAMP_TYPE,
    "time_ms": pa.int64(),
}


def _texts(*names: str) -> dict:
    return dict.fromkeys(names, pa.string())


def _int64_fields(*names: str) -> dict:
    return dict.fromkeys(names, pa.int64())


_POSTMATCH_INFO_TYPE = pa.struct(
    _int64_fields("coin_balance_after_match", "level_after_match")
    | _texts("device", "platform")
)
_SCHEMAS = {
    **dict.fromkeys(
        ("raw_topic", "clean_topic", "dlq_topic"),
        _TOPIC_FIELDS | {"payload": pa.binary()},
    ),
    "init_log": _LOG_FIELDS | _texts("user_id", "country", "platform"),
    "purchase_log": _LOG_FIELDS
    | _texts("user_id")
    | {"purchase_value": pa.float64()}
    | _texts("product_id"),
    "match_log": _LOG_FIELDS
    | _texts("user_a", "user_b", "winner")
    | _int64_fields("game_tier", "duration")
    | {
        "user_a_postmatch_info": _POSTMATCH_INFO_TYPE,
        "user_b_postmatch_info": _POSTMATCH_INFO_TYPE,
    },
    "user_dim_store": _texts("uid", "country_name", "platform")
    | _int64_fields("batch_id"),
    "country_lookup": _texts("country_id", "country_name"),
    "dq_rules": _int64_fields("rule_no")
    | _texts("event_type", "field_path", "transform_name", "target_field"),
}


def at(epoch_ms: float) -> datetime.datetime:
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=epoch_ms)


def write_rows(path: Path, table_name: str, rows: Iterable[dict | tuple]) -> None:
    schema = pa.schema(_SCHEMAS[table_name])
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    tables.setdefault("country_lookup", list(COUNTRIES.items()))
    for name in _SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def deliver(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Append a part file to each given table. Other missing tables are created empty; the country lookup is seeded."""
    for name in _SCHEMAS:
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            rows = tables.get(
                name, COUNTRIES.items() if name == "country_lookup" else ()
            )
            write_rows(
                table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet", name, rows
            )
    return str(folder)


def encode_payload(payload: object) -> bytes | None:
    if payload is None or isinstance(payload, bytes):
        return payload
    return (payload if isinstance(payload, str) else json.dumps(payload)).encode()


def message(
    offset: int,
    payload: object,
    arrived: float = MONDAY,
    partition: int = 0,
    key: str | None = None,
) -> dict:
    return {
        "msg_offset": offset,
        "topic_partition": partition,
        "broker_ts": at(arrived),
        "msg_key": key,
        "payload": encode_payload(payload),
    }


def topic(*payloads: object) -> list[dict]:
    """Build messages with sequential offsets starting at 0 and timestamps one millisecond apart."""
    return [
        message(offset, payload, MONDAY + offset)
        for offset, payload in enumerate(payloads)
    ]


def init(user: object = "ann", time: object = MONDAY, **fields: object) -> dict:
    return {
        "event-type": "init",
        "time": time,
        "user-id": user,
        "country": "1",
        "platform": "phone",
    } | fields


def purchase(
    user: object = "ann",
    value: object = 1.0,
    time: object = MONDAY,
    product: object = "gems.s",
) -> dict:
    purchase_fields = {"purchase_value": value, "product-id": product}
    return {
        "event-type": "in-app-purchase",
        "time": time,
        "user-id": user,
    } | purchase_fields


def info(platform: object = "phone", device: object = "Slab 7") -> dict:
    return {
        "coin-balance-after-match": 40,
        "level-after-match": 3,
        "device": device,
        "platform": platform,
    }


def match(
    a: object = "ann", b: object = "bob", time: object = MONDAY, tier: object = 5
) -> dict:
    base_fields = {
        "event-type": "match",
        "time": time,
        "user-a": a,
        "user-b": b,
        "winner": a,
    }
    postmatch_info = {
        "user-a-postmatch-info": info(),
        "user-b-postmatch-info": info("große"),
    }
    return base_fields | postmatch_info | {"game-tier": tier, "duration": 90}


def drop_key(event: dict, key: str) -> dict:
    return {name: value for name, value in event.items() if name != key}


def letter(
    original: object, reason: object = "schema: made up", failed_at: object = MONDAY
) -> dict:
    return {"reason": reason, "original": original, "failed_at": failed_at}


def log(rows: Iterable[dict]) -> list[dict]:
    """Build log rows with sequential event IDs and ``logged_at`` derived from ``time_ms``."""
    return [
        {"event_id": event_id, "logged_at": at(row["time_ms"])} | row
        for event_id, row in enumerate(rows)
    ]


def won(
    winner: str | None, loser: str | None, time_ms: int = MONDAY, duration: int = 90
) -> dict:
    players = {"user_a": winner, "user_b": loser, "winner": winner}
    return players | {"time_ms": time_ms, "game_tier": 5, "duration": duration}
