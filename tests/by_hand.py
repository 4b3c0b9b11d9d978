"""Record-at-a-time reference implementation of the quality gate, used to verify the Spark expressions."""

import copy
import json
from dataclasses import dataclass, field
from decimal import Decimal

MAX_TIMESTAMP_MS = 253_402_300_799_999

# Each field spec is (allowed Python types, minimum, maximum length).
_COUNT_SPEC = ((int,), 0, None)
_USER_ID_SPEC = ((str, int), 0, 50)
_POSTMATCH_FIELDS = {
    "coin-balance-after-match": _COUNT_SPEC,
    "level-after-match": _COUNT_SPEC,
    "device": ((str,), None, 200),
    "platform": ((str,), None, 10),
}
_FIELDS = {
    "init": {
        "user-id": _USER_ID_SPEC,
        "country": ((str,), None, 100),
        "platform": ((str,), None, 100),
    },
    "in-app-purchase": {
        "user-id": _USER_ID_SPEC,
        "purchase_value": ((int, float), 0, None),
        "product-id": ((str,), None, 100),
    },
    "match": dict.fromkeys(("user-a", "user-b", "winner"), ((str,), None, 50))
    | dict.fromkeys(
        ("user-a-postmatch-info", "user-b-postmatch-info"), ((dict,), None, None)
    )
    | {"game-tier": ((int,), 5, None), "duration": _COUNT_SPEC},
}
DEFAULT_RULES = [
    (1, "init", "platform", "uppercase", None),
    (2, "init", "country", "map_id_to_name", "country_name"),
    (3, "match", "user-a-postmatch-info.platform", "uppercase", None),
    (4, "match", "user-b-postmatch-info.platform", "uppercase", None),
]


def strict_loads(text: str | bytes) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    return json.loads(
        text.decode() if isinstance(text, bytes) else text,
        parse_constant=reject_constant,
    )


def exact_loads(text: str | bytes) -> object:
    return json.loads(text, parse_float=Decimal)


def json_equals(text: str | bytes, value: object) -> bool:
    """Return whether ``text`` and ``value`` are equal as JSON, treating 5.0 and 5 as different."""
    return json.dumps(strict_loads(text), sort_keys=True) == json.dumps(
        value, sort_keys=True
    )


def _find_violations(record: dict, fields: dict, prefix: str = "") -> list[str]:
    violations = [f"{prefix}{key}:extra" for key in record if key not in fields]
    violations += [
        f"{prefix}{key}:required"
        for key in fields
        if key not in record and key != "user-b-postmatch-info"
    ]
    for key in record.keys() & fields.keys():
        value, (types, minimum, max_length) = record[key], fields[key]
        if type(value) not in types:
            violations.append(f"{prefix}{key}:type")
        if type(value) in (int, float) and minimum is not None and value < minimum:
            violations.append(f"{prefix}{key}:minimum")
        if type(value) is str and max_length and not 1 <= len(value) <= max_length:
            violations.append(f"{prefix}{key}:length")
        if type(value) is dict and dict in types:
            violations += _find_violations(value, _POSTMATCH_FIELDS, f"{key}.")
    return sorted(violations)


@dataclass
class ValidationResult:
    fault: str | None
    stage: str | None
    value: object = None
    violations: list[str] = field(default_factory=list)


def judge(payload: bytes | None, lowest_tier: int = 5) -> ValidationResult:
    if payload is None:
        return ValidationResult("null_payload", "decode")
    try:
        value = strict_loads(payload)
    except ValueError as error:
        return ValidationResult(
            "bad_utf8" if isinstance(error, UnicodeDecodeError) else "bad_json",
            "decode",
        )
    if not isinstance(value, dict):
        return ValidationResult("not_object", "schema", value)
    if value.get("event-type") not in list(_FIELDS):
        return ValidationResult("unknown_type", "schema", value)
    fields = {"event-type": ((str,), None, None), "time": _COUNT_SPEC} | _FIELDS[
        value["event-type"]
    ]
    if "game-tier" in fields:
        fields["game-tier"] = ((int,), lowest_tier, None)
    if violations := _find_violations(value, fields):
        return ValidationResult("invalid_fields", "schema", value, violations)
    return (
        ValidationResult("time_range", "transform", value)
        if value["time"] > MAX_TIMESTAMP_MS
        else ValidationResult(None, None, value)
    )


def run_rules(
    event: dict, rules: list[tuple], countries: dict
) -> tuple[dict, list[tuple]]:
    """Apply the rules, returning the event and a (rule number, outcome, new value) tuple per rule evaluated."""
    string_transforms = {
        "uppercase": str.upper,
        "trim": lambda text: text.strip(" "),
        "reverse": lambda text: text[::-1],
    }
    result, trace = copy.deepcopy(event), []
    for rule_number, _, path, transform, target in sorted(
        rule for rule in rules if rule[1] == event["event-type"]
    ):
        *parent_path, key = path.split(".")
        parent = result
        for segment in parent_path:
            parent = parent.get(segment) if isinstance(parent, dict) else None
        if not isinstance(parent, dict) or key not in parent:
            trace.append((rule_number, "skipped", None))
            continue
        if transform == "map_id_to_name" and not isinstance(parent[key], dict):
            new_value = countries.get(parent[key], "UNKNOWN")
        elif transform in string_transforms and isinstance(parent[key], str):
            new_value = string_transforms[transform](parent[key])
        else:
            return event, [*trace, (rule_number, "failed", None)]
        trace.append(
            (
                rule_number,
                "unchanged" if parent.get(target or key) == new_value else "changed",
                new_value,
            )
        )
        parent[target or key] = new_value
    return result, trace


def parse_dead_letter(payload: bytes | None) -> dict:
    """Return a dead letter's fields, or an empty dict if it is malformed."""
    value = judge(payload).value
    return value if isinstance(value, dict) else {}
