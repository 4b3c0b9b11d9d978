import json

import pytest

from matchmill.operators import gate
from matchmill.operators.dead_letters import READABLE_PAYLOAD
from matchmill.operators.decode import clean_events
from matchmill.operators.rules import build_default_rules
from matchmill.operators.validate import validate
from matchmill.sources.tables import RAW_TOPIC
from matchmill.wire import (
    MATCH,
    WIRE_SCHEMAS,
    from_json_schemas,
    to_json_schemas,
    with_constraint,
)
from tests import by_hand, odd_rows
from tests.by_hand import exact_loads
from tests.rows import COUNTRIES, MONDAY, info, init, match, purchase, topic, drop_key
from tests.support import records, to_sorted_tuples


@pytest.fixture
def messages(spark, tables):
    return lambda *payloads: RAW_TOPIC.read(spark, tables(raw_topic=topic(*payloads)))


def in_order(df, column):
    return [value for _, value in to_sorted_tuples(df.select("msg_offset", column))]


def test_quality_gate_matches_reference_implementation_on_fuzzed_payloads(
    spark, messages
):
    payloads = odd_rows.generate_raw_payloads(seed=1, size=12_000)
    validated_df = gate.run_quality_checks(
        messages(*payloads), build_default_rules(COUNTRIES)
    )
    output_df = gate.outgoing(
        validated_df.selectExpr("*", f"{READABLE_PAYLOAD} AS text")
    )
    rows = records(
        output_df.select(
            "msg_offset", "fault", "stage", "violations", "reason", "text", "payload"
        )
    )

    assert len(rows) == len(payloads)
    assert len({row["fault"] for row in rows}) == 8
    for row in rows:
        payload = payloads[row["msg_offset"]]
        reference = by_hand.judge(payload)
        text = payload if payload is None else payload.decode(errors="replace")
        assert (row["fault"], row["stage"]) == (
            reference.fault,
            reference.stage,
        ), payload
        assert row["violations"] == reference.violations, payload
        assert row["text"] == text
        if reference.fault is None:
            expected, _ = by_hand.run_rules(
                reference.value, by_hand.DEFAULT_RULES, COUNTRIES
            )
        else:
            assert row["reason"].startswith(f"{reference.stage}: ")
            failed_at = by_hand.strict_loads(row["payload"])["failed_at"]
            original = text if reference.stage == "decode" else reference.value
            expected = {
                "reason": row["reason"],
                "original": original,
                "failed_at": int(failed_at),
            }
        assert by_hand.json_equals(row["payload"], expected), payload


def test_constraint_boundary_values(messages):
    cases = [
        (init(), []),
        (init(user=7), []),
        (init(user=-7), ["user-id:minimum"]),
        (init(user="x" * 51), ["user-id:length"]),
        (drop_key(init(), "country"), ["country:required"]),
        (init(country=None), ["country:type"]),
        (init(time=-0.5), ["time:minimum", "time:type"]),
        (init(time=float(MONDAY), Time=1), ["Time:extra", "time:type"]),
        (purchase(value=0), []),
        (purchase(value=True), ["purchase_value:type"]),
        (purchase(value="1"), ["purchase_value:type"]),
        (match(tier=10**40), []),
        (match(tier=4), ["game-tier:minimum"]),
        (match(a=7), ["user-a:type", "winner:type"]),
        (drop_key(match(), "user-b-postmatch-info"), []),
        (
            drop_key(match(), "user-a-postmatch-info"),
            ["user-a-postmatch-info:required"],
        ),
        (match() | {"user-b-postmatch-info": None}, ["user-b-postmatch-info:type"]),
        (match() | {"user-b-postmatch-info": info(device="🎲" * 200)}, []),
        (
            match() | {"user-b-postmatch-info": info(device="🎲" * 201)},
            ["user-b-postmatch-info.device:length"],
        ),
    ]
    events, expected = zip(*cases)
    assert in_order(validate(messages(*events)), "violations") == list(expected)


def test_constraint_override_does_not_mutate_default_schemas(messages):
    custom_schemas = with_constraint(
        WIRE_SCHEMAS, MATCH, "user-b-postmatch-info.platform", max_length=3
    )
    raw_df = messages(match())
    assert in_order(validate(raw_df, custom_schemas), "violations") == [
        ["user-b-postmatch-info.platform:length"]
    ]
    assert in_order(validate(raw_df), "violations") == [[]]
    with pytest.raises(ValueError, match="no field"):
        with_constraint(WIRE_SCHEMAS, MATCH, "tier", minimum=1)


def test_loads_new_event_types_from_json_schemas(messages):
    def build_strict_schema(**properties):
        return {
            "type": "object",
            "additionalProperties": False,
            "properties": properties,
        }

    place_schema = build_strict_schema(
        area=build_strict_schema(
            zone={"type": "integer", "minimum": 2, "required": True}
        )
    )
    header_fields = {"event-type": {"enum": ["quest"]}, "time": {"type": "integer"}}
    quest_schema = build_strict_schema(
        done={"type": "boolean"}, place=place_schema, **header_fields
    )
    quest = {"event-type": "quest", "time": 1, "done": True}
    raw_df = messages(quest, quest | {"place": {"area": {"zone": 1, "x": 0}}}, init())

    validated_df = validate(raw_df, from_json_schemas([quest_schema]))
    assert in_order(validated_df, "fault") == [None, "invalid_fields", "unknown_type"]
    assert in_order(validated_df, "violations")[1] == [
        "place.area.x:extra",
        "place.area.zone:minimum",
    ]
    quest_schema["properties"]["done"]["divisibleBy"] = 2
    with pytest.raises(ValueError, match="divisibleBy"):
        from_json_schemas([quest_schema])


def test_enum_maximum_and_pattern_are_enforced(messages):
    json_schemas = to_json_schemas(WIRE_SCHEMAS)
    fields = json_schemas["init"]["properties"]
    (
        fields["user-id"]["enum"],
        fields["country"]["pattern"],
        fields["time"]["maximum"],
    ) = (["ann", 7], r"\d$", 2**53)
    cases = [
        (init(time=2**53, country="no. 1"), []),
        (init(user=7), []),
        (init(user="7", time=2**53 + 1), ["time:maximum", "user-id:enum"]),
        (
            init(user=8, time=10**30, country="1 "),
            ["country:pattern", "time:maximum", "user-id:enum"],
        ),
        (init(country=1), ["country:type"]),
    ]
    events, expected = zip(*cases)
    assert in_order(
        validate(messages(*events), from_json_schemas(json_schemas.values())),
        "violations",
    ) == list(expected)


def append_json_members(event: dict, members: str) -> str:
    return f"{json.dumps(event)[:-1]},{members}}}"


def test_large_numbers_long_keys_and_deep_nesting_do_not_bypass_validation(messages):
    digits = "7" * 1500
    nested_json = "[" * 1200 + "]" * 1200
    long_key = "k" * 60_000
    cases = [
        (append_json_members(init(), f'"x":{digits}'), "schema: x:extra"),
        (
            append_json_members(init(country=None), f'"x":{digits}'),
            "schema: country:type; x:extra",
        ),
        (append_json_members(match(), f'"duration":{digits * 1000}'), None),
        (append_json_members(init(), f'"x":{nested_json}'), "schema: $:size"),
        (append_json_members(init(), f'"country":{nested_json}'), "schema: $:size"),
        (append_json_members(init(), f'"{long_key}":1'), "schema: $:size"),
        (nested_json, "schema: value is not an object"),
        (nested_json[1:], "decode: payload is not exactly one JSON value"),
        (
            append_json_members(init(), f'"{long_key}\\x":1'),
            "decode: payload is not exactly one JSON value",
        ),
    ]
    events, expected = zip(*cases)
    assert in_order(validate(messages(*events)), "reason") == list(expected)


def test_quality_gate_preserves_numeric_precision_and_unicode(messages):
    numbers = ["9007199254740993.0", "1e400", "1E-400", "0.1234567890123456789", "12.5"]
    users = [
        "\U0010a041",
        "\ud841",
        "\ufdd0",
        "\ufdd0\U00106041\ufdd0",
        "\udc00\U00107000\ud841",
        "\ud841" * 50,
        "1e5",
    ]
    payloads = [
        append_json_members(purchase(), f'"purchase_value":{number}')
        for number in numbers
    ]
    payloads += [json.dumps(purchase(user)) for user in users]
    payloads += [
        json.dumps(purchase(user), ensure_ascii=False) for user in users[0:4:2]
    ]
    output_payloads = in_order(
        gate.outgoing(
            gate.run_quality_checks(messages(*payloads), build_default_rules())
        ),
        "payload",
    )
    assert list(map(exact_loads, output_payloads)) == list(map(exact_loads, payloads))

    user_ids = in_order(clean_events(messages(*payloads[len(numbers) :])), "user_id")
    assert len(set(user_ids)) == len(users) and user_ids[0] == users[0]


def test_number_quoting_does_not_mask_malformed_json(messages):
    malformed_payloads = [
        "{1e5:1}",
        "[01e5]",
        "[1e5 2]",
        "[--1e5]",
        "[1.e5]",
        "[1e5.0]",
        '{"a" 1e5}',
        "1e5,2",
        '["a"1e5]',
        "[1e+]",
    ]
    assert set(in_order(validate(messages(*malformed_payloads)), "fault")) == {
        "bad_json"
    }


def test_clean_events_nulls_mistyped_fields_and_skips_unrecognized_payloads(messages):
    duplicate_keys_payload = (
        '{"event-type":"\\u0069nit","user-id":"first","user-id":7,"time":5,"time":null}'
    )
    unrecognized_payloads = ({"event-type": "heartbeat"}, "{} x", None)
    raw_df = messages(
        purchase(1.5, "2", 5.0),
        match(a=7, time=10**18),
        duplicate_keys_payload,
        *unrecognized_payloads,
    )
    assert to_sorted_tuples(
        clean_events(raw_df),
        "msg_offset",
        "time_ms",
        "user_id",
        "purchase_value",
        "user_a",
        "b_platform",
    ) == [
        (0, None, None, None, None, None),
        (1, None, None, None, None, "große"),
        (2, None, "7", None, None, None),
    ]
