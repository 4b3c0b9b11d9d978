from collections import Counter

import pytest
from pyspark.sql.functions import initcap, reverse

from matchmill.operators import gate
from matchmill.operators.rules import (
    MAX_RULES,
    UPPERCASE,
    Rule,
    load_rules,
    python_transform,
    text_transform,
)
from matchmill.plans import rule_sets
from matchmill.sources.tables import DQ_RULES, RAW_TOPIC
from matchmill.sources.topics import FolderTopic
from tests import by_hand
from tests.rows import info, init, match, purchase, topic
from tests.support import (
    index_by_partition_offset,
    records,
    sample_dir,
    stored,
    to_sorted_tuples,
)


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.001")


def trace_accepted_events(data_dir):
    """Map each accepted event's (partition, offset) to (original event, transformed event, rule steps)."""
    rules = [tuple(row.values()) for row in stored(data_dir, "dq_rules")]
    countries = dict(row.values() for row in stored(data_dir, "country_lookup"))
    validation_results = {
        position: by_hand.judge(row["payload"])
        for position, row in index_by_partition_offset(
            stored(data_dir, "raw_topic")
        ).items()
    }
    return {
        position: (result.value, *by_hand.run_rules(result.value, rules, countries))
        for position, result in validation_results.items()
        if not result.fault
    }


def test_configured_rules_match_reference_implementation(spark, data_dir, output):
    expected = trace_accepted_events(data_dir)
    cleaned = records(rule_sets.rules_apply_configured(spark, data_dir, output))
    dead_letters = index_by_partition_offset(
        records(FolderTopic(f"{output}/cleaned/status=dead_letter").read(spark))
    )

    assert len(cleaned) == len(expected)
    for position, row in index_by_partition_offset(cleaned).items():
        original, transformed, steps = expected[position]
        failed_rule = steps[-1][0] if steps and steps[-1][1] == "failed" else None
        written = [value for _, _, value in steps if value is not None]
        assert (row["event_type"], row["failed_rule"]) == (
            original["event-type"],
            failed_rule,
        )
        assert (row["status"], row["written_values"]) == (
            ("dead_letter", None) if failed_rule else ("ok", written)
        )
        assert by_hand.json_equals(row["event_json"], transformed)
        if failed_rule:
            dead_letter = by_hand.strict_loads(dead_letters[position]["payload"])
            assert (
                dead_letter["reason"].startswith("transform:")
                and dead_letter["original"] == original
            )


def test_dry_run_counts_outcomes_per_rule(spark, data_dir):
    outcome_counts = Counter(
        step[:2]
        for _, _, steps in trace_accepted_events(data_dir).values()
        for step in steps
    )
    outcomes = ("skipped", "failed", "unchanged", "changed")
    rule_numbers = [row["rule_no"] for row in stored(data_dir, "dq_rules")]
    counts = {
        rule_no: [outcome_counts[rule_no, outcome] for outcome in outcomes]
        for rule_no in rule_numbers
    }
    assert to_sorted_tuples(rule_sets.rules_dry_run(spark, data_dir)) == sorted(
        (n, sum(c), *c) for n, c in counts.items()
    )


def test_udf_exception_dead_letters_only_affected_events(spark, odd_dir):
    purchases = {
        position: event
        for position, (event, _, _) in trace_accepted_events(odd_dir).items()
        if "product-id" in event
    }
    rows = records(rule_sets.rules_user_function(spark, odd_dir))

    assert len(rows) == len(purchases)
    for position, row in index_by_partition_offset(rows).items():
        product = purchases[position]["product-id"]
        assert row["product_id"] == product
        if product.count(".") == 1:
            assert (row["status"], row["product_family"], row["reason"]) == (
                "ok",
                product.split(".")[0],
                None,
            )
        else:
            assert (row["status"], row["product_family"], row["reason"][:10]) == (
                "dead_letter",
                None,
                "transform:",
            )


def test_rule_runner_supports_custom_transforms(spark, tables):
    rules = [
        Rule(1, "init", "platform", text_transform(initcap)),
        Rule(
            2,
            "in-app-purchase",
            "purchase_value",
            python_transform(lambda value, rate: rate / value, rate=6),
        ),
        Rule(
            3,
            "match",
            "user-a-postmatch-info",
            python_transform(lambda info: {"keys": sorted(info)}),
            "summary",
        ),
    ]
    raw_df = RAW_TOPIC.read(
        spark,
        tables(raw_topic=topic(init(), purchase(value=4), match(), purchase(value=0))),
    )
    payloads = [
        payload
        for _, payload in to_sorted_tuples(
            gate.outgoing(gate.run_quality_checks(raw_df, rules)).select(
                "msg_offset", "payload"
            )
        )
    ]

    assert by_hand.json_equals(payloads[0], init(platform="Phone"))
    assert by_hand.json_equals(payloads[1], purchase(value=1.5))
    assert by_hand.json_equals(
        payloads[2], match() | {"summary": {"keys": sorted(info())}}
    )
    assert by_hand.strict_loads(payloads[3])["reason"] == "transform: division by zero"


def test_rules_read_and_write_nested_fields_from_earlier_rules(spark, tables):
    to_nested = python_transform(
        lambda text: {
            "deep": {"name": text, "n": 1.5, "no": None, "list": [1, "a"]},
            "ok": True,
        }
    )
    rules = [
        Rule(1, "init", "platform", to_nested, "made"),
        Rule(2, "init", "made.deep.name", UPPERCASE),
        Rule(3, "init", "made.deep.name", text_transform(reverse), "eman"),
        Rule(4, "init", "made.ok.nowhere", UPPERCASE),
        Rule(5, "match", "user-a-postmatch-info.platform", UPPERCASE),
        Rule(
            6,
            "match",
            "user-a-postmatch-info",
            python_transform(lambda info: info | {"saw": info["platform"]}),
        ),
        Rule(7, "match", "user-a-postmatch-info.device", UPPERCASE),
    ]
    raw_df = RAW_TOPIC.read(
        spark, tables(raw_topic=topic(init(platform='a"\ud83c'), match()))
    )
    payloads = [
        payload
        for _, payload in to_sorted_tuples(
            gate.outgoing(gate.run_quality_checks(raw_df, rules)).select(
                "msg_offset", "payload"
            )
        )
    ]

    expected_nested = {
        "name": 'A"\ud83c',
        "eman": '\ud83c"A',
        "n": 1.5,
        "no": None,
        "list": [1, "a"],
    }
    assert by_hand.json_equals(
        payloads[0],
        init(platform='a"\ud83c', made={"deep": expected_nested, "ok": True}),
    )
    assert by_hand.json_equals(
        payloads[1],
        match() | {"user-a-postmatch-info": info("PHONE", "SLAB 7") | {"saw": "PHONE"}},
    )


def test_long_rule_chain_can_end_in_lookup(spark, tables):
    chain = [(rule_no, "init", "country", "reverse", None) for rule_no in range(30)]
    data_dir = tables(
        raw_topic=topic(init()),
        dq_rules=[*chain, (30, "init", "country", "map_id_to_name", None)],
    )
    (row,) = records(rule_sets.rules_apply_configured(spark, data_dir))
    assert by_hand.json_equals(row["event_json"], init(country="Aldermere"))


def test_load_rules_rejects_more_than_max_rules(spark, tables):
    data_dir = tables(
        dq_rules=[
            (rule_no, "init", "platform", "trim", None)
            for rule_no in range(MAX_RULES + 1)
        ]
    )
    with pytest.raises(ValueError, match="at most"):
        load_rules(DQ_RULES.read(spark, data_dir), {})
