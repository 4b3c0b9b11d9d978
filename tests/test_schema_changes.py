import json
import re

from matchmill.plans.schema_changes import schema_change_impact
from matchmill.wire import INIT, get_schemas_for_type
from tests import by_hand
from tests.rows import info, init, match, purchase, topic
from tests.support import (
    index_by_partition_offset,
    get_logged_counters,
    sample_dir,
    stored,
    to_sorted_tuples,
)

COIN_BALANCE_KEY = "coin-balance-after-match"


def make_coin_balance_override(coins):
    return {"user-b-postmatch-info": info() | {COIN_BALANCE_KEY: coins}}


def test_reports_each_newly_valid_or_rejected_event_once(spark, tables, counters):
    cases = [
        (
            init(platform="Phone", time=10**18),
            ("init", "newly_rejected", ["platform:enum"]),
        ),
        (
            purchase(product="Gems.s"),
            ("in-app-purchase", "newly_rejected", ["product-id:pattern"]),
        ),
        (
            match() | make_coin_balance_override(2**31),
            (
                "match",
                "newly_rejected",
                [f"user-b-postmatch-info.{COIN_BALANCE_KEY}:maximum"],
            ),
        ),
        (
            match(tier=1) | {"consent": False},
            ("match", "newly_valid", ["consent:extra", "game-tier:minimum"]),
        ),
    ]
    unaffected = [
        init(),
        purchase(product="a.B c"),
        match() | make_coin_balance_override(2**31 - 1),
        match(tier=0),
        init(consent=1),
        None,
    ]
    data_dir = tables(raw_topic=2 * topic(*(event for event, _ in cases), *unaffected))

    assert to_sorted_tuples(schema_change_impact(spark, data_dir)) == [
        (0, offset, *row) for offset, (_, row) in enumerate(cases)
    ]
    log_entries = get_logged_counters(counters, "schema_change_impact")
    counts = {
        (entry["effect"], entry["violation"]): entry["events"] for entry in log_entries
    }
    assert (
        counts["newly_rejected", None] == 3
        and counts["newly_valid", "consent:extra"] == 1
    )


def matches_proposed_schema(event):
    if not isinstance(event, dict) or not isinstance(event.pop("consent", True), bool):
        return False
    return (
        by_hand.judge(json.dumps(event).encode(), lowest_tier=1).fault
        in (None, "time_range")
        and event.get("platform", "phone")
        in ("phone", "tablet", "browser", "desktop", "console")
        and bool(re.match("[a-z]+[.]", event.get("product-id", "a.")))
        and all(
            value[COIN_BALANCE_KEY] < 2**31
            for value in event.values()
            if isinstance(value, dict)
        )
    )


def test_impact_matches_reference_validator_on_sample_data(spark):
    expected = []
    for position, row in index_by_partition_offset(
        stored(sample_dir("sf0.01"), "raw_topic")
    ).items():
        result = by_hand.judge(row["payload"])
        if (
            was_valid := result.fault in (None, "time_range")
        ) != matches_proposed_schema(result.value):
            expected.append(
                (*position, "newly_rejected" if was_valid else "newly_valid")
            )
    impact_df = schema_change_impact(spark, sample_dir("sf0.01"))
    assert expected and to_sorted_tuples(
        impact_df, "topic_partition", "msg_offset", "effect"
    ) == sorted(expected)


def test_custom_schemas_can_drop_an_event_type(spark, tables):
    impact_df = schema_change_impact(
        spark,
        tables(raw_topic=topic(init(), match())),
        schemas=get_schemas_for_type(INIT),
    )
    assert to_sorted_tuples(impact_df) == [
        (0, 1, "match", "newly_rejected", ["event-type:unknown"])
    ]
