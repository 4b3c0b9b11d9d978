"""Replaying, reprocessing and salvaging dead letters. The broken payloads are made up for the tests."""

import json
from collections import Counter

from matchmill.plans import dead_letters
from matchmill.plans.quality import clean_events_backfill
from matchmill.sources.topics import FolderTopic
from matchmill.streaming.gate import Replay, dlq_replay
from matchmill.streaming.minute import raw_to_minute_report_stream
from tests import by_hand
from tests.rows import (
    COUNTRIES,
    MONDAY,
    encode_payload,
    at,
    init,
    letter,
    match,
    message,
    purchase,
    topic,
    drop_key,
)
from tests.support import (
    index_by_partition_offset,
    records,
    get_logged_counters,
    sample_dir,
    stored,
    to_sorted_tuples,
)


def load_original_payloads(data_dir):
    """Map each DLQ record's (partition, offset) to its original payload, or None if that is not a JSON object."""
    dlq_rows = index_by_partition_offset(stored(data_dir, "dlq_topic"))
    originals = {
        position: by_hand.parse_dead_letter(row["payload"]).get("original")
        for position, row in dlq_rows.items()
    }
    return {
        position: original if isinstance(original, dict) else None
        for position, original in originals.items()
    }


def test_replay_republishes_json_objects_unchanged(spark, odd_dir, counters):
    expected = load_original_payloads(odd_dir)
    rows = records(dlq_replay(spark, odd_dir))

    assert len(rows) == len(expected)
    for position, row in index_by_partition_offset(rows).items():
        original = expected[position]
        if original is None:
            assert row["replayed"] is False
            assert (row["event_type"], row["field_count"], row["original_json"]) == (
                None,
                None,
                None,
            )
        else:
            event_type = original.get("event-type")
            assert row["replayed"] and by_hand.json_equals(
                row["original_json"], original
            )
            assert row["event_type"] == (
                event_type if isinstance(event_type, str) else None
            )
            assert row["field_count"] == len(original)
    skipped = list(expected.values()).count(None)
    assert get_logged_counters(counters, "replay") == [
        {"batch_id": 0, "replayed": len(rows) - skipped, "skipped": skipped}
    ]


def test_replay_preserves_unpaired_surrogates(spark, tables):
    original = init("\ud83c", platform="🎲\udfb2\\ud83c")
    (row,) = records(dlq_replay(spark, tables(dlq_topic=topic(letter(original)))))
    assert json.loads(row["original_json"]) == original


def test_second_replay_processes_only_new_records(spark, arrive, output, counters):
    dlq_replay(spark, arrive(dlq_topic=topic(letter(init()), letter("{"))), output)
    dlq_replay(spark, arrive(dlq_topic=[message(2, letter(purchase()))]), output)
    assert [
        (run["replayed"], run["skipped"])
        for run in get_logged_counters(counters, "replay")
    ] == [(1, 1), (1, 0)]
    assert to_sorted_tuples(
        FolderTopic(f"{output}/raw_topic.parquet").read(spark), "msg_offset"
    ) == [(0,), (2,)]


def test_replay_and_dedup_preserve_numeric_precision(spark, tables):
    huge_number = "1e" + "9" * 30
    groups = [
        ["9007199254740993.0", "9007199254740993"],
        ["9007199254740992"],
        ["1e400", "10e399"],
        ["2e400"],
    ]
    groups += [
        ["1e-400"],
        ["0", "-0.0", "0e7"],
        ["-100", "-1E+2"],
        ["100"],
        [huge_number],
    ]
    originals = [f'{{"n":[{number}]}}' for group in groups for number in group]
    data_dir = tables(
        dlq_topic=topic(*(f'{{"original":{text}}}' for text in originals))
    )

    replayed = [
        text
        for _, text in to_sorted_tuples(
            dlq_replay(spark, data_dir), "msg_offset", "original_json"
        )
    ]
    assert replayed == originals
    deduplicated = to_sorted_tuples(
        dead_letters.dlq_replay_dedup(spark, data_dir), "msg_offset", "letters"
    )
    assert [count for _, count in deduplicated] == list(map(len, groups))


def test_reprocessing_applies_updated_constraint(spark, odd_dir, output, counters):
    dlq_rows = index_by_partition_offset(stored(odd_dir, "dlq_topic"))
    originals = load_original_payloads(odd_dir)
    rows = records(dead_letters.dlq_fix_and_reprocess(spark, odd_dir, output))

    assert len(rows) == len(originals)
    for position, row in index_by_partition_offset(rows).items():
        reason = by_hand.parse_dead_letter(dlq_rows[position]["payload"]).get("reason")
        original = originals[position]
        assert row["old_stage"] == (
            reason.partition(":")[0]
            if isinstance(reason, str) and ":" in reason
            else None
        )
        payload = (
            json.dumps(original)
            .replace(": Infinity", ": 1e999")
            .replace(": -Infinity", ": -1e999")
            .encode()
        )
        outcome = (
            "skipped"
            if original is None
            else by_hand.judge(payload, lowest_tier=1).stage or "clean"
        )
        event = (
            by_hand.run_rules(original, by_hand.DEFAULT_RULES, COUNTRIES)[0]
            if outcome == "clean"
            else {}
        )
        platform = event.get("user-a-postmatch-info", event).get("platform")
        expected = (
            outcome,
            event.get("event-type"),
            platform,
            event.get("country_name"),
        )
        assert (
            row["outcome"],
            row["event_type"],
            row["platform"],
            row["country_name"],
        ) == expected
    assert Counter(
        get_logged_counters(counters, "dlq_fix_and_reprocess")[0]
    ) == Counter(row["outcome"] for row in rows)


def test_reprocessing_writes_recovered_events_and_new_dlq_records(
    spark, tables, output
):
    data_dir = tables(
        dlq_topic=topic(
            letter(match(tier=1)), letter(match(tier=0)), letter(init(time=10**18))
        )
    )
    assert to_sorted_tuples(
        dead_letters.dlq_fix_and_reprocess(spark, data_dir, output), "outcome"
    ) == [
        ("clean",),
        ("schema",),
        ("transform",),
    ]
    rows = records(spark.read.parquet(f"{output}/reprocessed"))
    payloads = {row["msg_offset"]: json.loads(row["payload"]) for row in rows}
    assert payloads[0]["user-b-postmatch-info"]["platform"] == "GROSSE"
    assert (payloads[1]["reason"], payloads[1]["original"]) == (
        "schema: game-tier:minimum",
        match(tier=0),
    )


def test_replay_deduplicates_equivalent_json(spark, tables, counters):
    duplicates = [
        '{"a":[1,{"x":5,"y":null}],"b":"é"}',
        '{ "b": "\\u00e9", "a": [1.0, {"y": null, "x": 50e-1}], "b": "é" }',
    ]
    distinct = ['{"a":[{"x":5,"y":null},1],"b":"é"}', '{"a":[1,{"x":5}],"b":"é"}']
    distinct += ['{"a":["1",{"x":5,"y":null}],"b":"é"}']
    distinct += [
        '{"a":[true,{"x":5,"y":null}],"b":"é"}',
        f'{{"n":{10**30}}}',
        f'{{"n":{10**30 + 1}}}',
    ]
    payloads = [f'{{"original":{text}}}' for text in [*duplicates, *distinct, '"{}"']]
    result_df = dead_letters.dlq_replay_dedup(spark, tables(dlq_topic=topic(*payloads)))

    distinct_rows = [(offset, 1, at(MONDAY + offset)) for offset in range(2, 8)]
    assert to_sorted_tuples(result_df, "msg_offset", "letters", "last_seen") == [
        (0, 2, at(MONDAY + 1)),
        *distinct_rows,
    ]
    assert get_logged_counters(counters, "dlq_replay_dedup") == [
        {"replayed": 7, "duplicate": 1, "skipped": 1}
    ]


def test_replay_dedup_matches_pairwise_comparison(spark):
    data_dir = sample_dir("sf0.01")
    dlq_rows = index_by_partition_offset(stored(data_dir, "dlq_topic"))
    unique_events = []
    by_arrival = sorted(
        load_original_payloads(data_dir).items(),
        key=lambda item: (dlq_rows[item[0]]["broker_ts"], item[0]),
    )
    for position, original in by_arrival:
        if existing := [
            event for event in unique_events if event["original"] == original
        ]:
            existing[0]["letters"] += 1
        elif original is not None:
            unique_events.append(
                {"position": position, "original": original, "letters": 1}
            )

    replayed = index_by_partition_offset(
        records(dead_letters.dlq_replay_dedup(spark, data_dir))
    )
    assert {
        position: (json.loads(row["original_json"]), row["letters"])
        for position, row in replayed.items()
    } == {
        event["position"]: (event["original"], event["letters"])
        for event in unique_events
    }


def test_salvage_recovers_events_from_malformed_payloads(spark, tables):
    event = init("o'hara {x}")
    text = json.dumps(init("o'hara {x}"))
    minimal_match = drop_key(match(), "user-b-postmatch-info")
    cases = [
        (text + text, [event]),
        (text + json.dumps(purchase()), [event, purchase()]),
        ("﻿" + text + " trailing", [event]),
        ([event], [event]),
        (json.dumps(text), [event]),
        (text.replace('"', "'"), [event]),
        (text[:-1] + ",}", [event]),
        (text.replace("platform", "pl�tform"), [event]),
        (text.encode("utf-16").decode(errors="replace"), [event]),
        (
            json.dumps(minimal_match)[:-1] + ', "user-b-postmatch-info": {"coin-bal',
            [minimal_match],
        ),
        (json.dumps(minimal_match)[:-2], []),
        ("ping", []),
        (None, []),
    ]
    dlq_payloads = [letter(original, "decode: made up") for original, _ in cases]
    rows = records(
        dead_letters.dlq_salvage_malformed(
            spark, tables(dlq_topic=topic(*dlq_payloads, letter(event)))
        )
    )

    assert {row["msg_offset"] for row in rows} == set(range(len(cases)))
    for offset, (original, expected_events) in enumerate(cases):
        parts = sorted(
            (row for row in rows if row["msg_offset"] == offset),
            key=lambda row: row["part_no"],
        )
        salvaged = [row["event_json"] for row in parts if row["outcome"] == "salvaged"]
        assert [json.loads(text) for text in salvaged] == expected_events, original
        assert not any(by_hand.judge(encode_payload(text)).fault for text in salvaged)
