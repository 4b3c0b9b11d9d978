"""Tests that compare the quality gate jobs with a row-by-row reference implementation."""

import math
import time
from collections import Counter

import pytest

from matchmill.plans import quality
from matchmill.sources.topics import FolderTopic
from matchmill.streaming.gate import dq_gate_stream
from tests import by_hand
from tests.rows import COUNTRIES, DAY, MONDAY, init, log, message, purchase, topic
from tests.support import (
    index_by_partition_offset,
    data_files,
    delete_last_commits,
    records,
    get_logged_counters,
    stored,
    to_sorted_tuples,
)


def count_by_partition_offset(rows):
    return Counter((row["topic_partition"], row["msg_offset"]) for row in rows)


def test_stream_routes_all_rows_and_logs_counts(spark, odd_dir, counters):
    raw_rows = stored(odd_dir, "raw_topic")
    start_ms = int(time.time() * 1000)
    routed_rows = records(dq_gate_stream(spark, odd_dir))

    assert count_by_partition_offset(routed_rows) == count_by_partition_offset(raw_rows)
    raw_by_position = index_by_partition_offset(raw_rows)
    for position, row in index_by_partition_offset(routed_rows).items():
        expected = by_hand.judge(raw_by_position[position]["payload"])
        assert (row["status"], row["stage"]) == (
            "dead_letter" if expected.stage else "ok",
            expected.stage,
        )
        if expected.stage:
            dlq_record = by_hand.strict_loads(row["record_json"])
            assert (
                dlq_record["reason"] == row["reason"]
                and start_ms <= dlq_record["failed_at"] <= time.time() * 1000
            )
        else:
            clean_event, _ = by_hand.run_rules(
                expected.value, by_hand.DEFAULT_RULES, COUNTRIES
            )
            assert row["reason"] is None and by_hand.json_equals(
                row["record_json"], clean_event
            )
    num_clean = sum(row["status"] == "ok" for row in routed_rows)
    counts = {
        "batch_id": 0,
        "processed": len(raw_rows),
        "clean": num_clean,
        "dead_letter": len(raw_rows) - num_clean,
    }
    assert get_logged_counters(counters, "quality_gate") == [counts]


def test_stream_resumes_without_losing_or_rewriting_records(spark, arrive, output):
    before = to_sorted_tuples(
        dq_gate_stream(spark, arrive(raw_topic=topic(init(), "{")), output)
    )
    files_before = data_files(output)
    delete_last_commits(output)
    after = to_sorted_tuples(
        dq_gate_stream(spark, arrive(raw_topic=[message(2, purchase())]), output)
    )
    assert after[:2] == before and len(after) == 3
    assert files_before < data_files(output)


def test_quarantine_preserves_rejected_payloads(spark, odd_dir):
    rejected = [
        row
        for row in stored(odd_dir, "raw_topic")
        if by_hand.judge(row["payload"]).fault
    ]
    quarantined = records(quality.dead_letter_records(spark, odd_dir))

    assert count_by_partition_offset(quarantined) == count_by_partition_offset(rejected)
    rejected_by_position = index_by_partition_offset(rejected)
    for position, row in index_by_partition_offset(quarantined).items():
        payload = rejected_by_position[position]["payload"]
        expected = by_hand.judge(payload)
        assert (row["stage"], row["fault"]) == (expected.stage, expected.fault)
        assert row["original_is_json"] == (expected.stage != "decode")
        assert row["original_text"] == (
            None if payload is None else payload.decode(errors="replace")
        )
        assert row["reason"].startswith(f"{expected.stage}:")


def test_backfill_overwrites_only_affected_partitions(spark, tables, output):
    def run_backfill(*events):
        return quality.clean_events_backfill(
            spark, tables(raw_topic=topic(*events)), output
        )

    run_backfill(init("old", MONDAY - DAY), init("replaced"), purchase("kept"))
    assert to_sorted_tuples(run_backfill(init("new"), "not json"), "user_id") == [
        ("kept",),
        ("new",),
        ("old",),
    ]
    assert to_sorted_tuples(
        FolderTopic(f"{output}/dead_letters").read(spark), "msg_offset"
    ) == [(1,)]


def test_backfill_preserves_dlq_records_from_other_days(spark, tables, output):
    for day in (0, 1):
        quality.clean_events_backfill(
            spark,
            tables(raw_topic=[message(day, "not json", MONDAY + day * DAY)]),
            output,
        )
    assert to_sorted_tuples(
        FolderTopic(f"{output}/dead_letters").read(spark), "msg_offset"
    ) == [(0,), (1,)]


def test_end_to_end_batch_reconciles_row_counts(spark, tables, output, counters):
    data_dir = tables(
        raw_topic=topic(
            init(7),
            init("7", platform="PHONE", country="9"),
            init("bob", time=-1),
            None,
        )
    )
    report_df = quality.raw_to_daily_users(spark, data_dir, output)
    assert to_sorted_tuples(
        report_df, "country_name", "platform", "distinct_users"
    ) == [("Aldermere", "PHONE", 1)]
    assert get_logged_counters(counters, "raw_to_daily_users") == [
        {"processed": 4, "ok": 2, "dead_letter": 2}
    ]


def to_wire_format(record: dict) -> dict:
    key_overrides = {"time_ms": "time", "purchase_value": "purchase_value"}
    return {
        key_overrides.get(name, name.replace("_", "-")): (
            to_wire_format(value) if isinstance(value, dict) else value
        )
        for name, value in record.items()
        if name not in ("event_id", "logged_at")
        and value is not None
        and not (isinstance(value, float) and not math.isfinite(value))
    }


def test_only_valid_events_are_published(spark, odd_dir, output):
    log_tables = {
        "init": "init_log",
        "in-app-purchase": "purchase_log",
        "match": "match_log",
    }
    events = {
        (event_type, row["event_id"]): {"event-type": event_type} | to_wire_format(row)
        for event_type, table_name in log_tables.items()
        for row in stored(odd_dir, table_name)
    }
    validation_results = records(quality.publish_events(spark, odd_dir, output))

    assert sorted(
        (row["event_type"], row["event_id"]) for row in validation_results
    ) == sorted(events)
    for row in validation_results:
        event = events[row["event_type"], row["event_id"]]
        violations = by_hand.judge(message(0, event)["payload"]).violations
        assert row["bad_fields"] == sorted(
            {violation.rpartition(":")[0] for violation in violations}
        )
        assert row["is_valid"] == (not violations)
        assert (
            row["payload_json"] is None
            if violations
            else by_hand.json_equals(row["payload_json"], event)
        )
    published = [
        row["payload"].decode()
        for row in records(FolderTopic(f"{output}/raw_topic.parquet").read(spark))
    ]
    assert sorted(published) == sorted(
        row["payload_json"] for row in validation_results if row["is_valid"]
    )


def test_strict_mode_fails_before_publishing_any_events(spark, tables, output):
    init_row = {"time_ms": MONDAY, "user_id": "ann", "country": "1"}
    data_dir = tables(init_log=log([init_row | {"platform": "phone"}, init_row]))
    with pytest.raises(quality.InvalidEventsError, match="platform"):
        quality.publish_events(spark, data_dir, output, strict=True)
    assert not data_files(f"{output}/raw_topic.parquet")
