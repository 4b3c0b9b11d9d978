"""Tests for streaming jobs across micro-batch boundaries, stops and restarts."""

import datetime
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matchmill import catalog
from matchmill.operators.aggregates import DAY_SLOTS
from matchmill.sources.backlog import MICRO_BATCH_BYTES_SETTING
from matchmill.sources.tables import TABLES
from matchmill.statements import list_sql_jobs
from matchmill.streaming import archive, closing, gate, journeys, minute, reprocessing
from tests import odd_rows
from tests.rows import (
    DAY,
    HOUR,
    MINUTE,
    MONDAY,
    at,
    init,
    log,
    match,
    message,
    purchase,
    topic,
)
from tests.support import (
    assert_matches_sql,
    data_files,
    delete_last_commits,
    records,
    get_logged_counters,
    to_sorted_tuples,
)

# The two excluded jobs read their input by offset or all at once, and have their own restart tests.
ARRIVAL_ORDER_JOBS = sorted(
    set(list_sql_jobs()) - {"hourly_close_stream", "gate_replay_cycle_stream"}
)


@pytest.fixture
def micro_batch_bytes(spark):
    yield lambda size: spark.conf.set(MICRO_BATCH_BYTES_SETTING, size)
    spark.conf.unset(MICRO_BATCH_BYTES_SETTING)


def split_into_three_batches(tables: dict[str, list]) -> list[dict[str, list]]:
    """Split each stream into three batches in arrival order.

    Rows with the same arrival time may span batches. Each duplicate is randomly
    assigned to the batch of its first occurrence or a later one.
    """
    rng = random.Random(3)
    batches = [{name: tables[name] for name in ("user_dim_store", "dq_rules")}, {}, {}]
    for table in (table for table in TABLES if table.arrival):
        table_batches = ([], [], [])
        first_batch_by_row = {}
        rows = sorted(tables[table.name], key=lambda row: row[table.arrival])
        for index, row in enumerate(rows):
            batch_index = 3 * index // len(rows)
            is_duplicate = repr(row) in first_batch_by_row
            table_batches[
                (
                    rng.randint(first_batch_by_row[repr(row)], 2)
                    if is_duplicate
                    else batch_index
                )
            ].append(row)
            first_batch_by_row.setdefault(repr(row), batch_index)
        for batch, batch_rows in zip(batches, table_batches):
            batch[table.name] = batch_rows
    return batches


@pytest.mark.parametrize(
    "job", [name for name in ARRIVAL_ORDER_JOBS if name.endswith("_stream")]
)
def test_edge_cases_match_sql_after_restarts_and_micro_batch_replay(
    spark, arrive, output, job
):
    for batch_index, batch in enumerate(
        split_into_three_batches(odd_rows.tables(seed=7))
    ):
        data_dir = arrive(**batch)
        result_df = catalog.discover_jobs()[job](spark, data_dir, output)
        if batch_index == 1:
            delete_last_commits(output)
    assert_matches_sql(result_df, job, data_dir)


def test_minute_job_deduplicates_buyers_across_batches_without_backfilling_countries(
    spark, arrive, output, capsys
):
    first_batch = [purchase("x", 4.99), purchase("y", 1.0), match("x", "x")]
    minute.minute_purchase_metrics_stream(
        spark, arrive(clean_topic=topic(*first_batch)), output
    )
    second_batch = [
        init("x", country_name="Aldermere"),
        init("y", country_name="Brevonia"),
        purchase("y"),
        purchase("z"),
    ]
    # The first init arrives at the first micro-batch's latest timestamp, so it still enriches the match.
    arrival_times = [MONDAY + 2, MONDAY + 3, MONDAY + HOUR, MONDAY + HOUR]
    data_dir = arrive(
        clean_topic=[
            message(9 + n, *args)
            for n, args in enumerate(zip(second_batch, arrival_times))
        ]
    )
    metrics_df = minute.minute_purchase_metrics_stream(spark, data_dir, output)

    assert to_sorted_tuples(
        metrics_df, "window_start", "purchase_count", "distinct_users"
    ) == [(at(MONDAY), 4, 3)]
    revenue_df, matches_df = (
        spark.read.parquet(f"{output}/minute_{name}_by_country")
        for name in ("revenue", "matches")
    )
    assert to_sorted_tuples(revenue_df, "country_name", "revenue") == [
        ("Brevonia", 1.0),
        ("UNKNOWN", pytest.approx(6.99)),
    ]
    assert to_sorted_tuples(matches_df, "country_name", "matches") == [("Aldermere", 2)]
    assert "distinct_users" in capsys.readouterr().out


def test_minute_with_only_anonymous_purchases_has_no_buyers(spark, tables):
    metrics_df = minute.minute_purchase_metrics_stream(
        spark, tables(clean_topic=topic(purchase(None, None)))
    )
    assert to_sorted_tuples(
        metrics_df, "purchase_count", "revenue", "distinct_users"
    ) == [(1, None, 0)]


def test_window_can_span_multiple_dates(spark, arrive, output):
    thursday = MONDAY - 96 * HOUR
    for batch_index, event_time in enumerate([MONDAY + 30 * HOUR, thursday]):
        data_dir = arrive(
            clean_topic=[
                message(
                    2 * batch_index + n,
                    purchase(time=event_time),
                    MONDAY + 2 * batch_index + n,
                )
                for n in (0, 1)
            ]
        )
        metrics_df = minute.minute_purchase_metrics_stream(
            spark, data_dir, output, window="7 days"
        )
    assert to_sorted_tuples(
        metrics_df, "window_start", "purchase_count", "distinct_users"
    ) == [(at(thursday), 4, 1)]


@pytest.mark.parametrize(
    "ahead, behind", [("init_log", "purchase_log"), ("purchase_log", "init_log")]
)
def test_conversion_join_handles_either_stream_arriving_first(
    spark, arrive, output, ahead, behind
):
    logs = {
        "init_log": log(
            {"user_id": "ann", "time_ms": MONDAY + hours * HOUR} for hours in (0, 5, 9)
        ),
        "purchase_log": log(
            {"user_id": "ann", "time_ms": MONDAY + minutes * MINUTE}
            for minutes in (30, 331, 900)
        ),
    }
    for name in (ahead, behind):
        conversions_df = journeys.init_to_purchase_stream(
            spark, arrive(**{name: logs[name]}), output
        )
    assert to_sorted_tuples(conversions_df, "init_event_id", "delay_ms") == [
        (0, 30 * MINUTE),
        (1, None),
        (2, None),
    ]


def test_logs_alert_when_window_reject_rate_exceeds_20_percent(
    spark, tables, output, counters
):
    at_threshold = [message(n, init() if n >= 4 else "{", MONDAY) for n in range(20)]
    above_threshold = [
        message(20 + n, init() if n >= 5 else "{", MONDAY + 10 * MINUTE)
        for n in range(20)
    ]
    rates_df = gate.reject_rate_alerts_stream(
        spark, tables(raw_topic=at_threshold + above_threshold), output
    )
    assert to_sorted_tuples(rates_df, "window_start", "alert") == [
        (at(MONDAY), False),
        (at(MONDAY + 10 * MINUTE), True),
    ]
    assert [
        alert["reject_rate"]
        for alert in get_logged_counters(counters, "reject_rate_alert")
    ] == [0.25]


def test_archive_writes_one_file_per_partition_and_preserves_unreadable_payloads(
    spark, arrive, output
):
    for offset in (0, 5):
        data_dir = arrive(
            clean_topic=[message(offset, match()), message(offset + 1, b"\xff")]
        )
        archive.clean_archive_stream(spark, data_dir, output)
    assert len(data_files(f"{output}/archive")) == 2
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/archive"),
        "msg_offset",
        "b_platform",
        "unreadable_payload",
    ) == [
        (0, "große", None),
        (1, None, b"\xff"),
        (5, "große", None),
        (6, None, b"\xff"),
    ]


def test_full_archive_files_are_not_rewritten(spark, arrive, output):
    archive.clean_archive_stream(
        spark, arrive(clean_topic=topic(init(), init())), output, full_file_rows=2
    )
    full_files = data_files(f"{output}/archive")
    manifest_df = archive.clean_archive_stream(
        spark, arrive(clean_topic=[message(2, init())]), output, full_file_rows=2
    )
    assert full_files < data_files(f"{output}/archive") and to_sorted_tuples(
        manifest_df, "messages"
    ) == [(3,)]


@pytest.mark.parametrize("size", [1, 2**30])
def test_counts_purchase_from_lagging_partition_at_any_batch_size(
    spark, arrive, output, micro_batch_bytes, size
):
    micro_batch_bytes(size)
    first_batch = [
        message(0, purchase("x"), MONDAY + 5000),
        message(1, purchase("y"), MONDAY + 6000),
    ]
    for batch in (first_batch, [message(0, purchase("z"), MONDAY + 5000, partition=1)]):
        metrics_df = minute.minute_purchase_metrics_stream(
            spark, arrive(clean_topic=batch), output
        )
    assert to_sorted_tuples(metrics_df, "purchase_count", "distinct_users") == [(3, 3)]


def test_late_inits_are_quarantined_only_beyond_allowed_lateness(
    spark, arrive, output, counters
):
    inits = log(
        {"user_id": "ann", "time_ms": MONDAY + offset_ms}
        for offset_ms in (9 * HOUR, 9 * HOUR - 1000, 0)
    )
    for batch in (inits[:1], inits):
        conversions_df = journeys.init_to_purchase_stream(
            spark, arrive(init_log=batch), output
        )
    assert to_sorted_tuples(conversions_df, "init_event_id") == [(0,), (1,)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/opening_conversions_too_late"), "event_id"
    ) == [(2,)]
    assert [entry["rows"] for entry in get_logged_counters(counters, "too_late")] == [1]


def test_minute_job_does_not_reread_stored_events_and_bounds_partition_count(
    spark, arrive, output
):
    misdated_purchases = [purchase(time=day * DAY) for day in range(10_000)]
    minute.minute_revenue_by_country_stream(
        spark, arrive(clean_topic=topic(*misdated_purchases)), output
    )
    for name in data_files(f"{output}/enriched_purchases"):
        Path(output, "enriched_purchases", name).write_text(
            "made up for the test: not Parquet"
        )
    data_dir = arrive(
        clean_topic=[message(10_000, misdated_purchases[0], MONDAY + HOUR)]
    )

    revenue_df = minute.minute_revenue_by_country_stream(spark, data_dir, output)
    assert to_sorted_tuples(revenue_df.groupBy("revenue").count()) == [
        (2.0, 1),
        (1.0, 9999),
    ]
    assert sum(path.is_dir() for path in Path(output).rglob("*")) < 3 * DAY_SLOTS


def test_hour_closes_once_after_slowest_partition_passes_it(
    spark, arrive, output, counters
):
    leading_messages = [
        message(offset, purchase(), MONDAY + hours * HOUR)
        for offset, hours in enumerate([0, 2, 0])
    ]
    lagging_messages = [
        message(offset, purchase("bob"), MONDAY + offset * HOUR, partition=1)
        for offset in (0, 1)
    ]
    columns = "hour_start", "closed", "messages", "buyers"

    hourly_df = closing.hourly_close_stream(
        spark, arrive(clean_topic=leading_messages), output, partitions=[0, 1]
    )
    assert to_sorted_tuples(hourly_df, *columns) == [
        (at(MONDAY), False, 1, 1),
        (at(MONDAY + 2 * HOUR), False, 2, 1),
    ]
    delete_last_commits(output)
    hourly_df = closing.hourly_close_stream(
        spark, arrive(clean_topic=lagging_messages), output
    )
    assert to_sorted_tuples(hourly_df.filter("closed"), *columns) == [
        (at(MONDAY), True, 2, 2)
    ]
    assert spark.read.parquet(f"{output}/closed_hours").count() == 1
    assert [
        partition["last_offset"]
        for partition in get_logged_counters(counters, "hour_closer")[-1]["partitions"]
    ] == [2, 1]
    with pytest.raises(StreamingQueryException, match="closed without waiting"):
        closing.hourly_close_stream(
            spark, arrive(clean_topic=[message(0, init(), partition=2)]), output
        )


def test_replay_recovers_only_messages_that_pass_fixed_rules(
    spark, tables, output, counters
):
    data_dir = tables(
        raw_topic=2
        * topic(
            *(purchase(product=name) for name in ("a.b", "große.b.c", "plain")), "{"
        )
    )
    for _ in range(2):
        assert to_sorted_tuples(
            reprocessing.gate_replay_cycle_stream(spark, data_dir, output).drop(
                "topic_partition"
            )
        ) == [
            (0, None, "clean", "A"),
            (1, None, "transform", None),
            (2, None, "transform", None),
            (3, None, "decode", None),
            (4, 1, "clean", "GROSSE"),
            (5, 2, "transform", None),
        ]
    assert get_logged_counters(counters, "gate_replay_cycle")[0] == {
        "replayed": 2,
        "skipped": 1,
        "recovered": 1,
    }
    failures = get_logged_counters(counters, "quality_gate_failures")
    assert failures[0] == {"batch_id": 0, "transform: rule 5": 2, "decode: bad_json": 1}
