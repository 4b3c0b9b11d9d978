"""Tests that compare approximate aggregations with exact counts."""

import datetime
from collections import Counter, defaultdict

import pytest

from matchmill.plans import daily, topic_health
from matchmill.statements import build_job_sql
from tests.by_hand import MAX_TIMESTAMP_MS
from tests.rows import DAY, MONDAY, at, init, log, message, topic
from tests.support import records, run_sql, stored, to_sorted_tuples


def index_estimates_by_key(result):
    """Return the last column's values, keyed by a tuple of the preceding columns."""
    return {
        tuple(values[:-1]): values[-1]
        for values in (list(row.values()) for row in records(result))
    }


def test_approx_daily_users_on_edge_case_data(spark, odd_dir):
    exact_counts = index_estimates_by_key(
        run_sql(build_job_sql("daily_distinct_users"), odd_dir)
    )
    assert index_estimates_by_key(
        daily.daily_distinct_users_approx(spark, odd_dir)
    ) == pytest.approx(exact_counts, rel=0.05)


def test_approx_daily_users_at_high_cardinality(spark, tables):
    data_dir = tables(clean_topic=topic(*(init(n % 20_000) for n in range(25_000))))
    (estimate,) = index_estimates_by_key(
        daily.daily_distinct_users_approx(spark, data_dir)
    ).values()
    assert estimate == pytest.approx(20_000, rel=0.05)


@pytest.mark.parametrize("crowded", [False, True])
def test_stored_sketches_roll_up_by_day_week_and_all_time(
    spark, odd_dir, tables, output, crowded
):
    init_rows = (
        {
            "time_ms": MONDAY + n % 9 * DAY,
            "user_id": str(n % 20_000),
            "platform": "phone",
        }
        for n in range(40_000)
    )
    data_dir = tables(init_log=log(init_rows)) if crowded else odd_dir
    users_by_group = defaultdict(set)
    for row in stored(data_dir, "init_log"):
        if (
            row["user_id"] is not None
            and row["time_ms"] is not None
            and 0 <= row["time_ms"] <= MAX_TIMESTAMP_MS
        ):
            day = at(row["time_ms"]).date()
            for period in (
                ("day", day),
                ("week", day - datetime.timedelta(day.weekday())),
                ("all", None),
            ):
                for platform in ((row["platform"] or "unknown").upper(), None):
                    users_by_group[*period, platform].add(row["user_id"])

    expected = pytest.approx(
        {group: len(user_ids) for group, user_ids in users_by_group.items()}, rel=0.05
    )
    assert (
        index_estimates_by_key(daily.user_sketch_rollup(spark, data_dir, output))
        == expected
    )
    assert (
        index_estimates_by_key(
            daily.roll_up_user_sketches(spark.read.parquet(f"{output}/user_sketches"))
        )
        == expected
    )


def test_hot_keys_meet_per_topic_frequency_threshold(spark, odd_dir):
    expected = []
    for name in ("clean", "dlq", "raw"):
        counts = Counter(
            row["msg_key"]
            for row in stored(odd_dir, f"{name}_topic")
            if row["msg_key"] is not None
        )
        expected += [
            (name, key, count, counts.total())
            for key, count in counts.items()
            if 100 * count >= counts.total()
        ]
    assert to_sorted_tuples(topic_health.hot_keys_approx(spark, odd_dir)) == sorted(
        expected
    )


def test_detects_hot_key_when_cardinality_exceeds_sketch_capacity(spark, tables):
    rows = [
        message(n, None, key="early" if n < 100 else f"p{n}") for n in range(10_000)
    ]
    assert to_sorted_tuples(
        topic_health.hot_keys_approx(spark, tables(raw_topic=rows))
    ) == [("raw", "early", 100, 10_000)]
