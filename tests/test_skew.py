"""Test that skew-aware operators match their naive equivalents and spread hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_millis

from matchmill.operators.ordered import (
    OffsetFunction,
    RunningAggregate,
    as_of_join,
    with_ordered_window,
    with_cumulative_counts,
)
from matchmill.operators.skew import find_hot_keys, salted_join
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: about half share one key, and half of those one timestamp. Null is also a hot key."""
    rng = random.Random(5)
    return [
        (
            row_id,
            rng.choice(
                ["guest", "guest", "guest", None, "ann", f"p{rng.randrange(300)}"]
            ),
            rng.choice([0, 0, 0, None, rng.randrange(-50, 50), rng.randrange(10**6)]),
            rng.choice([None, rng.randrange(-9, 9), rng.randrange(1000)]),
        )
        for row_id in range(4000)
    ]


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, "id long, user string, time long, value long")


def compute_max_task_share(rows):
    """Return the fraction of rows in the largest partition, with AQE and automatic broadcast joins disabled."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    conf = rows.sparkSession.conf
    for key, value in settings.items():
        conf.set(key, value)
    try:
        partition_sizes = rows.select("*").rdd.glom().map(len).collect()
    finally:
        for key in settings:
            conf.unset(key)
    return max(partition_sizes) / sum(partition_sizes)


def test_chunked_windows_match_native_windows_and_reduce_skew(events):
    columns = {
        "before": OffsetFunction("lag", "value"),
        "after": OffsetFunction("lead", "struct(value, id)"),
        **{name: RunningAggregate(name, "value") for name in ("sum", "min", "max")},
    }
    window_spec = "PARTITION BY user ORDER BY time, id"
    native_df = events.selectExpr(
        "*",
        *(f"{column.over(window_spec)} AS {name}" for name, column in columns.items()),
    )
    chunked_df = with_ordered_window(
        events, ["user"], ["time", "id"], ["id"], **columns
    )

    assert sorted(chunked_df.collect()) == sorted(native_df.collect())
    assert (
        compute_max_task_share(native_df) > 0.45
        and compute_max_task_share(chunked_df) < 0.3
    )


@pytest.mark.parametrize("looking_ahead", [False, True])
def test_as_of_join_matches_brute_force_search(events, rows, looking_ahead):
    events_df = events.withColumn("ts", timestamp_millis("time"))
    aggregate = RunningAggregate("min" if looking_ahead else "max", "struct(time, id)")
    joined_df = as_of_join(
        events_df.filter("id % 4 = 0"),
        events_df.filter("id % 4 > 0"),
        ["user"],
        "ts",
        aggregate,
        ["id"],
        looking_ahead,
    )

    def find_as_of_id(user, time):
        history = [
            (t, row_id)
            for row_id, u, t, _ in rows
            if row_id % 4 and u == user and None not in (user, time, t)
        ]
        if looking_ahead:
            return min(
                (candidate for candidate in history if candidate[0] >= time),
                default=(None, None),
            )[1]
        return max(
            (candidate for candidate in history if candidate[0] <= time),
            default=(None, None),
        )[1]

    expected = [
        (row_id, find_as_of_id(user, time)) for row_id, user, time, _ in rows[::4]
    ]
    assert to_sorted_tuples(joined_df.selectExpr("id", "found.id AS found")) == expected


def test_cumulative_counts_on_high_cardinality_histogram(events, rows):
    histogram_df = events.filter("time IS NOT NULL").groupBy("user", "time").count()
    cumulative_df = with_cumulative_counts(
        histogram_df, ["user"], "time", "count"
    ).filter("user IS NULL OR user = 'guest'")
    for user, time, cumulative_count, total_count in to_sorted_tuples(
        cumulative_df, "user", "time", "last_place", "places"
    ):
        times = [t for _, u, t, _ in rows if u == user and t is not None]
        assert (cumulative_count, total_count) == (
            sum(t <= time for t in times),
            len(times),
        )


def test_salted_join_matches_unsalted_join_and_reduces_skew(events):
    dimension_df = (
        events.filter("user != 'p7'").groupBy("user").agg(F.min("id").alias("first_id"))
    )
    unsalted_df = events.join(dimension_df, "user", "left")
    salted_df = salted_join(events, dimension_df, "user", ["id"])

    assert list(find_hot_keys(events, "user", ["id"]).pieces) == ["guest", "ann"]
    assert to_sorted_tuples(salted_df, "id", "user", "first_id") == to_sorted_tuples(
        unsalted_df, "id", "user", "first_id"
    )
    assert (
        compute_max_task_share(unsalted_df) > 0.45
        and compute_max_task_share(salted_df) < 0.3
    )
