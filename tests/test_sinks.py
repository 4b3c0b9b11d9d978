"""Tests for sink idempotency and atomicity across reruns, replayed batches and failed writes."""

import datetime
import os

import pytest
from pyspark.errors import PySparkException

from matchmill.plans import daily, minute
from matchmill.sources.sinks import (
    BatchStore,
    MergeOnReadStore,
    PartitionedTable,
    ReleaseStore,
)
from matchmill.sources.tables import RAW_TOPIC
from matchmill.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.rows import DAY, MINUTE, MONDAY, at, init, message, purchase, topic
from tests.support import assert_matches_sql, data_files, records, to_sorted_tuples


def test_batch_append_is_atomic_and_idempotent(spark, output):
    store = BatchStore(spark, output, "id bigint")
    with pytest.raises(PySparkException):
        store.append(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('made up')) AS id"), 0
        )
    assert to_sorted_tuples(store.read()) == []

    store.append(spark.range(2), 0)
    store.append(spark.range(5), 0)
    assert to_sorted_tuples(store.read()) == [(0,), (1,)]


def test_batch_store_rejects_batches_from_new_checkpoint(spark, output):
    store = BatchStore(spark, output, "id bigint")
    for batch_id in (0, 1):
        store.append(spark.range(1), batch_id)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        store.append(spark.range(1), 0)


def test_partitioned_table_merge_is_idempotent(spark, output):
    table = PartitionedTable(spark, output, "total bigint, part int", ["part"])

    def merge_totals(existing_df, updates_df):
        return (
            existing_df.unionByName(updates_df)
            .groupBy("part")
            .sum("total")
            .toDF("part", "total")
        )

    for batch_id, num_partitions in ((0, 2), (1, 1), (1, 1)):
        table.merge(
            spark.range(num_partitions).selectExpr("5L AS total", "int(id) AS part"),
            batch_id,
            merge_totals,
        )
    assert to_sorted_tuples(table.read(), "part", "total") == [(0, 10), (1, 5)]


def test_merge_on_read_compaction_is_idempotent_and_limits_directory_count(
    spark, output
):
    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF("key", "total")

    store = MergeOnReadStore(spark, output, "key bigint, total bigint", sum_by_key)
    for batch_id in sorted([*range(18), 7, 8]):
        store.add(
            spark.range(batch_id % 2, 2, numPartitions=1).selectExpr(
                "id AS key", "1L AS total"
            ),
            batch_id,
        )
    assert to_sorted_tuples(store.read()) == [(0, 9), (1, 18)]
    assert (
        store.last_batch() == 17
        and len(os.listdir(output)) == 9
        and store.unmerged(17).count() == 7
    )


def test_producers_sharing_a_topic_do_not_overwrite_messages(spark, tables, output):
    messages_df = RAW_TOPIC.read(spark, tables(raw_topic=topic(init(), init(), init())))
    shared_topic = FolderTopic(output)
    shared_topic.publish(messages_df.filter("msg_offset = 0"), "stream", 0)
    shared_topic.publish_new(messages_df.filter("msg_offset = 1"), "batch")
    shared_topic.publish_new(messages_df.filter("msg_offset >= 1"), "batch")
    assert to_sorted_tuples(shared_topic.read(spark), "msg_offset") == [
        (0,),
        (1,),
        (2,),
    ]
    shared_topic.publish_new(messages_df, "another batch")
    assert (
        len(
            set(
                to_sorted_tuples(
                    shared_topic.read(spark), "topic_partition", "msg_offset"
                )
            )
        )
        == 6
    )


def test_kafka_url_parsing_and_record_conversion(spark):
    assert open_topic("kafka://one:9092,two:9092/raw") == KafkaTopic(
        "one:9092,two:9092", "raw"
    )
    assert open_topic("kafka://one:9092/raw?startingOffsets=latest").read_options == {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "raw",
        "startingOffsets": "latest",
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://one:9092")

    kafka_df = spark.range(1).selectExpr(
        "binary('ann') AS key",
        "X'ff' AS value",
        "3 AS partition",
        "9L AS offset",
        "timestamp_millis(0) AS timestamp",
    )
    assert records(from_kafka_records(kafka_df)) == [
        message(9, b"\xff", arrived=0, partition=3, key="ann")
    ]
    assert records(to_kafka_records(from_kafka_records(kafka_df))) == [
        {"key": "ann", "value": b"\xff"}
    ]


def test_daily_loads_restate_only_dates_with_new_users(spark, tables, output):
    arrivals = [
        (init("ann", MONDAY - DAY), MONDAY),
        (init("ann", MONDAY), MONDAY),
        (init("ann", MONDAY - DAY), MONDAY + DAY),
        (init("bob", MONDAY), MONDAY + DAY),
    ]
    data_dir = tables(
        clean_topic=[
            message(offset, *arrival) for offset, arrival in enumerate(arrivals)
        ]
    )
    sunday, monday, tuesday = (datetime.date(2025, 4, day) for day in (6, 7, 8))
    daily.daily_users_incremental(spark, data_dir, output, before=tuesday)
    original_files = data_files(f"{output}/daily_distinct_users/event_date={sunday}")

    for _ in range(2):
        changes_df = daily.daily_users_incremental(spark, data_dir, output)
        assert to_sorted_tuples(
            changes_df, "load_date", "event_date", "distinct_users", "is_restatement"
        ) == [
            (monday, sunday, 1, False),
            (monday, monday, 1, False),
            (tuesday, monday, 2, True),
        ]
    daily_users_df = spark.read.parquet(f"{output}/daily_distinct_users")
    assert to_sorted_tuples(daily_users_df, "event_date", "distinct_users") == [
        (sunday, 1),
        (monday, 2),
    ]
    assert (
        data_files(f"{output}/daily_distinct_users/event_date={sunday}")
        == original_files
    )


def test_intraday_incremental_loads_match_full_load(spark, arrive, output):
    arrivals = [
        ("ann", MONDAY),
        ("bob", MONDAY + MINUTE),
        ("cy", MONDAY + DAY),
        ("cy", MONDAY - 1),
        ("ann", MONDAY),
    ]
    messages = [
        message(offset, init(user), arrival_ms)
        for offset, (user, arrival_ms) in enumerate(arrivals)
    ]
    for batch in (messages[:1], messages[1:3], messages[3:]):
        changes_df = daily.daily_users_incremental(
            spark, data_dir := arrive(clean_topic=batch), output
        )
        assert_matches_sql(changes_df, "daily_users_incremental", data_dir)
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/daily_distinct_users"), "distinct_users"
    ) == [(3,)]


def test_previous_minute_report_release_remains_readable(spark, tables, output):
    data_dir = tables(clean_topic=topic(purchase(), purchase(time=MONDAY + MINUTE)))
    releases = ReleaseStore(spark, f"{output}/minute_reports")
    release_dfs = []
    for window in ("1 minute", "1 hour"):
        minute.minute_aggregates_backfill(spark, data_dir, output, window)
        release_dfs.append(
            spark.read.parquet(releases.current("minute_purchase_metrics"))
        )

    by_minute, by_hour = (
        to_sorted_tuples(df, "window_start", "purchase_count", "distinct_users")
        for df in release_dfs
    )
    assert by_minute == [(at(MONDAY), 1, 1), (at(MONDAY + MINUTE), 1, 1)]
    assert by_hour == [(at(MONDAY), 2, 1)]
