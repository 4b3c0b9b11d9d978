"""Test that streaming jobs avoid redundant work and that their optimizations do not change results."""

import json
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from matchmill.sources.backlog import stream_all_available
from matchmill.sources.sinks import PartitionedTable, distinct_values
from matchmill.sources.tables import CLEAN_TOPIC, POSITION_COLUMNS, RAW_TOPIC
from matchmill.sources.topics import SequentialOffsetTopic
from matchmill.streaming import minute, reprocessing
from tests.rows import HOUR, MINUTE, MONDAY, at, init, match, message, purchase, topic
from tests.support import to_sorted_tuples


def leaves(df):
    """Return the leaf node names of the optimized logical plan, one per scan."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaf_nodes.apply(index).nodeName() for index in range(leaf_nodes.size())]


def test_enricher_recovers_partial_micro_batch_and_rejects_different_checkpoint(
    spark, arrive, output
):
    def make_enricher(data_dir, checkpoint):
        return minute.Enricher(
            stream_all_available(spark, data_dir, CLEAN_TOPIC),
            output,
            f"{output}/{checkpoint}",
        )

    failing_enricher = make_enricher(
        arrive(clean_topic=topic(purchase(), match(), init())), "first"
    )
    failing_enricher.players.append = Mock(side_effect=OSError("made up for the test"))
    with pytest.raises(StreamingQueryException, match="made up"):
        failing_enricher.run()

    data_dir = arrive(clean_topic=[message(3, init(), MONDAY + HOUR)])
    (resumed_enricher := make_enricher(data_dir, "first")).run()
    assert to_sorted_tuples(resumed_enricher.enriched(), "msg_offset", "user_role") == [
        (0, "buyer"),
        (1, "a"),
        (1, "b"),
    ]
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        make_enricher(data_dir, "second").run()


@pytest.fixture
def odd_backlog(tables):
    """Return a data directory with duplicates, nulls, offset gaps and an offset collision, plus the expected reprocessing output."""
    fixable_event = purchase(product="a.b.c")
    messages = [
        *2
        * [
            message(0, fixable_event),
            message(1, None),
            message(2, purchase(product="plain")),
            message(7, init()),
        ],
        message(None, fixable_event, partition=2),
        message(3, fixable_event, partition=None),
        message(2**40, fixable_event, partition=1),
        message(2**40, match(), partition=1),
    ]
    return tables(raw_topic=messages), [
        (0, 0, None, "transform", None),
        (0, 1, None, "decode", None),
        (0, 2, None, "transform", None),
        (0, 7, None, "clean", None),
        (0, 8, 0, "clean", "A"),
        (0, 9, 2, "transform", None),
        *2 * [(1, 2**40, None, "clean", None)],
        *2 * [(1, 2**40, None, "transform", None)],
        (1, 2**40 + 1, 2**40, "clean", "A"),
    ]


def test_first_replay_reads_only_dead_letters(spark, odd_backlog, output, monkeypatch):
    monkeypatch.setattr(
        reprocessing, "Replay", replay_spy := Mock(wraps=reprocessing.Replay)
    )
    monkeypatch.setattr(
        SequentialOffsetTopic,
        "scan",
        scan_spy := Mock(wraps=SequentialOffsetTopic(RAW_TOPIC.path(output)).scan),
    )
    data_dir, expected = odd_backlog
    assert (
        to_sorted_tuples(reprocessing.gate_replay_cycle_stream(spark, data_dir, output))
        == expected
    )

    dead_letters_df = replay_spy.call_args.args[0]
    assert dead_letters_df._jdf.queryExecution().analyzed().collectLeaves().size() == 1
    scan_spy.assert_not_called()


def test_restart_after_failure_before_replay_assigns_same_offsets(
    spark, odd_backlog, output, monkeypatch
):
    data_dir, expected = odd_backlog
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(
            reprocessing, "Replay", Mock(side_effect=OSError("made up for the test"))
        )
        reprocessing.gate_replay_cycle_stream(spark, data_dir, output)
    assert (
        to_sorted_tuples(reprocessing.gate_replay_cycle_stream(spark, data_dir, output))
        == expected
    )


def test_reprocessing_handles_empty_topic(spark, tables):
    assert not to_sorted_tuples(reprocessing.gate_replay_cycle_stream(spark, tables()))


def test_offset_assignment_continues_from_last_offsets_across_batches(
    spark, tables, output
):
    messages_df = RAW_TOPIC.read(
        spark, tables(raw_topic=[message(0, init()), message(0, init(), partition=1)])
    )
    raw_topic = SequentialOffsetTopic(output, last_offsets={0: 9})
    for batch_id in (0, 1, 1):
        raw_topic.send(messages_df, "replay", batch_id)
    assert to_sorted_tuples(raw_topic.scan(spark), *POSITION_COLUMNS) == [
        (0, 10),
        (0, 11),
        (1, 0),
        (1, 1),
    ]


def test_new_buyers_are_preaggregated_for_reports(spark, tables, monkeypatch):
    row_counts = []

    def distinct_values_spy(updates_df, column):
        row_counts.append(updates_df.count())
        return distinct_values(updates_df, column)

    monkeypatch.setattr(minute, "distinct_values", distinct_values_spy)
    purchases = [purchase(f"buyer {index}") for index in range(30)]
    edge_cases = [
        purchase(None, None, MONDAY + MINUTE),
        purchase(time=None),
        match(time=MONDAY + HOUR),
        None,
        init(),
    ]
    metrics_df = minute.minute_purchase_metrics_stream(
        spark, tables(clean_topic=2 * topic(*purchases, *edge_cases))
    )

    assert to_sorted_tuples(metrics_df.drop("window_end")) == [
        (at(MONDAY), 60, 60.0, 30),
        (at(MONDAY + MINUTE), 2, None, 0),
    ]
    assert row_counts == [4]


def test_purchase_report_is_cached_for_preview_and_table_write(
    spark, tables, output, monkeypatch
):
    plans = {}
    replace_partitions = PartitionedTable.replace_partitions

    def replace_partitions_spy(table, df):
        plans[table.path] = df._jdf.queryExecution().optimizedPlan()
        replace_partitions(table, df)

    monkeypatch.setattr(PartitionedTable, "replace_partitions", replace_partitions_spy)
    minute.minute_purchase_metrics_stream(
        spark, tables(clean_topic=topic(purchase(), match())), output
    )
    source = plans[f"{output}/minute_purchase_metrics"].collectLeaves().head()
    assert (
        source.nodeName() == "InMemoryRelation"
        and "country_name" not in source.schema().simpleString()
    )


@pytest.mark.parametrize("payloads", [[], [init(), None]])
def test_minute_job_handles_topic_without_purchases_or_matches(spark, tables, payloads):
    assert not to_sorted_tuples(
        minute.minute_purchase_metrics_stream(
            spark, tables(clean_topic=topic(*payloads))
        )
    )


def test_product_family_is_parsed_only_for_clean_events_with_a_product(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(
        reprocessing, "decode", decode_spy := Mock(wraps=reprocessing.decode)
    )
    escaped_json = json.dumps(purchase(product="pass.s")).replace("p", r"\u0070")
    messages = topic(
        purchase(),
        escaped_json,
        purchase(product=".s"),
        init(),
        match(),
        init(product={"family": "x"}),
        None,
    )
    outcomes_df = reprocessing.gate_replay_cycle_stream(
        spark, tables(raw_topic=2 * messages)
    )

    clean_rows = to_sorted_tuples(
        outcomes_df.filter("outcome = 'clean'"), "msg_offset", "product_family"
    )
    assert clean_rows == [(0, "GEMS"), (1, "PASS"), (2, ""), (3, None), (4, None)]
    assert decode_spy.call_args.args[0].filter("payload IS NOT NULL").count() == 3
