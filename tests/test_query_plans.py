"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from matchmill.operators import gate
from matchmill.operators.decode import clean_events
from matchmill.operators.rules import build_default_rules
from matchmill.plans import engagement, enrichment, topic_health
from matchmill.sources.tables import CLEAN_TOPIC, COUNTRY_LOOKUP, RAW_TOPIC


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_quality_gate_has_no_shuffle_or_python_udf(spark, odd_dir, plan_of):
    for rules in (
        build_default_rules(),
        build_default_rules(COUNTRY_LOOKUP.read(spark, odd_dir)),
    ):
        plan = plan_of(
            gate.outgoing(
                gate.run_quality_checks(RAW_TOPIC.read(spark, odd_dir), rules)
            )
        )
        assert not re.search(r"\bExchange|Python", plan)


def test_payload_is_parsed_once_and_partition_filter_is_pushed_down(
    spark, odd_dir, plan_of
):
    events_df = clean_events(
        CLEAN_TOPIC.read(spark, odd_dir), ["user_id", "purchase_value"]
    )
    plan = plan_of(
        events_df.filter(
            "ts IS NOT NULL AND purchase_value > 1 AND topic_partition = 1"
        )
    )
    assert plan.count("from_json(") == 1
    assert "EqualTo(topic_partition,1)" in plan


def test_enrichment_does_not_rescan_topic_after_decoding(spark, odd_dir, plan_of):
    assert "from_json(" not in plan_of(enrichment.enrich_purchases(spark, odd_dir))


@pytest.mark.parametrize(
    "job, columns",
    [
        (topic_health.peak_load_by_day, {"broker_ts"}),
        (topic_health.hot_keys_approx, {"msg_key"}),
        (engagement.active_users_rolling, {"time_ms", "user_id", "user_a", "user_b"}),
    ],
)
def test_scans_prune_unused_columns(spark, odd_dir, plan_of, job, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(job(spark, odd_dir)))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns
