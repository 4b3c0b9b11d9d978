"""End-to-end tests for the CLI commands."""

import json

import pytest

from matchmill import catalog, cli
from matchmill.sources.topics import FolderTopic
from tests.rows import (
    HOUR,
    MONDAY,
    at,
    log,
    match,
    message,
    purchase,
    topic,
    write_rows,
)
from tests.support import records, to_sorted_tuples


@pytest.fixture
def matchmill(spark, monkeypatch, tmp_path):
    """Return a CLI runner that uses the test SparkSession and expands ``~`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda cmd, *args: cli.main(
        [*(token.replace("~", str(tmp_path)) for token in cmd.split()), *args]
    )


def test_list_shows_all_jobs_with_descriptions(matchmill, capsys):
    matchmill("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(catalog.discover_jobs())


def test_run_executes_named_job_with_parameters(spark, matchmill, tables, output):
    tables(clean_topic=topic(purchase(), purchase(time=MONDAY + HOUR - 1)))
    matchmill(
        "run minute_purchase_metrics --data ~/data --output ~/output --set",
        "window=1 hour",
    )
    result_df = spark.read.parquet(f"{output}/results/minute_purchase_metrics")
    assert to_sorted_tuples(result_df, "window_end", "purchase_count") == [
        (at(MONDAY + HOUR), 2)
    ]


def test_run_rejects_unknown_parameter(matchmill):
    with pytest.raises(SystemExit, match="its parameters are \\['window'\\]"):
        matchmill("run minute_purchase_metrics --data ~/data --set width=5")


def test_end_to_end_pipeline_with_constraint_fix_and_dlq_replay(
    spark, matchmill, tables, tmp_path, output
):
    tables(
        init_log=log(
            [{"time_ms": MONDAY, "user_id": "ann", "country": "2", "platform": "phone"}]
        )
    )
    client_messages = [
        message(7, match(tier=1), partition=99),
        message(8, {"event-type": "ping"}, partition=99),
    ]
    write_rows(
        tmp_path / "raw" / "clients" / "part-0.parquet", "raw_topic", client_messages
    )
    gate_cmd = (
        "gate --source ~/raw --clean ~/clean --dead-letters ~/dlq --checkpoint ~/gate"
    )

    matchmill("publish --data ~/data --raw ~/raw --output ~/output")
    matchmill(gate_cmd)
    dlq_rows = records(FolderTopic(f"{tmp_path}/dlq").read(spark))
    assert sorted(json.loads(row["payload"])["reason"] for row in dlq_rows) == [
        "schema: game-tier:minimum",
        'schema: unknown event-type <"ping">',
    ]

    matchmill("replay --source ~/dlq --raw ~/raw --checkpoint ~/replay")
    matchmill(f"{gate_cmd} --constraint match.game-tier.minimum=1")
    matchmill("daily --source ~/clean --output ~/output")
    matchmill("minute --source ~/clean --output ~/output --checkpoint ~/minute")
    matchmill(
        "follow deduplicate --source ~/clean --output ~/output --checkpoint ~/deduplicate"
    )

    users_df = spark.read.parquet(f"{output}/daily_distinct_users")
    assert to_sorted_tuples(users_df, "country_name", "platform", "distinct_users") == [
        ("Brazil", "PHONE", 1)
    ]
    matches_df = spark.read.parquet(f"{output}/minute_matches_by_country")
    assert to_sorted_tuples(matches_df, "country_name", "matches") == [
        ("Brazil", 1),
        ("UNKNOWN", 1),
    ]
    assert spark.read.parquet(f"{output}/unique_messages").count() == 2
