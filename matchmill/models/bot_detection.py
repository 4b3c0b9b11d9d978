"""Anomaly detection for scripted and shared accounts.

There are no labels, so each signal is scored by the account's z-score relative to all accounts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from matchmill.functions.clock import HOUR_MS
from matchmill.operators.logs import (
    HAS_VALID_PRICE,
    IS_DECIDED,
    deduplicate_events,
    explode_match_players,
    timed,
)
from matchmill.operators.ordered import OffsetFunction, with_event_window
from matchmill.sources.storage import materialize
from matchmill.sources.tables import read_logs

# Pseudocount added to rate denominators so that low-activity accounts do not become outliers.
_PRIOR_EVENTS = 10

# Signal name -> (per-account SQL expression, minimum standard deviation). Higher values are more anomalous.
_SCRIPTED_SIGNALS = {
    "steady_rhythm": (f"steady_gaps / (events + {_PRIOR_EVENTS})", 0.04),
    "never_sleeps": ("ln(active_hours / active_days)", 0.2),
    "lopsided_results": (
        f"abs(wins - losses) / (wins + losses + {_PRIOR_EVENTS})",
        0.1,
    ),
    "quick_matches": (f"quick_matches / (wins + losses + {_PRIOR_EVENTS})", 0.04),
    "free_purchases": (f"free_purchases / (purchases + {_PRIOR_EVENTS})", 0.04),
}
_SHARED_ACCOUNT_SIGNALS = {
    "many_devices": ("ln(greatest(devices, 1))", 0.3),
    "many_countries": ("ln(greatest(countries, 1))", 0.3),
    "overlapping_matches": (f"overlaps / (wins + losses + {_PRIOR_EVENTS})", 0.04),
}

# A z-score's excess over the limit counts as evidence. An account is flagged when total evidence reaches the threshold.
_NORMAL_DEVIATION_LIMIT = 3
_EVIDENCE_THRESHOLD = 3


def _load_events_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each account's events with the time ``since`` the previous and ``until`` the next event of the same kind."""
    inits, purchases, matches = map(timed, read_logs(spark, data_dir))
    match_events = explode_match_players(
        matches,
        "event_id",
        "time_ms",
        "duration",
        "'match' AS kind",
        won=f"IF({IS_DECIDED}, winner = user_{{me}}, NULL)",
        device="user_{me}_postmatch_info.device",
    ).distinct()
    init_events = deduplicate_events(
        inits, "user_id", "time_ms", "country", "'init' AS kind"
    )
    purchase_events = deduplicate_events(
        purchases.filter(HAS_VALID_PRICE),
        "user_id",
        "time_ms",
        "purchase_value",
        "'purchase' AS kind",
    )
    events = (
        match_events.unionByName(init_events, True)
        .unionByName(purchase_events, True)
        .filter("user_id IS NOT NULL")
    )
    offset_functions = {
        "before": OffsetFunction("lag", "time_ms"),
        "after": OffsetFunction("lead", "time_ms"),
    }
    windowed_events = with_event_window(events, ["user_id", "kind"], **offset_functions)
    return windowed_events.selectExpr(
        "*", "time_ms - before AS since", "after - time_ms AS until"
    )


def _aggregate_by_account(events: DataFrame) -> DataFrame:
    agg_exprs = [
        "count(*) AS events",
        "count_if(abs(until - since) < 0.02 * since) AS steady_gaps",
        f"count(DISTINCT time_ms DIV {HOUR_MS}) AS active_hours",
        f"count(DISTINCT time_ms DIV {24 * HOUR_MS}) AS active_days",
        "count(DISTINCT device) AS devices",
        "count(DISTINCT country) AS countries",
        "count_if(won) AS wins",
        "count_if(NOT won) AS losses",
        "count_if(won IS NOT NULL AND duration BETWEEN 0 AND 29) AS quick_matches",
        "count_if(won IS NOT NULL AND since / 1000 < duration / 2) AS overlaps",
        "count(purchase_value) AS purchases",
        "count_if(purchase_value = 0) AS free_purchases",
    ]
    return events.groupBy("user_id").agg(*map(expr, agg_exprs))


def bot_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account from 0 to 1 for scripted and for shared use, and list the contributing signals.

    Scripting is detected from timing, results and spend; sharing from devices, countries and overlapping
    matches. The verdict is the higher-scoring category if its score is at least 0.5, and 'normal' otherwise.
    """
    signals = _SCRIPTED_SIGNALS | _SHARED_ACCOUNT_SIGNALS
    account_cols = ["user_id", "events", "devices", "countries"]
    signal_exprs = (f"{sql} AS {name}" for name, (sql, _) in signals.items())
    accounts = materialize(
        _aggregate_by_account(_load_events_with_gaps(spark, data_dir)).selectExpr(
            *account_cols, *signal_exprs
        )
    )
    stats_exprs = (
        f"array(coalesce(avg({name}), 0), greatest(stddev_pop({name}), {min_stddev}))"
        for name, (_, min_stddev) in signals.items()
    )
    baseline_stats = accounts.selectExpr(*stats_exprs).first()
    evidence_exprs = (
        f"greatest(({name} - {mean}D) / {stddev}D - {_NORMAL_DEVIATION_LIMIT}, 0) AS {name}"
        for name, (mean, stddev) in zip(signals, baseline_stats)
    )

    def score_sql(signal_group: dict) -> str:
        return f"1 - pow(0.5, ({' + '.join(signal_group)}) / {_EVIDENCE_THRESHOLD})"

    reasons = ", ".join(f"IF({name} > 0, '{name}', NULL)" for name in signals)
    verdict = """CASE WHEN greatest(scripted_score, shared_score) < 0.5 THEN 'normal'
                      WHEN scripted_score > shared_score THEN 'scripted' ELSE 'shared' END AS verdict"""
    return (
        accounts.selectExpr(*account_cols, *evidence_exprs)
        .selectExpr(
            "*",
            f"{score_sql(_SCRIPTED_SIGNALS)} AS scripted_score",
            f"{score_sql(_SHARED_ACCOUNT_SIGNALS)} AS shared_score",
        )
        .selectExpr(
            *account_cols,
            "scripted_score",
            "shared_score",
            verdict,
            f"concat_ws(', ', {reasons}) AS signals",
        )
    )
