"""Evaluate the ML models on a holdout week against simple baselines."""

import datetime
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from matchmill.models.bot_detection import bot_account_detection
from matchmill.models.load_forecast import hourly_load_forecast
from matchmill.models.match_outcome import match_outcome_model
from matchmill.models.next_week import churn_prediction, payer_propensity
from matchmill.models.recommendations import product_recommendations
from matchmill.models.segments import player_segments
from tests import odd_rows
from tests.rows import DAY, HOUR, MINUTE, MONDAY, at, log, won, write_tables
from tests.support import assert_same_rows, records, sample_dir, stored

CUTOFF = at(MONDAY)
WEEK = datetime.timedelta(days=7)
LOG_TABLES = {
    "init": "init_log",
    "in-app-purchase": "purchase_log",
    "match": "match_log",
}


@pytest.fixture(scope="module")
def large_dir():
    return sample_dir("sf0.1")


def events(data_dir, table, start=datetime.datetime.min, end=datetime.datetime.max):
    events_by_id = {row["event_id"]: row for row in stored(data_dir, table)}
    return [row for row in events_by_id.values() if start <= row["logged_at"] < end]


def has_price(row):
    value = row.get("purchase_value", 0)
    return value is not None and 0 <= value < math.inf


def count_events_per_user(data_dir, table, *time_range):
    rows = events(data_dir, table, *time_range)
    return Counter(
        row["user_id"] for row in rows if row["user_id"] is not None and has_price(row)
    )


def is_decided(row):
    players = {row["user_a"], row["user_b"]} - {None}
    return len(players) == 2 and row["winner"] in players


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def log_loss(probabilities, labels):
    return -np.mean(
        [
            math.log(prob if label else 1 - prob)
            for prob, label in zip(probabilities, labels)
        ]
    )


@pytest.mark.parametrize(
    "job, table, outcome, score, sign",
    [
        (churn_prediction, "init_log", "churned", "churn_score", -1),
        (payer_propensity, "purchase_log", "purchased", "purchase_score", 1),
    ],
)
def test_next_week_scores_beat_event_count_baseline(
    spark, large_dir, job, table, outcome, score, sign
):
    predictions = pd.DataFrame(records(job(spark, large_dir)))
    recent_counts = count_events_per_user(large_dir, table, CUTOFF - 2 * WEEK, CUTOFF)
    next_week_counts = count_events_per_user(large_dir, table, CUTOFF, CUTOFF + WEEK)

    assert sorted(predictions.user_id) == sorted(
        count_events_per_user(large_dir, "init_log", CUTOFF - 2 * WEEK, CUTOFF)
    )
    assert list(predictions[outcome]) == [
        (user in next_week_counts) == (sign > 0) for user in predictions.user_id
    ]
    baseline = [sign * recent_counts[user] for user in predictions.user_id]
    assert area_under_curve(
        predictions[score], predictions[outcome]
    ) > area_under_curve(baseline, predictions[outcome])
    assert predictions[score].mean() == pytest.approx(
        predictions[outcome].mean(), abs=0.1
    )


def test_churn_scores_have_no_future_leakage_and_match_saved_model(
    spark, odd_dir, tmp_path, output
):
    logs = {
        name: rows
        for name, rows in odd_rows.tables(seed=7).items()
        if name in LOG_TABLES.values()
    }
    pre_cutoff_logs = {
        name: [row for row in rows if row["logged_at"] < CUTOFF]
        for name, rows in logs.items()
    }

    def get_churn_scores(data_dir, **options):
        return {
            row["user_id"]: row["churn_score"]
            for row in records(churn_prediction(spark, data_dir, **options))
        }

    scores = get_churn_scores(odd_dir, output=output)
    assert scores and all(0 < score < 1 for score in scores.values())
    assert get_churn_scores(
        write_tables(tmp_path / "past", **pre_cutoff_logs)
    ) == pytest.approx(scores)
    assert get_churn_scores(odd_dir, output=output, retrain=False) == scores


def test_win_probabilities_are_no_worse_than_win_loss_baseline(spark, large_dir):
    outcome_counts = Counter()
    for row in filter(is_decided, events(large_dir, "match_log", end=CUTOFF)):
        outcome_counts.update(
            (row[side], row[side] == row["winner"]) for side in ("user_a", "user_b")
        )
    holdout_matches = {
        row["event_id"]: row
        for row in events(large_dir, "match_log", CUTOFF)
        if is_decided(row)
    }

    def predict_baseline(row):
        odds_a, odds_b = (
            (outcome_counts[row[side], True] + 1)
            / (outcome_counts[row[side], False] + 1)
            for side in ("user_a", "user_b")
        )
        return odds_a / (odds_a + odds_b)

    predictions = pd.DataFrame(records(match_outcome_model(spark, large_dir)))
    matches = [holdout_matches[event_id] for event_id in predictions.event_id]
    assert sorted(predictions.event_id) == sorted(holdout_matches)
    assert list(predictions.a_won) == [
        row["winner"] == row["user_a"] for row in matches
    ]
    assert log_loss(predictions.a_win_probability, predictions.a_won) <= log_loss(
        map(predict_baseline, matches), predictions.a_won
    )


def test_players_without_history_get_equal_win_probability(spark, tables):
    rows = records(
        match_outcome_model(
            spark, tables(match_log=log([won("ann", "bob"), won("ann", None)]))
        )
    )
    assert rows == [{"event_id": 0, "a_won": True, "a_win_probability": 0.5}]


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    forecast = records(hourly_load_forecast(spark, large_dir))
    for event_type, table in LOG_TABLES.items():
        timestamps = (row["logged_at"] for row in events(large_dir, table))
        hourly_counts = Counter(
            ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
        )
        forecast_by_hour = {
            row["hour_start"]: row
            for row in forecast
            if row["event_type"] == event_type
        }

        assert sorted(forecast_by_hour) == [
            at(MONDAY + hour * HOUR) for hour in range(168)
        ]
        assert all(
            row["actual_events"] == hourly_counts[hour]
            for hour, row in forecast_by_hour.items()
        )
        absolute_error = sum(
            abs(row["forecast_events"] - hourly_counts[hour])
            for hour, row in forecast_by_hour.items()
        )
        assert absolute_error < sum(
            abs(hourly_counts[hour - WEEK] - hourly_counts[hour])
            for hour in forecast_by_hour
        )


def test_forecast_is_complete_for_empty_and_sparse_logs(spark, tables):
    rows = records(
        hourly_load_forecast(
            spark, tables(init_log=log([{"time_ms": MONDAY - 3 * HOUR}]))
        )
    )
    assert len(rows) == 3 * 168 and all(
        0 <= row["forecast_events"] < math.inf for row in rows
    )


def load_products_by_buyer(data_dir, **time_range):
    products_by_buyer = defaultdict(set)
    for row in filter(has_price, events(data_dir, "purchase_log", **time_range)):
        if None not in (row["user_id"], row["product_id"]):
            products_by_buyer[row["user_id"]].add(row["product_id"])
    return dict(products_by_buyer)


def get_validated_recommendations(spark, data_dir):
    """Return each buyer's recommendations, asserting that they are three unpurchased products, or all that remain."""
    purchased = load_products_by_buyer(data_dir, end=CUTOFF)
    products = set().union(*purchased.values())
    recommendations = {user: {} for user in purchased}
    for row in records(product_recommendations(spark, data_dir)):
        recommendations[row["user_id"]][row["product_id"]] = row["pick_rank"]
    for user, ranks in recommendations.items():
        assert ranks.keys() <= products - purchased[user]
        assert sorted(ranks.values()) == [1, 2, 3][: len(products - purchased[user])]
    return recommendations


def test_recommendations_are_complete_on_edge_case_data(spark, odd_dir):
    assert {
        len(ranks) for ranks in get_validated_recommendations(spark, odd_dir).values()
    } >= {0, 3}


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    purchased = load_products_by_buyer(large_dir, end=CUTOFF)
    holdout = load_products_by_buyer(large_dir, start=CUTOFF)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_sellers = {
        user: [product for product in ranking if product not in purchased[user]][:3]
        for user in purchased
    }

    def count_hits(recommendations):
        return sum(
            not holdout.get(user, set()).isdisjoint(recommendations[user])
            for user in purchased
        )

    assert count_hits(get_validated_recommendations(spark, large_dir)) > count_hits(
        best_sellers
    )


def test_segments_form_compact_clusters(spark, large_dir):
    players = pd.DataFrame(records(player_segments(spark, large_dir)))
    features = np.log1p(
        players[["inits", "matches", "purchases", "revenue"]].to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[players.segment_id == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == players.segment_id).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(players)), players.segment_id].sum()
        <= 0.35 * (features**2).sum()
    )


def test_segments_report_per_player_metrics_on_edge_case_data(spark, odd_dir):
    totals = defaultdict(
        lambda: {"inits": 0, "matches": 0, "purchases": 0, "revenue": 0.0}
    )
    for metric, table in (
        ("inits", "init_log"),
        ("purchases", "purchase_log"),
        ("matches", "match_log"),
    ):
        for row in filter(has_price, events(odd_dir, table)):
            for user in {
                row.get(column) for column in ("user_id", "user_a", "user_b")
            } - {None}:
                totals[user][metric] += 1
                totals[user]["revenue"] += row.get("purchase_value", 0)
    rows = records(player_segments(spark, odd_dir))

    assert {row.pop("segment_id") for row in rows} == set(range(5))
    assert_same_rows(
        rows, [{"user_id": user} | metrics for user, metrics in totals.items()]
    )


def test_bot_detection_flags_only_scripted_and_shared_accounts(spark, tables):
    def make_match(user, time, device="Slab 7"):
        return won(user, None, time) | {"user_a_postmatch_info": {"device": device}}

    match_times = [
        MONDAY + day * DAY + minute * MINUTE
        for day in range(4)
        for minute in (0, 7, 31)
    ]
    matches = [
        make_match(f"p{index}", time) for index in range(200) for time in match_times
    ]
    matches += [
        make_match("script", MONDAY + index * 10 * MINUTE) for index in range(300)
    ]
    matches += [
        make_match("family", time, f"Slab {index}")
        for index, time in enumerate(match_times)
    ]
    rows = records(
        bot_account_detection(
            spark, tables(match_log=log([*matches, make_match(None, -1)]))
        )
    )

    assert len(rows) == 202
    assert {
        row["user_id"]: (row["verdict"], row["signals"])
        for row in rows
        if row["verdict"] != "normal"
    } == {
        "script": ("scripted", "steady_rhythm, never_sleeps"),
        "family": ("shared", "many_devices"),
    }
