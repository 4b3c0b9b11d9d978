"""Next-week churn and purchase propensity models for recently active players.

Both models are trained on historical snapshots, taken at each of the last few week boundaries before
the cutoff. The features describe a user as of the snapshot date, and the label is their outcome in
the following week.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from matchmill.models.training import (
    DEFAULT_CUTOFF,
    fit_logistic_regression,
    filter_before_cutoff,
    filter_week_from_cutoff,
    utc_midnight_sql,
    with_probability,
)
from matchmill.operators.aggregates import sum_columns
from matchmill.operators.logs import HAS_VALID_PRICE, build_user_activity
from matchmill.sources.storage import materialize, resolve_output_folder
from matchmill.sources.tables import read_logs

RECENT_DAYS = 14
TRAINING_WEEKS = 3

_EVENT_KINDS = ("inits", "purchases", "matches")
_LOOKBACK_DAYS = (3, 7, RECENT_DAYS)

# Tenure and recency are capped, and totals converted to rates, so that features are comparable across snapshots.
_FEATURES = (
    *(f"log1p({kind}_{days})" for kind in _EVENT_KINDS for days in _LOOKBACK_DAYS),
    *(f"log1p({RECENT_DAYS} * {kind}_ever / (tenure + 3))" for kind in _EVENT_KINDS),
    *(f"log1p(least({kind}_age, {RECENT_DAYS}))" for kind in _EVENT_KINDS),
    f"log1p(least(tenure, {RECENT_DAYS}))",
    "sign(purchases_ever)",
)


def build_daily_history(
    logs: tuple[DataFrame, ...], cutoff: datetime.date
) -> DataFrame:
    """Count each user's events before the cutoff by ``days_ago``, where 1 is the day before the cutoff."""
    days_ago = f"(unix_micros({utc_midnight_sql(cutoff)}) - unix_micros(logged_at) - 1) DIV 86400000000 + 1 AS days_ago"
    events = build_user_activity(
        *(filter_before_cutoff(log, cutoff) for log in logs), "logged_at"
    )
    return events.groupBy("user_id", expr(days_ago)).agg(*sum_columns(*_EVENT_KINDS))


def _build_active_user_snapshots(history: DataFrame, weeks_back: range) -> DataFrame:
    """Aggregate past and next-week activity for users with an init in the 14 days before each snapshot date."""
    agg_exprs = ["max(IF(age > 0, age, NULL)) AS tenure"]
    for kind in _EVENT_KINDS:
        agg_exprs += [
            f"sum(IF(age BETWEEN 1 AND {days}, {kind}, 0)) AS {kind}_{days}"
            for days in _LOOKBACK_DAYS
        ]
        agg_exprs += [
            f"sum(IF(age > 0, {kind}, 0)) AS {kind}_ever",
            f"min(IF(age > 0 AND {kind} > 0, age, NULL)) AS {kind}_age",
            f"sum(IF(age BETWEEN -6 AND 0, {kind}, 0)) AS next_{kind}",
        ]
    return (
        history.withColumn("weeks_back", explode(lit(list(weeks_back))))
        .selectExpr("*", "days_ago - 7 * weeks_back AS age")
        .groupBy("user_id", "weeks_back")
        .agg(*map(expr, agg_exprs))
        .filter(f"inits_{RECENT_DAYS} > 0")
    )


@dataclass(frozen=True)
class NextWeekModel:
    """Predicts the probability of ``outcome``, a SQL predicate on ``next_inits``, ``next_purchases`` and ``next_matches``.

    The model is stored at ``path``, so scoring can run separately from training, on newer history. Labels
    come from the last ``training_weeks`` weeks, while features use the full history.
    """

    outcome: str
    path: str
    training_weeks: int = TRAINING_WEEKS

    def train(self, history: DataFrame) -> None:
        examples = _build_active_user_snapshots(
            history, range(1, self.training_weeks + 1)
        )
        fit_logistic_regression(examples, _FEATURES, self.outcome, self.path)

    def score(self, history: DataFrame) -> DataFrame:
        scored = with_probability(
            _build_active_user_snapshots(history, range(1)),
            _FEATURES,
            self.path,
            "score",
        )
        return scored.select("user_id", "score")


def _backtest(
    model: NextWeekModel, history: DataFrame, next_week_events: DataFrame, retrain: bool
) -> DataFrame:
    """Return each recently active user's ``score`` and a ``seen`` flag for whether they appear in ``next_week_events``."""
    if retrain:
        history = materialize(history)
        model.train(history)
    seen_users = next_week_events.selectExpr("user_id", "true AS seen").distinct()
    return (
        model.score(history).join(seen_users, "user_id", "left").fillna(False, "seen")
    )


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    retrain: bool = True,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Predict which recently active players will not open the game in the week starting at the cutoff.

    Returns the score alongside the actual outcome. If ``retrain`` is false, the saved model in ``output`` is used.
    """
    inits, _, _ = logs = read_logs(spark, data_dir)
    model = NextWeekModel(
        "next_inits = 0",
        f"{resolve_output_folder(spark, output)}/churn_model",
        training_weeks,
    )
    scored = _backtest(
        model,
        build_daily_history(logs, cutoff),
        filter_week_from_cutoff(inits, cutoff),
        retrain,
    )
    return scored.selectExpr("user_id", "NOT seen AS churned", "score AS churn_score")


def payer_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    retrain: bool = True,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Predict which recently active players will make a purchase in the week starting at the cutoff.

    Returns the score alongside the actual outcome. If ``retrain`` is false, the saved model in ``output`` is used.
    """
    _, purchases, _ = logs = read_logs(spark, data_dir)
    model = NextWeekModel(
        "next_purchases > 0",
        f"{resolve_output_folder(spark, output)}/payer_model",
        training_weeks,
    )
    next_week_purchases = filter_week_from_cutoff(
        purchases.filter(HAS_VALID_PRICE), cutoff
    )
    scored = _backtest(
        model, build_daily_history(logs, cutoff), next_week_purchases, retrain
    )
    return scored.selectExpr("user_id", "seen AS purchased", "score AS purchase_score")
