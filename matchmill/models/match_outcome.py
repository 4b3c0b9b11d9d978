"""Win probability model based on the players' win/loss records."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from matchmill.models.training import (
    DEFAULT_CUTOFF,
    fit_logistic_regression,
    filter_before_cutoff,
    utc_midnight_sql,
    with_probability,
)
from matchmill.operators.logs import (
    IS_DECIDED,
    deduplicate_events,
    explode_match_players,
)
from matchmill.operators.skew import find_hot_keys, salted_join
from matchmill.sources.sinks import write_table
from matchmill.sources.storage import resolve_output_folder
from matchmill.sources.tables import MATCH_LOG

# Difference in log odds of winning, with a weak prior and with a stronger one that shrinks short records toward 50%.
_FEATURES = tuple(
    f"ln((a_wins + {prior}) / (a_losses + {prior})) - ln((b_wins + {prior}) / (b_losses + {prior}))"
    for prior in (1, 4)
)


def _get_match_outcomes(match_log: DataFrame) -> DataFrame:
    return deduplicate_events(
        match_log.filter(IS_DECIDED), "user_a", "user_b", "winner = user_a AS a_won"
    )


def _with_player_records(pairings: DataFrame, records: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(
        explode_match_players(pairings, "event_id"), "user_id", ["event_id"]
    )
    for side in "ab":
        join_key, *record_cols = columns = [
            f"user_{side}",
            f"{side}_wins",
            f"{side}_losses",
        ]
        pairings = salted_join(
            pairings, records.toDF(*columns), join_key, ["event_id"], hot_keys
        ).fillna(0, record_cols)
    return pairings


@dataclass(frozen=True)
class MatchOutcomeModel:
    """Win/loss records and a logistic regression on them, stored at ``path``. Swapping sides turns ``p`` into ``1 - p``."""

    path: str

    def train(self, match_log: DataFrame) -> None:
        outcomes = _get_match_outcomes(match_log)
        records = (
            explode_match_players(outcomes, won="a_won = ('{me}' = 'a')")
            .groupBy("user_id")
            .agg(expr("count_if(won) AS wins"), expr("count_if(NOT won) AS losses"))
        )
        # Exclude each match from its own players' records (leave-one-out) to avoid target leakage.
        examples = _with_player_records(
            outcomes, write_table(records, f"{self.path}/records")
        ).selectExpr(
            "a_won",
            "a_wins - int(a_won) AS a_wins",
            "a_losses - int(NOT a_won) AS a_losses",
            "b_wins - int(NOT a_won) AS b_wins",
            "b_losses - int(a_won) AS b_losses",
        )
        fit_logistic_regression(
            examples, _FEATURES, "a_won", f"{self.path}/regression", intercept=False
        )

    def score(self, pairings: DataFrame) -> DataFrame:
        """Add ``a_win_probability`` to rows of ``event_id``, ``user_a`` and ``user_b``."""
        with_records = _with_player_records(
            pairings, pairings.sparkSession.read.parquet(f"{self.path}/records")
        )
        scored = with_probability(
            with_records, _FEATURES, f"{self.path}/regression", "a_win_probability"
        )
        return scored.select(*pairings.columns, "a_win_probability")


def match_outcome_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Train on matches before the cutoff, and predict the win probability for each decided match from the cutoff on.

    If ``retrain`` is false, the saved model in ``output`` is used.
    """
    matches = MATCH_LOG.read(spark, data_dir)
    model = MatchOutcomeModel(
        f"{resolve_output_folder(spark, output)}/match_outcome_model"
    )
    if retrain:
        model.train(filter_before_cutoff(matches, cutoff))
    return model.score(
        _get_match_outcomes(matches.filter(f"logged_at >= {utc_midnight_sql(cutoff)}"))
    ).drop("user_a", "user_b")
