"""Match graph analytics: connected components, win-trading rings, PageRank and Elo ratings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, greatest, least, lit

from matchmill.functions.clock import week_start
from matchmill.operators.aggregates import sum_columns
from matchmill.operators.graph import connected_components, page_rank
from matchmill.operators.logs import get_decided_matches
from matchmill.operators.skew import HotKeys, find_hot_keys, salted_join
from matchmill.sources.sinks import distinct_values, filter_by_values, write_table
from matchmill.sources.storage import (
    materialize,
    resolve_output_folder,
    materialize_to_table,
)
from matchmill.sources.tables import MATCH_LOG

QUICK_MATCH_SECONDS = 30
SUSPECT_MIN_MATCHES = 3
SUSPECT_WIN_PERCENT = 90

START_RATING = 1500
MAX_K = 32
WEEKLY_K_BUDGET = 700


def match_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the match graph to find players isolated from the main pool."""
    edges = MATCH_LOG.read(spark, data_dir).selectExpr(
        "coalesce(user_a, user_b) AS a", "coalesce(user_b, user_a) AS b"
    )
    return connected_components(edges.dropna()).toDF(
        "user_id", "component_id", "component_size"
    )


def win_trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rings of accounts that trade wins in repeated, very short, one-sided matches.

    A pair is flagged if it has at least three matches under 30 seconds and one player won at least 90% of them.
    """
    quick_matches = MATCH_LOG.read(spark, data_dir).filter(
        f"duration >= 0 AND duration < {QUICK_MATCH_SECONDS}"
    )
    suspect_pairs = materialize(
        get_decided_matches(quick_matches)
        .groupBy(
            least("winner", "loser").alias("low"),
            greatest("winner", "loser").alias("high"),
        )
        .agg(
            expr("count_if(winner < loser) AS low_wins"),
            expr("count_if(winner > loser) AS high_wins"),
        )
        .filter(f"low_wins + high_wins >= {SUSPECT_MIN_MATCHES}")
        .filter(
            f"greatest(low_wins, high_wins) * 100 >= (low_wins + high_wins) * {SUSPECT_WIN_PERCENT}"
        )
    )
    player_stats = (
        suspect_pairs.selectExpr(
            "stack(2, low, low_wins, high, high_wins) AS (user_id, traded_wins)"
        )
        .groupBy("user_id")
        .agg(count("*").alias("partners"), *sum_columns("traded_wins"))
    )
    rings = connected_components(suspect_pairs.select("low", "high")).toDF(
        "user_id", "ring_id", "ring_size"
    )
    return rings.join(player_stats, "user_id")


def player_win_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by PageRank over loser-to-winner edges, so wins against strong opponents carry more weight."""
    edges = materialize(
        get_decided_matches(MATCH_LOG.read(spark, data_dir))
        .groupBy("loser", "winner")
        .count()
    )
    win_loss_counts = (
        edges.selectExpr(
            "stack(2, winner, count, 0L, loser, 0L, count) AS (user_id, wins, losses)"
        )
        .groupBy("user_id")
        .agg(*sum_columns("wins", "losses"))
    )
    return win_loss_counts.join(page_rank(edges).toDF("user_id", "score"), "user_id")


def _update_weekly_ratings(
    pairs: DataFrame, ratings: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return all Elo ratings after a week of (winner, loser, games) rows; ``matches`` is null for inactive players."""
    for side in ("winner", "loser"):
        pairs = salted_join(
            pairs,
            ratings.toDF(side, f"{side}_rating"),
            side,
            ["winner", "loser"],
            hot_keys,
        )
    rating_diff_sql = f"coalesce(winner_rating, {START_RATING}) - coalesce(loser_rating, {START_RATING})"
    k_factor_sql = f"least({MAX_K}, {WEEKLY_K_BUDGET} / sum(matches))"
    rating_sql = f"coalesce(max(rating), {START_RATING}) + coalesce({k_factor_sql} * sum(surplus), 0) AS rating"
    return (
        pairs.selectExpr(
            "*", f"games / (1 + pow(10, ({rating_diff_sql}) / 400)) AS surprise"
        )
        .selectExpr(
            "stack(2, winner, games, surprise, loser, games, -surprise) AS (user_id, matches, surplus)"
        )
        .unionByName(ratings, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*sum_columns("matches"), expr(rating_sql))
    )


def player_rating_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every player's Elo history, with weekly rating periods based on ``logged_at``.

    All matches in a week use the ratings from the start of that week. The K-factor is 32, reduced for
    players with many matches to prevent their rating from overshooting.
    """
    weekly_pairs = (
        get_decided_matches(MATCH_LOG.read(spark, data_dir), "logged_at")
        .groupBy("winner", "loser", week_start("logged_at").alias("week_start"))
        .agg(count("*").alias("games"))
    )
    pairs = write_table(
        weekly_pairs,
        f"{resolve_output_folder(spark, None)}/weekly_pairs",
        ["week_start"],
    )
    players = pairs.selectExpr("*", "explode(array(winner, loser)) AS player")
    hot_keys = find_hot_keys(players, "player", ["winner", "loser"])
    history = [
        pairs.selectExpr(
            "winner AS user_id", "week_start", "games AS matches", "0D AS rating"
        ).limit(0)
    ]
    ratings = history[0]
    for week in sorted(distinct_values(pairs, "week_start")):
        updated_ratings = _update_weekly_ratings(
            filter_by_values(pairs, "week_start", [week]),
            ratings.select("user_id", "rating"),
            hot_keys,
        )
        ratings = materialize_to_table(updated_ratings)
        history.append(
            ratings.filter("matches > 0").withColumn("week_start", lit(week))
        )
    return reduce(DataFrame.unionByName, history)
