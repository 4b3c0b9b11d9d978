"""Reports on the match log: integrity, fairness, economy and leaderboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
)

from matchmill.functions.clock import utc_date, week_start
from matchmill.operators.aggregates import sum_columns
from matchmill.operators.logs import (
    IS_DECIDED,
    IS_SELF_MATCH,
    get_decided_matches,
    get_home_countries,
    deduplicate_events,
    explode_match_results,
    explode_match_players,
    timed,
)
from matchmill.operators.ordered import (
    OffsetFunction,
    RunningAggregate,
    with_event_window,
    with_cumulative_counts,
)
from matchmill.operators.skew import find_hot_keys, salted_join
from matchmill.sources.storage import materialize, materialize_to_table
from matchmill.sources.tables import COUNTRY_LOOKUP, INIT_LOG, MATCH_LOG
from matchmill.wire import UNKNOWN

LEADERBOARD_SIZE = 100
LEVEL_GAP_STEP = 5
MAX_COIN_BALANCE = 10**12


def _read_postmatch_values(
    spark: SparkSession, data_dir: str, field: str, is_valid_sql: str, *columns: str
) -> DataFrame:
    """Return each player's valid values of a post-match field as ``reading``, with the previous value as ``before``."""
    matches = timed(MATCH_LOG.read(spark, data_dir)).filter(f"NOT {IS_SELF_MATCH}")
    field_template = f"user_{{me}}_postmatch_info.{field}"
    player_values = explode_match_players(
        matches, "event_id", "time_ms", *columns, side="'{me}'", reading=field_template
    )
    return with_event_window(
        player_values.filter(is_valid_sql).distinct(),
        ["user_id"],
        before=OffsetFunction("lag", "reading"),
    )


def match_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag match anomalies that schema validation cannot detect.

    Checks for missing players, self-matches, winners who are not participants, and level decreases.
    """
    row_checks = {
        "missing_player": "user_a IS NULL OR user_b IS NULL",
        "self_match": IS_SELF_MATCH,
        "foreign_winner": "NOT coalesce(winner IN (user_a, user_b), false)",
    }
    flag_exprs = (f"{sql} AS {flag}" for flag, sql in row_checks.items())
    match_flags = MATCH_LOG.read(spark, data_dir).selectExpr("event_id", *flag_exprs)
    level_drops = (
        _read_postmatch_values(
            spark, data_dir, "level_after_match", "reading IS NOT NULL"
        )
        .filter("reading < before")
        .selectExpr(
            "event_id", "side = 'a' AS a_level_drop", "side = 'b' AS b_level_drop"
        )
    )
    anomalies = (
        match_flags.filter(" OR ".join(row_checks))
        .unionByName(level_drops, allowMissingColumns=True)
        .fillna(False)
    )
    return anomalies.groupBy("event_id").agg(
        *(bool_or(flag).alias(flag) for flag in anomalies.columns[1:])
    )


def coin_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the coins gained and lost per day and tier, from each player's successive balances."""
    is_valid_sql = f"reading BETWEEN 0 AND {MAX_COIN_BALANCE}"
    return (
        _read_postmatch_values(
            spark, data_dir, "coin_balance_after_match", is_valid_sql, "game_tier"
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            "user_id",
            "game_tier",
            "timestamp_millis(time_ms) AS ts",
            "reading - before AS change",
        )
        .groupBy(utc_date("ts").alias("event_date"), "game_tier")
        .agg(
            count("*").alias("balance_changes"),
            count_distinct("user_id").alias("players"),
            expr("sum(greatest(change, 0)) AS coins_gained"),
            expr("sum(greatest(-change, 0)) AS coins_lost"),
            expr("sum(change) AS net_coins"),
        )
    )


def country_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decided matches per unordered country pair, and the wins of the alphabetically first country."""
    home_countries = materialize(
        get_home_countries(
            INIT_LOG.read(spark, data_dir), COUNTRY_LOOKUP.read(spark, data_dir)
        )
    )
    matches = get_decided_matches(timed(MATCH_LOG.read(spark, data_dir)))
    hot_keys = find_hot_keys(
        explode_match_results(matches, "event_id"), "user_id", ["event_id"]
    )
    for side in ("winner", "loser"):
        matches = salted_join(
            matches,
            home_countries.toDF(side, f"{side}_country"),
            side,
            ["event_id"],
            hot_keys,
        )
    return (
        matches.fillna(UNKNOWN)
        .groupBy(
            least("winner_country", "loser_country").alias("country_low"),
            greatest("winner_country", "loser_country").alias("country_high"),
        )
        .agg(
            count("*").alias("matches"),
            expr(
                "sum(IF(winner_country = loser_country, NULL, int(winner_country < loser_country))) AS low_wins"
            ),
        )
        .selectExpr("*", "low_wins / matches AS low_win_rate")
    )


def _duration_at_rank_sql(rank_sql: str) -> str:
    return f"min(IF(last_place >= {rank_sql}, duration, NULL))"


def match_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report p50, p90 and p99 match durations per day and tier.

    Durations are whole seconds, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    group_keys = ["event_date", "game_tier"]
    histogram = materialize(
        timed(
            deduplicate_events(
                MATCH_LOG.read(spark, data_dir).filter("duration >= 0"),
                "time_ms",
                "game_tier",
                "duration",
            )
        )
        .groupBy(utc_date("ts").alias("event_date"), "game_tier", "duration")
        .agg(count("*").alias("matches"))
    )
    quantiles = (
        expr(f"{_duration_at_rank_sql(f'(places * {p} + 99) DIV 100')} AS p{p}")
        for p in (50, 90, 99)
    )
    return (
        with_cumulative_counts(histogram, group_keys, "duration", "matches")
        .groupBy(*group_keys)
        .agg(*sum_columns("matches"), *quantiles)
    )


def matchmaking_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the higher-level player's win rate and the exact median duration, by tier and level gap."""
    level_a, level_b = (
        f"user_{side}_postmatch_info.level_after_match" for side in "ab"
    )
    matches = deduplicate_events(
        MATCH_LOG.read(spark, data_dir).filter(
            f"{IS_DECIDED} AND {level_a} >= 0 AND {level_b} >= 0"
        ),
        "game_tier",
        "IF(duration >= 0, duration, NULL) AS duration",
        f"IF(winner = user_a, {level_a} - {level_b}, {level_b} - {level_a}) AS winner_lead",
    )
    group_keys = ["game_tier", "gap_from"]
    count_columns = ["matches", "uneven_matches", "higher_wins"]
    histogram = matches.groupBy(
        "game_tier",
        expr(f"abs(winner_lead) DIV {LEVEL_GAP_STEP} * {LEVEL_GAP_STEP} AS gap_from"),
        "duration",
    ).agg(
        expr("count(*) AS matches"),
        expr("count_if(winner_lead != 0) AS uneven_matches"),
        expr("count_if(winner_lead > 0) AS higher_wins"),
    )
    median_sql = f"{_duration_at_rank_sql('(places + 1) DIV 2')} / 2 + {_duration_at_rank_sql('places DIV 2 + 1')} / 2"
    return (
        with_cumulative_counts(
            materialize(histogram),
            group_keys,
            "duration",
            "IF(duration IS NULL, 0, matches)",
        )
        .groupBy(*group_keys)
        .agg(*sum_columns(*count_columns), expr(f"{median_sql} AS median_duration"))
        .selectExpr(
            *group_keys,
            *count_columns,
            "try_divide(higher_wins, uneven_matches) AS higher_win_rate",
            "median_duration",
        )
    )


def weekly_leaderboard(
    spark: SparkSession, data_dir: str, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """List the top ``size`` players by wins in each week, with their longest winning streak.

    Only the top players' matches are sorted. Streaks are found by grouping on the running loss count
    (gaps and islands).
    """
    matches = timed(get_decided_matches(MATCH_LOG.read(spark, data_dir), "time_ms"))
    player_results = explode_match_results(
        matches.withColumn("week_start", week_start("ts")),
        "week_start",
        "time_ms",
        "event_id",
    )
    player_week_keys = ["week_start", "user_id"]
    rank_sql = "row_number() OVER (PARTITION BY week_start ORDER BY wins DESC, matches, user_id) AS player_rank"
    top_players = materialize_to_table(
        player_results.groupBy(*player_week_keys)
        .agg(count_if("won").alias("wins"), count("*").alias("matches"))
        .filter("wins > 0")
        .selectExpr("*", rank_sql)
        .filter(f"player_rank <= {size}")
    )
    # No broadcast hint: bad timestamps can produce many distinct weeks, so let Spark decide from the table size.
    top_player_results = player_results.drop("opponent").join(
        top_players, player_week_keys, "left_semi"
    )
    streaks = (
        with_event_window(
            top_player_results,
            player_week_keys,
            losses=RunningAggregate("sum", "int(NOT won)"),
        )
        .groupBy(*player_week_keys, "losses")
        .agg(count_if("won").alias("streak"))
        .groupBy(*player_week_keys)
        .agg(F.max("streak").alias("longest_streak"))
    )
    leaderboard = top_players.join(streaks, player_week_keys)
    return leaderboard.select(
        "week_start", "player_rank", "user_id", "wins", "matches", "longest_streak"
    )
