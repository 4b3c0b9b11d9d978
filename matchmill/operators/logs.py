"""Shared filtering, deduplication and user attribution for the typed server logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, timestamp_millis, when

from matchmill.functions.clock import is_valid_epoch_ms
from matchmill.operators.dimension import with_country_name
from matchmill.wire import UNKNOWN

HAS_VALID_PRICE = "purchase_value >= 0 AND purchase_value < double('inf')"
IS_DECIDED = "user_a != user_b AND winner IN (user_a, user_b)"
IS_SELF_MATCH = "coalesce(user_a = user_b, false)"


def deduplicate_events(log: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and the given SQL expressions, with one row per event.

    Rows with the same id are identical, so ``distinct`` is sufficient and removes duplicates before the shuffle.
    """
    return log.selectExpr("event_id", *columns).distinct()


def timed(log: DataFrame) -> DataFrame:
    """Filter to events with a valid event time and add it as the timestamp column ``ts``."""
    return log.filter(is_valid_epoch_ms()).withColumn(
        "ts", timestamp_millis(when(is_valid_epoch_ms(), col("time_ms")))
    )


def explode_match_players(
    matches: DataFrame, *columns: str, **player_exprs: str
) -> DataFrame:
    """Explode each match into one row per distinct, non-null player (``user_id``). A self-match yields one row.

    ``columns`` are passed through. In the ``player_exprs`` SQL templates, ``{me}`` and ``{other}`` are
    replaced with the player's and the opponent's side ('a' or 'b').
    """

    def build_player_struct(side: str, opponent_side: str, user_sql: str) -> str:
        fields = (
            f"{sql.format(me=side, other=opponent_side)} AS {name}"
            for name, sql in player_exprs.items()
        )
        return f"struct({', '.join([f'{user_sql} AS user_id', *fields])})"

    players_sql = f"inline(array({build_player_struct('a', 'b', 'user_a')}, {build_player_struct('b', 'a', 'nullif(user_b, user_a)')}))"
    return matches.selectExpr(*columns, players_sql).filter("user_id IS NOT NULL")


def get_decided_matches(match_log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated matches won by one of two distinct players, with ``winner`` and ``loser``."""
    return deduplicate_events(
        match_log.filter(IS_DECIDED),
        "winner",
        "IF(winner = user_a, user_b, user_a) AS loser",
        *columns,
    )


def explode_match_results(decided_matches: DataFrame, *columns: str) -> DataFrame:
    """Explode each decided match into one row per player, with ``user_id``, ``opponent`` and ``won``."""
    players_sql = "stack(2, winner, loser, true, loser, winner, false) AS (user_id, opponent, won)"
    return decided_matches.selectExpr(*columns, players_sql)


def get_first_logged_inits(init_log: DataFrame) -> DataFrame:
    """Return ``first_ts``, ``country`` and upper-cased ``platform`` from each user's first init by time, then event id."""
    return (
        timed(init_log)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(expr("min(struct(ts, event_id, country, platform)) AS init"))
        .selectExpr(
            "user_id",
            "init.ts AS first_ts",
            "init.country",
            "upper(init.platform) AS platform",
        )
    )


def get_home_countries(init_log: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each ``user_id`` with the ``country_name`` from their first init."""
    return with_country_name(get_first_logged_inits(init_log), countries).select(
        "user_id", "country_name"
    )


def with_home_country(
    per_user_df: DataFrame, init_log: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add each user's ``country_name`` (default UNKNOWN). Aggregate the input by user first to avoid join skew."""
    return per_user_df.join(
        get_home_countries(init_log, countries), "user_id", "left"
    ).fillna(UNKNOWN, "country_name")


def build_user_activity(
    init_log: DataFrame, purchase_log: DataFrame, match_log: DataFrame, *columns: str
) -> DataFrame:
    """Return one activity row for each of a user's inits, purchases with a valid price, and matches.

    Each row has the given log ``columns``, ``user_id`` and the additive measures ``inits``, ``matches``,
    ``wins``, ``purchases`` and ``revenue``.
    """
    inits = deduplicate_events(init_log, "user_id", *columns).selectExpr(
        "*", "1 AS inits"
    )
    purchases = deduplicate_events(
        purchase_log.filter(HAS_VALID_PRICE),
        "user_id",
        "purchase_value AS revenue",
        *columns,
    )
    matches = deduplicate_events(
        match_log,
        "user_a",
        "user_b",
        f"IF({IS_DECIDED}, winner = user_a, NULL) AS a_won",
        *columns,
    )
    players = explode_match_players(
        matches, *columns, "1 AS matches", wins="int(a_won = ('{me}' = 'a'))"
    )
    return (
        inits.unionByName(
            purchases.selectExpr("*", "1 AS purchases"), allowMissingColumns=True
        )
        .unionByName(players, allowMissingColumns=True)
        .filter("user_id IS NOT NULL")
        .drop("event_id")
        .fillna(0, ["inits", "matches", "wins", "purchases", "revenue"])
    )
