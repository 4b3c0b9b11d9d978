"""Activity, retention and conversion reports from the server logs. Events without a valid timestamp are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, unix_millis

from matchmill.functions.clock import DAY_MS, utc_date, week_start
from matchmill.operators.aggregates import sum_columns
from matchmill.operators.logs import (
    HAS_VALID_PRICE,
    build_user_activity,
    get_first_logged_inits,
    explode_match_players,
    timed,
    with_home_country,
)
from matchmill.operators.skew import salted_join
from matchmill.sources.sinks import write_table
from matchmill.sources.storage import materialize, resolve_output_folder
from matchmill.sources.tables import COUNTRY_LOOKUP, INIT_LOG, read_logs

FUNNEL_WINDOW_MS = 7 * DAY_MS

_COUNTS = ("inits", "matches", "wins", "purchases", "revenue")


def _build_daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity to one row per user and UTC date, which limits per-user skew downstream."""
    return (
        build_user_activity(*map(timed, read_logs(spark, data_dir)), "ts")
        .groupBy("user_id", utc_date("ts").alias("event_date"))
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            *sum_columns(*_COUNTS),
        )
    )


def _with_country(user_metrics: DataFrame, data_dir: str) -> DataFrame:
    spark = user_metrics.sparkSession
    return with_home_country(
        user_metrics,
        INIT_LOG.read(spark, data_dir),
        COUNTRY_LOOKUP.read(spark, data_dir),
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 28-day active user counts (DAU, WAU and MAU).

    Each day on which a user has any event emits a +1 delta on that date, and a -1 delta when it leaves
    the window or the user is next active, whichever comes first. A running sum of the deltas by date
    gives the counts without exploding each row 28 times.
    """
    inits, purchases, matches = map(timed, read_logs(spark, data_dir))
    user_events = (
        inits.select("ts", "user_id")
        .union(purchases.select("ts", "user_id"))
        .union(explode_match_players(matches, "ts"))
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY day)"
    deltas_sql = """stack(3, day,                      1, int(is_first),  1,  1,
                          least(next_day, day + 7),  0, 0,            -1,  0,
                          least(next_day, day + 28), 0, 0,             0, -1)
                 AS (event_date, daily_users, new_users, weekly_change, monthly_change)"""
    return (
        user_events.select("user_id", utc_date("ts").alias("day"))
        .dropna()
        .distinct()
        .selectExpr(
            "day",
            f"lag(day) {user_window} IS NULL AS is_first",
            f"lead(day) {user_window} AS next_day",
        )
        .selectExpr(deltas_sql)
        .groupBy("event_date")
        .agg(
            *sum_columns("daily_users", "new_users", "weekly_change", "monthly_change")
        )
        .selectExpr(
            "event_date",
            "daily_users",
            "sum(weekly_change) OVER (ORDER BY event_date) AS weekly_users",
            "sum(monthly_change) OVER (ORDER BY event_date) AS monthly_users",
            "new_users",
        )
        .filter("daily_users > 0")
        .selectExpr("*", "daily_users / monthly_users AS stickiness")
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention from init events, with cohorts by the date and platform of each user's first init."""
    user_days = (
        timed(INIT_LOG.read(spark, data_dir))
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", utc_date("ts").alias("day"))
        .agg(expr("min(struct(time_ms, event_id, platform)).platform AS platform"))
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY day)"
    cohort_size_sql = "first(retained_users) OVER (PARTITION BY cohort_date, platform ORDER BY day_number)"
    cohort_exprs = (
        f"first(day) {user_window} AS cohort_date",
        f"first(upper(platform)) {user_window} AS platform",
    )
    return (
        user_days.selectExpr("day", *cohort_exprs)
        .groupBy(
            "cohort_date",
            "platform",
            datediff("day", "cohort_date").alias("day_number"),
        )
        .agg(count("*").alias("retained_users"))
        .selectExpr(
            "cohort_date",
            "platform",
            "day_number",
            f"{cohort_size_sql} AS cohort_users",
            "retained_users",
        )
        .selectExpr("*", "retained_users / cohort_users AS retention")
    )


def daily_monetization_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active users, payers, conversion and revenue per user, by day and home country."""
    return (
        _with_country(_build_daily_user_activity(spark, data_dir), data_dir)
        .groupBy("event_date", "country_name")
        .agg(
            count("*").alias("active_users"),
            expr("count_if(purchases > 0) AS paying_users"),
            *sum_columns("revenue"),
        )
        .selectExpr(
            "*",
            "paying_users / active_users AS conversion",
            "revenue / active_users AS revenue_per_user",
            "try_divide(revenue, paying_users) AS revenue_per_payer",
        )
    )


def player_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a serving table with one row per player, covering country, activity, matches and spend."""
    players = (
        _build_daily_user_activity(spark, data_dir)
        .groupBy("user_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count("*").alias("active_days"),
            *sum_columns(*_COUNTS),
        )
    )
    profiles = _with_country(players, data_dir).selectExpr(
        "user_id", "country_name", *players.columns[1:]
    )
    return write_table(
        profiles, f"{resolve_output_folder(spark, output)}/player_profile"
    )


def first_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day conversion funnel from first init to match to purchase, by cohort week and platform."""
    init_log, purchase_log, match_log = read_logs(spark, data_dir)
    user_columns = ["user_id", "cohort_week", "platform", "entered_ms"]

    def compute_next_step(previous_step: DataFrame, events: DataFrame) -> DataFrame:
        """Return each user's earliest event time between their previous step and the end of the funnel window."""
        joined = salted_join(
            events.select("event_id", "user_id", "time_ms"),
            previous_step,
            "user_id",
            ["event_id"],
        )
        events_in_window = joined.filter(
            f"time_ms BETWEEN reached_ms AND entered_ms + {FUNNEL_WINDOW_MS}"
        )
        return events_in_window.groupBy(*user_columns).agg(
            F.min("time_ms").alias("reached_ms")
        )

    entered_ms = unix_millis("first_ts")
    first_inits = get_first_logged_inits(init_log).withColumns(
        {"cohort_week": week_start("first_ts"), "entered_ms": entered_ms}
    )
    new_users = materialize(
        first_inits.select(*user_columns, entered_ms.alias("reached_ms"))
    )
    players = materialize(
        compute_next_step(
            new_users, explode_match_players(timed(match_log), "event_id", "time_ms")
        )
    )
    buyers = compute_next_step(players, timed(purchase_log).filter(HAS_VALID_PRICE))
    steps = [
        df.selectExpr("*", f"{step_index} AS step")
        for step_index, df in enumerate((new_users, players, buyers))
    ]
    return (
        steps[0]
        .union(steps[1])
        .union(steps[2])
        .groupBy("cohort_week", "platform")
        .agg(
            expr("count_if(step = 0) AS entered"),
            expr("count_if(step = 1) AS played"),
            expr("count_if(step = 2) AS bought"),
            expr(
                "avg(IF(step = 2, reached_ms - entered_ms, NULL)) / 1000 AS mean_seconds_to_buy"
            ),
        )
    )
