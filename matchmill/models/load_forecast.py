"""Hourly event volume forecast, modeled as hour-of-day factor x weekday factor x linear trend.

After the first aggregation there is one row per event type and hour, so the window partitions are small.
"""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.models.training import DEFAULT_CUTOFF, utc_midnight_sql
from matchmill.operators.logs import deduplicate_events
from matchmill.sources.tables import read_logs
from matchmill.wire import EVENT_TYPES

HORIZON_HOURS = 168


def _build_hourly_series(
    spark: SparkSession, data_dir: str, cutoff: datetime.date
) -> DataFrame:
    """Count events per type and ``hour`` relative to the cutoff, zero-filling gaps from the first event to the horizon."""
    hour_expr = f"floor((unix_seconds(logged_at) - unix_seconds({utc_midnight_sql(cutoff)})) / 3600) AS hour"
    before_horizon = f"logged_at < {utc_midnight_sql(cutoff, HORIZON_HOURS // 24)}"
    counts = (
        deduplicate_events(log.filter(before_horizon), hour_expr).selectExpr(
            f"'{name}' AS event_type", "hour", "1 AS events"
        )
        for name, log in zip(EVENT_TYPES, read_logs(spark, data_dir))
    )
    cutoff_rows = spark.range(1).selectExpr(f"explode(array{EVENT_TYPES})", "0", "0")
    next_hour = (
        f"lead(hour, 1, {HORIZON_HOURS}) OVER (PARTITION BY event_type ORDER BY hour)"
    )
    return (
        reduce(DataFrame.union, counts)
        .union(cutoff_rows)
        .groupBy("event_type", "hour")
        .agg(F.sum("events").alias("events"))
        .selectExpr("*", f"{next_hour} AS next_hour")
        .selectExpr("*", "explode(sequence(hour, next_hour - 1)) AS filled")
        .selectExpr(
            "event_type", "filled AS hour", "IF(filled = hour, events, 0) AS events"
        )
    )


def hourly_load_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each event type's hourly volume for the week starting at the cutoff, alongside the actual counts.

    Weekday factors are medians across weeks, so that a promotion or an outage is not mistaken for seasonality.
    The trend is shrunk smoothly for short histories: to 50% with one week of data, and to 94% with two.
    """

    def over(*keys: str) -> str:
        return f"OVER (PARTITION BY {', '.join(['event_type', *keys])})"

    day = "floor(hour / 24)"
    # The model is fitted on ``past`` only. The trend uses least squares, weighted for Poisson noise.
    steps = [
        ["IF(hour < 0, events, NULL) AS past"],
        [f"avg(past) {over('pmod(hour, 24)')} AS hour_mean"],
        [f"try_divide(sum(past) {over(day)}, sum(hour_mean) {over(day)}) AS day_level"],
        [
            f"hour_mean * coalesce(percentile(day_level, 0.5) {over(f'pmod({day}, 7)')}, 1) AS season"
        ],
        ["IF(hour < 0, season, NULL) AS weight"],
        [
            f"try_divide(sum(past) {over()}, sum(weight) {over()}) AS level",
            f"hour - try_divide(sum(weight * hour) {over()}, sum(weight) {over()}) AS elapsed",
        ],
        [
            f"try_divide(sum(past * elapsed) {over()}, sum(weight * elapsed * elapsed) {over()}) AS slope",
            f"1 - 1 / (1 + pow(count(past) {over()} / {HORIZON_HOURS}, 4)) AS trust",
        ],
    ]
    fitted = reduce(
        lambda df, step: df.selectExpr("*", *step),
        steps,
        _build_hourly_series(spark, data_dir, cutoff),
    )
    return fitted.filter("hour >= 0").selectExpr(
        "event_type",
        f"timestamp_seconds(unix_seconds({utc_midnight_sql(cutoff)}) + hour * 3600) AS hour_start",
        "events AS actual_events",
        "greatest(season * (level + zeroifnull(trust * slope * elapsed)), 0D) AS forecast_events",
    )
