"""Daily and windowed aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    lit,
    window,
)

from matchmill.functions.clock import utc_date

DAILY_GROUP_KEYS = ("event_date", "country_name", "platform")
WINDOW_COLUMNS = ("window_start", "window_end")
DEFAULT_WINDOW = "1 minute"
DAY_SLOTS = 256

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def daily_users(inits: DataFrame) -> DataFrame:
    """Count distinct users with an init event by UTC date, country and platform."""
    return inits.groupBy(*DAILY_GROUP_KEYS).agg(
        count_distinct("user_id").alias("distinct_users")
    )


def purchase_totals() -> list[Column]:
    """Return the ``purchase_count`` and ``revenue`` aggregates. Revenue is null if no purchase has a value."""
    return [
        count("*").alias("purchase_count"),
        F.sum("purchase_value").alias("revenue"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return aggregates that sum partial totals, preserving the column names."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def user_sketch() -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null ``user_id`` values."""
    # Prefix the ids because the sketch ignores empty strings, which are valid user ids.
    return hll_sketch_agg(concat(lit("u"), "user_id"), _SKETCH_PRECISION)


def with_window(rows: DataFrame, window_duration: str = DEFAULT_WINDOW) -> DataFrame:
    """Add the epoch-aligned tumbling window of ``ts``. Rows with a null timestamp are dropped."""
    return rows.withColumn("window", window("ts", window_duration)).transform(
        flatten_window
    )


def flatten_window(rows: DataFrame) -> DataFrame:
    other_columns = (name for name in rows.columns if name != "window")
    return rows.selectExpr(
        "window.start AS window_start", "window.end AS window_end", *other_columns
    )


def with_window_date(windowed_df: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of each window's start."""
    return windowed_df.withColumn("event_date", utc_date("window_start"))


def with_day_slot(rows: DataFrame) -> DataFrame:
    """Add ``day_slot``, the partition column of live tables: ``event_date`` in epoch days modulo ``DAY_SLOTS``.

    This bounds the partition count, since incorrect clocks can produce millions of distinct dates.
    Recent dates still map to separate partitions.
    """
    return rows.withColumn(
        "day_slot",
        expr(f"coalesce(pmod(unix_date(event_date), {DAY_SLOTS}), {DAY_SLOTS})"),
    )


def activity_totals() -> list[Column]:
    """Return aggregates over appearances. ``matches`` counts players, so a match within one country counts twice."""
    return [
        expr("count_if(user_role = 'buyer') AS purchase_count"),
        expr("sum(purchase_value) AS revenue"),
        expr("count_if(user_role != 'buyer') AS matches"),
    ]


def purchase_metrics(totals: DataFrame) -> DataFrame:
    """Sum purchases, revenue and buyers per window. ``totals`` must count each buyer in only one row per window."""
    return (
        totals.groupBy(*WINDOW_COLUMNS)
        .agg(*sum_columns("purchase_count", "revenue", "distinct_users"))
        .filter("purchase_count > 0")
    )


def revenue_by_country(totals: DataFrame) -> DataFrame:
    return (
        totals.filter("purchase_count > 0")
        .groupBy(*WINDOW_COLUMNS, "country_name")
        .agg(*sum_columns("revenue"))
    )


def matches_by_country(totals: DataFrame) -> DataFrame:
    return (
        totals.filter("matches > 0")
        .groupBy(*WINDOW_COLUMNS, "country_name")
        .agg(*sum_columns("matches"))
    )


def country_report(totals: DataFrame) -> DataFrame:
    """Sum purchases, revenue and matches per window and country, filling null revenue with 0."""
    report = totals.groupBy("window_start", "country_name").agg(
        *sum_columns("purchase_count", "revenue", "matches")
    )
    return report.fillna(0.0, "revenue")


# Maps each output directory to the function that builds its report.
MINUTE_REPORTS = {
    "minute_purchase_metrics": purchase_metrics,
    "minute_revenue_by_country": revenue_by_country,
    "minute_matches_by_country": matches_by_country,
}
