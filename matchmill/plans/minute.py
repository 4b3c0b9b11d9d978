"""Batch jobs that compute the per-minute reports using the complete user dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from matchmill.operators.aggregates import (
    DEFAULT_WINDOW,
    MINUTE_REPORTS,
    WINDOW_COLUMNS,
    activity_totals,
    with_window_date,
    matches_by_country,
    purchase_totals,
    revenue_by_country,
    sum_columns,
    with_window,
)
from matchmill.operators.decode import decode_appearances
from matchmill.operators.dimension import get_first_inits, extract_user_inits
from matchmill.sources.sinks import ReleaseStore
from matchmill.sources.storage import materialize, resolve_output_folder
from matchmill.sources.tables import CLEAN_TOPIC
from matchmill.sources.topics import read_messages
from matchmill.wire import MATCH, PURCHASE, UNKNOWN


def window_totals(messages: DataFrame, window: str, *event_types: str) -> DataFrame:
    """Aggregate purchases, revenue, buyers and match players per window and home country from clean topic messages."""
    home_countries = get_first_inits(extract_user_inits(messages)).select(
        "user_id", "country_name"
    )
    # Pre-aggregate to one row per user and window so that high-volume users do not skew the join.
    return (
        with_window(decode_appearances(messages, *event_types), window)
        .groupBy(*WINDOW_COLUMNS, "user_id")
        .agg(*activity_totals())
        .join(home_countries, "user_id", "left")
        .fillna(UNKNOWN, "country_name")
        .groupBy(*WINDOW_COLUMNS, "country_name")
        .agg(
            *sum_columns("purchase_count", "revenue"),
            expr(
                "count_if(purchase_count > 0 AND user_id IS NOT NULL) AS distinct_users"
            ),
            *sum_columns("matches"),
        )
    )


def minute_purchase_metrics(
    spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Report purchases, revenue and exact distinct buyers per minute of event time, over the whole clean topic."""
    purchases = with_window(
        decode_appearances(read_messages(spark, data_dir, CLEAN_TOPIC), PURCHASE),
        window,
    )
    return purchases.groupBy(*WINDOW_COLUMNS).agg(
        *purchase_totals(), count_distinct("user_id").alias("distinct_users")
    )


def minute_revenue_by_country(
    spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Report revenue per minute and buyer's home country, over the whole clean topic."""
    return revenue_by_country(
        window_totals(read_messages(spark, data_dir, CLEAN_TOPIC), window, PURCHASE)
    )


def minute_matches_by_country(
    spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Report matches per minute, each counted under both players' home countries, over the whole clean topic."""
    return matches_by_country(
        window_totals(read_messages(spark, data_dir, CLEAN_TOPIC), window, MATCH)
    )


def minute_aggregates_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: str = DEFAULT_WINDOW,
) -> DataFrame:
    """Recompute the three per-minute reports and publish them atomically as a single release.

    Returns the totals per window and country, plus a rollup row per window with a null country,
    in which each match is counted once.
    """
    totals = materialize(
        window_totals(
            read_messages(spark, data_dir, CLEAN_TOPIC), window, PURCHASE, MATCH
        )
    )
    reports = {
        name: with_window_date(build_report(totals))
        for name, build_report in MINUTE_REPORTS.items()
    }
    ReleaseStore(
        spark, f"{resolve_output_folder(spark, output)}/minute_reports"
    ).publish(reports, ["event_date"])

    window_rollups = totals.groupBy("window_start").agg(
        *sum_columns("purchase_count", "revenue", "distinct_users"),
        expr("sum(matches) DIV 2 AS matches"),
    )
    return totals.drop("window_end").unionByName(
        window_rollups, allowMissingColumns=True
    )
