"""Revenue reports from the purchase log. A sale is a purchase with a valid timestamp and price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, try_divide

from matchmill.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    floor_time,
    utc_date,
    week_start,
)
from matchmill.operators.aggregates import purchase_totals, sum_columns
from matchmill.operators.logs import (
    HAS_VALID_PRICE,
    IS_DECIDED,
    deduplicate_events,
    explode_match_players,
    timed,
    with_home_country,
)
from matchmill.operators.ordered import RunningAggregate, as_of_join
from matchmill.sources.sinks import write_table
from matchmill.sources.storage import materialize, resolve_output_folder
from matchmill.sources.tables import COUNTRY_LOOKUP, INIT_LOG, MATCH_LOG, PURCHASE_LOG

TOP_PRODUCTS = 3
ATTRIBUTION_MS = 10 * MINUTE_MS


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    priced_purchases = PURCHASE_LOG.read(spark, data_dir).filter(HAS_VALID_PRICE)
    return timed(
        deduplicate_events(
            priced_purchases, "time_ms", "user_id", "product_id", "purchase_value"
        )
    )


def _aggregate_by_buyer_with_country(
    sales: DataFrame, data_dir: str, period_column: str
) -> DataFrame:
    """Aggregate sales by period, product and buyer, and add each buyer's home country.

    Aggregating first leaves few enough rows per buyer that the join needs no salting.
    """
    spark = sales.sparkSession
    totals = sales.groupBy(period_column, "product_id", "user_id").agg(
        *purchase_totals()
    )
    return with_home_country(
        totals, INIT_LOG.read(spark, data_dir), COUNTRY_LOOKUP.read(spark, data_dir)
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cube of purchase counts, revenue and exact distinct buyers by date, country and product.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for date, 2 for country and 1 for product.
    """
    sales = _read_sales(spark, data_dir).withColumn("event_date", utc_date("ts"))
    dimensions = ["event_date", "country_name", "product_id"]
    cube = (
        _aggregate_by_buyer_with_country(sales, data_dir, "event_date")
        .cube(*dimensions)
        .agg(
            expr("int(grouping_id()) AS rollup_level"),
            *sum_columns("purchase_count", "revenue"),
            count_distinct("user_id").alias("distinct_users"),
        )
        .selectExpr(
            "rollup_level", *dimensions, "purchase_count", "revenue", "distinct_users"
        )
    )
    return write_table(cube, f"{resolve_output_folder(spark, output)}/revenue_cube")


def top_products_by_country(
    spark: SparkSession, data_dir: str, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the ``top_n`` products by purchase count for each week and country, with their revenue share."""
    sales = (
        _read_sales(spark, data_dir)
        .filter("product_id IS NOT NULL")
        .withColumn("week_start", week_start("ts"))
    )
    market_keys = ["week_start", "country_name"]
    product_totals = materialize(
        _aggregate_by_buyer_with_country(sales, data_dir, "week_start")
        .groupBy(*market_keys, "product_id")
        .agg(*sum_columns("purchase_count", "revenue"))
    )
    rank_expr = "row_number() OVER (PARTITION BY week_start, country_name ORDER BY purchase_count DESC, product_id)"
    return (
        product_totals.selectExpr(
            *market_keys,
            f"{rank_expr} AS product_rank",
            "product_id",
            "purchase_count",
            "revenue",
        )
        .filter(f"product_rank <= {top_n}")
        .join(
            product_totals.groupBy(*market_keys).agg(
                F.sum("revenue").alias("market_revenue")
            ),
            market_keys,
        )
        .withColumn("revenue_share", try_divide("revenue", "market_revenue"))
        .drop("market_revenue")
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per acquired user, by cohort (week of first init) and weeks since acquisition."""
    user_cohorts = (
        timed(INIT_LOG.read(spark, data_dir))
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.min(week_start("ts")).alias("cohort_week"))
    )
    weekly_spend = (
        _read_sales(spark, data_dir)
        .groupBy("user_id", week_start("ts").alias("week"))
        .agg(F.sum("purchase_value").alias("revenue"))
        .join(user_cohorts, "user_id")
        .filter("week >= cohort_week")
        .selectExpr(
            "cohort_week", "int(datediff(week, cohort_week) DIV 7)", "0", "1", "revenue"
        )
    )
    acquisitions = user_cohorts.selectExpr(
        "cohort_week",
        "0 AS week_number",
        "1 AS joined",
        "0 AS paying_users",
        "0D AS revenue",
    )
    cumulative_window = "OVER (PARTITION BY cohort_week ORDER BY week_number)"
    return (
        acquisitions.union(weekly_spend)
        .groupBy("cohort_week", "week_number")
        .agg(*sum_columns("joined", "paying_users", "revenue"))
        .selectExpr(
            "cohort_week",
            "week_number",
            f"sum(joined) {cumulative_window} AS cohort_users",
            "paying_users",
            "revenue",
            f"sum(revenue) {cumulative_window} AS cumulative_revenue",
        )
        .selectExpr("*", "cumulative_revenue / cohort_users AS value_per_user")
    )


def purchase_after_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and by the result of the buyer's latest match in the preceding ten minutes."""
    matches = deduplicate_events(
        MATCH_LOG.read(spark, data_dir), "time_ms", "user_a", "user_b", "winner"
    )
    player_matches = explode_match_players(
        timed(matches),
        "event_id",
        "time_ms",
        "ts",
        won=f"IF({IS_DECIDED}, winner = user_{{me}}, NULL)",
    )
    sales = _read_sales(spark, data_dir).filter("user_id IS NOT NULL")
    last_result_expr = f"""CASE WHEN found IS NULL OR time_ms - found.time_ms > {ATTRIBUTION_MS} THEN 'no_match'
                      WHEN found.won IS NULL THEN 'undecided'
                      WHEN found.won THEN 'win' ELSE 'loss' END AS last_result"""
    return (
        as_of_join(
            sales,
            player_matches,
            ["user_id"],
            "ts",
            RunningAggregate("max", "struct(time_ms, event_id, won)"),
            ["event_id"],
        )
        .groupBy("product_id", expr(last_result_expr))
        .agg(*purchase_totals(), count_distinct("user_id").alias("distinct_users"))
    )


def purchase_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in hourly purchase counts, such as those caused by promotions and outages.

    The baseline is the median of the same hour over the previous seven days, and the spread is the
    median absolute deviation (MAD), so one outlier does not mask the next.
    """
    hourly_counts = (
        deduplicate_events(PURCHASE_LOG.read(spark, data_dir), "logged_at")
        .groupBy(floor_time("logged_at", HOUR_MS).alias("hour_start"))
        .agg(count("*").alias("purchases"))
    )
    # Fill gaps by expanding each row up to the next non-empty hour. Hourly rows are few enough for an unpartitioned window.
    gap_end_expr = "coalesce(lead(hour_start) OVER (ORDER BY hour_start) - INTERVAL 1 HOUR, hour_start) AS last_empty"
    past_week_expr = """collect_list(purchase_count) OVER (PARTITION BY pmod(unix_seconds(hour_start), 86400)
                   ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS past"""
    threshold_expr = "greatest(5 * spread, baseline / 2, 5)"
    return (
        hourly_counts.selectExpr("*", gap_end_expr)
        .selectExpr(
            "*",
            "explode(sequence(unix_seconds(hour_start), unix_seconds(last_empty), 3600)) AS second",
        )
        .selectExpr(
            "timestamp_seconds(second) AS hour_start",
            "IF(second = unix_seconds(hour_start), purchases, 0) AS purchase_count",
        )
        .selectExpr("*", past_week_expr)
        .selectExpr("*", "IF(size(past) = 7, sort_array(past)[3], NULL) AS baseline")
        .selectExpr(
            "*",
            "get(sort_array(transform(past, earlier -> abs(earlier - baseline))), 3) AS spread",
        )
        .selectExpr(
            "hour_start",
            "purchase_count",
            "baseline",
            "spread",
            f"""CASE WHEN purchase_count - baseline > {threshold_expr} THEN 'spike'
                     WHEN baseline - purchase_count > {threshold_expr} THEN 'drop'
                     WHEN baseline IS NOT NULL THEN 'normal' END AS verdict""",
        )
    )
