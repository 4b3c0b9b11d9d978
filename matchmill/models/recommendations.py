"""Product recommendations based on cohorts of buyers with the same most-purchased product."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from matchmill.models.training import DEFAULT_CUTOFF, filter_before_cutoff
from matchmill.operators.logs import HAS_VALID_PRICE, deduplicate_events
from matchmill.operators.skew import salted_join
from matchmill.sources.storage import materialize
from matchmill.sources.tables import PURCHASE_LOG

NUM_RECOMMENDATIONS = 3

# A buyer's weight grows with their purchase count and reaches half of its maximum at this count.
_HALF_WEIGHT_PURCHASES = 20


def recommend(purchases: DataFrame, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the top products that each buyer has not yet purchased, given rows of ``user_id`` and ``product_id``.

    Buyers with the same most-purchased product form a cohort, whose weighted purchases rank the products.
    Candidates come from the cohort ranking, backfilled from the global one. Truncating each ranking at
    the buyer's distinct product count plus ``top_k`` gives exact results and keeps the cost linear.
    """
    purchase_counts = materialize(
        purchases.groupBy("user_id", "product_id").agg(count("*").alias("times"))
    )
    buyers = materialize(
        purchase_counts.groupBy("user_id").agg(
            expr(
                "array(concat('fans of ', min(struct(-times, product_id)).product_id), 'everybody') AS circles"
            ),
            expr(f"sum(times) + {_HALF_WEIGHT_PURCHASES} AS vote_scale"),
            expr(f"int(count(*)) + {top_k} AS depth"),
        )
    )
    max_depth = buyers.selectExpr("coalesce(max(depth), 0)").first()[0]
    join_key_expr = "concat(place, ' ', circle) AS slot"
    rankings = (
        purchase_counts.join(buyers, "user_id")
        .selectExpr(
            "explode(circles) AS circle",
            "product_id",
            "cast(times / vote_scale AS decimal(18, 12)) AS vote",
        )
        .groupBy("circle", "product_id")
        .agg(F.sum("vote").alias("votes"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY circle ORDER BY votes DESC, product_id) AS place",
        )
        .filter(f"place <= {max_depth}")
        .selectExpr(join_key_expr, "product_id")
    )
    candidate_ranks = (
        buyers.selectExpr(
            "user_id", "depth", "posexplode(circles) AS (chart_no, circle)"
        )
        .selectExpr("*", "explode(sequence(1, depth)) AS place")
        .selectExpr("user_id", "chart_no * depth + place AS preference", join_key_expr)
    )
    return (
        salted_join(candidate_ranks, rankings, "slot", ["user_id"])
        .filter("product_id IS NOT NULL")
        .groupBy("user_id", "product_id")
        .agg(F.min("preference").alias("preference"))
        .join(purchase_counts, ["user_id", "product_id"], "left_anti")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY user_id ORDER BY preference) AS pick_rank",
        )
        .select("user_id", "pick_rank", "product_id")
        .filter(f"pick_rank <= {top_k}")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend three products that each buyer has not bought, based on purchases before the cutoff."""
    history = filter_before_cutoff(PURCHASE_LOG.read(spark, data_dir), cutoff).filter(
        HAS_VALID_PRICE
    )
    return recommend(deduplicate_events(history, "user_id", "product_id").dropna())
