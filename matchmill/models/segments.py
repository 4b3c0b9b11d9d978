"""Player segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, log1p

from matchmill.operators.aggregates import sum_columns
from matchmill.operators.logs import build_user_activity
from matchmill.sources.storage import materialize
from matchmill.sources.tables import read_logs

NUM_SEGMENTS = 5

_MEASURES = ("inits", "matches", "purchases", "revenue")


def player_segments(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster players by visits, matches and spend, numbering segments from lowest to highest engagement.

    The measures are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    players = materialize(
        build_user_activity(*read_logs(spark, data_dir))
        .groupBy("user_id")
        .agg(*sum_columns(*_MEASURES))
    )
    moments = players.selectExpr(
        *(f"array(avg(log1p({m})), stddev_pop(log1p({m})))" for m in _MEASURES)
    ).first()
    if not any(stddev for _, stddev in moments):
        return players.withColumn("segment_id", lit(0))
    standardized = [
        (log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(_MEASURES, moments)
        if stddev
    ]
    player_features = players.withColumn(
        "features", array_to_vector(array(*standardized))
    )

    model = KMeans(k=segments, seed=1, maxIter=30, tol=0.01).fit(player_features)
    sort_keys = [
        (float(centroid.sum()), label)
        for label, centroid in enumerate(model.clusterCenters())
    ]
    segment_ids = lit([sorted(sort_keys).index(key) for key in sort_keys])
    return model.transform(player_features).select(
        *players.columns, segment_ids[col("prediction")].alias("segment_id")
    )
