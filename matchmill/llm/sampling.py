"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned


def bounded_sample(
    df: DataFrame, hash_col: Column, max_rows: int, estimated_rows: float
) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``hash_col`` values, ordered by an added ``draw`` column.

    ``estimated_rows`` is the approximate input row count. It lets tasks filter out nearly all rows before the top-k
    sort, so the input to the sort does not grow with the number of tasks.
    """
    hashed_df = df.withColumn("draw", shiftrightunsigned(hash_col, 12) / 2**52)
    return (
        hashed_df.filter(col("draw") < 1.2 * max_rows / max(estimated_rows, 1))
        .orderBy("draw")
        .limit(max_rows)
    )
