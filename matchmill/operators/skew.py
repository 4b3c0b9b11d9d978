"""Hot key detection and salted joins for keys too large for one task, such as a shared guest account.

Key sizes are estimated from samples. They affect only the query plan, never the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

# Keys with fewer rows than this threshold are never split.
ROWS_PER_TASK_SETTING = "spark.matchmill.hotKeyRows"
DEFAULT_ROWS_PER_TASK = 50_000

_SPLITS_PER_SHUFFLE_PARTITION = 4
_SAMPLED_ROWS_PER_TASK = 200


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and their split counts, largest first. Each split has about ``piece_rows`` rows."""

    piece_rows: int
    pieces: Mapping[object, int] = field(default_factory=dict)


def _get_rows_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def hash_sample(df: DataFrame, id_columns: Sequence[str], modulus: int) -> DataFrame:
    """Return a deterministic sample of about one in ``modulus`` rows.

    This is a plain filter on ``id_columns``, so Spark pushes it down ahead of any decoding.
    """
    return df.filter(f"pmod(xxhash64({', '.join(id_columns)}), {modulus}) = 0")


def select_hot_keys_by_size(sizes_df: DataFrame) -> HotKeys:
    """Select the hot keys from a DataFrame of (key, row count).

    Only a few keys per shuffle partition are collected. Any remaining key is smaller than a fraction of
    an average partition, so it cannot skew a stage.
    """
    min_rows = _get_rows_per_task(sizes_df)
    max_splits = _SPLITS_PER_SHUFFLE_PARTITION * int(
        sizes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    top_keys = (
        sizes_df.toDF("key", "size")
        .filter(f"size > {min_rows}")
        .orderBy(desc("size"))
        .take(max_splits)
    )
    split_size = max(min_rows, sum(size for _, size in top_keys) // max_splits)
    return HotKeys(
        split_size,
        {
            key: math.ceil(size / split_size)
            for key, size in top_keys
            if size > split_size
        },
    )


def find_hot_keys(df: DataFrame, key: str, id_columns: Sequence[str]) -> HotKeys:
    """Estimate the non-null hot keys in column ``key`` from a hash sample on ``id_columns``."""
    modulus = max(1, _get_rows_per_task(df) // _SAMPLED_ROWS_PER_TASK)
    sample_df = hash_sample(df, id_columns, modulus)
    return select_hot_keys_by_size(sample_df.groupBy(key).agg(count(key) * modulus))


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    id_columns: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left-join facts to a dimension that has one row per join key, salting hot keys.

    Fact rows with a hot key are distributed across tasks by a hash of ``id_columns``, and the key's
    dimension row is replicated for each salt. Null keys never match and are distributed across all tasks.
    """
    splits = (hot_keys or find_hot_keys(fact_df, key, id_columns)).pieces
    num_salts = lit(1)
    if splits:
        splits_by_key = map_from_arrays(lit(list(splits)), lit(list(splits.values())))
        num_salts = when(col(key).isin(*splits), splits_by_key[col(key)]).otherwise(1)
    id_hash = F.hash(*id_columns)
    salted_df = fact_df.withColumn(
        "_salt", when(col(key).isNull(), id_hash).otherwise(pmod(id_hash, num_salts))
    )
    replicated_df = dim_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1)) if splits else lit(0)
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")
