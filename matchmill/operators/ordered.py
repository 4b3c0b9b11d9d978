"""Skew-tolerant window functions, as-of joins and exact quantiles.

``Window.partitionBy(user)`` sorts all of a user's rows in one task. This module range-partitions hot keys
into *chunks* of roughly equal size using sampled boundaries, and evaluates the window per chunk. One
summary row per chunk carries values across the boundaries. Without hot keys, a regular window is used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from matchmill.operators.skew import HotKeys, find_hot_keys, hash_sample

_SAMPLED_ROWS_PER_CHUNK = 20

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OffsetFunction:
    """The SQL expression ``value`` evaluated on the previous (``lag``) or next (``lead``) row."""

    function: str
    value: str

    def over(self, window: str) -> str:
        return f"{self.function}({self.value}) OVER ({window})"

    def chunk_summary(self, order_sql: str) -> str:
        return f"{'max_by' if self.function == 'lag' else 'min_by'}({self.value}, struct({order_sql}))"

    def from_other_chunks(self, summary: str, window: str) -> str:
        return OffsetFunction(self.function, summary).over(window)

    def continuing(self, carry_in: str, window: str) -> str:
        at_boundary = f"{self.function}(true) OVER ({window}) IS NULL"
        return f"IF({at_boundary}, {carry_in}, {self.over(window)})"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative ``sum``, ``min`` or ``max`` of the SQL expression ``value``, including the current row."""

    function: str
    value: str

    def over(self, window: str) -> str:
        return f"{self.function}({self.value}) OVER ({window} {_CUMULATIVE_FRAME})"

    def chunk_summary(self, order_sql: str) -> str:
        return f"{self.function}({self.value})"

    def from_other_chunks(self, summary: str, window: str) -> str:
        return f"{self.function}({summary}) OVER ({window} {_PRECEDING_FRAME})"

    def continuing(self, carry_in: str, window: str) -> str:
        chunk_agg = self.over(window)
        return {
            "sum": f"coalesce({carry_in} + {chunk_agg}, {carry_in}, {chunk_agg})",
            "min": f"least({carry_in}, {chunk_agg})",
            "max": f"greatest({carry_in}, {chunk_agg})",
        }[self.function]


def with_ordered_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    id_columns: Sequence[str],
    **columns: OffsetFunction | RunningAggregate,
) -> DataFrame:
    """Add window ``columns``, partitioned by ``keys`` and sorted by the integer columns ``order_by``, nulls first.

    Sampling is based on ``id_columns``. Rows of hot keys are read twice, so cache the input if it is expensive.
    """
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(order_by)
    hashed_df = df.selectExpr("*", f"xxhash64({keys_sql}) AS _key")
    hot_keys = find_hot_keys(hashed_df, "_key", id_columns)
    if not hot_keys.pieces:
        key_window = f"PARTITION BY {keys_sql} ORDER BY {order_sql}"
        return df.selectExpr(
            "*",
            *(
                f"{column.over(key_window)} AS {name}"
                for name, column in columns.items()
            ),
        )

    chunked_df = _with_chunk_id(hashed_df, hot_keys, order_sql, id_columns)
    chunk_key = f"struct({keys_sql}, _chunk)"
    cross_chunk_window = f"PARTITION BY {keys_sql} ORDER BY _chunk"
    chunk_window = f"PARTITION BY {keys_sql}, _chunk ORDER BY {order_sql}"
    carry_in_df = (
        chunked_df.filter(col("_key").isin(*hot_keys.pieces))
        .groupBy(*keys, "_chunk")
        .agg(
            *(
                expr(column.chunk_summary(order_sql)).alias(name)
                for name, column in columns.items()
            )
        )
        .selectExpr(
            f"{chunk_key} AS _piece",
            *(
                f"{column.from_other_chunks(name, cross_chunk_window)} AS _carried_{name}"
                for name, column in columns.items()
            ),
        )
    )
    # Safe to broadcast: there is one row per chunk, and only a few chunks per shuffle partition.
    return chunked_df.join(
        broadcast(carry_in_df), expr(f"{chunk_key} = _piece"), "left"
    ).selectExpr(
        *df.columns,
        *(
            f"{column.continuing(f'_carried_{name}', chunk_window)} AS {name}"
            for name, column in columns.items()
        ),
    )


def _with_chunk_id(
    hashed_df: DataFrame, hot_keys: HotKeys, order_sql: str, id_columns: Sequence[str]
) -> DataFrame:
    """Add ``_chunk``, the number of boundaries at or before the row, using binary search. Null unless the key is hot."""
    is_hot = col("_key").isin(*hot_keys.pieces)
    sort_key = f"array(_key, {order_sql})"
    sample_interval = max(1, hot_keys.piece_rows // _SAMPLED_ROWS_PER_CHUNK)
    samples_per_chunk = hot_keys.piece_rows // sample_interval
    sample = (
        hash_sample(hashed_df, id_columns, sample_interval)
        .filter(is_hot)
        .selectExpr(f"{sort_key} AS place")
        .orderBy("place")
    )
    boundaries = sample.take(2 * samples_per_chunk * sum(hot_keys.pieces.values()))[
        samples_per_chunk::samples_per_chunk
    ]

    boundaries_sql = ", ".join(
        f"array({', '.join('NULL' if n is None else f'{n}L' for n in row.place)})"
        for row in boundaries
    )
    step_sizes = ", ".join(
        str(2**bit) for bit in range(len(boundaries).bit_length(), -1, -1)
    )
    boundary_reached = f"get(cast(array({boundaries_sql}) AS array<array<bigint>>), passed + step - 1) <= {sort_key}"
    chunk_id = expr(
        f"aggregate(array({step_sizes}), 0, (passed, step) -> IF({boundary_reached}, passed + step, passed))"
    )
    return hashed_df.withColumn("_chunk", when(is_hot, chunk_id))


def with_event_window(
    df: DataFrame, keys: Sequence[str], **columns: OffsetFunction | RunningAggregate
) -> DataFrame:
    """Apply ``with_ordered_window`` to log events, ordered by ``time_ms`` and then ``event_id``."""
    return with_ordered_window(
        df, keys, ["time_ms", "event_id"], ["event_id"], **columns
    )


def as_of_join(
    probe_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    aggregate: RunningAggregate,
    id_columns: Sequence[str],
    looking_ahead: bool = False,
) -> DataFrame:
    """Add ``found`` to each probe row: the ``aggregate`` over its key's history up to its ``time_column``.

    With ``looking_ahead``, history from that timestamp onward is used; the bound is inclusive either way.
    For example, the ``max`` of a struct whose first field is the time selects the latest row. Null keys and
    timestamps never match. Both inputs must have ``id_columns``. They are unioned and sorted together,
    which avoids the row explosion of a range join.
    """
    sort_time_sql = f"{'-' if looking_ahead else ''}unix_micros({time_column}) AS _at"
    # History rows sort before probe rows with the same timestamp. ``_row`` only lets ties be split across chunks.
    row_hash_sql = f"xxhash64({', '.join(id_columns)}) AS _row"
    valid_history_df = history_df.dropna(subset=[*keys, time_column])
    lookup_df = valid_history_df.selectExpr(
        *keys,
        sort_time_sql,
        "0 AS _is_probe",
        row_hash_sql,
        f"{aggregate.value} AS _value",
    )
    combined_df = probe_df.selectExpr(
        "*", sort_time_sql, "1 AS _is_probe", row_hash_sql
    ).unionByName(lookup_df, allowMissingColumns=True)
    running_agg = RunningAggregate(aggregate.function, "_value")
    windowed_df = with_ordered_window(
        combined_df, keys, ["_at", "_is_probe", "_row"], ["_row"], found=running_agg
    )
    return windowed_df.filter("_is_probe = 1").selectExpr(*probe_df.columns, "found")


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add cumulative counts to an integer histogram of any cardinality, for computing exact quantiles.

    ``last_place`` is the 1-based rank of a value's last occurrence within its key in ascending order, and
    ``places`` is the key's total count. The value at rank p is the smallest with ``last_place >= p``.
    """
    group_key = f"struct({', '.join(keys)})"
    cumulative_df = with_ordered_window(
        histogram,
        keys,
        [value_column],
        [*keys, value_column],
        last_place=RunningAggregate("sum", count_column),
    )
    totals = histogram.groupBy(expr(f"{group_key} AS _group")).agg(
        expr(f"sum({count_column}) AS places")
    )
    return cumulative_df.join(totals, expr(f"{group_key} = _group")).drop("_group")
