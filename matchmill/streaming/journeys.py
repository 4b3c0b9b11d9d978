"""Streaming jobs for player sessionization and init-to-purchase conversion.

Both jobs use only on-time events, so the latest arrival time gives a lower bound on the event time of
future events. Events from a partition that lags even further are counted and written to a side output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from matchmill.functions.clock import MINUTE_MS, is_on_time, millis_between
from matchmill.operators.aggregates import sum_columns
from matchmill.operators.decode import APPEARANCE_FIELDS, clean_events
from matchmill.operators.logs import timed
from matchmill.operators.ordered import RunningAggregate, as_of_join
from matchmill.sources.sinks import cached
from matchmill.sources.tables import CLEAN_TOPIC, INIT_LOG, PURCHASE_LOG
from matchmill.streaming.job import get_max_timestamp_literals
from matchmill.streaming.ordering import (
    Horizon,
    SettlingJob,
    oldest_on_time,
    run_in_arrival_order,
)
from matchmill.wire import INIT, MATCH, PURCHASE

SESSION_GAP_MS = 30 * MINUTE_MS
CONVERSION_WINDOW_MS = 30 * MINUTE_MS


def _watermark_ms_sql(max_arrival_ts: str) -> str:
    return f"unix_millis({oldest_on_time(max_arrival_ts)})"


class Sessionizer(SettlingJob):
    """Groups each player's events into sessions, and writes a session once no event can extend it.

    Events in the same gap-sized time bucket always share a session, so they are pre-aggregated before the
    shuffle by player. This limits skew: even the busiest account contributes only two rows per hour.
    """

    _COUNTS = ("inits", "matches", "purchases", "revenue")

    def __init__(self, clean: DataFrame, output: str, checkpoint: str):
        schema = """user_id string, session_start timestamp, session_end timestamp,
                    inits bigint, matches bigint, purchases bigint, revenue double"""
        events = clean_events(clean, APPEARANCE_FIELDS).filter(is_on_time("broker_ts"))
        events = events.select("event_type", "ts", "broker_ts", *APPEARANCE_FIELDS)
        horizon = Horizon(oldest_on_time("broker_ts"), f"{output}/sessions_too_late")
        player_events = (
            self.in_order(events, "broker_ts", checkpoint, horizon=horizon)
            .selectExpr(
                f"explode(IF(event_type = '{MATCH}', array(user_a, nullif(user_b, user_a)), array(user_id))) AS user_id",
                "ts AS session_start",
                "ts AS session_end",
                f"int(event_type = '{INIT}') AS inits",
                f"int(event_type = '{MATCH}') AS matches",
                f"int(event_type = '{PURCHASE}') AS purchases",
                f"IF(event_type = '{PURCHASE}', coalesce(purchase_value, 0D), 0D) AS revenue",
                "broker_ts",
                f"unix_millis(ts) DIV {SESSION_GAP_MS} AS part",
            )
            .filter("user_id IS NOT NULL")
        )
        super().__init__(
            player_events,
            f"{output}/sessions",
            checkpoint,
            schema,
            f"{schema}, broker_ts timestamp",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        partial_sessions = self._join_up(batch).unionByName(self.carried_into(batch_id))
        player_window = "PARTITION BY user_id ORDER BY session_start"
        prev_max_end = f"max(session_end) OVER ({player_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        numbered = partial_sessions.selectExpr(
            "*",
            f"unix_millis(session_start) - unix_millis({prev_max_end}) > {SESSION_GAP_MS} AS after_gap",
        ).selectExpr("*", f"count_if(after_gap) OVER ({player_window}) AS part")
        with cached(self._join_up(numbered)) as sessions:
            (max_broker_ts,) = get_max_timestamp_literals(sessions, "broker_ts")
            is_closed = f"unix_millis(session_end) + {SESSION_GAP_MS} < {_watermark_ms_sql(max_broker_ts)}"
            self.write(sessions.selectExpr("*", f"{is_closed} AS settled"), batch_id)

    def _join_up(self, partial_sessions: DataFrame) -> DataFrame:
        bounds = (
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.max("broker_ts").alias("broker_ts"),
        )
        return (
            partial_sessions.groupBy("user_id", "part")
            .agg(*bounds, *sum_columns(*self._COUNTS))
            .drop("part")
        )


def player_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each player's streamed events with a 30-minute inactivity gap."""
    return run_in_arrival_order(
        Sessionizer, spark, data_dir, output, CLEAN_TOPIC
    ).result()


class OpeningConversions(SettlingJob):
    """Stream-stream join of each init to its user's first purchase in the following 30 minutes.

    An interval join would pair every init of a shared account with every one of its purchases, so this
    uses an as-of join over the events that can still match. Each stream has its own watermark, so either
    may run ahead. An event stays in state until a duplicate would be too late, which prevents double counting.
    """

    _EVENT = ("is_init", "event_id", "logged_at", "user_id", "ts", "value")

    def __init__(
        self, inits: DataFrame, purchases: DataFrame, output: str, checkpoint: str
    ):
        events = inits.selectExpr("*", "true AS is_init").unionByName(
            purchases.selectExpr("*", "false AS is_init", "purchase_value AS value"),
            allowMissingColumns=True,
        )
        schema = """init_event_id bigint, user_id string, init_ts timestamp,
                    purchase_event_id bigint, purchase_value double, delay_ms bigint"""
        valid_events = timed(
            events.filter("user_id IS NOT NULL").filter(is_on_time("logged_at"))
        ).select(*self._EVENT)
        horizon = Horizon(
            oldest_on_time("logged_at"),
            f"{output}/opening_conversions_too_late",
            stream="is_init",
        )
        super().__init__(
            self.in_order(valid_events, "logged_at", checkpoint, horizon=horizon),
            f"{output}/opening_conversions",
            checkpoint,
            schema,
            f"{schema}, is_init boolean, event_id bigint, logged_at timestamp, ts timestamp, value double",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrival_exprs = ("IF(is_init, logged_at, NULL)", "IF(is_init, NULL, logged_at)")
        buffered_events = self.carried_into(batch_id).select(*self._EVENT)
        with cached(batch.union(buffered_events).distinct()) as events:
            max_init_arrival, max_purchase_arrival = get_max_timestamp_literals(
                events, *arrival_exprs
            )
            purchases = events.filter("NOT is_init")
            first_purchase = RunningAggregate("min", "struct(ts, event_id, value)")
            is_closed = f"unix_millis(ts) + {CONVERSION_WINDOW_MS} < {_watermark_ms_sql(max_purchase_arrival)}"
            # Wait for both watermarks so that an init and its later purchases are evicted in event-time order.
            is_expired = f"coalesce({is_closed} AND unix_millis(ts) < {_watermark_ms_sql(max_init_arrival)}, false)"
            inits = events.filter("is_init")
            joined = as_of_join(
                inits,
                purchases,
                ["user_id"],
                "ts",
                first_purchase,
                ["event_id"],
                looking_ahead=True,
            )
            is_within_window = millis_between("ts", "found.ts") <= CONVERSION_WINDOW_MS
            conversions = joined.withColumn(
                "found", when(is_within_window, col("found"))
            ).selectExpr(
                *self._EVENT,
                f"{is_expired} AS settled",
                "event_id AS init_event_id",
                "ts AS init_ts",
                "found.event_id AS purchase_event_id",
                "found.value AS purchase_value",
                "unix_millis(found.ts) - unix_millis(ts) AS delay_ms",
            )
            retained_purchases = purchases.filter(f"NOT {is_expired}").selectExpr(
                "*", "false AS settled"
            )
            self.write(
                conversions.unionByName(retained_purchases, allowMissingColumns=True),
                batch_id,
            )

    def output_rows(self, rows: DataFrame) -> DataFrame:
        return super().output_rows(rows.filter("is_init"))


def init_to_purchase_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the init and purchase streams to find which game launches convert to a purchase within 30 minutes."""
    return run_in_arrival_order(
        OpeningConversions, spark, data_dir, output, INIT_LOG, PURCHASE_LOG
    ).result()
