"""Streaming user dimension updates and buffered purchase enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from matchmill.functions.clock import millis_between
from matchmill.operators.decode import clean_events
from matchmill.operators.dimension import (
    ARRIVAL_SORT_KEY,
    EVENT_TIME_SORT_KEY,
    INIT_FIELDS,
    INIT_SCHEMA,
    compact_dimension,
    get_first_inits,
    extract_user_inits,
    select_user_inits,
)
from matchmill.operators.skew import salted_join
from matchmill.sources.sinks import MergeOnReadStore, cached
from matchmill.sources.tables import CLEAN_TOPIC, POSITION_COLUMNS, USER_DIM_STORE
from matchmill.streaming.job import (
    MicroBatchJob,
    get_max_timestamp_literals,
    run_rate_limited_job,
)
from matchmill.streaming.ordering import SettlingJob, run_in_arrival_order
from matchmill.wire import INIT, PURCHASE, UNKNOWN

INIT_WAIT_INTERVAL = "INTERVAL 10 MINUTES"


class FirstInitStore:
    """Stores each user's first init event according to a sort key.

    A micro-batch appends only inits that sort before any stored ones, so most users have a single row and
    writes scale with the changes rather than the dimension. Superseded inits are retained for events that
    arrived while they were current.
    """

    def __init__(
        self, spark: SparkSession, path: str, sort_key: str = EVENT_TIME_SORT_KEY
    ):
        self._store = MergeOnReadStore(spark, path, INIT_SCHEMA, lambda inits: inits)
        self._order = sort_key

    def known_before(self, users: DataFrame, batch_id: int) -> DataFrame:
        """Return the inits that earlier batches stored for ``users``, including each user's first init."""
        return self._store.unmerged(batch_id - 1).join(
            users.select("user_id").distinct(), "user_id", "left_semi"
        )

    def update(self, inits: DataFrame, known_inits: DataFrame, batch_id: int) -> None:
        """Append each user's first init unless ``known_inits`` (from ``known_before``) has an equal or earlier one."""
        stored_keys = known_inits.selectExpr(
            "user_id AS stored_user", f"{self._order} AS stored"
        )
        is_superseded = expr(f"user_id = stored_user AND stored <= {self._order}")
        self._store.add(
            get_first_inits(inits, self._order).join(
                stored_keys, is_superseded, "left_anti"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the first init for each user."""
        return get_first_inits(self._store.read(), self._order)


class DimensionUpserter(MicroBatchJob):
    """Upserts streamed inits into a merge-on-read copy of a stored dimension, with one result row per user.

    New users are inserted and unknown countries are backfilled. Each row is resolved from its ``stored`` values
    and its earliest ``candidate`` init so far, so the result is independent of arrival order and
    a micro-batch writes only the users it contains.
    """

    def __init__(
        self, clean: DataFrame, output: str, checkpoint: str, store: DataFrame
    ):
        super().__init__(
            extract_user_inits(clean).selectExpr(
                "user_id AS uid", f"{EVENT_TIME_SORT_KEY} AS candidate"
            ),
            checkpoint,
        )
        self._seed = compact_dimension(store).selectExpr(
            "uid", "struct(country_name, platform) AS stored"
        )
        schema = f"""uid string, stored {self._seed.schema["stored"].dataType.simpleString()},
                     candidate {self.source.schema["candidate"].dataType.simpleString()}"""
        self.table = MergeOnReadStore(
            self.spark, f"{output}/user_dim", schema, self._best
        )

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        if self.table.last_batch() < 0:
            self.table.add(self._seed.selectExpr("*", "NULL AS candidate"), 0)
        return super().start(trigger_interval)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.add(batch.selectExpr("*", "NULL AS stored"), batch_id + 1)

    @staticmethod
    def _best(rows: DataFrame) -> DataFrame:
        return rows.groupBy("uid").agg(
            F.min("stored").alias("stored"), F.min("candidate").alias("candidate")
        )

    def result(self) -> DataFrame:
        action_expr = f"""CASE WHEN stored IS NULL THEN 'inserted'
                          WHEN nullif(stored.country_name, '{UNKNOWN}') IS NULL
                           AND candidate.country_name != '{UNKNOWN}' THEN 'updated'
                          ELSE 'kept' END AS merge_action"""
        value_exprs = (
            f"IF(merge_action = 'kept', stored.{name}, candidate.{name}) AS {name}"
            for name in INIT_FIELDS[1:]
        )
        return (
            self.table.read()
            .selectExpr("*", action_expr)
            .selectExpr("uid", *value_exprs, "merge_action")
        )


def user_dim_upsert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the clean topic's inits into the user dimension, inserting new users and backfilling unknown countries."""
    user_dim = USER_DIM_STORE.read(spark, data_dir)
    return run_rate_limited_job(
        DimensionUpserter, spark, data_dir, output, CLEAN_TOPIC, store=user_dim
    ).result()


class PatientEnricher(SettlingJob):
    """Buffers each purchase until the buyer's first init arrives, for up to ten minutes of arrival time.

    Pending purchases are reported provisionally, as they would resolve with no further input.
    """

    def __init__(self, clean: DataFrame, output: str, checkpoint: str):
        schema = """topic_partition int, msg_offset bigint, user_id string,
                    resolution string, country_name string, wait_ms bigint"""
        events = clean_events(clean, INIT_FIELDS, [INIT, PURCHASE]).drop(
            "payload", "msg_key", "time_ms", "event_date"
        )
        events = self.in_order(events, "broker_ts", checkpoint)
        super().__init__(
            events,
            f"{output}/resolved_purchases",
            checkpoint,
            schema,
            f"{schema}, broker_ts timestamp",
        )
        self.known_users = FirstInitStore(
            self.spark, f"{output}/known_users", ARRIVAL_SORT_KEY
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        columns = [*POSITION_COLUMNS, "user_id", "broker_ts"]
        pending = self.carried_into(batch_id).select(*columns)
        users = batch.select("user_id").union(pending.select("user_id"))
        with cached(batch) as events, cached(
            self.known_users.known_before(users, batch_id)
        ) as known_inits:
            (watermark,) = get_max_timestamp_literals(
                events.select("broker_ts").union(pending.select("broker_ts")),
                "broker_ts",
            )
            self.known_users.update(select_user_inits(events), known_inits, batch_id)
            purchases = (
                events.filter(f"event_type = '{PURCHASE}'")
                .select(*columns)
                .union(pending)
            )
            inits = get_first_inits(
                known_inits.unionByName(select_user_inits(events)), ARRIVAL_SORT_KEY
            )
            self.write(self._resolve(purchases, inits, watermark), batch_id)

    @staticmethod
    def _resolve(purchases: DataFrame, inits: DataFrame, watermark: str) -> DataFrame:
        deadline = f"broker_ts + {INIT_WAIT_INTERVAL}"
        resolution = f"""CASE WHEN init_ts <= broker_ts THEN 'known'
                              WHEN init_ts <= {deadline} THEN 'waited' ELSE 'timed_out' END AS resolution"""
        wait_ms = greatest(millis_between("broker_ts", "init_ts"), lit(0))
        init_arrivals = inits.selectExpr(
            "user_id", "broker_ts AS init_ts", "country_name"
        )
        # More inits can arrive exactly at the watermark, so only results strictly before it are final.
        return (
            salted_join(purchases, init_arrivals, "user_id", POSITION_COLUMNS)
            .selectExpr(
                "*",
                resolution,
                f"user_id IS NULL OR least(init_ts, {deadline}) < {watermark} AS settled",
            )
            .withColumns(
                {
                    "country_name": expr(
                        f"coalesce(IF(resolution = 'timed_out', NULL, country_name), '{UNKNOWN}')"
                    ),
                    "wait_ms": when(expr("resolution != 'timed_out'"), wait_ms),
                }
            )
        )


def enrich_wait_for_init_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich streamed purchases, waiting up to ten minutes for a buyer's first init before timing out."""
    return run_in_arrival_order(
        PatientEnricher, spark, data_dir, output, CLEAN_TOPIC
    ).result()
