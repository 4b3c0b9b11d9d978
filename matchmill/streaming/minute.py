"""The minute job: maintain the user dimension, enrich events as they arrive, and publish windowed reports."""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from matchmill.functions.clock import utc_date
from matchmill.operators.aggregates import (
    DEFAULT_WINDOW,
    MINUTE_REPORTS,
    WINDOW_COLUMNS,
    activity_totals,
    country_report,
    with_window_date,
    purchase_metrics,
    sum_columns,
    with_day_slot,
    with_window,
)
from matchmill.operators.decode import (
    APPEARANCE_FIELDS,
    explode_appearances,
    clean_events,
)
from matchmill.operators.dimension import (
    INIT_FIELDS,
    enrich_as_of_arrival,
    select_user_inits,
)
from matchmill.operators.rules import build_default_rules
from matchmill.sources.backlog import get_micro_batch_rows, stream_rate_limited
from matchmill.sources.sinks import (
    BatchStore,
    BatchStateStore,
    MergeOnReadStore,
    PartitionedTable,
    cached,
    run_concurrently,
    distinct_values,
    filter_by_values,
)
from matchmill.sources.storage import resolve_output_folder
from matchmill.sources.tables import (
    CLEAN_TOPIC,
    COUNTRY_LOOKUP,
    DLQ_TOPIC,
    POSITION_COLUMNS,
    RAW_TOPIC,
)
from matchmill.sources.topics import create_topic
from matchmill.streaming.dimension import FirstInitStore
from matchmill.streaming.gate import QualityGate
from matchmill.streaming.job import MicroBatchJob, get_max_timestamp_literals
from matchmill.streaming.ordering import OrderedJob, run_in_arrival_order
from matchmill.wire import INIT, MATCH, PURCHASE

Report = Callable[[DataFrame], DataFrame]

DRILL_MICRO_BATCHES = 3

_EVENT_FIELDS = tuple(dict.fromkeys([*INIT_FIELDS, *APPEARANCE_FIELDS]))
_ENRICHED_SCHEMA = """topic_partition int, msg_offset bigint, user_role string, user_id string, ts timestamp,
                      purchase_value double, broker_ts timestamp, event_date date, country_name string"""
_METRIC_COLUMNS = ("purchase_count", "revenue", "matches", "distinct_users")
_TOTALS_SCHEMA = """window_start timestamp, window_end timestamp, country_name string,
                    purchase_count bigint, revenue double, matches bigint, distinct_users bigint, day_slot int"""
# Event type of the synthetic rows that the minute job adds to its input, one per distinct buyer per window.
_NEW_BUYER = "new-buyer"


class Enricher(OrderedJob, MicroBatchJob):
    """Enriches each purchase and match player with the country as of arrival, and stores it exactly once.

    An init applies to an event with the same arrival timestamp, even if it is in the next micro-batch.
    Events at a micro-batch's latest timestamp are therefore buffered and re-enriched in the next one.
    Events from a lagging partition are processed regardless of lateness.

    With ``drop_redelivered``, messages are deduplicated by partition and offset.
    """

    def __init__(
        self,
        clean: DataFrame,
        output: str,
        checkpoint: str,
        event_types: Sequence[str] = (PURCHASE, MATCH),
        drop_redelivered: bool = False,
        rows_per_batch: int | None = None,
    ):
        events = clean_events(clean, _EVENT_FIELDS, [INIT, *event_types]).drop(
            "payload", "msg_key", "time_ms"
        )
        if drop_redelivered:
            events = events.dropDuplicates(list(POSITION_COLUMNS))
        super().__init__(
            self.in_order(
                events, "broker_ts", checkpoint, rows_per_batch=rows_per_batch
            ),
            checkpoint,
        )
        self.dimension = FirstInitStore(self.spark, f"{output}/user_dim")
        self.purchases, self.players = (
            BatchStore(
                self.spark,
                f"{output}/{name}",
                f"{_ENRICHED_SCHEMA}, arrival_date date",
                ["arrival_date"],
            )
            for name in ("enriched_purchases", "enriched_players")
        )
        self.held_back = BatchStateStore(
            self.spark, f"{output}/enriched_held_back", _ENRICHED_SCHEMA
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._can_skip(batch_id):
            return
        buffered = self.held_back.left_by(batch_id - 1).drop("country_name")
        facts = buffered.unionByName(explode_appearances(batch))
        inits = select_user_inits(batch)
        user_ids = facts.select("user_id").union(inits.select("user_id"))
        with cached(batch) as events, cached(
            self.dimension.known_before(user_ids, batch_id)
        ) as existing_users:
            # This populates the cache, so scan the events only once: two scans would race and both read the files.
            arrivals = events.filter(
                f"event_type != '{INIT}' OR user_id IS NOT NULL"
            ).select("broker_ts")
            (max_broker_ts,) = get_max_timestamp_literals(
                buffered.select("broker_ts").union(arrivals), "broker_ts"
            )
            enriched = enrich_as_of_arrival(facts, existing_users.unionByName(inits))
            with cached(
                enriched.selectExpr("*", f"broker_ts < {max_broker_ts} AS settled")
            ) as flagged:
                run_concurrently(
                    self.spark,
                    partial(self.dimension.update, inits, existing_users, batch_id),
                    partial(
                        self.held_back.put, flagged.filter("NOT settled"), batch_id
                    ),
                )
                run_concurrently(self.spark, *self._writes(events, flagged, batch_id))

    def _can_skip(self, batch_id: int) -> bool:
        """Return whether a previous attempt completed this micro-batch. The two stores are written last."""
        stores = self.purchases, self.players
        return all(
            store.has_batch(batch_id) and not store.has_batch(batch_id + 1)
            for store in stores
        )

    def _writes(
        self, events: DataFrame, enriched: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        finalized = enriched.filter("settled").withColumn(
            "arrival_date", utc_date("broker_ts")
        )
        return [
            partial(
                self.purchases.append, finalized.filter("user_role = 'buyer'"), batch_id
            ),
            partial(
                self.players.append, finalized.filter("user_role != 'buyer'"), batch_id
            ),
        ]

    def enriched(self) -> DataFrame:
        """Return the rows of both stores and the buffer, as of the last fully written micro-batch."""
        last_batch_id = min(self.purchases.last_batch(), self.players.last_batch())
        stored = self.purchases.read(last_batch_id).union(
            self.players.read(last_batch_id)
        )
        rows = stored.drop("arrival_date").union(self.held_back.left_by(last_batch_id))
        return rows.selectExpr(
            *POSITION_COLUMNS,
            "user_role",
            "user_id",
            "ts",
            "purchase_value",
            "country_name",
        )


class MinuteAggregator(Enricher):
    """An enricher that also keeps a table up to date for each report, including arbitrarily late events.

    The state store tracks the buyers seen in each window, so a micro-batch counts only its new buyers.
    This makes all totals exactly additive, and reports for the affected days are rebuilt from the totals
    without rereading any stored events.
    """

    def __init__(
        self,
        clean: DataFrame,
        output: str,
        checkpoint: str,
        window: str = DEFAULT_WINDOW,
        reports: Mapping[str, Report] = MINUTE_REPORTS,
        **enricher_options,
    ):
        super().__init__(clean, output, checkpoint, **enricher_options)
        self.window = window
        self.reports = reports
        if purchase_metrics in reports.values():
            purchases = self.source.filter(
                f"event_type = '{PURCHASE}' AND user_id IS NOT NULL"
            )
            buyers = (
                with_window(purchases, window)
                .select("window_start", "user_id")
                .dropDuplicates()
            )
            new_buyers = buyers.selectExpr(
                f"'{_NEW_BUYER}' AS event_type", "window_start AS ts"
            )
            self.source = self.source.unionByName(new_buyers, allowMissingColumns=True)
        self.totals = MergeOnReadStore(
            self.spark,
            f"{output}/window_totals",
            _TOTALS_SCHEMA,
            self._add_up,
            ["day_slot"],
        )
        empty_totals = self.totals.unmerged(-1)
        self.tables = {
            name: PartitionedTable(
                self.spark,
                f"{output}/{name}",
                _with_date_and_slot(build(empty_totals)).schema,
                ["day_slot"],
            )
            for name, build in reports.items()
        }

    def report(self, name: str) -> DataFrame:
        return self.tables[name].read().drop("event_date", "day_slot")

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*WINDOW_COLUMNS, "country_name", "day_slot").agg(
            *sum_columns(*_METRIC_COLUMNS)
        )

    def _can_skip(self, batch_id: int) -> bool:
        """Never skip: reports may lag behind the stores, and the state store only records buyers that are read."""
        return False

    def _writes(
        self, events: DataFrame, enriched: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        return [
            *super()._writes(events, enriched, batch_id),
            partial(self._update_reports, events, enriched, batch_id),
        ]

    def _update_reports(
        self, events: DataFrame, enriched: DataFrame, batch_id: int
    ) -> None:
        buyers = events.filter(f"event_type = '{_NEW_BUYER}'").selectExpr(
            "ts", "true AS settled", "true AS new_buyer"
        )
        activity = with_window(
            enriched.unionByName(buyers, allowMissingColumns=True), self.window
        )
        grouped = activity.groupBy(*WINDOW_COLUMNS, "country_name", "settled")
        batch_totals = grouped.agg(
            *activity_totals(), expr("count_if(new_buyer) AS distinct_users")
        )
        with cached(_with_date_and_slot(batch_totals)) as batch_totals:
            affected_slots = distinct_values(batch_totals, "day_slot")
            stored_totals = filter_by_values(
                self.totals.unmerged(batch_id - 1), "day_slot", affected_slots
            )
            with cached(
                stored_totals.union(batch_totals.select(stored_totals.columns))
            ) as affected_totals:
                self._publish(batch_totals, affected_totals, batch_id)

    def _publish(
        self, news: DataFrame, affected_totals: DataFrame, batch_id: int
    ) -> None:
        """Store the micro-batch's totals (``news``) and rebuild each report from all totals of the affected days."""
        writes = [partial(self.totals.add, news.filter("settled"), batch_id)]
        with ExitStack() as caches:
            for name, build in self.reports.items():
                report_df = build(affected_totals)
                if build is purchase_metrics:
                    # Show the preview first to populate the caches, so the concurrent writes do not race to do so.
                    caches.enter_context(cached(report_df))
                    report_df.orderBy(desc("window_start")).show(20, truncate=False)
                writes.append(
                    partial(
                        self.tables[name].replace_partitions,
                        _with_date_and_slot(report_df),
                    )
                )
            run_concurrently(self.spark, *writes)


def _with_date_and_slot(windows: DataFrame) -> DataFrame:
    return with_day_slot(with_window_date(windows))


def _run_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    window: str,
    names: Sequence[str],
    *event_types: str,
) -> DataFrame:
    """Stream the clean topic into the named reports, and return the first report."""
    reports = {name: MINUTE_REPORTS[name] for name in names}
    job = run_in_arrival_order(
        MinuteAggregator,
        spark,
        data_dir,
        output,
        CLEAN_TOPIC,
        window=window,
        reports=reports,
        event_types=event_types,
    )
    return job.report(names[0])


def minute_purchase_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: str = DEFAULT_WINDOW,
) -> DataFrame:
    """Run the minute job with all three reports, and return purchases, revenue and exact distinct buyer counts."""
    return _run_reports(
        spark, data_dir, output, window, list(MINUTE_REPORTS), PURCHASE, MATCH
    )


def minute_revenue_by_country_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: str = DEFAULT_WINDOW,
) -> DataFrame:
    """Incrementally aggregate revenue per minute and country, using each buyer's country as of arrival."""
    return _run_reports(
        spark, data_dir, output, window, ["minute_revenue_by_country"], PURCHASE
    )


def minute_matches_by_country_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: str = DEFAULT_WINDOW,
) -> DataFrame:
    """Incrementally count matches per minute and country; a match counts under both players' countries."""
    return _run_reports(
        spark, data_dir, output, window, ["minute_matches_by_country"], MATCH
    )


class RestartDrill(Enricher):
    """An enricher that injects a single failure after a micro-batch is written but before it is committed."""

    stopped_after: int | None = None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        if self.stopped_after is None:
            self.stopped_after = batch_id
            raise InterruptedError(
                f"restart drill: stopping before micro-batch {batch_id} is committed"
            )

    def run(self, every: str | None = None) -> None:
        if self.stopped_after is None:
            try:
                return super().run(every)
            except StreamingQueryException:
                if self.stopped_after is None:
                    raise
        return super().run(every)


def enriched_stores_restart_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Populate the enriched purchase and player stores exactly once across a failure and a restart.

    A recovery check for new deployments: the retried micro-batch must be idempotent. Returns both stores' rows.
    """
    target_batch_size = math.ceil(
        CLEAN_TOPIC.read(spark, data_dir).count() / DRILL_MICRO_BATCHES
    )
    batch_size = min(target_batch_size, get_micro_batch_rows(spark))
    return run_in_arrival_order(
        RestartDrill, spark, data_dir, output, CLEAN_TOPIC, rows_per_batch=batch_size
    ).enriched()


def raw_to_minute_report_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: str = DEFAULT_WINDOW,
) -> DataFrame:
    """Validate and enrich the raw stream, then aggregate revenue and matches per minute and country.

    The two stages have separate checkpoints and share only the clean topic. Redelivered messages are deduplicated.
    """
    output = resolve_output_folder(spark, output)
    raw = stream_rate_limited(spark, data_dir, RAW_TOPIC)
    clean = create_topic(spark, CLEAN_TOPIC.path(output))
    dead_letters = create_topic(spark, DLQ_TOPIC.path(output))
    rules = build_default_rules(COUNTRY_LOOKUP.read(spark, data_dir))
    QualityGate(
        raw, clean, dead_letters, f"{output}/checkpoints/QualityGate", rules
    ).run()
    aggregator = MinuteAggregator(
        clean.stream(spark),
        output,
        f"{output}/checkpoints/MinuteAggregator",
        window,
        {"minute_report": country_report},
        drop_redelivered=True,
    )
    aggregator.run()
    return aggregator.report("minute_report")
