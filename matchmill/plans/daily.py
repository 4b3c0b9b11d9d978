"""Daily distinct user counts: exact, incremental and approximate."""

import datetime
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hll_sketch_estimate

from matchmill.functions.clock import utc_date
from matchmill.operators.aggregates import (
    DAILY_GROUP_KEYS,
    daily_users,
    user_sketch,
    with_day_slot,
)
from matchmill.operators.decode import clean_events
from matchmill.operators.dimension import INIT_FIELDS
from matchmill.operators.logs import timed
from matchmill.sources.sinks import (
    MergeOnReadStore,
    PartitionedTable,
    cached,
    distinct_values,
    filter_by_values,
    write_table,
)
from matchmill.sources.storage import Folder, resolve_output_folder
from matchmill.sources.tables import CLEAN_TOPIC, INIT_LOG
from matchmill.sources.topics import read_messages, spread
from matchmill.wire import INIT, UNKNOWN

_FILE_SCHEMA = "path string, modified bigint, size bigint"
_GROUP_SCHEMA = "event_date date, country_name string, platform string"


def _decode_inits(messages_df: DataFrame) -> DataFrame:
    return clean_events(messages_df, INIT_FIELDS, [INIT])


def publish_daily_users(clean_messages_df: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``daily_distinct_users`` folder with the report, print a preview and return it."""
    written_df = write_table(
        daily_users(_decode_inits(clean_messages_df)), f"{output}/daily_distinct_users"
    )
    written_df.show(20, truncate=False)
    return written_df


def daily_distinct_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the distinct users who opened the game, by day, country and platform, over the whole clean topic."""
    return publish_daily_users(
        read_messages(spark, data_dir, CLEAN_TOPIC),
        resolve_output_folder(spark, output),
    )


def daily_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct users, shuffling one small HLL sketch per group instead of its user ids."""
    inits_df = _decode_inits(read_messages(spark, data_dir, CLEAN_TOPIC))
    return inits_df.groupBy(*DAILY_GROUP_KEYS).agg(
        hll_sketch_estimate(user_sketch()).alias("approx_users")
    )


class DailyUsersLoader:
    """Incrementally updates the daily user table, with one load per UTC arrival date.

    Distinct counts are not additive, so each group's members are stored with their earliest load date.
    A run reads the files not yet fully processed, loads all their arrival dates in one scan, and recomputes
    the counts for event dates with new members. One day's data can therefore span any number of runs.
    """

    _MEMBER = (*DAILY_GROUP_KEYS, "user_id")

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        schema = f"{_GROUP_SCHEMA}, user_id string, load_date date, day_slot int"
        self._members = MergeOnReadStore(
            spark, f"{output}/daily_members", schema, self._first_loads, ["day_slot"]
        )
        self._files = MergeOnReadStore(
            spark, f"{output}/loaded_files", _FILE_SCHEMA, DataFrame.distinct
        )
        self.table = PartitionedTable(
            spark,
            f"{output}/daily_distinct_users",
            f"{_GROUP_SCHEMA}, distinct_users bigint",
            ["event_date"],
        )

    def catch_up(
        self, topic_df: DataFrame, before: datetime.date | None = None
    ) -> None:
        """Load new or changed files from a stored topic.

        With ``before``, only earlier arrival dates are loaded and no file is marked as processed.
        """
        batch_id = self._files.last_batch() + 1
        if self._members.last_batch() == batch_id:
            # Recover from a previous run that wrote its members but stopped before completing.
            self._recount(self._members.unmerged(batch_id), batch_id)
            self._files.add(self._file_table([]), batch_id)
            batch_id += 1
        files_df = self._file_table(
            Folder(self._spark, path).describe(path)
            for path in map(unquote, topic_df.inputFiles())
        )
        if not (pending_files := files_df.subtract(self._files.read()).collect()):
            return
        messages_df = spread(
            self._spark.read.schema(topic_df.schema).parquet(
                *(file.path for file in pending_files)
            )
        )
        inits_df = (
            _decode_inits(messages_df)
            .filter("user_id IS NOT NULL")
            .withColumn("load_date", utc_date("broker_ts"))
        )
        if before:
            inits_df = inits_df.filter(col("load_date") < before)
        with cached(self._first_loads(with_day_slot(inits_df))) as batch_df, cached(
            self._news(batch_df, batch_id)
        ) as new_df:
            self._members.add(new_df, batch_id)
            self._recount(new_df, batch_id)
        self._files.add(self._file_table([] if before else pending_files), batch_id)

    def _file_table(self, files: Iterable[tuple]) -> DataFrame:
        return self._spark.createDataFrame(list(map(tuple, files)), _FILE_SCHEMA)

    def _first_loads(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._MEMBER, "day_slot").agg(
            F.min("load_date").alias("load_date")
        )

    def _stored_near(self, df: DataFrame, batch_id: int) -> DataFrame:
        return filter_by_values(
            self._members.unmerged(batch_id),
            "day_slot",
            distinct_values(df, "day_slot"),
        )

    def _news(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the members that are not yet stored, or are stored only with a later load date."""
        key = f"struct({', '.join(self._MEMBER)})"
        stored_df = self._stored_near(batch_df, batch_id - 1).selectExpr(
            f"{key} AS stored", "load_date AS stored_load"
        )
        return batch_df.join(
            stored_df, expr(f"{key} = stored AND stored_load <= load_date"), "left_anti"
        )

    def _recount(self, new_df: DataFrame, batch_id: int) -> None:
        dates_df = new_df.selectExpr("event_date AS changed").distinct()
        members_df = self._stored_near(new_df, batch_id).join(
            dates_df, expr("event_date <=> changed"), "left_semi"
        )
        self.table.replace_partitions(daily_users(members_df))

    def change_log(self) -> DataFrame:
        """Return the number of users each load added to each group, with the group's running total."""
        running_total = f"sum(added_users) OVER (PARTITION BY {', '.join(DAILY_GROUP_KEYS)} ORDER BY load_date)"
        return (
            self._members.read()
            .groupBy("load_date", *DAILY_GROUP_KEYS)
            .agg(count("*").alias("added_users"))
            .selectExpr("*", f"{running_total} AS distinct_users")
            .selectExpr("*", "distinct_users > added_users AS is_restatement")
        )


def daily_users_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before: datetime.date | None = None,
) -> DataFrame:
    """Incrementally load the clean topic into the daily user table, restating dates with late-arriving inits.

    Returns the change log. A rerun on the same ``output`` reads only files that are new or have changed.
    """
    loader = DailyUsersLoader(spark, resolve_output_folder(spark, output))
    loader.catch_up(CLEAN_TOPIC.read(spark, data_dir), before)
    return loader.change_log()


def roll_up_user_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge daily HLL sketches to estimate users per day, per week and overall, by platform and in total."""
    periods = """stack(3, 'day', event_date, 'week', date_sub(event_date, weekday(event_date)), 'all', date(NULL))
                 AS (grain, period_start)"""
    return (
        sketches_df.selectExpr(
            "users", "event_date", "explode(array(platform, NULL)) AS platform"
        )
        .selectExpr("users", "platform", periods)
        .groupBy("grain", "period_start", "platform")
        .agg(expr("hll_sketch_estimate(hll_union_agg(users)) AS approx_users"))
    )


def user_sketch_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one mergeable HLL sketch of users per day and platform, and roll them up to longer periods."""
    sketches_df = (
        timed(INIT_LOG.read(spark, data_dir))
        .filter("user_id IS NOT NULL")
        .groupBy(
            utc_date("ts").alias("event_date"),
            expr(f"coalesce(upper(platform), '{UNKNOWN}') AS platform"),
        )
        .agg(user_sketch().alias("users"))
    )
    return roll_up_user_sketches(
        write_table(
            sketches_df, f"{resolve_output_folder(spark, output)}/user_sketches"
        )
    )
