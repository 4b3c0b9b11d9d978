"""Build the user dimension and use it to enrich purchases and matches.

Only init events carry a user's country. A user's *first init* is their earliest by event time (nulls
last), with ties broken by topic partition and offset so that the result is deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from matchmill.operators.decode import clean_events
from matchmill.operators.ordered import RunningAggregate, as_of_join
from matchmill.operators.skew import salted_join
from matchmill.sources.tables import POSITION_COLUMNS
from matchmill.wire import INIT, UNKNOWN

INIT_FIELDS = ("user_id", "country_name", "platform")
INIT_SCHEMA = (
    "user_id string, country_name string, platform string, ts timestamp,"
    " broker_ts timestamp, topic_partition int, msg_offset bigint"
)

# Struct expressions that order init events by event time or by arrival time.
EVENT_TIME_SORT_KEY = "struct(ts IS NULL AS untimed, ts, topic_partition, msg_offset, broker_ts, country_name, platform)"
ARRIVAL_SORT_KEY = (
    "struct(broker_ts, topic_partition, msg_offset, ts, country_name, platform)"
)


def select_user_inits(events: DataFrame) -> DataFrame:
    """Select init events with a non-null ``user_id``, projected to the ``INIT_SCHEMA`` columns."""
    inits = events.filter(f"event_type = '{INIT}' AND user_id IS NOT NULL")
    return inits.selectExpr(*INIT_FIELDS, "ts", "broker_ts", *POSITION_COLUMNS)


def extract_user_inits(messages: DataFrame) -> DataFrame:
    """Decode init events from clean-topic messages and apply ``select_user_inits``."""
    return select_user_inits(clean_events(messages, INIT_FIELDS, [INIT]))


def get_first_inits(inits: DataFrame, sort_key: str = EVENT_TIME_SORT_KEY) -> DataFrame:
    """Return each user's first init, by event time by default. Can be reapplied to merge partial results."""
    return (
        inits.groupBy("user_id")
        .agg(expr(f"min({sort_key}) AS init"))
        .select("user_id", "init.*")
        .drop("untimed")
    )


def enrich_with_user_dimension(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add each user's ``country_name`` (default UNKNOWN) and ``platform`` without dropping or duplicating facts."""
    joined_df = salted_join(
        facts, dimension.select(*INIT_FIELDS), "user_id", POSITION_COLUMNS
    )
    return joined_df.fillna(UNKNOWN, "country_name")


def enrich_as_of_arrival(facts: DataFrame, inits: DataFrame) -> DataFrame:
    """Add ``country_name`` from the user's first init among those that had arrived by the fact's ``broker_ts``."""
    joined_df = as_of_join(
        facts,
        inits,
        ["user_id"],
        "broker_ts",
        RunningAggregate("min", EVENT_TIME_SORT_KEY),
        POSITION_COLUMNS,
    )
    return joined_df.selectExpr(
        *facts.columns, f"coalesce(found.country_name, '{UNKNOWN}') AS country_name"
    )


def compact_dimension(dimension: DataFrame) -> DataFrame:
    """Deduplicate an append-only dimension to each user's oldest row, with a count of distinct ``versions``."""
    oldest_sql = """min(struct(batch_id, country_name IS NULL AS no_country, country_name,
                           platform IS NULL AS no_platform, platform)) AS oldest"""
    return (
        dimension.filter("uid IS NOT NULL")
        .groupBy("uid", "country_name", "platform")
        .agg(F.min("batch_id").alias("batch_id"))
        .groupBy("uid")
        .agg(expr(oldest_sql), count("*").alias("versions"))
        .select(
            "uid",
            "oldest.country_name",
            "oldest.platform",
            "oldest.batch_id",
            "versions",
        )
    )


def with_country_name(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Look up ``country_name`` (default UNKNOWN) by ``country`` id. Spark broadcasts the lookup if it is small enough."""
    joined_df = df.join(countries, col("country") == col("country_id"), "left")
    return joined_df.drop("country_id").fillna(UNKNOWN, "country_name")
