"""Batch jobs that enrich purchases and matches with user countries and audit the enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis, when

from matchmill.functions.clock import is_valid_epoch_ms
from matchmill.operators.aggregates import purchase_totals
from matchmill.operators.decode import (
    APPEARANCE_FIELDS,
    explode_appearances,
    clean_events,
)
from matchmill.operators.dimension import (
    INIT_FIELDS,
    enrich_with_user_dimension,
    enrich_as_of_arrival,
    get_first_inits,
    select_user_inits,
    with_country_name,
)
from matchmill.operators.logs import deduplicate_events, timed
from matchmill.operators.ordered import RunningAggregate, as_of_join
from matchmill.operators.skew import find_hot_keys, salted_join
from matchmill.sources.sinks import write_table
from matchmill.sources.storage import materialize, resolve_output_folder
from matchmill.sources.tables import (
    CLEAN_TOPIC,
    COUNTRY_LOOKUP,
    INIT_LOG,
    POSITION_COLUMNS,
    PURCHASE_LOG,
)
from matchmill.sources.topics import read_messages
from matchmill.wire import INIT, MATCH, PURCHASE, UNKNOWN


def _read_inits_and_facts(
    spark: SparkSession, data_dir: str, *event_types: str
) -> tuple[DataFrame, DataFrame]:
    """Read init events and per-user fact rows of the given event types from the clean topic in a single scan."""
    fields = list(dict.fromkeys([*INIT_FIELDS, *APPEARANCE_FIELDS]))
    events = clean_events(
        read_messages(spark, data_dir, CLEAN_TOPIC), fields, [INIT, *event_types]
    )
    events = materialize(events.drop("payload", "msg_key", "time_ms"))
    return select_user_inits(events), explode_appearances(events)


def enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the country from the buyer's earliest init event, regardless of arrival order."""
    inits, purchases = _read_inits_and_facts(spark, data_dir, PURCHASE)
    purchases = enrich_with_user_dimension(purchases, get_first_inits(inits))
    return purchases.selectExpr(
        *POSITION_COLUMNS, "ts", "user_id", "purchase_value", "country_name"
    )


def enrich_match_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each match into two player rows, with the country and platform of each player's earliest init."""
    inits, players = _read_inits_and_facts(spark, data_dir, MATCH)
    players = enrich_with_user_dimension(players, get_first_inits(inits))
    return players.selectExpr(
        *POSITION_COLUMNS, "user_role", "user_id", "ts", "country_name", "platform"
    )


def enrich_purchases_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged purchase with the country and platform of the buyer's latest init as of purchase time."""
    purchases = deduplicate_events(
        PURCHASE_LOG.read(spark, data_dir), "user_id", "purchase_value", "time_ms"
    ).withColumn("ts", timestamp_millis(when(is_valid_epoch_ms(), col("time_ms"))))
    inits = timed(
        deduplicate_events(
            INIT_LOG.read(spark, data_dir), "user_id", "time_ms", "country", "platform"
        )
    )
    latest_init = RunningAggregate(
        "max", "struct(time_ms, event_id, country, platform)"
    )
    joined = as_of_join(
        purchases, inits, ["user_id"], "ts", latest_init, ["event_id"]
    ).selectExpr("*", "found.country")
    return with_country_name(joined, COUNTRY_LOOKUP.read(spark, data_dir)).selectExpr(
        "event_id",
        "user_id",
        "purchase_value",
        "found.event_id AS init_event_id",
        "time_ms - found.time_ms AS init_age_ms",
        "country_name",
        "upper(found.platform) AS platform",
    )


def init_first_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purchases and match appearances whose user has no init event at or before their event time."""
    inits, facts = _read_inits_and_facts(spark, data_dir, PURCHASE, MATCH)
    first_init_times = inits.groupBy("user_id").agg(F.min("ts").alias("first_init_ts"))
    facts = facts.filter("ts IS NOT NULL AND user_id IS NOT NULL")
    problem_sql = "IF(first_init_ts IS NULL, 'no_init', 'before_init') AS problem"
    return (
        salted_join(facts, first_init_times, "user_id", POSITION_COLUMNS)
        .filter("first_init_ts IS NULL OR first_init_ts > ts")
        .selectExpr(
            *POSITION_COLUMNS,
            "user_role",
            "user_id",
            "ts",
            "first_init_ts",
            problem_sql,
        )
    )


def unknown_country_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Re-enrich purchases whose country was UNKNOWN on arrival, and record why any remain unresolved.

    Each purchase is written with its topic partition, offset and final country; the ``outcome=repaired``
    partition holds the corrections. Returns purchase count and revenue by day, outcome and country.
    """
    inits, purchases = _read_inits_and_facts(spark, data_dir, PURCHASE)
    purchases = purchases.filter("ts IS NOT NULL")
    unresolved = (
        enrich_as_of_arrival(purchases, inits)
        .filter(f"country_name = '{UNKNOWN}'")
        .drop("country_name")
    )
    home_countries = get_first_inits(inits).selectExpr(
        "user_id", f"coalesce(country_name, '{UNKNOWN}') AS home"
    )
    hot_keys = find_hot_keys(purchases, "user_id", POSITION_COLUMNS)
    repair_results = salted_join(
        unresolved, home_countries, "user_id", POSITION_COLUMNS, hot_keys
    ).selectExpr(
        *POSITION_COLUMNS,
        "event_date",
        "user_id",
        "purchase_value",
        f"coalesce(home, '{UNKNOWN}') AS country_name",
        f"""CASE WHEN user_id IS NULL THEN 'no_user'
                 WHEN home IS NULL THEN 'no_init'
                 WHEN home = '{UNKNOWN}' THEN 'unmapped'
                 ELSE 'repaired' END AS outcome""",
    )
    written = write_table(
        repair_results,
        f"{resolve_output_folder(spark, output)}/country_repairs",
        ["outcome"],
    )
    return written.groupBy("event_date", "outcome", "country_name").agg(
        *purchase_totals()
    )
