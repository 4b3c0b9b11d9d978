"""Batch jobs that build and maintain the user dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from matchmill.operators.dimension import (
    compact_dimension,
    get_first_inits,
    extract_user_inits,
    with_country_name,
)
from matchmill.operators.logs import timed
from matchmill.operators.ordered import (
    OffsetFunction,
    RunningAggregate,
    with_event_window,
)
from matchmill.sources.sinks import write_table
from matchmill.sources.storage import resolve_output_folder
from matchmill.sources.tables import (
    CLEAN_TOPIC,
    COUNTRY_LOOKUP,
    INIT_LOG,
    USER_DIM_STORE,
)
from matchmill.sources.topics import read_messages


def user_dim_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the user dimension from the country and platform of each user's earliest init event."""
    first_inits = get_first_inits(
        extract_user_inits(read_messages(spark, data_dir, CLEAN_TOPIC))
    )
    dimension = first_inits.selectExpr(
        "user_id AS uid", "country_name", "platform", "ts AS init_ts"
    )
    return write_table(dimension, f"{resolve_output_folder(spark, output)}/user_dim")


def user_dim_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the append-only dimension store to the earliest row per user and report conflicting values."""
    compacted = compact_dimension(USER_DIM_STORE.read(spark, data_dir))
    return write_table(
        compacted, f"{resolve_output_folder(spark, output)}/user_dim_compacted"
    )


def user_dim_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 dimension of each user's country and platform, with contiguous validity periods.

    If a user has several init events in the same millisecond, the one with the highest event ID is used.
    """
    deduplicated_inits = (
        timed(INIT_LOG.read(spark, data_dir))
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", "time_ms")
        .agg(
            expr("max(struct(event_id, country, upper(platform) AS platform)) AS init")
        )
        .select("user_id", "time_ms", "init.*")
    )
    enriched_inits = with_country_name(
        deduplicated_inits, COUNTRY_LOOKUP.read(spark, data_dir)
    ).drop("country")
    with_previous = with_event_window(
        enriched_inits,
        ["user_id"],
        before=OffsetFunction("lag", "struct(country_name, platform)"),
    )
    versions = with_event_window(
        with_previous.filter("NOT before <=> struct(country_name, platform)").drop(
            "before"
        ),
        ["user_id"],
        version_no=RunningAggregate("sum", "1"),
        next_ms=OffsetFunction("lead", "time_ms"),
    )
    history = versions.selectExpr(
        "user_id",
        "version_no",
        "country_name",
        "platform",
        "timestamp_millis(time_ms) AS valid_from",
        "timestamp_millis(next_ms) AS valid_to",
    )
    return write_table(
        history, f"{resolve_output_folder(spark, output)}/user_dim_history"
    )
