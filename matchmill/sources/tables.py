"""Input tables. Each is stored in the data folder as ``<name>.parquet``, either a file or a folder read recursively."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

POSITION_COLUMNS = ("topic_partition", "msg_offset")
TOPIC_COLUMNS = ("msg_offset", "topic_partition", "broker_ts", "msg_key", "payload")
TOPIC_SCHEMA = "msg_offset bigint, topic_partition int, broker_ts timestamp, msg_key string, payload binary"

_LOG_BASE_SCHEMA = "event_id bigint, logged_at timestamp, time_ms bigint"
_POSTMATCH_INFO = "struct<coin_balance_after_match bigint, level_after_match bigint, device string, platform string>"


@dataclass(frozen=True)
class Table:
    """A table's name and declared schema. ``arrival`` is the arrival-time column that orders rows for streaming."""

    name: str
    schema: str
    arrival: str | None = None

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path(data_dir))
        )


RAW_TOPIC = Table("raw_topic", TOPIC_SCHEMA, "broker_ts")
CLEAN_TOPIC = Table("clean_topic", TOPIC_SCHEMA, "broker_ts")
DLQ_TOPIC = Table("dlq_topic", TOPIC_SCHEMA, "broker_ts")
INIT_LOG = Table(
    "init_log",
    f"{_LOG_BASE_SCHEMA}, user_id string, country string, platform string",
    "logged_at",
)
PURCHASE_LOG = Table(
    "purchase_log",
    f"{_LOG_BASE_SCHEMA}, user_id string, purchase_value double, product_id string",
    "logged_at",
)
MATCH_LOG = Table(
    "match_log",
    f"{_LOG_BASE_SCHEMA}, user_a string, user_b string, winner string, game_tier bigint, duration bigint,"
    f" user_a_postmatch_info {_POSTMATCH_INFO}, user_b_postmatch_info {_POSTMATCH_INFO}",
    "logged_at",
)
USER_DIM_STORE = Table(
    "user_dim_store",
    "uid string, country_name string, platform string, batch_id bigint",
)
COUNTRY_LOOKUP = Table("country_lookup", "country_id string, country_name string")
DQ_RULES = Table(
    "dq_rules",
    "rule_no bigint, event_type string, field_path string, transform_name string, target_field string",
)

TABLES = (
    RAW_TOPIC,
    CLEAN_TOPIC,
    DLQ_TOPIC,
    INIT_LOG,
    PURCHASE_LOG,
    MATCH_LOG,
    USER_DIM_STORE,
    COUNTRY_LOOKUP,
    DQ_RULES,
)


def read_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the init, purchase and match logs."""
    return (
        INIT_LOG.read(spark, data_dir),
        PURCHASE_LOG.read(spark, data_dir),
        MATCH_LOG.read(spark, data_dir),
    )
