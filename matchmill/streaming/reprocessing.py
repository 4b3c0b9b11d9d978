"""End-to-end reprocessing of a raw topic: run the quality gate, fix a rule, replay the dead letters, and resume."""

from pyspark.sql import DataFrame, SparkSession

from matchmill.functions import tokens
from matchmill.monitoring import report
from matchmill.operators.dead_letters import parse_dead_letters
from matchmill.operators.decode import PAYLOAD_TEXT, decode, token_at
from matchmill.operators.rules import (
    UPPERCASE,
    Rule,
    python_transform,
    build_default_rules,
)
from matchmill.sources.storage import Folder, resolve_output_folder
from matchmill.sources.tables import (
    CLEAN_TOPIC,
    COUNTRY_LOOKUP,
    DLQ_TOPIC,
    POSITION_COLUMNS,
    RAW_TOPIC,
)
from matchmill.sources.topics import (
    SequentialOffsetTopic,
    create_topic,
    read_unique_messages,
)
from matchmill.streaming.gate import QualityGate, Replay
from matchmill.wire import PURCHASE

_PRODUCT_FAMILY_PATH = ("product", "family")


def build_product_rules(allow_more_dots: bool) -> list[Rule]:
    """Build rules that split a purchase's product id at its first dot into an object and uppercase its family."""

    def split_product(product_id: str) -> dict:
        family, dot, size = product_id.partition(".")
        if not dot or ("." in size and not allow_more_dots):
            raise ValueError(f"<{product_id}> is not a family and a size")
        return {"family": family, "size": size}

    return [
        Rule(
            5, PURCHASE, "product-id", python_transform(split_product), target="product"
        ),
        Rule(6, PURCHASE, ".".join(_PRODUCT_FAMILY_PATH), UPPERCASE),
    ]


def gate_replay_cycle_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate a copy of the raw topic with an overly strict rule, fix it, replay the dead letters, and resume.

    Returns the outcome of every original and replayed message; a replay's ``source_offset`` points to its origin.
    """
    output = resolve_output_folder(spark, output)
    raw, clean, dlq = (
        create_topic(spark, topic.path(output))
        for topic in (RAW_TOPIC, CLEAN_TOPIC, DLQ_TOPIC)
    )
    raw.publish(read_unique_messages(spark, data_dir, RAW_TOPIC), "backlog", 0)
    default_rules = build_default_rules(COUNTRY_LOOKUP.read(spark, data_dir))

    def run_gate(rules: list[Rule]) -> QualityGate:
        gate = QualityGate(
            raw.stream(spark),
            clean,
            dlq,
            f"{output}/checkpoints/gate",
            default_rules + rules,
        )
        gate.run()
        return gate

    is_first_run = not Folder(spark, f"{output}/checkpoints").exists()
    strict_gate = run_gate(build_product_rules(allow_more_dots=False))
    backlog = RAW_TOPIC.read(spark, data_dir).select(*POSITION_COLUMNS)
    dead_letters = dlq.stream(spark)
    if is_first_run:
        # The DLQ contains no replayed messages yet, and the gate has just read the whole topic.
        dead_letters = dead_letters.dropna(subset=POSITION_COLUMNS)
        last_offsets = strict_gate.last_offsets
    else:
        # Replayed messages that fail again stay in the DLQ, even when the job is rerun.
        dead_letters = dead_letters.join(backlog, list(POSITION_COLUMNS), "left_semi")
        last_offsets = None
    replay = Replay(
        dead_letters,
        SequentialOffsetTopic(raw.path, last_offsets),
        f"{output}/checkpoints/replay",
    )
    replay.run()
    resumed_gate = run_gate(build_product_rules(allow_more_dots=True))
    report(
        "gate_replay_cycle",
        {**replay.counters, "recovered": resumed_gate.counters["clean"]},
    )

    family_expr = (
        f"{tokens.as_string(token_at(_PRODUCT_FAMILY_PATH))} AS product_family"
    )
    # The gate writes keys unescaped, so payloads that do not contain the literal key need not be parsed.
    payload_expr = f"""IF(contains({PAYLOAD_TEXT}, '"{_PRODUCT_FAMILY_PATH[0]}"'), payload, NULL) AS payload"""
    events = clean.scan(spark).selectExpr(*POSITION_COLUMNS, payload_expr)
    passed = decode(events, [_PRODUCT_FAMILY_PATH]).selectExpr(
        *POSITION_COLUMNS, "'clean' AS outcome", family_expr
    )
    failed = parse_dead_letters(dlq.scan(spark)).selectExpr(
        *POSITION_COLUMNS, "substring_index(reason, ':', 1)", "NULL"
    )
    return (
        raw.scan_with_sources(spark)
        .select(*POSITION_COLUMNS, "source_offset")
        .join(passed.union(failed), list(POSITION_COLUMNS))
    )
