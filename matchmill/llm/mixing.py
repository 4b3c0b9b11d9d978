"""Mix sources to target weights using Efraimidis-Spirakis sampling, implemented entirely in Spark SQL.

Each source first contributes as many full epochs as fit its budget. To fill the remainder, each document gets an
exponentially distributed key divided by its quality weight. Selecting documents in key order is weighted sampling
without replacement, and a prefix sum of their sizes determines the budget cutoff.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from matchmill.llm.columns import let, row_key, words
from matchmill.llm.workspace import with_exclusive_prefix_sum, workspace
from matchmill.operators.skew import select_hot_keys_by_size, salted_join

Weights = Mapping[str | None, float] | Sequence[float]

_SMALLEST_QUALITY = 1e-6


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how much to sample from each (``doc_id``, ``source``, ``text``) row. All sizes are word counts.

    The total budget is ``volume`` times the corpus size, split across sources by ``weights``. Weights are either a
    mapping, where missing sources get zero, or a sequence cycled over the sources in code point order, nulls last.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed. ``quality`` is a
    document's sampling weight; it defaults to the number of distinct words without markup symbols divided by the
    word count.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (words
    sampled), ``copies`` (rounded to whole documents), ``source`` and ``row_key`` (the join key back to the input). At
    most one document per source is partially sampled, so that the sampled words add up to the rounded target.

    A null source is treated as its own source, a null text has size 0, and texts without words are never sampled. A
    null or non-positive quality gets the minimum weight. Sampling is deterministic: keys are hashes of id, text and
    ``seed``, and ties are broken by id. Duplicate rows are counted separately. Empty input returns no rows.
    """
    text_stats = let(
        words("text"),
        lambda tokens: struct(
            size(tokens).cast("long").alias("size"), _lexical_diversity(tokens)
        ),
    )
    quality_override = lit(None) if quality is None else coalesce(quality, lit(0))
    doc_stats = docs.select(
        row_key(),
        "source",
        quality_override.cast("double").alias("given"),
        inline(array(text_stats)),
    )
    uniform = (shiftrightunsigned(xxhash64("row_key", lit(seed)), 12) + 0.5) / 2**52
    sampling_key = -log(uniform) / greatest(
        coalesce("given", "variety"), lit(_SMALLEST_QUALITY)
    )
    # ``origin`` is a non-null join key that sorts like ``source``, with nulls last.
    source_key = coalesce(concat(lit("0"), "source"), lit("1"))

    with workspace(docs.sparkSession) as work:
        rows = work.save(
            doc_stats.select(
                "row_key",
                "source",
                "size",
                source_key.alias("origin"),
                sampling_key.alias("key"),
            )
        )
        sources = work.save(_compute_source_targets(rows, weights, volume, max_epochs))
        with_offsets = with_exclusive_prefix_sum(
            work, rows, ["origin", "key", "row_key"], col("size"), "words_before"
        )
        hot_keys = select_hot_keys_by_size(sources.select("origin", "documents"))

        budget = "least(cast(round(target) AS bigint), floor(ceiling))"
        full_epochs = f"{budget} div greatest(source_size, 1)"
        remaining_budget = (
            f"{budget} % greatest(source_size, 1) - (words_before - source_start)"
        )
        mixed = salted_join(
            with_offsets, sources, "origin", ["row_key"], hot_keys
        ).selectExpr(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            f"({full_epochs}) * size + least(size, greatest({remaining_budget}, 0)) AS taken",
            "(2 * taken + size) div greatest(2 * size, 1) AS copies",
            "source",
            "row_key",
        )
        return work.keep(mixed)


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs`` according to its ``copies`` from ``mix_sources``."""
    copy_counts = (
        mix.groupBy("row_key").agg(F.sum("copies").alias("copies")).filter("copies > 0")
    )
    rows = (
        docs.select(row_key(), struct("*").alias("document"))
        .join(copy_counts, "row_key")
        .dropDuplicates(["row_key"])
    )
    return rows.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


def _lexical_diversity(tokens: Column) -> Column:
    distinct_words = F.filter(
        array_distinct(tokens), lambda word: ~word.rlike("[#*$%&|<>]")
    )
    return (size(distinct_words) / greatest(size(tokens), lit(1))).alias("variety")


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return lit(list(map(float, values)))[
        (row_number().over(Window.orderBy("origin")) - 1) % len(values)
    ]


def _compute_source_targets(
    rows: DataFrame, weights: Weights, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target by water-filling. Unpartitioned windows are safe with only one row per source.

    Targets are ``min(ceiling, level * weight)``, with the level chosen so that they sum to the total budget. Sources
    reach their ceilings in order of ``ceiling / weight``. Assuming that only the first k are capped gives a candidate
    level for each k. Every candidate is a lower bound on the true level, which is therefore their maximum.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    all_rows = (Window.unboundedPreceding, Window.unboundedFollowing)
    sources = (
        rows.groupBy("origin", "source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .withColumns(
            {
                "weight": _source_weight(weights),
                "ceiling": col("source_size") * float(max_epochs),
            }
        )
    )
    saturation_window = Window.orderBy(
        try_divide("ceiling", "weight").asc_nulls_last(), "origin"
    )

    def sum_over(column: str, frame: tuple[int, int]) -> Column:
        return zeroifnull(F.sum(column).over(saturation_window.rowsBetween(*frame)))

    remaining_budget = volume * sum_over("source_size", all_rows) - sum_over(
        "ceiling", preceding_rows
    )
    candidate_level = try_divide(
        remaining_budget,
        sum_over("weight", all_rows) - sum_over("weight", preceding_rows),
    )
    level = zeroifnull(F.max("supposed").over(saturation_window.rowsBetween(*all_rows)))
    return sources.withColumn(
        "supposed", when(col("weight") > 0, candidate_level)
    ).select(
        "origin",
        "documents",
        "source_size",
        "ceiling",
        least("ceiling", level * col("weight")).alias("target"),
        zeroifnull(
            F.sum("source_size").over(
                Window.orderBy("origin").rowsBetween(*preceding_rows)
            )
        ).alias("source_start"),
    )
