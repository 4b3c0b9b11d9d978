"""Rule-based URL filtering with a fallback to two character-level language models, implemented in plain Spark SQL.

One Markov model is trained on the URLs that the rules allow and another on those they block. N-gram orders are
interpolated with Witten-Bell smoothing, which weights a longer context more if it is frequent and has few distinct
continuations. A URL's score is its log-likelihood ratio per character. The threshold is calibrated on a holdout set of
rule-labeled URLs.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lead,
    lit,
    log,
    pmod,
    regexp_extract,
    right,
    rint,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from matchmill.llm.columns import let
from matchmill.llm.workspace import Workspace, repartition_by_key, workspace
from matchmill.operators.skew import select_hot_keys_by_size, salted_join

VERDICTS = ("allow", "block")

_START, _END = "\x02", "\x03"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ALPHABET_SIZE = 256
_CALIBRATION_FOLDS = 5
# Log-likelihoods are summed as fixed-point integers so that summation order cannot change a verdict.
_UNITS_PER_NAT = 10**6
_THRESHOLDS_PER_NAT = 200


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    passthrough_cols: tuple[str, ...] = ("page_id",),
    order: int = 4,
    max_broadcast_ngrams: int = 1_000_000,
) -> DataFrame:
    """Return ``passthrough_cols`` plus the ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of each ``url``.

    The longest matching rule applies; ties go to the longer host, then to the block rule. A URL that matches no rule is
    allowed if its ``score``, in nats per character with contexts of up to ``order`` characters, reaches the threshold.
    URLs are deduplicated across the whole table before training.

    A URL that is null or has no ``://`` has an empty host and path, and a null URL is scored as an empty string. If the
    rules allow no URL or block none, the models cannot be trained: all scores are 0 and unmatched URLs are allowed.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    page_urls = pages.select(
        struct(*passthrough_cols).alias("carried"),
        coalesce("url", lit("")).alias("url"),
    )
    with workspace(pages.sparkSession) as ws:
        urls = ws.save(
            _with_matching_rule(
                page_urls.groupBy("url").agg(count("*").alias("copies")), rules
            )
        )
        is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
        # Each URL explodes into about fifty rows, so repartition to keep parallelism high even with few input files.
        ngrams = repartition_by_key(urls, "url").select(
            "url",
            when(~is_holdout, col("ruling")).alias("label"),
            explode(_extract_char_ngrams(order + 1)).alias("ngram"),
        )
        scored = ws.keep(
            urls.join(_score_urls(ws, ngrams, order, max_broadcast_ngrams), "url")
        )
    model_verdict = when(
        col("score") >= _find_best_threshold(scored.filter(is_holdout)), "allow"
    ).otherwise("block")
    scored_pages = salted_join(
        page_urls,
        scored,
        "url",
        ["carried"],
        select_hot_keys_by_size(scored.select("url", "copies")),
    )
    return scored_pages.select(
        "carried.*",
        "host",
        "path",
        "rule",
        coalesce("ruling", model_verdict).alias("verdict"),
        "score",
    )


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the highest-priority matching ``rule``, and its verdict as ``ruling``."""
    if unknown := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    host, path = (
        regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_urls = urls.withColumns(
        {
            "host": translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
            "path": path,
        }
    )

    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(is_match, lit([rule.host + rule.path, rule.verdict]))

    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    best_match = coalesce(
        *map(match_rule, ranked_rules), lit(None).cast("array<string>")
    )
    return parsed_urls.withColumns({"rule": best_match[0], "ruling": best_match[1]})


def _extract_char_ngrams(length: int) -> Column:
    """Return the character n-grams of ``url``, padded with start and end markers."""

    def build_ngrams(characters: Column) -> Column:
        starts = sequence(lit(1), size(characters) - length + 1)
        return transform(
            starts, lambda start: concat_ws("", F.slice(characters, start, length))
        )

    return let(
        split(concat(lit(_START * (length - 1)), "url", lit(_END)), ""), build_ngrams
    )


def _score_urls(
    ws: Workspace, ngrams: DataFrame, order: int, max_broadcast_ngrams: int
) -> DataFrame:
    """Score each ``url`` by the mean log-likelihood ratio of its n-grams."""
    label_counts = (
        count_if(col("label") == verdict).alias(verdict) for verdict in VERDICTS
    )
    counts = ws.save(
        ngrams.groupBy("ngram").agg(count("*").alias("uses"), *label_counts)
    )
    num_ngrams, *label_totals = counts.agg(count("*"), *map(F.sum, VERDICTS)).first()
    ratios = (
        _compute_log_ratios(counts, order)
        if all(label_totals)
        else counts.select("ngram", lit(0).alias("ratio"))
    )
    if num_ngrams <= max_broadcast_ngrams:
        scored_ngrams = ngrams.join(broadcast(ratios), "ngram")
    else:
        scored_ngrams = salted_join(
            ngrams,
            ratios,
            "ngram",
            ["url"],
            select_hot_keys_by_size(counts.select("ngram", "uses")),
        )
    return scored_ngrams.groupBy("url").agg(
        (F.sum("ratio") / count("*") / _UNITS_PER_NAT).alias("score")
    )


def _compute_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the allow/block log-likelihood ratio of the last character of each ``ngram``, given its context."""
    lengths = sequence(lit(1), lit(order + 1))
    suffixes = counts.withColumn(
        "ending", explode(transform(lengths, lambda n: right("ngram", n)))
    )
    # A context has one row per distinct next character, so the alphabet size bounds each window partition.
    context_window = Window.partitionBy(expr("left(ending, length(ending) - 1)"))

    def build_stats(verdict: str) -> Column:
        total = F.sum(verdict).over(context_window)
        num_distinct = count_if(col(verdict) > 0).over(context_window)
        return struct(
            col(verdict).alias("count"),
            total.alias("total"),
            num_distinct.alias("kinds"),
        ).alias(verdict)

    suffix_stats = suffixes.groupBy("ending").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )
    suffix_stats = suffix_stats.select("ending", *map(build_stats, VERDICTS))
    ngram_stats = (
        salted_join(
            suffixes.select("ngram", "ending"), suffix_stats, "ending", ["ngram"]
        )
        .groupBy("ngram")
        .agg(
            sort_array(collect_list(struct(F.length("ending"), *VERDICTS))).alias(
                "orders"
            )
        )
    )

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        smoothed_prob = (stats["count"] + stats["kinds"] * lower_order_prob) / (
            stats["total"] + stats["kinds"]
        )
        return when(stats["total"] > 0, smoothed_prob).otherwise(lower_order_prob)

    allow_prob, block_prob = (
        aggregate(col("orders")[name], lit(1 / _ALPHABET_SIZE), interpolate)
        for name in VERDICTS
    )
    return ngram_stats.select(
        "ngram",
        rint(log(allow_prob / block_prob) * _UNITS_PER_NAT).cast("long").alias("ratio"),
    )


def _find_best_threshold(scored: DataFrame) -> float:
    """Return the midpoint between score bins that maximizes balanced accuracy on labeled URLs, or 0 if none beats chance."""
    histogram = (
        scored.filter("ruling IS NOT NULL")
        .groupBy(floor(col("score") * _THRESHOLDS_PER_NAT).alias("level"))
        .agg(
            *(count_if(col("ruling") == verdict).alias(verdict) for verdict in VERDICTS)
        )
    )
    # Scores span only tens of nats, so the histogram is small enough for an unpartitioned window.
    bin_window = Window.orderBy("level")
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allow_cdf, block_cdf = (
        try_divide(F.sum(name).over(bin_window), F.sum(name).over(full_window))
        for name in VERDICTS
    )
    threshold = (col("level") + 1 + lead("level").over(bin_window)) / (
        2 * _THRESHOLDS_PER_NAT
    )
    candidates = histogram.select(
        threshold.alias("cut"), (block_cdf - allow_cdf).alias("gain")
    ).filter("gain > 0")
    best = candidates.orderBy(desc("gain"), F.abs("cut"), "cut").first()
    return best["cut"] if best else 0.0
