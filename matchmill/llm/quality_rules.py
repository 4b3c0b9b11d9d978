"""Quality filtering with interpretable rules over text statistics, both implemented as native Spark expressions."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    concat_ws,
    expr,
    get,
    inline,
    least,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from matchmill.llm.columns import WORD_PATTERN, let, words
from matchmill.llm.decision_list import Rule, first_match, learn_rules
from matchmill.llm.sampling import bounded_sample

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_WINDOW = 8
# Offsets of the words included in a window's hash. This subset is enough to distinguish nearly all distinct windows.
_HASHED_WORD_OFFSETS = (0, 2, 5, 7)
_BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
# Features available to learned rules in addition to n_words, as (numerator, denominator) columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule], carry: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``text_statistics`` along with the results of the quality rules.

    ``base_failed`` flags texts with fewer than 20 words or with over 30% of their words in repeated windows.
    ``failed_rule`` is the first matching learned rule, and ``kept`` is true when neither applies. Null and empty texts
    have no words and fail. Rows are evaluated independently: duplicates are preserved, and empty input returns no
    rows.
    """
    flagged_docs = text_statistics(docs, carry).withColumns(
        {"base_failed": expr(_BASE_RULE), "failed_rule": first_match(rules)}
    )
    return flagged_docs.withColumn(
        "kept", expr("NOT base_failed AND failed_rule IS NULL")
    )


def train_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    min_precision: float = 0.7,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules that reject documents with ``quality`` 0 from a hash-based sample of up to ``max_examples`` labels.

    Labels with null fields or no matching document are ignored, as are documents that already fail the base rule.
    Returns no rules if there are no training examples.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sample = bounded_sample(
        valid_labels, xxhash64("doc_id", "quality"), max_examples, valid_labels.count()
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    feature_names = ["n_words", *_RATIOS]
    stats = text_statistics(examples, ("draw", "quality"))
    stats = stats.selectExpr(
        "draw", f"{_BASE_RULE} AS base_failed", "quality", *feature_names
    )
    matrix = np.array(stats.orderBy(*stats.columns).take(max_examples), float).reshape(
        -1, len(stats.columns)
    )
    _, _, quality, *feature_values = matrix[matrix[:, 1] == 0].T
    return learn_rules(
        dict(zip(feature_names, feature_values)),
        quality == 0,
        min_precision,
        min_support,
    )


def text_statistics(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``carry`` columns with counts and ratios over each full ``text`` (0 for a text without words).

    ``word_chars`` counts code points in words and ``n_symbols`` counts characters in ``#*$%&|<>``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by repeated 8-grams.
    """
    text = coalesce("text", lit(""))
    counts = let(
        struct(
            words(text).alias("words"),
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            ),
            regexp_replace(text, r"[\p{Ll}\p{Lo}\p{M}\x20\x09-\x0D]+", "").alias(
                "unusual"
            ),
        ),
        lambda parts: _counts(parts["words"], parts["lines"], parts["unusual"]),
    )
    # A generator expression is evaluated once per row, regardless of downstream filters and projections.
    doc_counts = docs.select(*carry, inline(array(counts)))
    ratios = (
        expr(f"{numer} / greatest({denom}, 1) AS {name}")
        for name, (numer, denom) in _RATIOS.items()
    )
    return doc_counts.select(*carry, *COUNT_COLUMNS, *ratios)


def _counts(tokens: Column, lines: Column, filtered_text: Column) -> Column:
    """Build the struct of counts. ``filtered_text`` omits whitespace and lowercase or uncased letters to scan faster."""

    def count_chars(char_class: str) -> Column:
        return F.length(regexp_replace(filtered_text, f"[^{char_class}]+", ""))

    counts = {
        "n_words": size(tokens),
        "word_chars": F.length(concat_ws("", tokens)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(tokens) > _REPEAT_WINDOW, _count_repeated_words(tokens)
        ).otherwise(0),
        "n_distinct_words": size(array_distinct(tokens)),
        "n_lines": size(lines),
        "n_non_letters": count_chars(r"\P{L}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars(r"\p{Nd}"),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated windows.

    Only windows with matching hashes are compared as strings, which gives an exact count with few string allocations.
    """

    def build_window(pos: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(tokens, pos + 1, _REPEAT_WINDOW)).alias("window"),
            pos.alias("at"),
        )

    starts = sequence(lit(0), size(tokens) - _REPEAT_WINDOW)
    hashes = transform(
        starts,
        lambda pos: F.hash(*(tokens[pos + offset] for offset in _HASHED_WORD_OFFSETS)),
    )
    candidates = transform(let(hashes, _find_duplicate_positions), build_window)
    duplicates = _filter_to_duplicate_keys(
        candidates, lambda candidate: candidate["window"]
    )
    return let(sort_array(duplicates["at"]), _count_covered_words)


def _find_duplicate_positions(integers: Column) -> Column:
    """Return the positions of values that occur more than once.

    Each 32-bit value is packed with its position into a single long, which sorts much faster than a struct.
    """
    packed = transform(
        integers, lambda value, pos: shiftleft(value.cast("long"), 32) + pos
    )
    duplicates = _filter_to_duplicate_keys(
        packed, lambda packed_value: shiftright(packed_value, 32)
    )
    positions = transform(
        duplicates, lambda packed_value: packed_value.bitwiseAND(2**32 - 1).cast("int")
    )
    return when(size(array_distinct(integers)) < size(integers), positions).otherwise(
        array()
    )


def _filter_to_duplicate_keys(
    elements: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. The elements' natural ordering must be by key first."""

    def filter_adjacent_duplicates(sorted_elements: Column) -> Column:
        def is_duplicate(element: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_elements, index + offset)) for offset in (-1, 1)
            )
            return (key(element) == prev_key) | (key(element) == next_key)

        return F.filter(sorted_elements, is_duplicate)

    return let(sort_array(elements), filter_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted positions ``starts``, counting overlaps once.

    Each window contributes the distance to the next start, capped at the window size. The last window counts in full.
    """
    lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(_REPEAT_WINDOW)),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
