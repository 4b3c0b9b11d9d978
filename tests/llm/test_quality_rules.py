import random
from collections import Counter

import numpy as np

from matchmill.llm import jobs
from matchmill.llm.decision_list import learn_rules
from matchmill.llm.quality_rules import COUNT_COLUMNS, apply_rules, train_rules
from tests.llm.corpus import bag, generate_text, split, table
from tests.support import sample_dir, stored

LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_expected_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeat_words = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        not base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "\n", "\r\n", " \t", "<#>", "😀\u00a0", "É|", "&&"]
    texts = [
        "".join(
            rng.choices(fragments, [20, 6, 4, 1, 1, 1, 1, 1, 1], k=rng.randrange(90))
        )
        for _ in range(300)
    ]
    passage = generate_text(rng, 15)
    texts += [
        None,
        "",
        " \n \n ",
        "a " * 8,
        "a " * 9,
        f"{passage} {generate_text(rng, 70)} {passage}",
        generate_text(rng, 30_000) * 2,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    result_df = apply_rules(table(spark, rows), [])
    assert bag(result_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept") == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_windows_differing_by_one_word_are_not_counted_as_repeats(spark):
    window = "a b c d e f g h"
    rows = [
        (doc_id, f"{window} {window.replace(word, 'other')}")
        for doc_id, word in enumerate([*window.split(), "none"])
    ]
    repeat_counts_df = apply_rules(table(spark, rows), []).select(
        "doc_id", "n_repeat_words"
    )
    assert dict(repeat_counts_df.collect()) == dict.fromkeys(range(8), 0) | {8: 16}


def test_sequential_covering_learns_conjunction_and_exception_despite_label_noise():
    rng = np.random.default_rng(1)
    statistics = {name: rng.random(6000) for name in "abcd"}
    true_labels = (statistics["a"] > 0.6) & (statistics["b"] <= 0.4) | (
        statistics["c"] > 0.9
    )
    rules = learn_rules(
        statistics,
        true_labels ^ (rng.random(6000) < 0.03),
        min_precision=0.7,
        min_support=10,
    )
    assert sorted(
        sorted(condition.statistic for condition in rule.conditions) for rule in rules
    ) == [["a", "b"], ["c"]]
    matched = np.any(
        [
            np.all(
                [condition.holds(statistics) for condition in rule.conditions], axis=0
            )
            for rule in rules
        ],
        axis=0,
    )
    assert (matched == true_labels).mean() > 0.99


def test_learned_rules_reject_unseen_low_quality_text_without_python_udfs(spark):
    rng = random.Random(2)
    # Generate synthetic low-quality documents by corrupting clean text.
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    rows = [
        (doc_id, transforms[doc_id % 4](generate_text(rng, rng.randint(25, 80))))
        for doc_id in range(240)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 < 2)) for doc_id in range(160)),
        (0, 1),
        (None, 0),
        (1, None),
        (999, 0),
    ]
    docs_df = table(spark, rows)
    result_df = apply_rules(
        docs_df,
        train_rules(docs_df, table(spark, labels, LABELS_SCHEMA), max_examples=120),
    )
    assert all(
        row.kept == (row.doc_id % 4 < 2) == (row.failed_rule is None)
        for row in result_df.collect()
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rules_and_no_rows(spark):
    assert train_rules(table(spark, []), table(spark, [], LABELS_SCHEMA)) == []
    assert apply_rules(table(spark, []), []).isEmpty()


def test_job_is_accurate_on_sample_labels(spark):
    predictions = dict(
        jobs.quality_verdicts(spark, sample_dir("sf0.01"))
        .filter("NOT base_failed")["doc_id", "kept"]
        .collect()
    )
    labels = [
        row
        for row in stored(sample_dir("sf0.01"), "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.95 * len(labels)
