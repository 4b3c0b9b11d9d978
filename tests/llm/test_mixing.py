import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import expr

from matchmill.llm.mixing import mix_sources, repeat_documents
from tests.llm.corpus import bag, generate_text, split, table

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes, weights, volume, max_epochs):
    targets, remaining_budget = dict.fromkeys(sizes, 0), volume * sum(sizes.values())
    active_sources = {source for source in sizes if weights.get(source)}
    while active_sources:
        targets |= {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, active_sources))
            for source in active_sources
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in active_sources
            if targets[source] > max_epochs * sizes[source]
        }
        targets |= capped
        remaining_budget, active_sources = (
            remaining_budget - sum(capped.values()),
            capped and active_sources - capped.keys(),
        )
    return targets


def make_edge_case_corpus():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "", "\uffff", "😀", None], [30, 8, 4, 1, 6, 3, 5], k=400
    )
    rows = [
        (doc_id, generate_text(rng, rng.randrange(80)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        (900, None, "hollow"),
        (901, " ", "hollow"),
        (None, "a b", "a"),
        (902, "x " * 20_000, "B"),
    ]


@pytest.mark.parametrize(
    "weights, volume, max_epochs",
    [((5, 2, 1), 1.5, 2), ({"hot": 3, "a": 0, None: 1}, 0.4, 1.5), ((1,), 9, 3)],
)
def test_sources_meet_targets_with_complete_epochs_first(
    spark, weights, volume, max_epochs
):
    rows, sizes = make_edge_case_corpus(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights_by_source = (
        weights
        if isinstance(weights, dict)
        else dict(zip(sorted_sources, cycle(weights)))
    )
    mix = mix_sources(
        table(spark, rows, SOURCE_DOCS_SCHEMA), weights, volume, max_epochs
    ).collect()

    assert Counter((row.doc_id, row.size) for row in mix) == Counter(
        (doc_id, len(split(text))) for doc_id, text, _ in rows
    )
    for source, target in compute_expected_targets(
        sizes, weights_by_source, volume, max_epochs
    ).items():
        source_rows = [row for row in mix if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.51)
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert max(epochs, default=0) - min(epochs, default=0) <= 1
        assert sum(not epoch.is_integer() for epoch in epochs) <= 1


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs_df = table(
        spark,
        [(doc_id, "one two", "web") for doc_id in range(4000)],
        SOURCE_DOCS_SCHEMA,
    )
    quality = expr("CASE doc_id % 4 WHEN 0 THEN 3 WHEN 1 THEN 1 WHEN 2 THEN -1 END")
    result_df, rerun_df = (
        mix_sources(df, (1,), 0.05, quality=quality)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert bag(result_df, "doc_id", "taken") == bag(rerun_df, "doc_id", "taken")
    sample_counts = Counter(
        row.doc_id % 4 for row in result_df.filter("taken > 0").collect()
    )
    assert (
        sample_counts.keys() == {0, 1} and 2 < sample_counts[0] / sample_counts[1] < 4.5
    )


def test_mixed_corpus_repeats_whole_documents(spark):
    docs_df = table(
        spark,
        [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s"), (2, None, "s")],
        SOURCE_DOCS_SCHEMA,
    )
    mixed_df = repeat_documents(docs_df, mix_sources(docs_df, (1,), volume=2))
    assert mixed_df.columns == docs_df.columns
    assert bag(mixed_df, "doc_id", "text") == {(1, "a b"): 4, (None, "c"): 2}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], SOURCE_DOCS_SCHEMA), (1,)).isEmpty()
