import random
from collections import Counter
from fractions import Fraction

import pytest

from matchmill.llm import clusters, jobs
from matchmill.llm.jaccard_join import jaccard_join
from tests.llm.corpus import (
    bag,
    apply_random_edits,
    compute_degrees_and_components,
    generate_text,
    split,
    table,
)
from tests.support import sample_dir, stored

COLUMNS = "doc_id", "n_shingles", "n_links", "component_id"


def brute_force_jaccard_join(rows, n, threshold):
    tokenized_docs = [split((text or "").encode().lower().decode()) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}
        for words in tokenized_docs
    ]

    def is_linked(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    ids = [doc_id for doc_id, _ in rows]
    return Counter(
        (row[0], len(row[1]), *row[2])
        for row in zip(
            ids, shingle_sets, compute_degrees_and_components(ids, is_linked)
        )
    )


def make_edge_case_corpus():
    rng = random.Random(1)
    base_texts = [generate_text(rng, size) for size in (12, 40, 40, 90, 200)]
    long_text = generate_text(rng, 30_000)
    texts = [
        apply_random_edits(rng, rng.choice(base_texts), rng.randrange(6))
        for _ in range(220)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(80)]
    texts += [
        f"{base_texts[3]} {generate_text(rng, rng.randrange(40))}" for _ in range(30)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 40),
        None,
        None,
        "",
        " \t\n",
        "Hi",
        "hi",
        "hi there",
        "HI\tthere",
        "É",
        "é",
    ]
    words = [f"w{i}" for i in range(14)]
    texts += [" ".join(words[:size]) for size in (10, 11, 12, 14)]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], "same id, other text"),
        (None, base_texts[1]),
        (None, "nameless"),
        (None, None),
    ]


@pytest.mark.parametrize(
    "n, threshold, sets_per_chunk", [(3, 0.9, 1024), (5, 0.8, 12), (1, 0.5, 30)]
)
def test_links_and_components_match_brute_force(spark, n, threshold, sets_per_chunk):
    rows = make_edge_case_corpus()
    result_df = jaccard_join(table(spark, rows), n, threshold, sets_per_chunk)
    assert bag(result_df, *COLUMNS) == brute_force_jaccard_join(rows, n, threshold)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    original_deal_into_tiles = clusters.deal_into_tiles
    tile_row_counts = []
    template = generate_text(rng, 150)
    texts = [f"{template} page{i}" for i in range(600)] + [
        apply_random_edits(rng, template, n) for n in range(1, 9)
    ]
    rows = list(enumerate(texts + texts[:5]))

    def spy_deal_into_tiles(*args):
        tiles_df = original_deal_into_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(clusters, "deal_into_tiles", spy_deal_into_tiles)
    assert bag(
        jaccard_join(table(spark, rows), 3, 0.9, sets_per_chunk=20), *COLUMNS
    ) == brute_force_jaccard_join(rows, 3, 0.9)
    # Comparing all chunk pairs would replicate each shingle set about 40 times.
    assert sum(tile_row_counts) < 3 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(table(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in stored(sample_dir("sf0.001"), "documents")
    ]
    assert bag(
        jobs.jaccard_components(spark, sample_dir("sf0.001")), *COLUMNS
    ) == brute_force_jaccard_join(rows, 3, 0.9)
