import math
from collections import Counter

import numpy as np
import pytest

from matchmill.llm.embedding_dedup import dedup_embeddings, estimate_required_passes
from tests.llm.corpus import bag, compute_degrees_and_components, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_matches_brute_force_on_dense_clusters_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    cluster_specs = [(0.02, 70), (0.25, 90), (0.2, 5)]
    clusters = [
        rng.normal(size=16) + noise * rng.normal(size=(count, 16))
        for noise, count in cluster_specs
    ]
    valid_vectors = [
        *np.concatenate([*clusters, rng.normal(size=(80, 16))]).tolist(),
        [1.0, 2.0],
        [2.0, 4.0],
        [-1.0, -2.0],
    ]
    invalid_vectors = [
        None,
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(valid_vectors),
        (0, valid_vectors[0]),
        (1, [5.0, 5.0, 5.0]),
        (None, valid_vectors[2]),
        (None, [7.0]),
    ]
    normalized = [np.array(vector) / np.linalg.norm(vector) for _, vector in rows] + [
        np.array([1, 2]) / math.sqrt(5)
    ] * 2
    rows += [
        (900, [1e300, 2e300]),
        (901, [1e-300, 2e-300]),
        *enumerate(invalid_vectors, 1000),
    ]

    def is_linked(left, right):
        return (
            right < len(normalized)
            and len(normalized[left]) == len(normalized[right])
            and normalized[left] @ normalized[right] >= 0.9
        )

    ids = [vec_id for vec_id, _ in rows]
    expected = Counter(
        (vec_id, degree, component_id, vec_id is not None and vec_id == component_id)
        for vec_id, (degree, component_id) in zip(
            ids, compute_degrees_and_components(ids, is_linked)
        )
    )
    result_df = dedup_embeddings(
        table(spark, rows, VECTORS_SCHEMA),
        recall=0.99999,
        window=16,
        vectors_per_chunk=20,
    )
    assert bag(result_df, "vec_id", "n_links", "component_id", "kept") == expected


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng, n_pairs = np.random.default_rng(2), 3000
    base, orthogonal = np.linalg.qr(rng.normal(size=(n_pairs, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.where(np.arange(n_pairs) % 2, 0.8999, 0.9001)[:, None]
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result_df = dedup_embeddings(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), window=32
    )
    dropped = result_df.filter("NOT kept").collect()
    assert all(
        row.component_id == row.vec_id - n_pairs and row.vec_id % 2 == 0
        for row in dropped
    )
    assert len(dropped) >= 0.98 * n_pairs / 2


@pytest.mark.parametrize(
    "vectors_per_chunk", [1024, 8], ids=["by tiles", "by further passes"]
)
def test_finds_pairs_in_dense_region_of_non_duplicates(spark, vectors_per_chunk):
    rng, n_pairs = np.random.default_rng(3), 600
    base, orthogonal = np.linalg.qr(rng.normal(size=(n_pairs, 127, 2)))[0].transpose(
        2, 0, 1
    )
    radial = np.concatenate([base, 0.501 * base + math.sqrt(1 - 0.501**2) * orthogonal])
    cone = np.column_stack(
        [np.full(2 * n_pairs, math.sqrt(0.8)), math.sqrt(0.2) * radial]
    )
    vectors = np.concatenate([cone, rng.normal(size=(4 * n_pairs, 128))])
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (normalized @ normalized.T >= 0.9).sum(axis=1) - 1

    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = dedup_embeddings(
        vectors_df, window=8, vectors_per_chunk=vectors_per_chunk
    )
    degrees = np.array([row.n_links for row in sorted(result_df.collect())])
    assert (degrees <= expected).all() and degrees.sum() >= 0.99 * expected.sum()


def test_finds_pairs_when_signature_collisions_exceed_window_size(spark):
    rng, n_pairs = np.random.default_rng(4), 40
    angles = rng.permutation(n_pairs) * 1e-4
    vectors = [
        [math.cos(angle), math.sin(angle)] for angle in [*angles, *(angles + 1e-6)]
    ]
    vectors_df = table(spark, enumerate(vectors), VECTORS_SCHEMA)
    result_df = dedup_embeddings(
        vectors_df, threshold=math.cos(1e-5), window=2, vectors_per_chunk=16
    )
    assert bag(result_df, "vec_id", "n_links", "component_id") == Counter(
        (i, 1, i % n_pairs) for i in range(2 * n_pairs)
    )


def test_required_passes_increase_with_row_count():
    assert (
        estimate_required_passes(100, 0.9, 0.99, 256)
        < estimate_required_passes(10**6, 0.9, 0.99, 256)
        < 40
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_embeddings(table(spark, [], VECTORS_SCHEMA)).isEmpty()
