import random

import numpy as np
import pyarrow as pa
import pytest

from matchmill.llm import jobs
from matchmill.llm.quality_classifier import (
    fit_isotonic,
    score_quality,
    text_statistics,
    train_quality_model,
)
from tests.llm.corpus import bag, generate_text, table
from tests.support import sample_dir, stored

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_learns_nonlinear_decision_boundary(spark):
    rng = random.Random(1)
    sizes = [rng.choice([5, 60, 60, 700]) + rng.randrange(4) for _ in range(400)]
    rows = [(doc_id, generate_text(rng, size)) for doc_id, size in enumerate(sizes)]
    edge_case_rows = [
        (900, None),
        (901, ""),
        (902, " \n"),
        (903, generate_text(rng, 200_000)),
        (None, "a"),
        (None, "a"),
    ]
    labels = [
        *((doc_id, int(50 < sizes[doc_id] < 100)) for doc_id in range(300)),
        (900, 0),
        (900, 0),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    docs_df = table(spark, rows + edge_case_rows)
    scores = score_quality(
        docs_df, train_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert len(scores) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores = dict(scores)
    assert all(
        (scores[doc_id] > 0.5) == (50 < sizes[doc_id] < 100)
        for doc_id in range(300, 400)
    )
    assert scores[900] == pytest.approx(scores[901])


def test_text_statistics_are_independent_of_other_rows_in_batch():
    texts = ["a b a b a b", "a b\na b\n\nC 1!", None, "", "\n", "a b a b a b", "x"]
    unbatched_stats = np.concatenate(
        [text_statistics(pa.array([text], pa.string())) for text in texts]
    )
    assert np.array_equal(text_statistics(pa.array(texts)), unbatched_stats)


def test_isotonic_regression_pools_adjacent_violators():
    assert fit_isotonic([[1, 0.0, 0], [1, 1.0, 1], [3, 6.0, 1], [2, 6.0, 2]]) == (
        (0, 1.75, 3),
        (0, 0.5, 1),
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1)], 1)])
def test_returns_constant_score_with_few_or_no_labels(spark, labels, score):
    docs_df = table(spark, [(1, "one text"), (2, "another")])
    model = train_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert bag(score_quality(docs_df, model), "score") == {(score,): 2}
    assert score_quality(table(spark, []), model).isEmpty()


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in stored(sample_dir("sf0.1"), "labels")
    }
    held_out_rows = (
        jobs.quality_scores(spark, sample_dir("sf0.1")).filter("held_out").collect()
    )
    scores, predictions, labels = np.array(
        [
            (*row[2:], true_labels[row.doc_id])
            for row in held_out_rows
            if row.doc_id in true_labels
        ]
    ).T
    assert (predictions == labels).mean() >= 0.95
    assert ((scores - labels) ** 2).mean() < 0.4 * labels.var()
