import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from matchmill.llm import clusters
from matchmill.llm.batches import align_batches_to_groups
from matchmill.llm.words import Words, hash_windows
from matchmill.llm.workspace import with_exclusive_prefix_sum, workspace
from tests.llm.corpus import split

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.none() | st.text("ab \t\n\x0b\x1c\x00é\u00a0😀", max_size=40), min_size=1
    ),
    st.integers(1, 5),
)
def test_words_split_on_ascii_whitespace_and_equal_ngrams_have_equal_hashes(
    texts, ngram_size
):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split(text)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    ngrams = list(zip(*(actual[shift:] for shift in range(ngram_size))))
    hashes = hash_windows(words.hashes, ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(-3, 3)), st.integers(1, 4))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    aligned = [
        batch["key"].to_pylist()
        for batch in align_batches_to_groups(iter(batches), "key")
    ]
    assert sum(aligned, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in aligned) == len(set(keys))


def test_prefix_sum_accumulates_across_range_partitions(spark):
    df = spark.range(500).selectExpr("id % 2 AS part", "id", "id % 7 AS amount")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with workspace(spark) as ws:
            result = sorted(
                with_exclusive_prefix_sum(
                    ws, df, ["part", "id"], col("amount"), "total"
                ).collect()
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row.total for row in result] == list(
        accumulate((row.amount for row in result[:-1]), initial=0)
    )


def test_workspace_deletes_intermediate_files_and_keeps_results_on_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace(spark) as ws:
        intermediate_file = ws.save(spark.range(3)).inputFiles()[0]
        result_df = ws.keep(spark.range(3))
        raise ZeroDivisionError
    assert not Path(intermediate_file.removeprefix("file:")).exists()
    assert result_df.count() == 3


def test_merges_chained_clusters_across_tasks(spark):
    items = random.Random(1).sample(range(1000), 60)
    edges = [
        (item, root, 1)
        for chain in (items[:40], items[40:])
        for item, root in zip(chain, chain[1:])
    ]
    with workspace(spark) as ws:
        result = clusters.resolve_clusters(
            ws, spark.createDataFrame(edges, clusters.PARTIAL_CLUSTERS_SCHEMA), 15
        ).collect()
    expected = {
        item: min(chain) for chain in (items[:40], items[40:]) for item in chain
    }
    assert sorted((row.item, row.cluster) for row in result) == sorted(expected.items())
    assert sum(row.partners for row in result) == len(edges)
