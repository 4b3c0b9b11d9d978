import random

import pytest

import corpus_pipeline
from matchmill.llm.tables import DOCUMENTS
from tests.llm.corpus import apply_random_edits, generate_text, table


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: generate_text(rng, 200, ["ka", "zw"][doc_id % 2])
        for doc_id in range(60)
    }
    passage = generate_text(rng, 60)
    clean_texts = dict(texts)
    texts |= {
        2: f"{texts[2]}\n{passage}",
        4: f"{passage}\n{texts[4]}",
        100: texts[0],
        102: apply_random_edits(rng, texts[6], 2),
    }
    texts |= {
        104: None,
        106: "",
        108: "1 2 3",
        110: passage,
        None: generate_text(rng, 30_000),
    }
    rows = [
        (
            doc_id,
            text,
            doc_id and ["ka", "zw"][doc_id % 2],
            doc_id and f"s{doc_id % 3}",
            None,
        )
        for doc_id, text in texts.items()
        if doc_id != 0
    ]
    rows += [(0, texts[0], None, None, 7), rows[0]]

    docs_df = table(spark, rows, DOCUMENTS.schema)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = docs_df.collect()
        assert name == "packing" or tuple(docs_df.columns) == corpus_pipeline.COLUMNS

    def get_doc_ids(stage_name):
        return sorted(
            (
                row.doc_id
                for row in stage_outputs[stage_name]
                if not row.asDict().get("start")
            ),
            key=str,
        )

    assert get_doc_ids("language_id") == sorted(
        [*clean_texts, 1, 100, 102, 110, None], key=str
    )
    assert get_doc_ids("jaccard_join") == sorted([*clean_texts, 110, None], key=str)
    assert {
        row.doc_id: row.text.strip() for row in stage_outputs["substring_dedup"]
    } == clean_texts | {None: texts[None]}
    n_words_before, n_words_after = (
        sum(len(row.text.split()) for row in stage_outputs[name])
        for name in ("substring_dedup", "mixing")
    )
    assert (
        n_words_before
        < n_words_after
        == pytest.approx(1.5 * n_words_before, abs=30_000 / 2)
    )
    assert get_doc_ids("packing") == get_doc_ids("mixing")


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS.schema).write.parquet(
        DOCUMENTS.path(str(tmp_path))
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
