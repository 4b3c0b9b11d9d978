import random
import zlib

import pytest

from matchmill.llm import jobs
from matchmill.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import SYLLABLES, bag, generate_text, table
from tests.support import sample_dir, stored

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [10, 3, 1], k=500)
    rows = [
        (None, generate_text(rng, rng.randint(1, 60), language), language)
        for language in languages
    ]
    rows += [rows[0], (1, None, "xx"), (2, "123", "xx"), (3, "unlabelled", None)]
    return train_language_model(
        table(spark, rows, LABELLED_DOCS_SCHEMA), max_examples=400
    )


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    rng = random.Random(2)
    rows = [
        (size, generate_text(rng, size, language).upper(), language)
        for language in SYLLABLES
        for size in (6, 40, 300)
    ]
    rows += [
        rows[0],
        (None, f"{generate_text(rng, 2000)} {generate_text(rng, 200_000, 'zw')}", "zw"),
    ]
    result = identify_languages(
        table(spark, rows, LABELLED_DOCS_SCHEMA), model, ("doc_id", "lang")
    ).collect()
    assert len(result) == len(rows)
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 and not row.rejected
        for row in result
    )


def test_texts_without_letters_and_unknown_scripts_are_rejected(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 + 3 = 15!",
        "совсем другой язык, которого модель не видела",
        "完全不同的语言",
    ]
    result = sorted(identify_languages(table(spark, enumerate(texts)), model).collect())
    assert all(row.rejected for row in result)
    assert [(row.lang_pred, row.score) for row in result[:4]] == [("und", 0)] * 4
    assert (
        {row.lang_pred for row in result[4:]} <= set(SYLLABLES) == set(model.languages)
    )


def test_learns_languages_too_rare_for_uniform_sampling(spark):
    rng = random.Random(3)
    rows = [
        (None, generate_text(rng, 20, language), language)
        for language in ["ka"] * 20_000 + ["el", "zw"] * 25
    ]
    model = train_language_model(
        table(spark, rows, LABELLED_DOCS_SCHEMA), max_examples=100
    )
    held_out_df = table(
        spark,
        [(None, generate_text(rng, 50, language), language) for language in SYLLABLES],
        LABELLED_DOCS_SCHEMA,
    )
    result = identify_languages(held_out_df, model, ("lang",)).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in result)


def test_predictions_are_robust_to_rare_spurious_label(spark):
    rng = random.Random(4)
    rows = [
        (None, generate_text(rng, 200, language), language)
        for language in ["ka", "zw"] * 400
    ]
    mislabelled_rows = [(None, generate_text(rng, 200), "KA") for _ in range(4)]
    model = train_language_model(
        table(spark, rows[200:] + mislabelled_rows, LABELLED_DOCS_SCHEMA)
    )
    result = identify_languages(
        table(spark, rows[:200], LABELLED_DOCS_SCHEMA), model, ("lang",)
    ).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in result)


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = train_language_model(table(spark, [], LABELLED_DOCS_SCHEMA))
    assert bag(
        identify_languages(table(spark, [(1, "text")]), untrained_model), "*"
    ) == {(1, "und", 0, True): 1}
    assert identify_languages(table(spark, []), untrained_model).isEmpty()


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in stored(sample_dir("sf0.01"), "documents")
    }
    result = jobs.document_languages(spark, sample_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    held_out_rows = [row for row in result if row.held_out]
    n_correct = sum(row.lang_pred == true_labels[row.doc_id] for row in held_out_rows)
    assert n_correct >= 0.97 * len(held_out_rows)
    assert sum(row.score for row in held_out_rows) == pytest.approx(n_correct, rel=0.03)
