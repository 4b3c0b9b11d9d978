import hashlib
import random
from collections import Counter

import pytest

from matchmill.llm import jobs
from matchmill.llm.substring_dedup import remove_repeats
from tests.llm.corpus import bag, apply_random_edits, generate_text, split, table
from tests.support import sample_dir, stored


def brute_force_substring_dedup(rows, window):
    """Yield each row's ID, word count, removed word count and remaining text after removing repeated n-grams."""
    tokenized_docs = [split(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_per_doc):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def make_edge_case_corpus(window):
    rng = random.Random(window)
    passages = [
        generate_text(rng, size)
        for size in (window - 1, window, window + 1, 3 * window, 200)
    ]
    fragment_factories = [
        lambda: generate_text(rng, rng.randrange(50)),
        lambda: rng.choice(passages),
        lambda: apply_random_edits(rng, passages[-1], 4),
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            rng.choice(fragment_factories)() for _ in range(3)
        )
        for _ in range(200)
    ]
    texts += [" ".join(rng.choices("ab", [30, 1], k=120)) for _ in range(10)]
    intra_doc_repeat = generate_text(rng, window, "el")
    overlap_words = generate_text(rng, 3 * window, "zw").split()
    duplicate_text = generate_text(rng, 80, "zw")
    texts += [
        f"{intra_doc_repeat} then {intra_doc_repeat}",
        intra_doc_repeat.upper(),
        " ".join(overlap_words),
        "x " * (window + 1),
        "y " * window,
        "p q " * 500,
    ]
    texts += [
        " ".join(overlap_words[start : start + window]) for start in (0, 3, window)
    ]
    texts += [
        f"{generate_text(rng, 40_000, 'el')} {passages[3]}",
        None,
        "",
        " \n ",
        "short",
        "short",
    ]
    return [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (0, "same id"),
        (None, passages[1]),
        (None, "nameless"),
    ]


@pytest.mark.parametrize("window, segments_per_anchor", [(35, 500), (35, 3), (4, 10)])
def test_removes_only_words_in_repeated_windows(spark, window, segments_per_anchor):
    rows = make_edge_case_corpus(window)
    result = remove_repeats(
        table(spark, rows), window, ("doc_id", "text"), segments_per_anchor
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split(row.kept_text)))
        for row in result
    )
    assert actual == Counter(brute_force_substring_dedup(rows, window))
    for row in result:
        removed_indices = {i for start, end in row.spans for i in range(start, end)}
        assert split(row.kept_text) == [
            word for i, word in enumerate(split(row.text)) if i not in removed_indices
        ]
        assert removed_indices or row.kept_text == row.text


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in stored(sample_dir("sf0.01"), "documents")
    ]
    expected = [
        (*row, hashlib.sha256(kept_text.encode()).hexdigest())
        for *row, kept_text in brute_force_substring_dedup(rows, 35)
    ]
    assert bag(jobs.repeated_passages(spark, sample_dir("sf0.01")), "*") == Counter(
        expected
    )
