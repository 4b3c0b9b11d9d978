import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchmill.llm import jobs
from matchmill.llm.packing import pack_documents
from tests.llm.corpus import generate_text, table
from tests.support import sample_dir, stored

WORD_TOKENIZER = "word_bpe_49k.json"


def make_encoder(tokenizer_file):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


def group_contiguous_pieces(pieces, key_fn, offset_col):
    """Group pieces by key, sort them by offset_col, and assert that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[key_fn(piece)].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == list(
            accumulate((piece.length for piece in group[:-1]), initial=0)
        )
    return groups.values()


def group_by_sequence(pieces):
    return group_contiguous_pieces(pieces, lambda piece: piece.sequence_id, "offset")


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_through_unpadded_sequences(spark, tokenizer):
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randrange(120), rng.choice(["ka", "el"]))
        for _ in range(150)
    ]
    texts += [None, "", " \n", generate_text(rng, 20_000)]
    texts += ["IT'S ΟΔΟΣ e\u0301 \u0301\u00a0x\x1cy\u2003 <|endoftext|>😀 " + "z" * 999]
    rows = [*enumerate(texts), (0, texts[0]), (1, "same id"), (None, "nameless")]
    pieces = pack_documents(
        table(spark, rows), tokenizer, end_id=2, capacity=256, shard_bytes=20_000
    ).collect()

    encode = make_encoder(tokenizer)
    documents = group_contiguous_pieces(
        pieces, lambda piece: (piece.doc_id, piece.copy, piece.doc_tokens), "start"
    )
    reconstructed = Counter(
        (parts[0].doc_id, b"".join(part.ids for part in parts)) for parts in documents
    )
    assert reconstructed == Counter((doc_id, encode(text)) for doc_id, text in rows)
    for sequence in group_by_sequence(pieces):
        assert sum(len(piece.ids) for piece in sequence) // 4 in {
            1 << bit for bit in range(9)
        }
        assert len({piece.copy for piece in sequence}) == 1


def test_packing_groups_documents_by_topic_and_is_deterministic(spark):
    rng = random.Random(2)
    topics = [generate_text(rng, 40, "zw").split() for _ in range(12)]
    rows = [
        (
            doc_id,
            " ".join([*rng.choices(topics[doc_id % 12], k=12), generate_text(rng, 12)]),
        )
        for doc_id in range(360)
    ]
    input_dfs = table(spark, rows), table(spark, rows[::-1])
    result, rerun = (
        pack_documents(docs_df, WORD_TOKENIZER, 2, 512).collect()
        for docs_df in input_dfs
    )
    assert sorted(result) == sorted(rerun)
    same_topic = [
        left.doc_id % 12 == right.doc_id % 12
        for sequence in group_by_sequence(result)
        for left, right in pairwise(sequence)
    ]
    assert np.mean(same_topic) > 0.6


def test_document_sharing_low_weight_term_with_seed_precedes_unrelated_documents(spark):
    high_weight_terms = " ".join(f"term{i}" for i in range(100))
    texts = [
        f"{high_weight_terms} {high_weight_terms} light",
        "stranger",
        "outsider",
        "light",
        high_weight_terms,
    ]
    capacity = sum(map(len, map(make_encoder(WORD_TOKENIZER), texts))) // 4
    (sequence,) = group_by_sequence(
        pack_documents(
            table(spark, enumerate(texts)), WORD_TOKENIZER, 2, capacity
        ).collect()
    )
    assert [piece.doc_id for piece in sequence] == [0, 4, 3, 1, 2]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(table(spark, []), WORD_TOKENIZER, 2).isEmpty()


def test_job_returns_correct_token_counts_and_checksums(spark):
    encode = make_encoder(WORD_TOKENIZER)
    encoded_docs = {
        row["doc_id"]: encode(row["text"])
        for row in stored(sample_dir("sf0.001"), "documents")
    }
    pieces = jobs.packed_sequences(spark, sample_dir("sf0.001")).collect()
    assert 4 * sum(piece.length for piece in pieces) == sum(
        map(len, encoded_docs.values())
    )
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(
            encoded_docs[doc_id][4 * start : 4 * (start + length)]
        )
        assert 4 * doc_tokens == len(encoded_docs[doc_id])
