"""Pack lexically similar documents together into training sequences.

The corpus is ordered by MinHash to group documents that share words, then split into equal-sized shards. Each shard
builds a BM25 inverted index. A sequence starts with a seed document and is filled with the seed's highest-scoring
unused neighbours. A document that overflows is split and its remainder seeds the next sequence, which avoids padding.

The query uses all of the seed's terms, but both the neighbour search and the IDF statistics are local to its shard.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit

from matchmill.llm import ragged
from matchmill.llm.batches import annotate, map_groups
from matchmill.llm.columns import row_key
from matchmill.llm.tokenizing import encoder_for
from matchmill.llm.words import Words, hash_spans, factorize
from matchmill.llm.workspace import with_exclusive_prefix_sum, workspace

_PIECES_SCHEMA = (
    "doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,"
    " ids binary"
)
_MAX_SEPARATED_EPOCHS = 4
# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
_PUNCTUATION_BYTES = np.frombuffer(b".,;:!?", np.uint8)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    shard_bytes: int = 4 << 20,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack (``doc_id``, ``text``) rows into sequences of ``capacity`` tokens. Returns one row per document segment.

    Each document is tokenized and terminated with ``end_id``, giving ``doc_tokens`` tokens. A segment covers ``length``
    of them from ``start``, stored in ``ids`` as little-endian 32-bit integers, and is placed at ``offset`` in sequence
    ``sequence_id``. Leftover tokens at the end of a shard go into shorter sequences with power-of-two lengths.
    ``tokenizer_file`` is read from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``) and broadcast to the executors.

    A null or empty text produces only ``end_id``. Duplicate rows are packed separately, numbered by ``copy`` and
    assigned to different shards (at least the first four), so that an upsampled document does not follow itself. Ties
    are broken by ascending id, nulls first, so the output is deterministic. Empty input returns no rows.
    """
    tokenizer_json = Path(
        tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text(encoding="utf-8")
    packer = _Packer(
        docs.sparkSession.sparkContext.broadcast(tokenizer_json), end_id, capacity
    )
    texts = docs.select(row_key(), "text")
    sharded = texts.dropDuplicates(["row_key"]).join(
        _assign_shards(texts, shard_bytes), "row_key"
    )
    return map_groups(
        sharded.select("row_key.*", "copy", "shard", "text"),
        "shard",
        packer.pack,
        _PIECES_SCHEMA,
    )


def _assign_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign a ``shard`` to each (``row_key``, ``copy``) pair."""
    sketches = annotate(
        texts, "text", _compute_minhash, "topic bigint, bytes bigint", ["row_key"]
    )
    copies = sketches.groupBy(*sketches.columns).agg(count("*").alias("copies"))
    copies = copies.select(
        *sketches.columns, explode(F.sequence(lit(0), col("copies") - 1)).alias("copy")
    )
    with workspace(texts.sparkSession) as work:
        copies = work.save(
            copies.withColumn("epoch", least("copy", lit(_MAX_SEPARATED_EPOCHS)))
        )
        with_offsets = with_exclusive_prefix_sum(
            work, copies, ["epoch", "topic", "row_key", "copy"], col("bytes"), "place"
        )
        return work.keep(
            with_offsets.selectExpr(
                "row_key", "copy", f"place div {shard_bytes} + epoch AS shard"
            )
        )


def _compute_minhash(texts: pa.Array) -> dict:
    """Compute each text's minimum word hash as ``topic``. The collision probability equals the Jaccard similarity."""
    words = Words(texts)
    minhashes = np.zeros(len(texts), np.uint64)
    minhashes[words.counts > 0] = np.minimum.reduceat(
        words.hashes, words.offsets[:-1][words.counts > 0]
    )
    # Add a fixed per-row overhead so that shards of empty texts are also bounded.
    return {
        "topic": minhashes.view(np.int64),
        "bytes": np.diff(words.byte_offsets) + 128,
    }


class _Bm25Index:
    """A BM25-weighted inverted index of the terms that occur in more than one document."""

    def __init__(self, terms: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        self._size = len(lengths)
        occurrences = np.sort(
            terms.astype(np.int64) << 32 | ragged.parent_indices(offsets)
        )
        run_starts = ragged.run_starts(occurrences)
        term_freqs = np.diff(run_starts, append=len(occurrences))
        pairs = occurrences[run_starts]
        doc_freqs = np.bincount(pairs >> 32)
        is_shared = doc_freqs[pairs >> 32] > 1
        terms = pairs[is_shared] >> 32
        self._docs = pairs[is_shared].astype(np.int32)
        term_freqs = term_freqs[is_shared]
        self._terms = terms
        self._term_offsets = ragged.lengths_to_offsets(doc_freqs * (doc_freqs > 1))

        idf = np.log1p((self._size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = _K1 * (1 - _B + _B * lengths / max(lengths.mean(), 1))
        self._weights = (
            idf[terms] * term_freqs * (_K1 + 1) / (term_freqs + length_norm[self._docs])
        )
        self._by_doc = np.argsort(
            self._docs.astype(np.min_scalar_type(self._size)), kind="stable"
        )
        self._doc_offsets = ragged.lengths_to_offsets(
            np.bincount(self._docs, minlength=self._size)
        )

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return every document's BM25 score, using all indexed terms of ``seed_doc`` as the query."""
        query = self._terms[
            self._by_doc[self._doc_offsets[seed_doc] : self._doc_offsets[seed_doc + 1]]
        ]
        starts = self._term_offsets[query]
        postings = ragged.concat_ranges(starts, self._term_offsets[query + 1] - starts)
        return np.bincount(self._docs[postings], self._weights[postings], self._size)


def _terms(words: Words, indices: np.ndarray) -> np.ndarray:
    """Assign term ids to the words at ``indices``, ignoring ASCII case and one trailing punctuation mark."""
    lengths = (
        words.ends[indices]
        - words.starts[indices]
        - np.isin(words.data[words.ends[indices] - 1], _PUNCTUATION_BYTES)
    )
    offsets = ragged.lengths_to_offsets(lengths)
    lowercased = _LOWERCASE_TABLE[
        words.data[ragged.concat_ranges(words.starts[indices], lengths)]
    ]
    return factorize(hash_spans(lowercased, offsets[:-1], offsets[1:]))[0]


def _sequence_lengths(n_tokens: int, capacity: int) -> list[int]:
    n_full, remainder = divmod(n_tokens, capacity)
    return [capacity] * n_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def _fill_sequences(
    index: _Bm25Index, sizes: list[int], capacity: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily fill the sequences, yielding (document, start, length, sequence, offset) for each segment."""
    unused = np.ones(len(sizes), bool)
    doc, start = 0, 0
    for sequence, sequence_length in enumerate(_sequence_lengths(sum(sizes), capacity)):
        seed_doc, scores, offset = doc, None, 0
        while offset < sequence_length:
            unused[doc] = False
            length = min(sizes[doc] - start, sequence_length - offset)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if start == sizes[doc]:
                scores = (
                    np.where(unused, index.scores(seed_doc), -1)
                    if scores is None
                    else scores
                )
                doc, start = int(scores.argmax()), 0
                scores[doc] = -1


@dataclass(frozen=True)
class _Packer:
    tokenizer: Broadcast
    end_id: int
    capacity: int

    def pack(self, shard: pa.RecordBatch) -> dict:
        sort_keys = [(name, "ascending") for name in ("doc_id", "version", "copy")]
        shard = shard.sort_by(sort_keys, null_placement="at_start")
        words = Words(shard["text"])
        word_ids, unique_indices = factorize(words.hashes)
        token_ids, offsets = encoder_for(self.tokenizer.value).encode(
            shard["text"], words, word_ids, unique_indices
        )
        token_ids = np.insert(token_ids, offsets[1:], self.end_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        sizes = np.diff(offsets)

        index = _Bm25Index(_terms(words, unique_indices)[word_ids], words.offsets)
        docs, starts, lengths, sequences, sequence_offsets = np.array(
            sorted(_fill_sequences(index, sizes.tolist(), self.capacity))
        ).T
        return {
            "doc_id": shard["doc_id"].take(docs),
            "copy": shard["copy"].take(docs),
            "start": starts,
            "length": lengths,
            "doc_tokens": sizes[docs],
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequences,
            "offset": sequence_offsets,
            "ids": ragged.to_binary(
                token_ids.view(np.uint8),
                token_ids.itemsize * ragged.lengths_to_offsets(lengths),
            ),
        }
