"""Substring deduplication using relative Lempel-Ziv parsing.

Factorizing every document against every block of the corpus would be quadratic, so the reference blocks are
partitioned such that only one of them can match a given span of text:

1. The *anchor* of a window is its minimizer, the smallest hash among its word n-grams. Equal windows have equal
   anchors. Documents are split into overlapping *segments* of consecutive windows that share an anchor, and a
   reference block holds all segments for its anchors. A segment with a unique anchor has no match, so its text is
   never shuffled.
2. A suffix array is built for each block, and the block's segments are factorized greedily against it. A factor is the
   longest match at any other position, and it is a duplicate span if it is at least one window long.
3. A repeat can start inside one factor and extend past its end, so parsing resumes at the first window that crosses
   the factor's boundary.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    struct,
)

from matchmill.llm import ragged
from matchmill.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    align_batches_to_groups,
)
from matchmill.llm.columns import ROW_KEY_TYPE, row_key
from matchmill.llm.words import GOLDEN_GAMMA, Words, hash_windows, mix64, factorize
from matchmill.llm.workspace import Workspace, workspace
from matchmill.operators.skew import hash_sample, select_hot_keys_by_size, salted_join

_SEGMENTS_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, start int, length int, anchor bigint, content bigint"
)
_MAX_HOT_ANCHORS = 1_000_000
_SAMPLED_SEGMENTS_PER_HOT_ANCHOR = 25


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    carry: tuple[str, ...] = ("doc_id",),
    segments_per_anchor: int = 500,
) -> DataFrame:
    """Remove from ``text`` every word covered by a ``window``-word sequence that occurs more than once in the table.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. All occurrences are removed,
    including the first and those within a single document, and duplicates are detected on the original input. Returns
    one row per input row: the ``carry`` columns, ``n_words``, ``n_removed``, the removed ``spans`` as word indices
    (zero-based, end-exclusive) and ``kept_text``, with its whitespace preserved.

    Null, empty and short texts are unchanged. Duplicate rows match each other, so all of them are emptied. Null or
    duplicate ``doc_id`` values do not affect the result. Empty input returns no rows.
    """
    carry_ddl = docs.select(*carry).schema.toDDL()
    keyed_docs = docs.select(row_key(), *dict.fromkeys([*carry, "text"]))
    with_spans = keyed_docs.join(
        find_repeated_spans(docs, window, segments_per_anchor), "row_key", "left"
    ).drop("row_key")
    schema = f"{carry_ddl}, n_words bigint, n_removed bigint, spans array<struct<start int, end int>>, kept_text string"
    return map_texts(with_spans, partial(_remove_spans, carry), schema)


def find_repeated_spans(
    docs: DataFrame, window: int, segments_per_anchor: int
) -> DataFrame:
    """Return the duplicate ``spans`` of at least ``window`` words for each ``row_key`` with any. Spans may overlap."""
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(row_key(), "text")
    hot_anchors = _find_hot_anchors(docs, window, segments_per_anchor)
    with workspace(docs.sparkSession) as ws:
        candidates = _filter_to_shared_anchors(
            ws, _build_segments(texts, window, hot_anchors)
        )
        # Deduplicate segments so that each is stored and parsed only once.
        distinct_segments = ws.save(
            candidates.groupBy("anchor", "content")
            .agg(
                count("*").alias("copies"),
                F.min(struct("row_key", "start", "length")).alias("one"),
            )
            .select("anchor", "content", "copies", "one.*")
        )
        segment_list = collect_list(
            struct("anchor", "content", "copies", "start", "length")
        )
        segments_by_row = distinct_segments.groupBy("row_key").agg(
            segment_list.alias("segments")
        )
        schema = "anchor bigint, content bigint, copies bigint, text string"
        texts_with_segments = texts.dropDuplicates(["row_key"]).join(
            segments_by_row, "row_key"
        )
        blocks = map_texts(
            texts_with_segments.drop("row_key"), _extract_segment_texts, schema
        )
        blocks = blocks.repartition("anchor").sortWithinPartitions("anchor")
        schema = (
            "anchor bigint, content bigint, factors array<struct<start int, end int>>"
        )
        parsed = map_batches(blocks, partial(_factorize_blocks, window), schema)

        join_key = concat_ws(":", F.hex("anchor"), F.hex("content")).alias("segment")
        hot_keys = select_hot_keys_by_size(distinct_segments.select(join_key, "copies"))
        occurrences = candidates.select(
            join_key, "row_key", col("start").alias("shift")
        )
        joined = salted_join(
            occurrences,
            parsed.select(join_key, "factors"),
            "segment",
            ["row_key", "shift"],
            hot_keys,
        )
        spans = joined.select("row_key", "shift", inline("factors")).groupBy("row_key")
        return ws.keep(
            spans.agg(
                expr(
                    "collect_set(struct(shift + start AS start, shift + end AS end)) AS spans"
                )
            )
        )


def _build_segments(texts: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    hot_anchors_broadcast = texts.sparkSession.sparkContext.broadcast(crowded)
    return map_texts(
        texts,
        partial(_split_into_segments, window, hot_anchors_broadcast),
        _SEGMENTS_SCHEMA,
    )


def _find_hot_anchors(
    docs: DataFrame, window: int, segments_per_anchor: int
) -> np.ndarray:
    """Find anchors with too many distinct segments for one block, such as those from a very common line.

    Counts are estimated from a sample, which affects only how blocks are partitioned, never the result.
    """
    sample_factor = max(1, segments_per_anchor // _SAMPLED_SEGMENTS_PER_HOT_ANCHOR)
    sample = hash_sample(docs, ["doc_id"], sample_factor).select(row_key(), "text")
    anchors = _build_segments(sample, window, np.zeros(0, np.int64)).groupBy("anchor")
    anchors = anchors.agg(
        (count_distinct("content") * sample_factor).alias("size")
    ).filter(col("size") > segments_per_anchor)
    return np.sort(
        anchors.orderBy(desc("size"))
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _filter_to_shared_anchors(ws: Workspace, segments: DataFrame) -> DataFrame:
    with workspace(segments.sparkSession) as temp_ws:
        segments = temp_ws.save(segments)
        anchor_counts = temp_ws.save(
            segments.groupBy("anchor").agg(count("*").alias("uses")).filter("uses > 1")
        )
        joined = salted_join(
            segments,
            anchor_counts,
            "anchor",
            ["row_key", "start"],
            select_hot_keys_by_size(anchor_counts),
        )
        return ws.save(joined.filter("uses IS NOT NULL").drop("uses"))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_into_segments(
    window: int, crowded: Broadcast, batch: pa.RecordBatch
) -> dict:
    words = Words(batch["text"])
    ngram_size = min(window, max(4, window // 5))
    n_windows = np.maximum(words.counts - window + 1, 0)
    positions = ragged.concat_ranges(words.offsets[:-1], n_windows)
    rows = np.repeat(np.arange(len(batch)), n_windows)
    window_hashes = hash_windows(words.hashes, window)[positions]
    ngram_hashes = hash_windows(words.hashes, ngram_size).view(np.int64)
    anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[positions]
    # A segment ends with the window that starts at its anchor, so no window occurs twice in one segment.
    is_segment_end = ngram_hashes[positions] == anchors

    # Mitigate skew: windows with a hot anchor use their own hash as the anchor, which spreads them across all blocks.
    starts = ragged.run_starts(anchors)
    is_hot = np.searchsorted(crowded.value, anchors[starts], "right") > np.searchsorted(
        crowded.value, anchors[starts]
    )
    has_hot_anchor = np.repeat(is_hot, np.diff(starts, append=len(anchors)))
    anchors = np.where(has_hot_anchor, window_hashes.view(np.int64), anchors)
    is_segment_end |= has_hot_anchor

    starts = ragged.run_starts(
        anchors, rows, np.cumsum(is_segment_end) - is_segment_end
    )
    boundaries = np.append(starts, len(anchors))
    ordinals = ragged.concat_ranges(np.zeros_like(starts), np.diff(boundaries))
    return {
        "row_key": batch["row_key"].take(rows[starts]),
        "start": (positions[starts] - words.offsets[rows[starts]]).astype(np.int32),
        "length": (np.diff(boundaries) + window - 1).astype(np.int32),
        "anchor": anchors[starts],
        "content": ragged.segment_sums(
            mix64(window_hashes + ordinals.astype(np.uint64) * GOLDEN_GAMMA), boundaries
        ).view(np.int64),
    }


def _extract_segment_texts(batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])
    segments = batch["segments"].flatten()
    starts = (
        np.repeat(words.offsets[:-1], batch["segments"].value_lengths())
        + segments.field("start").to_numpy()
    )
    segment_texts = words.quote(
        starts, starts + segments.field("length").to_numpy() - 1
    )
    return {name: segments.field(name) for name in ("anchor", "content", "copies")} | {
        "text": segment_texts
    }


class _ReferenceBlock:
    """A block of segments with a suffix array over the suffixes that are at least one window long.

    The suffixes of segment ``s`` have indices from ``offsets[s]`` to ``offsets[s + 1]`` (exclusive).
    """

    def __init__(self, segments: pa.RecordBatch, window: int):
        words = Words(segments["text"])
        suffix_counts = words.counts - window + 1
        width = words.counts.max() + 1
        self.offsets = ragged.lengths_to_offsets(suffix_counts)
        self._has_copy = np.repeat(segments["copies"].to_numpy() > 1, suffix_counts)

        positions = ragged.concat_ranges(words.offsets[:-1], suffix_counts)
        self._lengths = np.repeat(words.offsets[1:], suffix_counts) - positions
        word_ids = np.concatenate(
            [factorize(words.hashes)[0] + 1, np.zeros(width, np.int32)]
        )
        self._suffixes = sliding_window_view(word_ids, width)[positions]
        self._suffixes *= np.arange(width) < self._lengths[:, None]
        self._order = np.argsort(
            self._suffixes.view(f"S{width * word_ids.itemsize}").ravel()
        )
        self._ranks = np.empty_like(self._order)
        self._ranks[self._order] = np.arange(len(positions))

    def longest_match(self, suffix_ids: np.ndarray) -> np.ndarray:
        """Return the length in words of each suffix's longest prefix that also occurs at another position.

        The longest common prefix (LCP) is always with an adjacent entry in the suffix array.
        """
        match_lengths = np.where(
            self._has_copy[suffix_ids], self._lengths[suffix_ids], 0
        )
        query_suffixes = self._suffixes[suffix_ids]
        for offset in (-1, 1):
            adjacent_ids = self._order[
                np.clip(self._ranks[suffix_ids] + offset, 0, len(self._order) - 1)
            ]
            lcp = (
                (query_suffixes != self._suffixes[adjacent_ids]) | (query_suffixes == 0)
            ).argmax(axis=1)
            match_lengths = np.maximum(
                match_lengths, lcp * (adjacent_ids != suffix_ids)
            )
        return match_lengths


def _factorize_blocks(window: int, batches: Batches) -> Batches:
    """Factorize each segment from left to right, vectorized across all segments in a block."""
    for segments in align_batches_to_groups(batches, "anchor"):
        block = _ReferenceBlock(segments, window)
        rows = np.arange(len(segments))
        cursors = block.offsets[:-1]
        factors = []
        while len(rows):
            match_lengths = block.longest_match(cursors)
            starts = cursors - block.offsets[rows]
            factors.append(
                np.stack([rows, starts, starts + match_lengths])[
                    :, match_lengths >= window
                ]
            )
            cursors = cursors + np.maximum(match_lengths - window + 1, 1)
            is_active = cursors < block.offsets[rows + 1]
            rows = rows[is_active]
            cursors = cursors[is_active]

        factors = np.concatenate(factors, axis=1)
        rows, starts, ends = factors[:, np.argsort(factors[0], kind="stable")]
        row_starts = ragged.run_starts(rows)
        matched_segments = segments.select(["anchor", "content"]).take(rows[row_starts])
        yield matched_segments.append_column(
            "factors", _build_span_lists(starts, ends, np.append(row_starts, len(rows)))
        )


def _build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return ragged.to_arrow(spans, offsets)


def _remove_spans(carry: tuple[str, ...], batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])
    spans = batch["spans"].flatten()
    doc_offsets = np.repeat(
        words.offsets[:-1], batch["spans"].value_lengths().fill_null(0)
    )
    start_counts, end_counts = (
        np.bincount(
            doc_offsets + spans.field(field_name).to_numpy(),
            minlength=len(words.starts) + 1,
        )
        for field_name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    rows = ragged.parent_indices(words.offsets)
    boundaries = np.append(ragged.run_starts(is_removed, rows), len(is_removed))
    is_span = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_span]
    ends = boundaries[1:][is_span]
    rows = rows[starts]
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))

    # Remove each span together with its trailing whitespace.
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.byte_offsets[rows + 1]
    )
    splits = np.concatenate(
        [
            [0],
            np.stack([words.starts[starts], byte_ends], axis=1).ravel(),
            [len(words.data)],
        ]
    )
    kept_bytes = words.data[
        np.repeat(np.arange(len(splits) - 1) % 2 == 0, np.diff(splits))
    ]
    kept_offsets = (
        words.byte_offsets
        - ragged.lengths_to_offsets(byte_ends - words.starts[starts])[span_offsets]
    )
    kept_texts = ragged.to_binary(kept_bytes, kept_offsets, pa.string())
    return {name: batch[name] for name in carry} | {
        "n_words": words.counts,
        "n_removed": ragged.segment_sums(ends - starts, span_offsets),
        "spans": _build_span_lists(
            starts - words.offsets[rows], ends - words.offsets[rows], span_offsets
        ),
        "kept_text": pc.if_else(batch["text"].is_valid(), kept_texts, None),
    }
