"""Exact Jaccard similarity self-join on word n-gram sets, using prefix filtering and prefix trees.

1. Sort n-grams in a global order that puts those made of rare words first.
2. Deduplicate identical sets and apply a prefix filter. Similar sets must overlap substantially within a short prefix,
   so only prefixes are shuffled, and sets with too few shared n-grams are pruned. Each remaining posting list is
   assigned to the bucket of its first member. Near-duplicates share most of their prefixes, so they need few buckets.
3. In large buckets, group the sets close to a common centre into a clique, whose pairs match without being compared.
4. Split large buckets into tiles and index each tile in a prefix tree. All probe sets traverse the tree together:
   overlaps along a shared path are counted once, and a subtree is pruned when the remaining lengths show that none
   of its sets can reach the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    log2,
    struct,
    zeroifnull,
)

from matchmill.llm import clusters, ragged
from matchmill.llm.batches import (
    Batches,
    annotate,
    map_batches,
    map_groups,
    slice_by_text_size,
)
from matchmill.llm.columns import row_key
from matchmill.llm.set_cliques import find_cliques
from matchmill.llm.words import Words, hash_windows
from matchmill.llm.workspace import Workspace, workspace
from matchmill.operators.skew import select_hot_keys_by_size, salted_join

_WORD_HASH_BUCKETS = 1 << 18
_HASH_BITS = 54
_MAX_LOG_FREQUENCY = (1 << (63 - _HASH_BITS)) - 1
# When sizing tiles, this many n-grams count as one additional set.
_NGRAMS_PER_SET = 512


def jaccard_join(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, sets_per_chunk: int = 1024
) -> DataFrame:
    """Match (``doc_id``, ``text``) rows whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the connected component), ``n_links`` (the number of direct matches) and
    ``row_key`` (the join key back to the input). Sets are compared using 54-bit n-gram hashes.

    A text shorter than ``n`` words is a single n-gram. A null text or one without words has an empty set and no
    matches. The threshold is inclusive. Duplicate rows match each other, and rows that share only an id are compared
    by their own texts. Rows with a null id match normally but never supply the component id. Empty input returns no
    rows.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(row_key(), "text")
    shingler = _Shingler(
        n,
        ratio,
        docs.sparkSession.sparkContext.broadcast(_compute_word_log_frequencies(texts)),
    )

    with workspace(docs.sparkSession) as work:
        rows, items, members = _assign_buckets(work, texts, shingler)
        sets = _build_candidate_sets(work, texts, members, shingler)
        cliques = find_cliques(
            work, sets.filter(col("crowd_size") > sets_per_chunk), ratio
        )
        tiles = _build_tiles(work, sets, members, cliques, sets_per_chunk)
        tile_clusters = map_groups(
            tiles, "tile", partial(_join_tile, ratio), clusters.PARTIAL_CLUSTERS_SCHEMA
        )
        partial_clusters = work.save(
            tile_clusters.unionByName(cliques.withColumnRenamed("clique", "root"))
        )
        labelled = clusters.assign_component_ids(
            work,
            rows,
            "doc_id",
            items,
            clusters.resolve_clusters(work, partial_clusters),
        )
        return work.keep(
            labelled.select(
                "doc_id", "n_shingles", "component_id", "n_links", "row_key"
            )
        )


def _split_lowercase_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts))


def _hash_words_to_buckets(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(_WORD_HASH_BUCKETS)).astype(np.int64)


def _count_words(batches: Batches) -> Batches:
    counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
    for batch in slice_by_text_size(batches):
        counts += np.bincount(
            _hash_words_to_buckets(_split_lowercase_words(batch["text"])),
            minlength=_WORD_HASH_BUCKETS,
        )
    buckets = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"cell": buckets, "count": counts[buckets]})


def _compute_word_log_frequencies(texts: DataFrame) -> np.ndarray:
    """Return a fixed-size array with the log2 of the corpus-wide word count of each hash bucket."""
    partial_counts = map_batches(
        texts.select("text"), _count_words, "cell bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(log2(F.sum("count")).cast("byte").alias("level"))
        .toArrow()
    )
    log_frequencies = np.zeros(_WORD_HASH_BUCKETS, np.uint8)
    log_frequencies[totals["cell"].to_numpy()] = totals["level"].to_numpy()
    return log_frequencies


def _max_missing_ngrams(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Return how many of a set's n-grams a match may lack. The k-th shared one is within the first max_missing + k."""
    return sizes * (ratio.denominator - ratio.numerator) // ratio.denominator


def _prefix_margin(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Return the margin k, where a set's prefix is its first max_missing + k n-grams."""
    return np.minimum(
        1 + _max_missing_ngrams(sizes, ratio) // 2,
        sizes - _max_missing_ngrams(sizes, ratio),
    )


@dataclass(frozen=True)
class _Shingler:
    """Encodes texts as sets of integer n-gram ids that sort in the global order: by word frequency, then by hash."""

    n: int
    ratio: Fraction
    word_levels: Broadcast

    def _sorted_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = _split_lowercase_words(texts)
        cumulative_log_freqs = ragged.lengths_to_offsets(
            self.word_levels.value[_hash_words_to_buckets(words)]
        )
        log_freqs = np.minimum(
            cumulative_log_freqs[self.n :] - cumulative_log_freqs[: -self.n],
            _MAX_LOG_FREQUENCY,
        )
        unused_bits = np.uint64(64 - _HASH_BITS)
        ngrams = (log_freqs << _HASH_BITS) | (
            hash_windows(words.hashes, self.n) >> unused_bits
        ).view(np.int64)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start > self.n:
                sorted_ngrams = np.sort(ngrams[start : end - self.n + 1])
                yield sorted_ngrams[ragged.run_starts(sorted_ngrams)]
            elif end - start == self.n:
                yield ngrams[start : start + 1]
            else:
                yield (
                    hash_windows(words.hashes[start:end], max(end - start, 1))
                    >> unused_bits
                ).view(np.int64)

    def summaries(self, texts: pa.Array) -> dict:
        sets = list(self._sorted_sets(texts))
        sizes = np.array([len(ngrams) for ngrams in sets])
        max_missing = _max_missing_ngrams(sizes, self.ratio)
        prefix_lengths = max_missing + _prefix_margin(sizes, self.ratio)
        digests = [
            xxhash.xxh3_128_hexdigest(ngrams) if len(ngrams) else None
            for ngrams in sets
        ]
        prefixes = np.concatenate(
            [ngrams[:length] for ngrams, length in zip(sets, prefix_lengths)]
        )
        return {
            "n_shingles": sizes,
            "spare": max_missing,
            "must_share": _prefix_margin(sizes - max_missing, self.ratio),
            "digest": pa.array(digests, pa.string()),
            "prefix": ragged.to_arrow(
                prefixes, ragged.lengths_to_offsets(prefix_lengths)
            ),
        }

    def whole_sets(self, texts: pa.Array) -> dict:
        sets = list(self._sorted_sets(texts))
        return {
            "ngrams": ragged.to_arrow(
                np.concatenate(sets),
                ragged.lengths_to_offsets([len(ngrams) for ngrams in sets]),
            )
        }


def _find_shared_postings(work: Workspace, items: DataFrame) -> DataFrame:
    """Return the postings of each ``ngram`` found in multiple prefixes, with its smallest ``item`` as ``bucket``."""
    postings = items.select("item", explode("prefix").alias("ngram"))
    shared = work.save(
        postings.groupBy("ngram")
        .agg(F.min("item").alias("bucket"), count("*").alias("sets"))
        .filter("sets > 1")
    )
    bucketed = salted_join(
        postings,
        shared.drop("sets"),
        "ngram",
        ["item"],
        select_hot_keys_by_size(shared.drop("bucket")),
    )
    return bucketed.filter("bucket IS NOT NULL")


def _build_bucket_memberships(work: Workspace, items: DataFrame) -> DataFrame:
    """Return one row per candidate item and ``bucket``, with the n-grams that map to that bucket as ``keys``."""
    shared_counts = _find_shared_postings(work, items).groupBy("item").count()
    candidates = items.join(shared_counts, "item").filter("count >= must_share")
    candidates = work.save(
        candidates.withColumn("prefix", expr("slice(prefix, 1, spare + 1)"))
    )
    members = (
        _find_shared_postings(work, candidates)
        .groupBy("item", "bucket")
        .agg(collect_list("ngram").alias("keys"))
    )
    return members.join(
        candidates.select("item", "row_key", "copies", "n_shingles"), "item"
    )


def _assign_buckets(
    work: Workspace, texts: DataFrame, shingler: _Shingler
) -> tuple[DataFrame, ...]:
    """Return the rows with their digests, the distinct sets (items) and their bucket memberships, without prefixes."""
    schema = "n_shingles bigint, spare bigint, must_share bigint, digest string, prefix array<bigint>"
    payload_columns = "row_key", "n_shingles", "spare", "must_share", "prefix"
    with workspace(texts.sparkSession) as scratch:
        rows = scratch.save(
            annotate(texts, "text", shingler.summaries, schema, ["row_key"])
        )
        rows = rows.withColumn("doc_id", col("row_key.doc_id"))
        items = scratch.save(
            clusters.deduplicate_by_digest(rows, "doc_id", *payload_columns)
        )
        return tuple(
            work.save(df.drop("prefix"))
            for df in (rows, items, _build_bucket_memberships(scratch, items))
        )


def _build_candidate_sets(
    work: Workspace, texts: DataFrame, members: DataFrame, shingler: _Shingler
) -> DataFrame:
    """Return the full ``ngrams`` set of each candidate item, with its largest bucket as ``crowd``."""
    with_sizes = clusters.with_group_totals(
        work, members, "bucket", count("*").alias("crowd_size")
    )
    largest_bucket = F.max(struct("crowd_size", col("bucket").alias("crowd"))).alias(
        "largest"
    )
    candidates = (
        with_sizes.groupBy("row_key", "item", "copies")
        .agg(largest_bucket)
        .select("row_key", "item", "copies", "largest.*")
    )
    candidate_texts = texts.dropDuplicates(["row_key"]).join(candidates, "row_key")
    return work.save(
        annotate(
            candidate_texts,
            "text",
            shingler.whole_sets,
            "ngrams array<bigint>",
            candidates.columns[1:],
        )
    )


def _compute_bucket_stats(members: DataFrame, sets_per_chunk: int) -> DataFrame:
    """Return each ``bucket``'s ``size``, chunk counts and ``core`` (the clique with over half its weight, if any)."""
    weight = F.sum(1 + col("n_shingles") / _NGRAMS_PER_SET).alias("weight")
    clique_stats = members.groupBy("bucket", "clique").agg(
        weight, count("*").alias("size")
    )
    top_clique = expr(
        "max(IF(clique IS NULL, NULL, struct(weight, size, clique))) AS core"
    )
    buckets = clique_stats.groupBy("bucket").agg(
        F.sum("weight").alias("weight"), F.sum("size").alias("size"), top_clique
    )
    buckets = buckets.withColumn(
        "core", expr("IF(2 * core.weight > weight, core, NULL)")
    )

    def count_chunks(weight: Column, size: Column) -> Column:
        return least(ceil(weight / sets_per_chunk), size)

    core_weight = zeroifnull("core.weight")
    core_size = zeroifnull("core.size")
    return buckets.select(
        "bucket",
        "size",
        col("core.clique").alias("core"),
        count_chunks(core_weight, core_size).alias("core_chunks"),
        count_chunks(col("weight") - core_weight, col("size") - core_size).alias(
            "rim_chunks"
        ),
    )


def _build_tiles(
    work: Workspace,
    sets: DataFrame,
    members: DataFrame,
    cliques: DataFrame,
    sets_per_chunk: int,
) -> DataFrame:
    """Partition the sets still to be compared into bounded-size tiles. Sets in no clique become singleton cliques."""
    members = members.drop("row_key", "copies").join(
        cliques.select("item", "clique"), "item", "left"
    )
    bucket_stats = work.save(_compute_bucket_stats(members, sets_per_chunk))
    in_core = expr("coalesce(clique = core, false) AS in_core")
    item_buckets = (
        salted_join(
            members,
            bucket_stats,
            "bucket",
            ["item"],
            select_hot_keys_by_size(bucket_stats.select("bucket", "size")),
        )
        .filter("rim_chunks > 0")
        .groupBy("item", "clique")
        .agg(
            collect_list(
                struct("bucket", "keys", in_core, "core_chunks", "rim_chunks")
            ).alias("buckets")
        )
        .withColumn("clique", coalesce("clique", "item"))
    )
    bucketed_sets = sets.join(item_buckets, "item").select(
        "item", "copies", "clique", "ngrams", inline("buckets")
    )
    return clusters.deal_into_tiles(bucketed_sets, "bucket")


def _join_tile(ratio: Fraction, tile: pa.RecordBatch) -> dict:
    ngrams, offsets = ragged.from_arrow(tile["ngrams"])
    side = tile["side"].to_numpy()
    probe_rows = np.flatnonzero(side <= 0)
    build_rows = np.flatnonzero(side >= 0)
    left, right = [probe_rows[:0]], [probe_rows[:0]]
    if len(probe_rows) and len(build_rows):
        sets = _RankedSets(ngrams, offsets, keys=tile["keys"].flatten().to_numpy())
        for row, matches in _PrefixTree(sets, build_rows).similar_to(probe_rows, ratio):
            left.append(matches)
            right.append(np.full(len(matches), row))
    left = np.concatenate(left)
    right = np.concatenate(right)
    clique = tile["clique"].to_numpy()
    is_cross_clique = clique[left] != clique[right]
    return clusters.build_partial_clusters(
        tile, left[is_cross_clique], right[is_cross_clique]
    )


class _RankedSets:
    """The sets of a tile, with each n-gram replaced by its rank among the tile's n-grams."""

    def __init__(self, ngrams: np.ndarray, offsets: np.ndarray, keys: np.ndarray):
        vocabulary, ranks, counts = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        rows = ragged.parent_indices(offsets)
        self.paths = np.split(ranks, offsets[1:-1])
        self.sizes = np.diff(offsets)
        self.is_key = np.zeros(len(vocabulary), bool)
        self.is_key[np.searchsorted(vocabulary, keys)] = True

        # N-grams unique to one set add no overlap, so they share row 0 of the membership matrix, which stays False.
        self._lines = np.cumsum(counts > 1) * (counts > 1)
        self._holders = np.zeros((self._lines.max() + 1, len(self.sizes)), bool)
        self._holders[self._lines[ranks], rows] = True
        self._holders[0] = False
        self._stride = len(vocabulary)
        self._ends = offsets[1:]
        self._entries = rows * self._stride + ranks

    def hold(self, rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the boolean membership matrix for the given n-grams (axis 0) and sets (axis 1)."""
        return self._holders[self._lines[ranks]].take(rows, axis=1)

    def remaining(self, rows: np.ndarray, rank: int) -> np.ndarray:
        """Count the n-grams that come after ``rank`` in each of the given sets."""
        return self._ends[rows] - np.searchsorted(
            self._entries, rows * self._stride + rank, side="right"
        )


class _PrefixTree:
    """A path-compressed trie of sorted sets. Each node is a range of the lexicographically sorted leaves."""

    def __init__(self, sets: _RankedSets, rows: np.ndarray):
        self._sets = sets
        self._leaves = np.array(
            sorted(rows, key=lambda row: sets.paths[row].astype(">u4").tobytes())
        )
        paths = [sets.paths[row] for row in self._leaves]
        self._fork_depths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64
        )

    def similar_to(
        self, probes: np.ndarray, ratio: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets together with the probes that match them.

        A pair is emitted only if its first shared n-gram is a key of this bucket and, when both sets are indexed, only
        at the later leaf. This ensures that each pair is found exactly once across the whole join.
        """
        sets = self._sets
        numerator = ratio.numerator
        denominator = ratio.denominator
        leaf_positions = np.full(len(sets.sizes), -1)
        leaf_positions[self._leaves] = np.arange(len(self._leaves))
        stack = [(0, len(self._leaves), 0, probes, np.zeros(len(probes), np.int64))]
        while stack:
            start, end, depth, candidates, overlap = stack.pop()
            precedes_last_leaf = leaf_positions[candidates] < end - 1
            candidates, overlap = (
                candidates[precedes_last_leaf],
                overlap[precedes_last_leaf],
            )
            if not len(candidates):
                continue
            path = sets.paths[self._leaves[start]]
            sizes = sets.sizes[self._leaves[start:end]]
            fork_depths = self._fork_depths[start : end - 1]
            node_depth = int(fork_depths.min(initial=len(path)))

            owned_by_bucket = True
            if len(edge := path[depth:node_depth]):
                membership = sets.hold(candidates, edge)
                edge_overlap = membership.sum(axis=0)
                owned_by_bucket = (
                    (overlap > 0)
                    | (edge_overlap == 0)
                    | sets.is_key[edge[membership.argmax(axis=0)]]
                )
                overlap = overlap + edge_overlap
            remaining = (
                sets.remaining(candidates, path[node_depth - 1])
                if node_depth
                else sets.sizes[candidates]
            )
            max_overlap = overlap + np.minimum(remaining, sizes.max() - node_depth)
            min_union = sets.sizes[candidates] + np.maximum(
                node_depth - overlap, sizes.min() - max_overlap
            )
            can_match = owned_by_bucket & (
                denominator * max_overlap >= numerator * min_union
            )
            candidates, overlap = candidates[can_match], overlap[can_match]

            if end - start == 1:
                yield self._leaves[start], candidates
            elif len(candidates):
                boundaries = [
                    start,
                    *(start + 1 + np.flatnonzero(fork_depths == node_depth)),
                    end,
                ]
                stack += [
                    (*child, node_depth, candidates, overlap)
                    for child in pairwise(boundaries)
                ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length
