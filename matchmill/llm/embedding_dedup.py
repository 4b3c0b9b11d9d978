"""Near-duplicate embedding detection using random-projection LSH and a multi-pass sorted-neighbourhood search.

Each pass sorts the vectors by a signature made of the sign bits of their random projections. Similar vectors tend to
share a long signature prefix, so each vector is compared only with a sliding window of the vectors that follow it.
A window covers a smaller radius in dense regions, so each pass also measures its coverage around each vector. Vectors
below the target recall get additional passes, or are compared exactly if that is cheaper. Verified pairs are merged
into clusters. Because a dense cluster can overflow any window, the links in each cluster are then counted exactly.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    percentile,
    sqrt,
    when,
    zeroifnull,
)

from matchmill.llm import clusters, ragged
from matchmill.llm.batches import Batches, map_batches, map_groups
from matchmill.llm.workspace import (
    Workspace,
    repartition_by_key,
    with_exclusive_prefix_sum,
    workspace,
)

_SIGNATURE_BITS = 63
_WINDOWS_PER_BLOCK = 8
# Passes and tiles are batched into rounds that shuffle up to this many vectors.
_VECTORS_PER_ROUND = 20_000_000
_DEPTH_AGGREGATES = {
    "depth": "sum(bits)",
    "depth_squared": "sum(bits * bits)",
    "ties": "count_if(differing = 0)",
}


def dedup_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    window: int = 256,
    vectors_per_chunk: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether the two ids are equal). Pairs below the threshold
    are never linked. The number of passes scales with table size and local density, so a pair exactly at the threshold
    is found with probability ``recall`` in any region of the vector space.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, have no links. Vectors of
    different dimensions are never linked. Duplicate rows are linked to each other. A row with a null id is linked
    normally, but never supplies a component id and is not kept. Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    with workspace(vectors.sparkSession) as ws:
        typed = vectors.select(
            col("vec_id").cast("long"), col("embedding").cast("array<double>")
        )
        rows = ws.save(
            map_batches(
                typed,
                _add_digests,
                "vec_id bigint, digest string, vector array<double>",
            )
        )
        items = ws.save(clusters.deduplicate_by_digest(rows, "vec_id", "vector"))

        partial_clusters, dense_items = _run_lsh_search(
            ws, items, threshold, recall, window, vectors_per_chunk, seed
        )
        assignments = clusters.resolve_clusters(ws, partial_clusters)
        if not dense_items.isEmpty():
            assignments = _merge_clusters_exact(
                ws, dense_items, assignments, threshold, vectors_per_chunk
            )

        link_counts = _count_links(
            ws, assignments.join(items, "item"), threshold, vectors_per_chunk
        )
        labelled = clusters.assign_component_ids(ws, rows, "vec_id", items, link_counts)
        is_canonical = coalesce(col("vec_id") == col("component_id"), lit(False))
        return ws.keep(
            labelled.select(
                "vec_id", "n_links", "component_id", is_canonical.alias("kept")
            )
        )


def estimate_required_passes(
    num_vectors: int, threshold: float, recall: float, window: int
) -> int:
    """Estimate the number of passes needed for uniformly distributed vectors. Every vector gets at least this many.

    A pair falls within one window if its common signature prefix is shared by at most ``window`` vectors.
    """
    prefix_bits = max(1.0, math.log2(max(num_vectors, 1) / window))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return (
        math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        if collision_prob < 1
        else 1
    )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct non-zero vector length."""
    values, offsets = ragged.from_arrow(vectors)
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[offsets[rows, None] + np.arange(length)]


def _add_digests(batches: Batches) -> Batches:
    """Rescale and hash each valid vector. Scaling by a power of two is exact and prevents overflow when squaring."""
    for batch in batches:
        values, offsets = ragged.from_arrow(batch["embedding"])
        scaled = np.zeros(len(values))
        digests = np.full(len(batch), None)
        for rows, matrix in _group_by_dimension(batch["embedding"]):
            max_abs = np.abs(matrix).max(axis=1)
            is_valid = np.isfinite(max_abs) & (max_abs > 0)
            rows, matrix = rows[is_valid], np.ldexp(
                matrix[is_valid], -np.frexp(max_abs[is_valid])[1][:, None]
            )
            scaled[offsets[rows, None] + np.arange(matrix.shape[1])] = matrix
            digests[rows] = [xxhash.xxh3_128_hexdigest(vector) for vector in matrix]
        columns = [
            batch["vec_id"],
            pa.array(digests, pa.string()),
            ragged.to_arrow(scaled, offsets),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "digest", "vector"])


def _compute_signatures(passes: range, seed: int, batches: Batches) -> Batches:
    bit_weights = 1 << np.arange(_SIGNATURE_BITS)[::-1]
    for batch in batches:
        for rows, matrix in _group_by_dimension(batch["vector"]):
            items = batch["item"].take(rows)
            for pass_id in passes:
                planes = np.random.default_rng([seed, pass_id]).standard_normal(
                    (matrix.shape[1], _SIGNATURE_BITS)
                )
                columns = [
                    np.full(len(rows), pass_id),
                    np.full(len(rows), matrix.shape[1]),
                ]
                columns += [(matrix @ planes > 0) @ bit_weights, items]
                yield pa.RecordBatch.from_arrays(
                    columns, ["pass", "length", "signature", "item"]
                )


def _run_lsh_search(
    ws: Workspace,
    items: DataFrame,
    threshold: float,
    recall: float,
    window: int,
    chunk_size: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the partial clusters from all passes, and the items in dense regions that are cheaper to compare exactly.

    A pair meets the recall target once either of its items has had enough passes, so later passes process only the
    items that still need more.
    """
    num_items = items.count()
    passes = range(estimate_required_passes(num_items, threshold, recall, window))
    cluster_dfs, depth_dfs = [], []
    while True:
        round_size = max(1, _VECTORS_PER_ROUND // max(num_items, 1))
        for start in range(0, len(passes), round_size):
            cluster_df, depth_df = _run_passes(
                ws, items, passes[start : start + round_size], threshold, window, seed
            )
            cluster_dfs.append(cluster_df)
            depth_dfs.append(depth_df)
        sums = (F.sum(name).alias(name) for name in _DEPTH_AGGREGATES)
        totals = reduce(DataFrame.union, depth_dfs).groupBy("item").agg(*sums)
        pending = totals.withColumn(
            "missing", _estimate_remaining_passes(passes.stop, threshold, recall)
        ).filter("missing > 0")
        items = ws.save(items.select("item", "copies", "vector").join(pending, "item"))
        num_items = items.count()
        depth_dfs = [items.select("item", *_DEPTH_AGGREGATES)]

        # Each pass shuffles every remaining item once, while exact comparison shuffles each item once per chunk.
        num_chunks = num_items / chunk_size
        eligible = items.filter(col("missing") < num_chunks)
        num_eligible, extra_passes = eligible.agg(
            count("*"), ceil(percentile(ceil("missing"), 0.99))
        ).first()
        # At most double the pass count per iteration, so items that need only a few more passes can finish early.
        extra_passes = min(extra_passes or 0, passes.stop)
        if num_eligible * num_chunks <= num_items * extra_passes:
            return reduce(DataFrame.union, cluster_dfs), items.select(
                "item", "copies", "vector"
            )
        passes = range(passes.stop, passes.stop + extra_passes)


def _estimate_remaining_passes(
    completed_passes: int, threshold: float, recall: float
) -> Column:
    """Estimate how many more passes each item needs, based on its measured prefix depths.

    Uses the mean depth plus one standard deviation. An item in a dense region has a low depth when a hyperplane only
    just separates it from that region. Its neighbours then tend to be on the other side, so such passes overestimate
    recall.
    """
    mean = col("depth") / completed_passes
    depth = mean + sqrt(
        greatest(col("depth_squared") / completed_passes - mean * mean, lit(0.0))
    )
    collision_prob = F.pow(lit(1 - math.acos(threshold) / math.pi), depth)
    required_passes = when(col("ties") > 0, math.inf).when(collision_prob >= 1, 1)
    return (
        required_passes.otherwise(math.log(1 - recall) / log1p(-collision_prob))
        - completed_passes
    )


def _measure_prefix_depths(ranked: DataFrame, window: int) -> DataFrame:
    """Aggregate each item's *prefix depth*: the shared prefix length that guarantees another item is in its window.

    ``ties`` counts the passes in which an entire window has the item's exact signature, so no depth is sufficient.
    """
    block_size = _WINDOWS_PER_BLOCK * window
    block = expr(
        f"explode(sequence((rank - {window}) div {block_size}, (rank + {window}) div {block_size}))"
    )
    window_spec = Window.partitionBy("block", "pass", "length").orderBy("rank")
    diffs = (
        col("signature").bitwiseXOR(shift("signature", window).over(window_spec))
        for shift in (lag, lead)
    )
    return (
        ranked.withColumn("block", block)
        .withColumn("differing", least(*diffs))
        .filter(f"block = rank div {block_size}")
        .withColumn(
            "bits", zeroifnull(_SIGNATURE_BITS + 1 - F.length(F.bin("differing")))
        )
        .groupBy("item")
        .agg(
            *(expr(agg_sql).alias(name) for name, agg_sql in _DEPTH_AGGREGATES.items())
        )
    )


def _run_passes(
    ws: Workspace,
    items: DataFrame,
    passes: range,
    threshold: float,
    window: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Run the given passes and return their partial clusters and prefix depths.

    The sorted rows are partitioned into equal-sized blocks that overlap by one window.
    """
    vectors = items.select("item", "copies", "vector")
    schema = "pass bigint, length bigint, signature bigint, item bigint"
    signatures = map_batches(
        vectors, partial(_compute_signatures, passes, seed), schema
    )
    block_size = _WINDOWS_PER_BLOCK * window
    with workspace(items.sparkSession) as round_ws:
        ranked = with_exclusive_prefix_sum(
            round_ws, signatures, signatures.columns, lit(1), "rank"
        )
        blocks = (
            vectors.join(
                ranked.groupBy("item").agg(collect_list("rank").alias("ranks")), "item"
            )
            .withColumn("rank", explode("ranks"))
            .withColumn(
                "block",
                expr(
                    f"explode(sequence((rank - {window}) div {block_size}, rank div {block_size}))"
                ),
            )
        )
        compare = partial(_compare_neighbours, threshold, window)
        cluster_df = ws.save(
            map_groups(
                blocks.drop("ranks"), "block", compare, clusters.PARTIAL_CLUSTERS_SCHEMA
            )
        )
        return cluster_df, ws.save(_measure_prefix_depths(ranked, window))


def _dot_product_sql(left: str, right: str) -> str:
    """Build a SQL expression for the dot product. It evaluates to null if the vector lengths differ."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, product) -> total + product)"


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _compare_neighbours(threshold: float, window: int, block: pa.RecordBatch) -> dict:
    block = block.sort_by("rank")
    pairs = []
    for rows, matrix in _group_by_dimension(block["vector"]):
        for start in range(0, len(rows), window):
            similarities = _cosine_similarities(
                matrix[start : start + window], matrix[start : start + 2 * window]
            )
            left, right = np.nonzero(similarities >= threshold)
            in_window = (left < right) & (right - left <= window)
            pairs.append(
                [rows[start + left[in_window]], rows[start + right[in_window]]]
            )
    return clusters.build_partial_clusters(block, *np.concatenate(pairs, axis=1))


def _merge_clusters_exact(
    ws: Workspace,
    dense_items: DataFrame,
    assignments: DataFrame,
    threshold: float,
    chunk_size: int,
) -> DataFrame:
    """Find all links among ``dense_items`` and merge them into the existing cluster ``assignments``.

    Items are sorted by cluster and split into chunks. Each pair of chunks is compared as a tile, unless both already
    belong to the same cluster or the triangle inequality rules out a link between them.
    """
    members = dense_items.join(assignments, "item", "left").selectExpr(
        "item",
        "copies",
        "vector",
        "size(vector) AS length",
        "coalesce(cluster, item) AS cluster",
    )
    ranked = with_exclusive_prefix_sum(
        ws, members, ["length", "cluster", "item"], lit(1), "rank"
    )
    members = ws.save(
        ranked.withColumn("chunk", expr(f"rank div {chunk_size} + length"))
    )
    schema = "chunk bigint, cluster bigint, pivot array<double>, radius double"
    bounds = ws.save(
        map_groups(members, "chunk", _compute_chunk_bounds, schema).hint("rebalance")
    )
    max_angle = f"least(low.radius + high.radius + {math.acos(threshold)}D, pi())"
    join_condition = f"""low.chunk <= high.chunk AND (low.cluster = high.cluster) IS NOT TRUE
                   AND {_dot_product_sql("low.pivot", "high.pivot")} >= cos({max_angle}) - 1e-6"""
    chunk_pairs = bounds.alias("low").join(bounds.alias("high"), expr(join_condition))
    tile_sides = ws.save(
        chunk_pairs.selectExpr("low.chunk AS low", "high.chunk AS high")
        .withColumn("chunk", explode(array_distinct(array("low", "high"))))
        .selectExpr(
            "chunk",
            "shiftleft(low, 32) + high AS tile",
            "tinyint(signum(2 * chunk - low - high)) AS side",
        )
    )

    cluster_dfs = [assignments.selectExpr("item", "cluster AS root", "partners")]
    num_rounds = math.ceil(tile_sides.count() * chunk_size / _VECTORS_PER_ROUND)
    for round_id in range(num_rounds):
        chunks = repartition_by_key(
            members.select("chunk", "item", "copies", "vector"), "chunk"
        )
        tiles = chunks.join(
            tile_sides.filter(f"pmod(xxhash64(tile), {num_rounds}) = {round_id}"),
            "chunk",
        )
        cluster_dfs.append(
            ws.save(
                map_groups(
                    tiles,
                    "tile",
                    partial(_compare_chunks, threshold),
                    clusters.PARTIAL_CLUSTERS_SCHEMA,
                )
            )
        )
    return (
        clusters.resolve_clusters(ws, reduce(DataFrame.union, cluster_dfs))
        if num_rounds
        else assignments
    )


def _compute_chunk_bounds(chunk: pa.RecordBatch) -> dict:
    """Compute a chunk's bounding cone as a unit vector ``pivot`` and an angular ``radius``.

    ``cluster`` is null unless all items in the chunk belong to the same cluster.
    """
    matrix = chunk["vector"].flatten().to_numpy().reshape(len(chunk), -1)
    cluster_ids = chunk["cluster"].unique()
    return {
        "chunk": chunk["chunk"][:1],
        "cluster": (
            cluster_ids if len(cluster_ids) == 1 else pa.nulls(1, cluster_ids.type)
        ),
        "pivot": [matrix[0] / np.linalg.norm(matrix[0])],
        "radius": [
            np.arccos(np.clip(_cosine_similarities(matrix[:1], matrix).min(), -1, 1))
        ],
    }


def _count_links(
    ws: Workspace, members: DataFrame, threshold: float, chunk_size: int
) -> DataFrame:
    """Return each ``item`` with its ``cluster`` and its exact link count (``partners``) within that cluster.

    The *core* of a cluster is the set of items within half the threshold angle of its centroid. By the triangle
    inequality all core pairs are linked, so they are counted without comparison. Only pairs involving a non-core
    (*rim*) item are compared, in tiles of bounded size.
    """
    members = ws.save(members.select("item", "cluster", "copies", "vector"))
    centroid = vector_to_array(Summarizer.mean(array_to_vector(col("vector"))))
    with_centroid = clusters.with_group_totals(
        ws, members, "cluster", centroid.alias("centre")
    )

    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    in_core = f"{_dot_product_sql('vector', 'centre')} > {min_cosine}D * sqrt({_dot_product_sql('vector', 'vector')} * {_dot_product_sql('centre', 'centre')})"
    members = ws.save(with_centroid.withColumn("in_core", expr(in_core)).drop("centre"))
    size_aggs = (
        expr("sum(IF(in_core, copies, 0)) AS core_rows"),
        expr(f"ceil(count_if(in_core) / {chunk_size}) AS core_chunks"),
        expr(f"ceil(count_if(NOT in_core) / {chunk_size}) AS rim_chunks"),
    )
    members = clusters.with_group_totals(ws, members, "cluster", *size_aggs)

    tiles = clusters.deal_into_tiles(members.drop("core_rows"), "cluster")
    rim_links = map_groups(
        tiles,
        "tile",
        partial(_compare_chunks, threshold),
        clusters.PARTIAL_CLUSTERS_SCHEMA,
    )
    core_links = members.selectExpr(
        "item", "cluster", "IF(in_core, core_rows - copies, 0) AS partners"
    )
    return (
        core_links.unionByName(rim_links.drop("root"), allowMissingColumns=True)
        .groupBy("item")
        .agg(F.max("cluster").alias("cluster"), F.sum("partners").alias("partners"))
    )


def _compare_chunks(threshold: float, tile: pa.RecordBatch) -> dict:
    matrix = tile["vector"].flatten().to_numpy().reshape(len(tile), -1)
    side = tile["side"].to_numpy()
    left_rows = np.flatnonzero(side <= 0)
    right_rows = np.flatnonzero(side >= 0)
    left, right = np.nonzero(
        _cosine_similarities(matrix[left_rows], matrix[right_rows]) >= threshold
    )
    left, right = left_rows[left], right_rows[right]
    is_unique_pair = (side[left] != 0) | (left < right)
    return clusters.build_partial_clusters(
        tile, left[is_unique_pair], right[is_unique_pair]
    )
