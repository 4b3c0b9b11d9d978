"""Build clusters from similar pairs without materializing all pairs in a cluster.

Rows with the same ``digest`` are deduplicated into one *item*. Candidate items are compared in *tiles* of
bounded size. Each tile emits one *partial cluster* row per matched item, holding the ``root`` of its connected
component within the tile and ``partners``, the number of rows it matches in that tile.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    signum,
    struct,
    xxhash64,
    zeroifnull,
)

from matchmill.llm.batches import Batches, map_batches
from matchmill.llm.workspace import Workspace
from matchmill.operators.graph import connected_components
from matchmill.operators.skew import select_hot_keys_by_size, salted_join

PARTIAL_CLUSTERS_SCHEMA = "item bigint, root bigint, partners bigint"
EDGES_PER_TASK = 2_000_000


def deduplicate_by_digest(df: DataFrame, id_col: str, *payload: str) -> DataFrame:
    """Return one ``item`` per non-null ``digest``, with its ``copies`` count, ``first_id`` and one row's payload.

    Item ids are not stable until the result is materialized.
    """
    return (
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min(id_col).alias("first_id"),
            first(struct(*payload)).alias("one"),
        )
        .select(
            monotonically_increasing_id().alias("item"),
            "digest",
            "copies",
            "first_id",
            "one.*",
        )
    )


def with_group_totals(
    work: Workspace, members: DataFrame, group: str, *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each materialized ``item``. Unlike a window, this can split a group across tasks."""
    agg_df = work.save(
        members.groupBy(group).agg(count("*").alias("_size"), *agg_exprs)
    )
    return salted_join(
        members,
        agg_df.drop("_size"),
        group,
        ["item"],
        select_hot_keys_by_size(agg_df.select(group, "_size")),
    )


def deal_into_tiles(members: DataFrame, group: str) -> DataFrame:
    """Replicate each ``item`` into one ``tile`` per chunk of its group that it must be compared with.

    Items flagged ``in_core`` are already known to be connected. They are hashed into ``core_chunks`` chunks, which are
    compared only with the ``rim_chunks`` chunks of non-core items. A tile pairs two chunks. ``side`` is -1 for one
    chunk's items and 1 for the other's, or 0 when a chunk is compared with itself.
    """
    own_chunk = "IF(in_core, rim_chunks + pmod(xxhash64(item), core_chunks), pmod(xxhash64(item), rim_chunks)) AS _own"
    other_chunk = (
        "explode(sequence(0, rim_chunks + IF(in_core, 0, core_chunks) - 1)) AS _other"
    )
    exploded_df = members.filter("rim_chunks > 0").selectExpr(
        "*", own_chunk, other_chunk
    )
    tile = xxhash64(
        group,
        least("_own", "_other").cast("long"),
        greatest("_own", "_other").cast("long"),
    )
    side = signum(col("_own") - col("_other")).cast("byte")
    tiled_df = exploded_df.withColumns({"tile": tile, "side": side})
    return tiled_df.drop(
        group, "in_core", "core_chunks", "rim_chunks", "_own", "_other"
    )


def find_connected_components(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``size - 1`` with the smallest node in their component, given edges ``src`` to ``dst``."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def build_partial_clusters(
    tile: pa.RecordBatch, src: np.ndarray, dst: np.ndarray
) -> dict:
    """Aggregate a tile's edges, given as row indices ``src`` and ``dst``, into partial clusters."""
    items = tile["item"].to_numpy()
    copies = tile["copies"].to_numpy()
    size = len(tile)
    match_counts = (
        np.bincount(src, copies[dst], size) + np.bincount(dst, copies[src], size)
    ).astype(np.int64)
    has_match = match_counts > 0
    roots = items[find_connected_components(size, src, dst)]
    return {
        "item": items[has_match],
        "root": roots[has_match],
        "partners": match_counts[has_match],
    }


def _merge_partial_clusters(batches: Batches) -> Batches:
    if batches := list(batches):
        items, roots, match_counts = (
            column.to_numpy() for column in pa.concat_batches(batches).columns
        )
        node_ids, node_indices = np.unique(
            np.concatenate([items, roots]), return_inverse=True
        )
        src, dst = np.split(node_indices, 2)
        merged_roots = node_ids[find_connected_components(len(node_ids), src, dst)]
        total_matches = np.bincount(src, match_counts, len(node_ids)).astype(np.int64)
        yield pa.RecordBatch.from_pydict(
            {"item": node_ids, "root": merged_roots, "partners": total_matches}
        )


def resolve_clusters(
    work: Workspace, found: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Merge materialized partial clusters, returning each ``item`` with its ``cluster`` and total ``partners``.

    Each task first merges a bounded number of rows locally. Only roots that conflict across tasks go through
    the distributed connected components step.
    """
    n_partitions = max(1, math.ceil(found.count() / edges_per_task))
    merged_df = map_batches(
        found.repartition(n_partitions),
        _merge_partial_clusters,
        PARTIAL_CLUSTERS_SCHEMA,
    )
    # An item has at most one row per task.
    merged_df = work.save(
        merged_df.groupBy("item").agg(
            F.min("root").alias("cluster"),
            F.sum("partners").alias("partners"),
            collect_set("root").alias("roots"),
        )
    )
    clusters_df = merged_df.drop("roots")
    conflicts_df = merged_df.select(explode("roots").alias("root"), "cluster").filter(
        "root != cluster"
    )
    if conflicts_df.isEmpty():
        return clusters_df
    components_df = connected_components(conflicts_df).selectExpr(
        "node AS cluster", "component"
    )
    clusters_df = salted_join(clusters_df, components_df, "cluster", ["item"])
    return work.save(
        clusters_df.selectExpr(
            "item", "partners", "coalesce(component, cluster) AS cluster"
        )
    )


def assign_component_ids(
    work: Workspace,
    df: DataFrame,
    id_col: str,
    items_df: DataFrame,
    clusters_df: DataFrame,
) -> DataFrame:
    """Replace ``digest`` with ``n_links`` and ``component_id``. Rows with a null digest are singleton components."""
    matched_df = work.save(
        items_df.select("item", "digest", "copies", "first_id")
        .join(clusters_df, "item", "left")
        .filter("copies > 1 OR cluster IS NOT NULL")
        .withColumns(
            {"cluster": coalesce("cluster", "item"), "partners": zeroifnull("partners")}
        )
    )
    components_df = with_group_totals(
        work, matched_df, "cluster", F.min("first_id").alias("component_id")
    )
    labels_df = components_df.selectExpr(
        "digest", "copies - 1 + partners AS n_links", "component_id"
    )
    labelled_df = salted_join(
        df,
        labels_df,
        "digest",
        [id_col],
        select_hot_keys_by_size(matched_df.select("digest", "copies")),
    )
    return labelled_df.withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": coalesce("component_id", id_col),
        }
    ).drop("digest")
