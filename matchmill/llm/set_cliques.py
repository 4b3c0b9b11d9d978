"""Detection of large cliques of similar sets without pairwise comparisons.

Jaccard distance is a metric, so sets within half the distance threshold of a centroid are all linked, and their links
can be counted without a similarity search. A large group of near-duplicates, such as pages from one template, then
costs one comparison per set. The choice of centroids affects only performance, never the result.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from matchmill.llm import clusters, ragged
from matchmill.llm.batches import map_groups
from matchmill.llm.workspace import Workspace
from matchmill.operators.skew import select_hot_keys_by_size, salted_join

_SAMPLES_PER_CENTROID = 32


def find_cliques(ws: Workspace, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``item`` near its group's centroid, with its ``clique`` and in-clique match count (``partners``).

    ``sets`` has one row per item, with its ``copies``, ``ngrams``, group key ``crowd`` and a ``crowd_size`` that must
    not underestimate the group size. A clique's ID is its smallest item, and every pair of its sets has a Jaccard
    similarity of at least ``threshold``.
    """
    if sets.isEmpty():
        return sets.limit(0).selectExpr("item", "item AS clique", "0L AS partners")
    sample = sets.filter(
        pmod(xxhash64("item"), col("crowd_size")) < _SAMPLES_PER_CENTROID
    )
    centroids = ws.save(
        map_groups(
            sample,
            "crowd",
            _compute_centroid,
            "crowd bigint, size bigint, centre array<bigint>",
        )
    )
    hot_keys = select_hot_keys_by_size(centroids.select("crowd", "size"))
    overlaps = salted_join(
        sets, centroids.drop("size"), "crowd", ["item"], hot_keys
    ).selectExpr(
        "item",
        "copies",
        "crowd",
        "bigint(size(array_intersect(ngrams, centre))) AS common",
        "size(ngrams) + size(centre) - common AS either",
    )
    min_similarity = (1 + threshold) / 2
    is_near_centroid = (
        col("common") * min_similarity.denominator
        >= col("either") * min_similarity.numerator
    )
    members = ws.save(overlaps).filter((col("common") > 0) & is_near_centroid)
    aggregates = F.min("item").alias("clique"), F.sum("copies").alias("clique_rows")
    assignments = clusters.with_group_totals(ws, members, "crowd", *aggregates)
    return ws.save(
        assignments.selectExpr("item", "clique", "clique_rows - copies AS partners")
    )


def _compute_centroid(voters: pa.RecordBatch) -> dict:
    """Compute a group's centroid as the n-grams present in more than half of its sampled sets."""
    ngrams, counts = np.unique(
        voters["ngrams"].flatten().to_numpy(), return_counts=True
    )
    centroid = ngrams[2 * counts > len(voters)]
    return {
        "crowd": voters["crowd"][:1],
        "size": voters["crowd_size"][:1],
        "centre": ragged.to_arrow(centroid, ragged.lengths_to_offsets([len(centroid)])),
    }
