"""Helpers for running NumPy code over DataFrame partitions in Arrow batches of bounded size."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame

from matchmill.llm.workspace import repartition_by_key

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays for this much text take a few tens of megabytes.
_SLICE_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _ship_library(context: SparkContext) -> None:
    """Zip this package and distribute it with ``addPyFile``, so executors do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    archive_path = Path(
        SparkFiles.getRootDirectory(),
        "outgoing",
        f"{package_dir.name}-{uuid.uuid4().hex}.zip",
    )
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as zip_file:
        for source_path in package_dir.rglob("*.py"):
            zip_file.write(source_path, source_path.relative_to(package_dir.parent))
    context.addPyFile(str(archive_path))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors first."""
    _ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to batches sliced by text size and return the columns it produces."""

    def process_batches(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pydict(func(batch))
            for batch in slice_by_text_size(batches, text_col)
        )

    return map_batches(df, process_batches, schema)


def annotate(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], dict],
    schema: str,
    keep_cols: Iterable[str],
) -> DataFrame:
    """Return ``keep_cols`` unchanged, followed by the columns that ``func`` derives from ``text_col``."""
    keep_cols = list(keep_cols)

    def apply(batch: pa.RecordBatch) -> dict:
        return {name: batch[name] for name in keep_cols} | func(batch[text_col])

    base_ddl = df.select(*keep_cols).schema.toDDL()
    return map_texts(
        df.select(*dict.fromkeys([*keep_cols, text_col])),
        apply,
        f"{base_ddl}, {schema}",
        text_col,
    )


def slice_by_text_size(batches: Batches, text_col: str = "text") -> Batches:
    """Split batches at row boundaries, so each slice holds about 1 MB of text or one oversized row."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        offsets = np.flatnonzero(
            np.diff(np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*offsets, len(batch)]):
            yield batch.slice(start, end - start)


def align_batches_to_groups(batches: Batches, key_col: str) -> Batches:
    """Rebatch input sorted by the integer column ``key_col``, so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (
            pending and pending[-1][key_col][-1].as_py() != keys[-1]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def map_groups(
    df: DataFrame, key_col: str, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Group by the integer column ``key_col`` and apply ``func`` to each group. Callers must bound the group size.

    Unlike ``applyInArrow``, this transfers many small groups at a time between the JVM and Python.
    """

    def process_batches(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, key_col):
            keys = batch[key_col].to_numpy()
            group_bounds = pairwise(
                [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            )
            groups = (batch.slice(start, end - start) for start, end in group_bounds)
            yield pa.concat_batches(
                [pa.RecordBatch.from_pydict(func(group)) for group in groups]
            )

    return map_batches(
        repartition_by_key(df, key_col).sortWithinPartitions(key_col),
        process_batches,
        schema,
    )
