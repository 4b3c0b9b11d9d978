"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<doc_id bigint, version bigint>"


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Build a document join key from ``doc_id`` and a 64-bit text hash, which works even for null or duplicate ids."""
    # Match the stored key's type exactly, so joins need no cast and can reuse an existing partitioning on the key.
    return struct("doc_id", xxhash64("text")).cast(ROW_KEY_TYPE).alias("row_key")


def held_out(n_folds: int = 5) -> Column:
    """Flag one in ``n_folds`` documents as holdout data to exclude from all training. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]
