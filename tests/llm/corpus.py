"""Synthetic text generators and reference implementations of the operators for the corpus tests."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row_key item digest cluster tile side copies copy prefix spans size key origin score rule host verdict kept "
    "n_words kept_text start shard _range _salt target quality label draw fold rank component_id"
).split()
SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "to", "shi", "no", "ra"],
    "el": ["el", "le", "ée", "eau", "ou", "on", "que", "ai"],
    "zw": ["zw", "sch", "ung", "ich", "ver", "ß", "ei", "st"],
}


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"edit{rng.randrange(50)}"][
            : rng.randint(0, 1)
        ]
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns to expose column name collisions in operators."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def bag(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_degrees_and_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's degree and the minimum id in its connected component, checking all pairs of row indices."""
    degrees = Counter()
    components = {row: {row} for row in range(len(ids))}
    for left, right in combinations(range(len(ids)), 2):
        if has_edge(left, right):
            degrees.update((left, right))
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return [
        (
            degrees[row],
            min({ids[member] for member in components[row]} - {None}, default=None),
        )
        for row in components
    ]
