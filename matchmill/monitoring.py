"""Job counters, logged as one JSON line per report."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

log = logging.getLogger("matchmill")


def count_by(df: DataFrame, column: str, values: Sequence[str]) -> dict[str, int]:
    """Count the rows for each of the given ``values`` of a low-cardinality column."""
    return (
        df.selectExpr(
            *(f"count_if({column} = '{value}') AS `{value}`" for value in values)
        )
        .first()
        .asDict()
    )


def report(job: str, counters: Mapping[str, object]) -> None:
    log.info(json.dumps({"job": job, **counters}, default=str))
