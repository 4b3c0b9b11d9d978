"""Helpers for comparing job results with reference SQL and with each other."""

import datetime
import json
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from matchmill.sources.tables import TABLES
from matchmill.statements import build_job_sql


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, normalizing timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row[name] for name in columns or row) for row in records(df)),
        key=_sort_key,
    )


def stored(data_dir: str, table_name: str) -> list[dict]:
    return records(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(table.path(data_dir))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: Iterable) -> list:
    """Build a sort key that compares floats last, so rounding errors do not affect row order."""
    return [
        (value is None, value)
        for value in sorted(row, key=lambda value: isinstance(value, float))
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""

    def non_float_sort_key(row: Mapping) -> str:
        return repr(
            [
                (name, row[name])
                for name in sorted(row)
                if not isinstance(row[name], float)
            ]
        )

    actual = sorted(actual, key=non_float_sort_key)
    expected = sorted(expected, key=non_float_sort_key)
    for row, expected_row in zip(actual, expected):
        is_equal = row.keys() == expected_row.keys() and all(
            _is_close(row[name], expected_row[name]) for name in row
        )
        assert is_equal, f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def index_by_partition_offset(rows: Iterable[dict]) -> dict[tuple, dict]:
    return {(row["topic_partition"], row["msg_offset"]): row for row in rows}


def get_logged_counters(caplog: pytest.LogCaptureFixture, job_name: str) -> list[dict]:
    """Return the counters logged by the given job."""
    entries = (
        json.loads(record.message)
        for record in caplog.records
        if record.name == "matchmill"
    )
    return [entry for entry in entries if entry.pop("job") == job_name]


def delete_last_commits(output_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a micro-batch."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/*/commits"):
        last_batch_id = max(
            (path.name for path in commits_dir.glob("[0-9]*")), key=int, default=None
        )
        for path in (
            (commits_dir / last_batch_id, commits_dir / f".{last_batch_id}.crc")
            if last_batch_id
            else ()
        ):
            path.unlink(missing_ok=True)


def data_files(root_dir: str) -> set[str]:
    return {
        str(path.relative_to(root_dir))
        for path in Path(root_dir).rglob("*.parquet")
        if path.is_file()
    }


def assert_matches_sql(
    result: DataFrame | pa.Table, job_name: str, data_dir: str
) -> None:
    assert_same_rows(
        records(result), records(run_sql(build_job_sql(job_name), data_dir))
    )
