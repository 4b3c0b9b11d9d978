import logging
from functools import partial

import pytest

from matchmill.operators.skew import ROWS_PER_TASK_SETTING
from matchmill.session import build_session
from tests import odd_rows
from tests.rows import deliver, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """Create a non-UTC session with a low hot-key threshold, to always exercise time zone and skew handling."""
    session = build_session(
        master="local[*]",
        settings={
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            ROWS_PER_TASK_SETTING: "40",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables(seed=7))


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes rows to a data folder; unspecified tables are empty."""
    return lambda **rows: write_tables(tmp_path / "data", **rows)


@pytest.fixture
def arrive(tmp_path):
    """Return a function that appends rows to the data folder as new files, simulating incoming data."""
    return partial(deliver, tmp_path / "data")


@pytest.fixture
def counters(caplog):
    caplog.set_level(logging.INFO, "matchmill")
    return caplog


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
