import duckdb
import pytest

from matchmill.llm import jobs, statements
from matchmill.llm.tables import DOCUMENTS
from tests.support import assert_same_rows, records, sample_dir


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.jaccard_components, statements.JACCARD_COMPONENTS),
        (jobs.repeated_passages, statements.REPEATED_PASSAGES),
    ],
    ids=["jaccard_components", "repeated_passages"],
)
def test_job_matches_reference_sql(spark, job, sql):
    data_dir = sample_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(DOCUMENTS.path(data_dir)).create_view(DOCUMENTS.name)
        assert_same_rows(
            records(job(spark, data_dir)), records(connection.sql(sql).to_arrow_table())
        )
