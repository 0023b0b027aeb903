import duckdb
import pytest

from tests.comparing import assert_rows_equal
from tillhouse.llm.corpus import BROADCAST_CONFIG_KEY, SCHEMAS
from tillhouse.session import override_settings


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test twice: with the default settings, and with broadcasting disabled to force shuffle joins."""
    no_broadcast_settings = {
        BROADCAST_CONFIG_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_settings(
        spark, no_broadcast_settings if request.param == "shuffle" else {}
    ):
        yield


@pytest.fixture
def assert_job_matches_sql(spark, sample_shop):
    """Return a function that checks a job against a DuckDB query on the sample corpus, using the query's columns."""

    def compare(job, sql):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{sample_shop}/{name}.parquet'"
                )
            expected = connection.sql(sql)
            assert_rows_equal(
                job(spark, sample_shop), expected.fetchall(), *expected.columns
            )

    return compare
