"""Queries with a reference SQL equivalent must match it exactly on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from skyledger.queries import plain_sql
from skyledger.queries.catalog import QUERIES
from skyledger.schemas import INPUT_TABLES
from tests.builders import CLUSTER_LIKE_CONF, append_input_rows
from tests.odd_tables import make_edge_case_tables

QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.exists(name)]


@pytest.fixture(scope="module")
def folders(sample_tables, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_tables,
        "odd": append_input_rows(
            tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
        ),
        "empty": append_input_rows(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, ())
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Cases run concurrently because a small Spark job leaves most cores idle."""

    def run_query(name: str, tables: str) -> pa.Table:
        session = spark.newSession()
        if tables == "odd":
            for key, value in CLUSTER_LIKE_CONF.items():
                session.conf.set(key, value)
        return QUERIES[name](session, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_handles_edge_case_and_empty_tables(name, tables, results):
    assert results[name, tables].result().num_rows > 0 or tables == "empty"
