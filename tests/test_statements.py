"""Compare every query expressible in SQL with its DuckDB reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plymill import crosscheck
from plymill.catalogue import all_queries
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    shrink_limits,
    run_reference_query,
    write_tables,
)

QUERIES = all_queries()


def check(spark, data_dir, name):
    """Compare a query with its reference SQL. Queries without one have dedicated tests and are only smoke-tested here."""
    result_df = QUERIES[name](spark, data_dir)
    if name in crosscheck.statement_names():
        assert_same_rows(result_df, run_reference_query(data_dir, name))
    else:
        result_df.toArrow()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, sample_dir, tmp_path_factory):
    """Yield a future per selected check. Checks run concurrently because planning dominates runtime on small tables."""
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        data_dir = sample_dir
        if request.param == "empty":
            data_dir = write_tables(tmp_path_factory.mktemp("empty"))
        if request.param == "awkward":
            data_dir = write_tables(
                tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
            )
            shrink_limits(patch)
        selected_params = [
            item.callspec.params
            for item in request.session.items
            if item.module is request.module
        ]
        query_names = [
            params["name"]
            for params in selected_params
            if params["outcomes"] == request.param
        ]
        yield {name: pool.submit(check, spark, data_dir, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(outcomes, name):
    outcomes[name].result()
