"""Every catalog query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyflow.queries.catalog import get_all_queries
from tallyflow.session import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql

QUERIES = get_all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS.key: 10,
    MAX_BROADCAST_ROWS.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since each mostly waits on query planning."""
    large_scale_session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(key, value)
    inputs = {
        "sample": (spark, data_dir),
        "awkward": (
            large_scale_session,
            write_tables(tmp_path_factory.mktemp("data"), generate_edge_case_tables()),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("data"), {})),
    }

    def compare(name, data):
        session, input_dir = inputs[data]
        assert_matches_sql(QUERIES[name](session, input_dir), input_dir, SQL[name])

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {item: pool.submit(compare, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


def test_only_approximate_queries_and_fitted_models_lack_sql():
    assert QUERIES.keys() - SQL.keys() == {
        "approx_frequent_words",
        "approx_sensor_quantiles",
        "approx_unique_counts",
        "fitted_intensity_bands",
        "fitted_noise_floor",
        "movie_recommendations",
        "noise_forecast",
        "rating_prediction",
    }


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node].result()
