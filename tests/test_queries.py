"""Validate each catalog query against reference SQL or a brute-force check on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledger_metrics.plans import has_plain_sql, plain_sql
from ledger_metrics.plans.catalog import all_queries
from ledger_metrics.sources.tables import TABLE_SCHEMAS
from tests import brute_force
from tests.builders import write_parquet_file
from tests.compare import assert_matches_sql, collect_rows
from tests.messy import MessyTables

QUERIES = all_queries()

# The edge-case tables also run in a non-UTC time zone, with automatic broadcast joins disabled to mimic large inputs.
EDGE_CASE_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def results(request, spark, sample_data, tmp_path_factory):
    """Return the data directory and a result future per selected query. Queries run concurrently to save time."""
    session = spark.newSession()
    data_dir = (
        sample_data / "sf0.01"
        if request.param == "sample"
        else tmp_path_factory.mktemp(request.param)
    )
    if request.param == "messy":
        MessyTables(seed=1).write(data_dir)
        for key, value in EDGE_CASE_CONF.items():
            session.conf.set(key, value)
    if request.param == "empty":
        for table, schema in TABLE_SCHEMAS.items():
            write_parquet_file(data_dir / f"{table}.parquet", schema, [])

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            params["name"]: pool.submit(
                lambda name: QUERIES[name](session, str(data_dir)).toArrow(),
                params["name"],
            )
            for params in reversed(selected_params)
            if params["results"] == request.param
        }
    return data_dir, futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(results, name):
    data_dir, futures = results
    table = futures[name].result()
    if has_plain_sql(name):
        assert_matches_sql(table, data_dir, plain_sql(name))
    else:
        getattr(brute_force, name)(
            [dict(zip(table.column_names, row)) for row in collect_rows(table)],
            data_dir,
        )
