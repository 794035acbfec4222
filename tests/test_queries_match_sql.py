"""Compare each query that has a SQL equivalent with the result of running that SQL in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from barloom.queries.catalogue import get_query_catalogue
from tests.comparing import assert_same_rows, run_sql


def get_query_sql(query):
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in get_query_catalogue().items()
    if (sql := get_query_sql(query))
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.usefixtures("tiny_pieces")
def test_query_matches_sql_on_edge_case_tables_with_small_partitions(
    spark, awkward, name
):
    query, sql = QUERIES_WITH_SQL[name]
    expected = run_sql(sql, awkward)
    assert len(expected) > 0
    assert_same_rows(query(spark, awkward), expected, atol=1e-9)


@pytest.mark.parametrize(
    "name",
    [
        "merge_bar_batches",
        "regularize_bars_forward",
        "build_labelled_table",
        "breakout_backtest",
        "fold_report",
    ],
)
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    query, sql = QUERIES_WITH_SQL[name]
    assert_same_rows(
        query(spark, f"{data_root}/sf0.01"),
        run_sql(sql, f"{data_root}/sf0.01"),
        atol=1e-9,
    )
