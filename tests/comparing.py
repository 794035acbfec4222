"""Helpers for comparing tables regardless of row order."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.schema import SCHEMAS
from barloom.sources.tables import table_path


def run_sql(sql, data_dir):
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def normalise_table(rows):
    """Convert a Spark or Arrow table to Arrow with naive UTC timestamps, sorted by its scalar columns, floats last."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def as_pandas(rows):
    """Return the result of ``normalise_table`` as a pandas DataFrame."""
    return normalise_table(rows).to_pandas()


def values(rows, *column_names, order="timestamp"):
    """Collect the named columns into a list sorted by ``order``: plain values for one column, tuples for several."""
    table = normalise_table(rows).sort_by(order)
    columns = [table[name].to_pylist() for name in column_names]
    return columns[0] if len(column_names) == 1 else list(zip(*columns))


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-12):
    """Assert that two tables have the same columns, rows and null positions, comparing floats within a tolerance."""
    actual = normalise_table(actual)
    expected = normalise_table(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        actual_col, expected_col = (
            col.drop_null().to_numpy(zero_copy_only=False)
            for col in (actual_col, expected_col)
        )
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=rtol,
                atol=atol,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)
