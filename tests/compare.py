"""Helpers for comparing Spark results with DuckDB reference queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabflow.sources.datasets import DATASET_TABLES
from cabflow.sql_definitions import load_sql_definition


def run_sql(dataset: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables present in the dataset directory."""
    with duckdb.connect() as connection:
        for table in DATASET_TABLES:
            path = Path(dataset, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(dataset: str, name: str) -> pa.Table:
    """Run one of the library's ``.sql`` files against the dataset."""
    return run_sql(dataset, load_sql_definition(name))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to ten digits."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_columns = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    non_float_columns = [
        column for column in scalar_columns if not pa.types.is_floating(column.type)
    ]
    rounded_floats = [
        pc.round(column, 8)
        for column in scalar_columns
        if pa.types.is_floating(column.type)
    ]
    list_columns = [column for column in table.columns if pa.types.is_list(column.type)]
    first_elements = [
        pa.array(map(str, pc.list_slice(c, 0, 1).to_pylist()), pa.string())
        for c in list_columns
    ]
    list_lengths = [pc.list_value_length(column) for column in list_columns]
    sort_keys = pa.table(
        {
            str(i): column
            for i, column in enumerate(
                non_float_columns + rounded_floats + list_lengths + first_elements
            )
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    actual, expected = actual.drop_null(), expected.drop_null()
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} differs in length"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(actual.type):
        assert actual.type.names == expected.type.names
        for field, actual_values, expected_values in zip(
            actual.type, actual.flatten(), expected.flatten()
        ):
            _assert_same_values(actual_values, expected_values, f"{name}.{field.name}")
    else:
        assert (
            actual.type == expected.type
        ), f"{name} is {actual.type}, not {expected.type}"
        actual_values, expected_values = (
            values.to_numpy(zero_copy_only=False) for values in (actual, expected)
        )
        if pa.types.is_floating(actual.type):
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-10, atol=1e-8, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
