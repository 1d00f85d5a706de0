"""Helpers to run DuckDB SQL over a data folder and compare the result with Spark's."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by their non-float columns, with timestamps cast to integers."""
    sort_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    rows = as_tuples(pa.table(columns, table.column_names))
    return sorted(rows, key=lambda row: [repr(row[i]) for i in sort_indices])


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-12)
    return type(found) is type(expected) and found == expected


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    assert found.column_names == expected.column_names
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected)
