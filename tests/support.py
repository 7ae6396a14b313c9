"""Comparing results with each other, with plain Python and with DuckDB."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from skyledger.sources.dataset import TABLES, table_path
from skyledger.statements import build_statement


def run_sql(sql, data_dir):
    """The result of a DuckDB statement over a dataset, as an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_statement(result, name, data_dir):
    """A DataFrame has the columns and rows of the library's statement `name`."""
    expected = run_sql(build_statement(name), data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(_arrow_to_tuples(result.toArrow()), _arrow_to_tuples(expected))


def assert_same_rows(actual, expected):
    """Two collections hold the same rows, in any order. Doubles may differ in the last digits."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(map(_values_match, found, wanted)), (
            found,
            wanted,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def collect_sorted_tuples(rows, *columns):
    """The rows of a DataFrame as sorted tuples. Timestamps come with their zone."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=_row_sort_key
    )


def get_physical_plan(rows):
    """The physical plan of a DataFrame, as text."""
    execution = rows._jdf.queryExecution()
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def uri_to_local_path(uri):
    """The place on this machine that a file URI names."""
    return Path(uri.removeprefix("file:"))


def read_files_recursively(uri):
    """The content of every file below a folder, by relative path."""
    root = uri_to_local_path(str(uri))
    files = filter(Path.is_file, root.rglob("*"))
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def read_json_lines(uri):
    """The records of a report."""
    texts = [
        path.read_text(encoding="utf-8")
        for path in uri_to_local_path(uri).glob("*.json")
    ]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def _arrow_to_tuples(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def _row_sort_key(row):
    rounded = [round(value, 7) if isinstance(value, float) else value for value in row]
    return [(value is not None, value) for value in rounded]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
