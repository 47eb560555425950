"""Helpers for comparing a job's output with its reference SQL."""

import importlib
import importlib.util
from collections import Counter
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from barwright.queries.catalog import JOBS
from barwright.queries.inputs_sql import INDICATORS_CTE
from barwright.schemas import TABLE_SCHEMAS


def _find_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


REFERENCE_SQL = {
    name: _find_reference_sql(name) for name in JOBS if _find_reference_sql(name)
}


def run_sql(statement: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-double columns first so that floating-point error cannot reorder rows."""
    exact_columns = {
        n: c
        for n, c in zip(table.column_names, table.columns)
        if c.type != pa.float64()
    }
    rounded_columns = {
        n: pc.round(table[n], 6) for n in table.column_names if n not in exact_columns
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        matches = pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy(
            zero_copy_only=False
        )
        if actual_col.type == pa.float64():
            values = (
                column.fill_null(0).to_numpy() for column in (actual_col, expected_col)
            )
            matches = matches & np.isclose(*values, rtol=1e-10, atol=1e-9)
        else:
            matches = matches & pc.equal(actual_col, expected_col).fill_null(
                True
            ).to_numpy(zero_copy_only=False)
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}: "
            f"{actual.take(mismatches[:2]).to_pylist()} != {expected.take(mismatches[:2]).to_pylist()}"
        )


def collect_row_counts(df) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def collect_column(df, name: str) -> list:
    return [row[name] for row in df.collect()]


def load_clean_history(data_dir) -> pd.DataFrame:
    """Load the cleaned bars ordered by symbol and date, with each bar's return in ``ret``."""
    statement = f"WITH {INDICATORS_CTE} SELECT * FROM indicators ORDER BY symbol, date"
    return run_sql(statement, data_dir).to_pandas()


@contextmanager
def settings(spark, values: dict):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
