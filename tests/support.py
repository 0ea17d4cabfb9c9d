"""Test helpers for comparing results and running SQL statements in DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.plans.sql import build_statement


def get_data_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def expected_result(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement against the tables in ``data_dir``."""
    return run_sql(build_statement(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows in any order, comparing doubles within ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schema_diff = (
        _get_column_types(actual).items() ^ _get_column_types(expected).items()
    )
    assert not schema_diff, f"columns differ: {schema_diff}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    double_columns = [
        name for name, dtype in _get_column_types(actual).items() if dtype == "double"
    ]
    sort_columns = sorted(
        actual.column_names, key=lambda name: (name in double_columns, name)
    )
    actual, expected = (
        t.sort_by([(name, "ascending") for name in sort_columns])
        for t in (actual, expected)
    )
    for name in sort_columns:
        if name in double_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name} differ"
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name].cast(actual[name].type)):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_values, expected_values = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_values} instead of {expected_values}"
            )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting ``columns``."""
    selected_df = df.select(*columns) if columns else df
    records = [tuple(row) for row in selected_df.collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def count_publications(output_dir: Path) -> Counter[str]:
    """Count the published versions of each output in ``output_dir``."""
    return Counter(
        path.relative_to(output_dir).parts[0]
        for path in output_dir.glob("**/v*/_PUBLISHED")
    )


def exact_auc(scores: pd.Series, outcomes: pd.Series) -> float:
    """Compute AUC as the fraction of correctly ranked (win, loss) pairs, counting ties as half."""
    win_scores = np.asarray(scores[outcomes == 1])
    loss_scores = np.asarray(scores[outcomes == 0])
    return float((np.sign(win_scores[:, None] - loss_scores).mean() + 1) / 2)


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}
