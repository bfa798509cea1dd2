"""Shared test helpers for writing inputs, comparing results and computing reference values."""

import math
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from creditloom.schemas import TABLES


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def _canonicalize(table: pa.Table) -> pa.Table:
    sortable = [field for field in table.schema if not pa.types.is_nested(field.type)]
    floats_last = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in floats_last])


def assert_same_rows(
    actual: DataFrame,
    expected: DataFrame | pa.Table | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    actual_table = actual.toArrow()
    if isinstance(expected, list):
        schema = pa.schema(zip(actual_table.schema.names, actual_table.schema.types))
        expected = pa.Table.from_pylist(expected, schema)
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    actual_table = _canonicalize(actual_table)
    expected_table = _canonicalize(expected_table)
    for name in actual_table.schema.names:
        if actual_table[name].equals(expected_table[name]):
            continue
        for i, (value, expected_value) in enumerate(
            zip(actual_table[name].to_pylist(), expected_table[name].to_pylist())
        ):
            both_floats = isinstance(value, float) and isinstance(expected_value, float)
            is_close = both_floats and math.isclose(
                value, expected_value, rel_tol=1e-9, abs_tol=tolerance
            )
            assert value == expected_value or is_close, (
                name,
                expected_value,
                actual_table.slice(i, 1).to_pylist(),
            )


def pairwise_auc(targets: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    differences = scores[targets == 1, np.newaxis] - scores[targets == 0]
    return float((np.sign(differences).mean() + 1) / 2)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
