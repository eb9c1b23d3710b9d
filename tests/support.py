"""Helpers for building tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedpulse.sources.schemas import TABLES, Columns, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(day_and_time: str) -> datetime:
    """Parse a day and time such as ``20 13:45`` into a January 2024 timestamp."""
    return datetime.fromisoformat(f"2024-01-{day_and_time}")


def feed_row(
    user_id, time, action="view", post_id=1, *, delay=timedelta(0), **attributes
) -> tuple:
    """Build a feed log row, using defaults for unspecified fields."""
    values = {"gender": 0, "age": 20, "os": "iOS", "source": "ads", **attributes}
    return (
        user_id,
        post_id,
        action,
        time,
        *values.values(),
        (time or at("01 00:00")) + delay,
    )


def message_row(
    user_id, receiver_id, time=at("20 12:00"), *, delay=timedelta(0)
) -> tuple:
    """Build a messenger log row."""
    return (user_id, receiver_id, time, (time or at("01 00:00")) + delay)


def arrow_table(columns: Columns, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(columns, rows), to_ddl(columns))


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        table = arrow_table(columns, rows_by_table.get(name, ()))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def get_file_mtimes(root_dir: Path, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each matching file under ``root_dir``."""
    return {
        file: file.stat().st_mtime_ns
        for file in root_dir.rglob(pattern)
        if file.is_file()
    }


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect sorted rows, comparing float columns last so rounding error does not reorder them."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_cols = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_cols]
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in order, with a tolerance of 1e-9 for floating-point values."""

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    for row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(row, expected_row, strict=True)
        rows_match = row == expected_row or all(values_match(*pair) for pair in pairs)
        assert rows_match, f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that column names, types and rows match the DuckDB result of ``statement``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(statement, data_dir)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} are not {schemas[1]}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
