"""Helpers for building small input tables and comparing results."""

import contextlib
import io
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rxtally.sources import tables
from rxtally.sql import build_duckdb_sql

Rows = DataFrame | pa.Table | Iterable[Sequence]

TABLES = {
    item.name: item
    for item in vars(tables).values()
    if isinstance(item, tables.SourceTable)
}
DEFAULT_LANDED_AT = datetime(2024, 3, 28, 21)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from mappings or tuples. Columns missing from a mapping are null."""
    column_types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from the given rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_table_file(
    data_dir: Path | str, table: str, rows: Iterable[Mapping]
) -> None:
    """Append rows to a table in `data_dir` as a new Parquet file."""
    table_dir = Path(TABLES[table].path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(TABLES[table].schema, rows), table_dir / file_name)


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Append a file to each source table and return `data_dir`. Omitted tables get empty files."""
    for table in TABLES:
        append_table_file(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def make_feed_rows(
    columns: str, rows: Iterable[Sequence], **overrides: object
) -> list[dict]:
    """Build feed rows from tuples, numbered as if they came from a single export file."""
    defaults = {
        "src_seq": 1,
        "landed_at": DEFAULT_LANDED_AT,
        "department": "Север",
        "unit": "ОСП 1",
        **overrides,
    }
    return [
        {**defaults, "src_row": src_row, **dict(zip(columns.split(), row, strict=True))}
        for src_row, row in enumerate(rows, 1)
    ]


def make_manifest(departments: Iterable[tuple[str, Sequence[str] | None]]) -> str:
    """Build a JSON manifest, omitting the `units` key for departments whose units are None."""
    # Dummy credentials for tests only.
    credentials = {"login": "made-up-login", "password": "made-up-password"}
    entries = [
        {"department": name}
        | (
            {}
            if units is None
            else {"units": [{"name": unit, **credentials} for unit in units]}
        )
        for name, units in departments
    ]
    return json.dumps({"departments": entries}, ensure_ascii=False, indent=2)


class Checker:
    """DuckDB test oracle that computes expected query results from a data directory."""

    def __init__(self, data_dir: str) -> None:
        self.connection = duckdb.connect()
        for name, table in TABLES.items():
            path = Path(table.path(data_dir))
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            self.replace(name, f"SELECT * FROM read_parquet('{parquet_glob}')")

    def replace(self, table: str, query: str) -> None:
        """Create or replace `table` with the result of `query`."""
        self.connection.execute(f"CREATE OR REPLACE TABLE {table} AS {query}")

    def with_results(self, *names: str) -> "Checker":
        """Materialise the library's named SQL results as tables that `select` can query."""
        for name in names:
            self.replace(name, build_duckdb_sql(name))
        return self

    def result(self, name: str) -> pa.Table:
        """Run the library's SQL for the named result and return an Arrow table."""
        return self.connection.sql(build_duckdb_sql(name)).to_arrow_table()

    def select(self, query: str) -> list[tuple]:
        """Execute a SQL query and return all rows."""
        return self.connection.execute(query).fetchall()


def collect_sorted(result: Rows) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = (
        zip(*table.to_pydict().values())
        if isinstance(table, pa.Table)
        else map(tuple, table)
    )
    return sorted(
        rows, key=lambda row: [(value is None, _round_if_float(value)) for value in row]
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: Rows) -> None:
    """Assert rows match as multisets. If `expected` is an Arrow table, also compare schemas."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert table.schema.names == expected.schema.names
        assert table.schema.types == expected.schema.types
    actual_rows = collect_sorted(table)
    expected_rows = collect_sorted(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual_rows, expected_rows)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_equal, actual_row, expected_row))
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _round_if_float(value: object) -> object:
    return round(value, 6) if isinstance(value, float) else value


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
