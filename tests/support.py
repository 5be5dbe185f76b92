"""Helpers for building small test tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmeter import schemas


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_dataframe(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_listing_rows(rows) -> list[dict]:
    """Return listing dicts with defaults for any missing required columns."""
    return [
        {"listing_id": listing_id, "provider_id": "aaa", "category": "filmes", **row}
        for listing_id, row in enumerate(rows, start=1)
    ]


def listings(spark, rows) -> DataFrame:
    return make_dataframe(spark, schemas.LISTINGS, make_listing_rows(rows))


def write_data_folder(output_dir: Path, tables: dict[str, list]) -> str:
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def deliver_partial_data(
    data_dir: str, output_dir: Path, parts: range, n_parts: int, tables
) -> str:
    """Simulate an incremental load from `data_dir` into `output_dir`.

    Split each of `tables` into `n_parts` and write one file for each index in `parts`.
    All other tables are symlinked in full.
    """
    output_dir.mkdir(exist_ok=True)
    for name in schemas.TABLES:
        source = Path(data_dir, f"{name}.parquet")
        target = output_dir / f"{name}.parquet"
        if name in tables:
            target.mkdir(exist_ok=True)
            table = pq.read_table(source)
            for part in parts:
                pq.write_table(table[part::n_parts], target / f"{part}.parquet")
        elif not target.exists():
            target.symlink_to(source)
    return str(output_dir)


def records(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from `data_dir` as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.execute(f"create view {name} as from '{data_dir}/{name}.parquet'")
    return connection


def to_tuples(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual = Counter(to_tuples(actual))
    expected = Counter(to_tuples(expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
