"""Readers for plain Parquet tables and data folders with one `<name>.parquet` per table."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmeter import schemas
from reelmeter.sources.landing import LandingFolder

# Seed data for a new store: code, slug, cheapest plan in BRL as of 1 May 2025, display name.
DEFAULT_PROVIDERS = (
    ("dnp", "disney-plus", Decimal("27.99"), "Disney+"),
    ("nfx", "netflix", Decimal("20.90"), "Netflix"),
    ("prv", "amazon-prime-video", Decimal("19.90"), "Amazon Prime Video"),
    ("mxx", "max", Decimal("29.90"), "MAX"),
    ("pmp", "paramount-plus", Decimal("18.90"), "Paramount+"),
    ("atp", "apple-tv-plus", Decimal("21.90"), "Apple TV+"),
    ("gop", "globoplay", Decimal("22.90"), "Globoplay"),
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw responses or pages, partitioned for parallel parsing."""
    return LandingFolder(table_path(data_dir, name), schemas.TABLES[name]).read(spark)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read listings from Parquet files with either canonical or database column names."""
    return resolve_column_aliases(
        spark.read.parquet(path), schemas.LISTINGS, schemas.LISTING_COLUMN_ALIASES
    )


def resolve_column_aliases(
    df: DataFrame, schema: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Conform `df` to `schema`, matching columns case-insensitively by name or alias."""
    input_columns = {name.lower() for name in df.columns}
    renames = {
        alias: name for name, alias in aliases.items() if name not in input_columns
    }
    missing = [
        f"{name} ({alias})"
        for alias, name in renames.items()
        if alias not in input_columns
    ]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return conform_to_schema(df.withColumnsRenamed(renames), schema)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema` by name, in schema order, and cast them to its types."""
    columns = schemas.parse_column_types(schema).items()
    return df.selectExpr(
        *(f"cast({name} as {sql_type}) as {name}" for name, sql_type in columns)
    )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame inlined in the plan, via Arrow to avoid Python workers."""
    column_names = StructType.fromDDL(schema).names
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def load_providers(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load the provider price list from Parquet, or the defaults if `path` is None."""
    if path is None:
        return create_literal_df(spark, schemas.PROVIDERS, DEFAULT_PROVIDERS)
    return spark.read.schema(schemas.PROVIDERS).parquet(path)
