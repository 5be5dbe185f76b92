"""JDBC access to the listing and provider tables in a relational database.

The database's JDBC driver must be on Spark's classpath. Reads need only read privileges.

Appends go through a staging table, where a retried task leaves rows with duplicate keys. A single
transaction then inserts one row per key into the target and records the load ID in `<table>_loads`.
Each load is therefore atomic and idempotent across task retries and job reruns.
"""

import math
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeter import schemas
from reelmeter.schemas import LISTING_COLUMN_ALIASES, PROVIDER_COLUMN_ALIASES
from reelmeter.sources.folders import (
    Folder,
    materialize,
    is_local_mode,
    new_scratch_path,
)
from reelmeter.sources.tables import resolve_column_aliases

URL_SETTING = "spark.reelmeter.database.url"

_SQL_TYPES = {"double": "double precision", "timestamp_ntz": "timestamp"}
_IDENTITY = "generated by default as identity primary key"
_IDS_PER_TASK = 25_000


class _TableSpec(NamedTuple):
    """A table's schema, database column names, length limits and constraints."""

    schema: str
    names: Mapping[str, str]
    max_lengths: Mapping[str, int]
    constraints: Mapping[str, str]


_LISTINGS = _TableSpec(
    schemas.LISTINGS,
    LISTING_COLUMN_ALIASES,
    schemas.LISTING_MAX_LENGTHS,
    constraints={
        "listing_id": _IDENTITY,
        **dict.fromkeys(schemas.LISTING_REQUIRED_COLUMNS, "not null"),
    },
)
_PROVIDERS = _TableSpec(
    schemas.PROVIDERS,
    PROVIDER_COLUMN_ALIASES,
    schemas.PROVIDER_MAX_LENGTHS,
    constraints={"provider_id": "primary key", "provider": "not null unique"},
)


class DatabaseError(RuntimeError):
    """A database operation failed. Connection details are redacted from the message."""


class Database:
    """The listing and provider tables at a JDBC `url`, in `schema` or the default schema.

    `properties` holds connection properties such as `user` and `password`. Neither these nor the
    URL are ever displayed. Reads and writes use at most `max_connections` concurrent tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        schema: str | None = None,
        listings_table: str = "listings",
        providers_table: str = "providers",
        max_connections: int = 32,
    ):
        for name in filter(None, (schema, listings_table, providers_table)):
            if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
                raise ValueError(
                    f"a database name has only letters, digits and '_': {name!r}"
                )
        self.spark = spark
        self.max_connections = max_connections
        self._url = url
        self._properties = dict(properties or {})
        self._schema = schema
        self._prefix = f"{schema}." if schema else ""
        self.listings_table = self._prefix + listings_table
        self.providers_table = self._prefix + providers_table
        self._is_derby = url.startswith("jdbc:derby:")

    @classmethod
    def configured(
        cls,
        spark: SparkSession,
        url: str | None = None,
        derby_dir: str | None = None,
        **options,
    ) -> "Database":
        """Return the database at `url`, falling back to the Spark config key `URL_SETTING`.

        If neither is set, local mode uses an embedded Derby database in `derby_dir` or a new
        scratch directory. Only the owning process can open an embedded database, so a cluster
        must specify a database server.
        """
        url = url or spark.conf.get(URL_SETTING, None)
        if url is None:
            folder = Folder(spark, derby_dir or new_scratch_path(spark, "database"))
            if not is_local_mode(spark) or not folder.is_mounted():
                raise DatabaseError(
                    f"set {URL_SETTING} to a database that all executors can reach"
                )
            folder.create()
            directory = folder.path.removeprefix("file:")
            url = f"jdbc:derby:{directory}/catalog;create=true"
            # Derby would otherwise write its log into the working directory.
            system_properties = spark._jvm.java.lang.System.getProperties()
            system_properties.putIfAbsent(
                "derby.stream.error.file", f"{directory}/derby.log"
            )
        return cls(spark, url, **options)

    def read_table(self, table: str) -> DataFrame:
        """Read a small table over a single connection."""
        return self._read(dbtable=table)

    def read_query(self, query: str) -> DataFrame:
        """Read the result of a query executed by the database."""
        return self._read(query=query)

    def listing_ids(self, after: int | None = None) -> range:
        """Return the range spanning all listing IDs above `after`; empty if there are none."""
        id_column = self._id_column()
        where_clause = "" if after is None else f' where "{id_column}" > {after:d}'
        bounds = f'select min("{id_column}") as low, max("{id_column}") as high'
        with self.hiding_secrets():
            low, high = self.read_query(
                f"{bounds} from {self.listings_table}{where_clause}"
            ).first()
        return range(0) if low is None else range(int(low), int(high) + 1)

    def read_listings(self, ids: range | None = None) -> DataFrame:
        """Read the listings in the range `ids` in parallel, defaulting to all current listings.

        The table is append-only, so all tasks see the same snapshot however long the read takes.
        """
        ids = self.listing_ids() if ids is None else ids
        id_column = self._id_column()
        n_ids = ids.stop - ids.start
        predicate = f'"{id_column}" between {ids.start:d} and {ids.stop - 1:d}'
        source_df = self._read(
            dbtable=f"(select * from {self.listings_table} where {predicate}) stored",
            partitionColumn=id_column,
            lowerBound=ids.start,
            upperBound=max(ids.start, ids.stop - 1),
            numPartitions=min(
                self.max_connections, math.ceil((n_ids + 1) / _IDS_PER_TASK)
            ),
        )
        return resolve_column_aliases(
            source_df, schemas.LISTINGS, LISTING_COLUMN_ALIASES
        )

    def read_providers(self) -> DataFrame:
        """Read the provider price list. Display names are null if the table lacks that column."""
        source_df = self.read_table(self.providers_table)
        if PROVIDER_COLUMN_ALIASES["display_name"] not in map(
            str.lower, source_df.columns
        ):
            source_df = source_df.selectExpr(
                "*", f"null as {PROVIDER_COLUMN_ALIASES['display_name']}"
            )
        return resolve_column_aliases(
            source_df, schemas.PROVIDERS, PROVIDER_COLUMN_ALIASES
        )

    def create_listings_table(self) -> None:
        """Create the schema and the listing table if they do not exist."""
        self._create_if_absent(
            self.listings_table, self._columns(_LISTINGS, LISTING_COLUMN_ALIASES)
        )

    def append_listings(
        self,
        listings: DataFrame,
        load_id: str | None = None,
        batch_size: int = 100,
        keep_ids: bool = False,
    ) -> None:
        """Insert listings in batches of `batch_size`, creating the table if needed.

        The database generates IDs unless `keep_ids` is set. A committed `load_id` is skipped.
        """
        self.create_listings_table()
        df = listings.select(*schemas.LISTING_COLUMNS[0 if keep_ids else 1 :])
        self._append(df, self.listings_table, _LISTINGS, load_id, batch_size)

    def append_providers(
        self, providers: DataFrame, load_id: str | None = None
    ) -> None:
        """Insert providers, including display names if present, creating the table if needed.

        Duplicate codes and slugs are rejected. A committed `load_id` is skipped.
        """
        df = providers.select(
            *(name for name in PROVIDER_COLUMN_ALIASES if name in providers.columns)
        )
        self._create_if_absent(
            self.providers_table, self._columns(_PROVIDERS, df.columns)
        )
        self._append(df, self.providers_table, _PROVIDERS, load_id, batch_size=100)

    @contextmanager
    def hiding_secrets(self) -> Iterator[None]:
        """Wrap Spark errors in `DatabaseError`, redacting the URL and password JDBC often leaks."""
        try:
            yield
        except (Py4JJavaError, PySparkException) as error:
            message = str(error).replace(self._url, "<database>")
            passwords = re.findall(r"password=([^;&]+)", self._url, re.IGNORECASE)
            for password in filter(
                None, [*passwords, self._properties.get("password")]
            ):
                message = message.replace(password, "<password>")
            raise DatabaseError(message) from None

    def _id_column(self) -> str:
        """Return the ID column name in the database's casing. Raise if any column is missing."""
        source_df = self.read_table(self.listings_table)
        column_lookup = {name.lower(): name for name in source_df.columns}
        if missing := [
            name
            for name in LISTING_COLUMN_ALIASES.values()
            if name not in column_lookup
        ]:
            raise DatabaseError(
                f"{self.listings_table} lacks the columns {', '.join(missing)}"
            )
        return column_lookup[LISTING_COLUMN_ALIASES["listing_id"]]

    def _read(self, **options) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            url=self._url, **self._properties
        )
        # Derby can't compare CLOBs, and ignores trailing spaces when it compares other text.
        reader = reader.options(
            pushDownPredicate=not self._is_derby, preferTimestampNTZ=True
        )
        with self.hiding_secrets():
            return reader.options(fetchsize=10_000, **options).load()

    def _append(
        self,
        df: DataFrame,
        table: str,
        spec: _TableSpec,
        load_id: str | None,
        batch_size: int,
    ) -> None:
        load_id = load_id or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]{1,200}", load_id, re.ASCII):
            raise ValueError(
                f"a load name has only letters, digits, '_', '.' and '-': {load_id!r}"
            )
        loads_table = f"{table}_loads"
        staging_table = f"{self._prefix}staging_{uuid.uuid4().hex}"
        self._create_if_absent(loads_table, ["name varchar(200) primary key"])
        with self._statement() as statement:
            if statement.executeQuery(
                f"select 1 from {loads_table} where name = '{load_id}'"
            ).next():
                return

        db_columns = [spec.names[name] for name in df.columns]
        key_defs = [f'"attempt" bigint {_IDENTITY}', '"row_key" bigint not null']
        self._create_if_absent(
            staging_table, key_defs + self._columns(spec, df.columns, checked=False)
        )
        try:
            with self.hiding_secrets():
                # Materialize the generated keys first so that a retried task writes the same ones.
                keyed_df = df.toDF(*db_columns).withColumn(
                    "row_key", F.monotonically_increasing_id()
                )
                writer = materialize(keyed_df).write.format("jdbc").mode("append")
                writer = writer.options(
                    url=self._url, dbtable=staging_table, **self._properties
                )
                writer.options(
                    batchsize=batch_size, numPartitions=self.max_connections
                ).save()
            self._move(
                staging_table,
                table,
                db_columns,
                f"insert into {loads_table} values ('{load_id}')",
            )
        finally:
            with self._statement() as statement:
                statement.execute(f"drop table {staging_table}")

    def _move(
        self,
        staging_table: str,
        table: str,
        db_columns: list[str],
        record_load_sql: str,
    ) -> None:
        """Insert one staged row per key and run `record_load_sql` in a single transaction."""
        columns = ", ".join(f'"{name}"' for name in db_columns)
        first_attempts_sql = (
            f'select min("attempt") as "first" from {staging_table} group by "row_key"'
        )
        deduplicated = (
            f'({first_attempts_sql}) firsts join {staging_table} on "attempt" = "first"'
        )
        with self._statement() as statement:
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            try:
                statement.execute(record_load_sql)
                statement.execute(
                    f"insert into {table} ({columns}) select {columns} from {deduplicated}"
                )
                connection.commit()
            finally:
                connection.rollback()

    def _columns(
        self, spec: _TableSpec, column_names, checked: bool = True
    ) -> list[str]:
        """Build DDL definitions for the given columns, including constraints if `checked`."""
        column_types = schemas.parse_column_types(spec.schema)
        column_defs = []
        for name in column_names:
            sql_type = column_types[name]
            constraint = spec.constraints.get(name, "")
            if sql_type == "string":
                sql_type = self._text_type(
                    spec.max_lengths.get(name), required=bool(constraint)
                )
            definition = f'"{spec.names[name]}" {_SQL_TYPES.get(sql_type, sql_type)}'
            column_defs.append(f"{definition} {constraint}" if checked else definition)
        return column_defs

    def _create_if_absent(self, table: str, column_defs: list[str]) -> None:
        with self._statement() as statement:
            try:
                statement.execute(f"select 1 from {table} where 1 = 0")
            except Py4JJavaError:
                if self._schema and self._schema.lower() not in _list_schemas(
                    statement
                ):
                    statement.execute(f"create schema {self._schema}")
                statement.execute(f"create table {table} ({', '.join(column_defs)})")

    def _text_type(self, max_length: int | None, required: bool) -> str:
        if not self._is_derby:
            return f"varchar({max_length})" if max_length else "text"
        # Derby counts UTF-16 code units, and accepts Spark's null strings only in CLOB columns.
        return f"varchar({2 * max_length})" if required else "clob"

    @contextmanager
    def _statement(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with self.hiding_secrets():
            connection = java.sql.DriverManager.getConnection(self._url, properties)
            try:
                yield connection.createStatement()
            finally:
                connection.close()


def _list_schemas(statement) -> list[str]:
    result_set = statement.getConnection().getMetaData().getSchemas()
    schema_names = []
    while result_set.next():
        schema_names.append(result_set.getString(1).lower())
    return schema_names
