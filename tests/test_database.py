"""Tests for JDBC reads and writes, using the embedded Derby database bundled with Spark."""

import traceback

import pytest
from pyspark.sql import DataFrameWriter
from reelmeter.schemas import LISTING_COLUMN_ALIASES
from reelmeter.sources.database import Database, DatabaseError
from reelmeter.sources.tables import DEFAULT_PROVIDERS, load_providers, read_table
from tests.support import assert_same_rows, listings
from tests.test_storage import items


def test_append_uses_database_column_names_and_generated_ids(spark):
    database = Database.configured(spark)
    for title in ("first", "second"):
        database.append_listings(
            listings(spark, [{"listing_id": 99, "title": title}]), batch_size=1
        )
    assert database.read_table("listings").columns == list(
        LISTING_COLUMN_ALIASES.values()
    )
    actual_df = database.read_query('select "id", "titulo" from listings')
    assert_same_rows(actual_df, [(1, "first"), (2, "second")])
    assert database.read_listings().filter("title = 'first'").count() == 1


def test_provider_table_rejects_duplicate_keys(spark):
    database = Database.configured(spark)
    database.append_providers(load_providers(spark))
    with pytest.raises(DatabaseError, match="duplicate key"):
        database.append_providers(load_providers(spark))
    assert_same_rows(database.read_providers(), DEFAULT_PROVIDERS)


def test_missing_table_raises_error(spark):
    with pytest.raises(DatabaseError, match="does not exist"):
        Database.configured(spark).read_listings()


def get_table_names(database) -> set[str]:
    tables_df = database.read_query(
        "select schemaname, tablename from sys.systables natural join sys.sysschemas"
        " where tabletype = 'T'"
    )
    return {".".join(row).lower() for row in tables_df.collect()}


def test_append_is_idempotent_when_tasks_commit_twice(spark, monkeypatch):
    original_save = DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: [original_save(writer), original_save(writer)],
    )
    database = Database.configured(spark, schema="films", listings_table="seen")
    for _ in range(2):
        database.append_listings(
            listings(spark, [{"title": "same"}] * 3).repartition(2), "load-1"
        )
    assert database.read_listings().count() == 3
    assert get_table_names(database) == {"films.seen", "films.seen_loads"}


def test_failed_load_rolls_back_and_can_be_retried(spark):
    database = Database.configured(spark)
    with pytest.raises(DatabaseError, match="duplicate key"):
        database.append_listings(
            listings(spark, [{}, {"listing_id": 1}]), "load-1", keep_ids=True
        )
    database.append_listings(listings(spark, [{}]), "load-1")
    assert database.read_listings().count() == 1


def test_rejects_missing_columns_and_invalid_identifiers(spark):
    database = Database.configured(spark, listings_table="providers")
    database.append_providers(load_providers(spark))
    with pytest.raises(DatabaseError, match="lacks the columns id, categoria"):
        database.read_listings()
    with pytest.raises(ValueError, match="database name"):
        Database.configured(spark, schema="a; drop table b")
