"""End-to-end tests for the command-line interface."""

import pytest

from reelmeter.cli import main
from reelmeter.queries import reports
from reelmeter.sources.tables import read_table
from tests.support import assert_same_rows


def test_query_filters_providers_by_name(spark, odd_dir, tmp_path):
    name, *other_names = (
        row.provider for row in reports.distinct_providers(spark, odd_dir).collect()
    )
    main(
        [
            "query",
            "comparison_table",
            odd_dir,
            "--to",
            str(tmp_path / "some"),
            "--names",
            name,
        ]
    )
    assert spark.read.parquet(str(tmp_path / "some")).count() == 1 + other_names.count(
        name
    )
    with pytest.raises(SystemExit, match="takes no --names"):
        main(["query", "catalog_size", odd_dir, "--names", name])


def test_query_writes_result_to_parquet(spark, odd_dir, tmp_path):
    main(["query", "catalog_size", odd_dir, "--to", str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        reports.catalog_size(spark, odd_dir),
    )


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
