"""Edge-case tests for the value parsers and data quality checks."""

import sys
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from reelmeter import schemas
from reelmeter.functions import title_values
from reelmeter.functions.text import WHITE_SPACE
from reelmeter.operators import cleaning
from reelmeter.queries import quality
from tests.support import assert_same_rows, make_dataframe, records


def run_html_cleaning(spark, input_column, texts, output_column, **options):
    items_df = make_dataframe(
        spark, schemas.HTML_ITEMS, [{input_column: text} for text in texts]
    )
    return dict(
        zip(
            texts,
            (
                row[output_column]
                for row in cleaning.clean_html_items(items_df, **options).collect()
            ),
        )
    )


@pytest.mark.parametrize(
    ("column", "result", "expected"),
    [
        ("title", "title", {"\n Up\xa0": "Up", "  ": "", "None": "None", None: None}),
        (
            "year_text",
            "release_year",
            {"(2019)": 2019, "2019": 2019, "()": None, "(2019-21)": None},
        ),
        (
            "rating_text",
            "rating",
            {"7.8 (12k)": 7.8, "7": 7, "7,8 (12k)": None, "nan": None, "1d": None},
        ),
        (
            "rating_text",
            "votes",
            {"7 (10k)": 10_000, "7 (1.5m)": 1_500_000, "7,8 (2K)": 2000, "7 (1.234)": 1}
            | {
                "7 (32.3k)": 32_300,
                "7 (4.1m)": 4_100_000,
                "7 (0.99999999999999999999k)": 999,
            }
            | {"7 (1,234)": None, "7 (2 mil)": None, "7": None},
        ),
        (
            "runtime_text",
            "runtime_min",
            {
                "2h 30min": 150,
                "2h30min": 150,
                "2h\xa030min": 150,
                "45min": 45,
                "2h min": 120,
            }
            | {"1h": 60, "1h 30 min": None, "90": None, "": None},
        ),
    ],
)
def test_parses_html_text_fields(spark, column, result, expected):
    assert run_html_cleaning(spark, column, list(expected), result) == expected


@pytest.mark.parametrize(
    ("column", "result", "expected"),
    [
        ("title", "title", {" None ": None, "Up": "Up"}),
        (
            "rating_text",
            "votes",
            {"7 (32.3k)": 32_299, "7 (4.1m)": 4_099_999, "7 (123)": 123},
        ),
        ("runtime_text", "runtime_min", {"1h": None, "1h 5min": 65}),
    ],
)
def test_legacy_parsing_preserves_known_bugs(spark, column, result, expected):
    assert (
        run_html_cleaning(spark, column, list(expected), result, legacy=True)
        == expected
    )


def test_formats_runtimes_as_hours_and_minutes(spark):
    expected = {150: "2h 30min", 120: "2h", 45: "45min", 0: "0min", 90.9: "1h 30min"}
    expected |= {-5: "55min", -60: "0min", -0.9: "0min", float("nan"): None, None: None}
    items_df = make_dataframe(
        spark, schemas.API_ITEMS, [{"runtime_min": minutes} for minutes in expected]
    )
    actual = [row.runtime_text for row in cleaning.clean_api_items(items_df).collect()]
    assert actual == list(expected.values())


def test_runtime_format_and_parse_round_trip(spark):
    formatted_df = spark.range(2000).withColumn(
        "text", title_values.format_runtime("id")
    )
    assert formatted_df.filter(
        ~title_values.parse_runtime("text").eqNullSafe(F.col("id"))
    ).isEmpty()


def test_extracted_at_defaults_to_fixed_current_time_truncated_to_seconds(spark):
    timestamped_df = cleaning.stamp_extraction(spark.range(8, numPartitions=4))
    (timestamp,) = {
        row.extracted_at for _ in range(2) for row in timestamped_df.collect()
    }
    assert timestamp.microsecond == 0 and timedelta(
        0
    ) <= datetime.now() - timestamp < timedelta(minutes=5)


def test_completeness_metrics_per_provider_and_column(spark, any_dir):
    column_values = defaultdict(list)
    for row in records(any_dir, "listings"):
        for column in schemas.LISTING_COLUMNS[3:]:
            column_values[row["provider_id"], column].append(row[column])
    expected = []
    for key, values in column_values.items():
        n_null = values.count(None)
        n_blank = sum(isinstance(value, str) and not value.strip() for value in values)
        completeness = (len(values) - n_null - n_blank) / len(values)
        expected.append(
            (
                *key,
                len(values),
                n_null,
                n_blank,
                len(set(values) - {None}),
                completeness,
            )
        )
    assert_same_rows(quality.listing_completeness(spark, any_dir), expected)


def test_whitespace_matches_python_isspace_except_information_separators():
    python_whitespace = {
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")
