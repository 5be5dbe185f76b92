"""Filtering on columns that are expensive to compute."""

from pyspark.sql import DataFrame


def select_where(df: DataFrame, condition: str, *columns: str) -> DataFrame:
    """Filter and project like `where(condition).selectExpr(*columns)`, without recomputing columns.

    Predicate pushdown inlines upstream projection expressions into the filter, so a row is parsed
    again for every reference to a parsed value. A generator that emits zero or one row avoids
    this because Spark does not push it down.
    """
    return df.selectExpr(
        f"inline(if({condition}, array(struct({', '.join(columns)})), null))"
    )
