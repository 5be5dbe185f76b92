"""Check that results are unchanged after an executor's shuffle files and cached blocks are lost."""

import pytest

from reelmeter.llm.near_duplicates import near_duplicate_groups
from reelmeter.llm.queries import packing_layout
from reelmeter.llm.sharding import assign_shards
from reelmeter.llm.substrings import remove_repeated_passages
from tests.llm.corpora import make_edge_case_documents, documents
from tests.support import assert_same_rows

OPERATORS = {
    "near duplicates": near_duplicate_groups,
    "packing": packing_layout,
    "repeated passages": remove_repeated_passages,
    "sharding": lambda docs: assign_shards(docs, 3),
}


def simulate_executor_loss(spark) -> None:
    """Drop the shuffle outputs and cached blocks of the local session's only executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_shuffle_recomputation(spark, name):
    result = OPERATORS[name](documents(spark, make_edge_case_documents()))
    expected = result.collect()
    simulate_executor_loss(spark)
    assert expected
    assert_same_rows(result, expected)
