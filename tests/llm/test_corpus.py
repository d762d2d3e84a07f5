import pytest
from pyspark.sql import functions as F

from meterloom.llm.corpus import deduplicate_with_counts, merge_duplicate_ids
from tests.llm.support import make_documents
from tests.support import assert_rows_equal

ROWS = [
    (1, "a"),
    (2, "b"),
    (2, "b"),
    (2, "c"),
    (3, None),
    (3, ""),
    (None, "d"),
    (None, "d"),
]


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_counts_duplicate_rows(spark, broadcast_ids):
    counts_df = deduplicate_with_counts(make_documents(spark, ROWS), broadcast_ids)
    assert_rows_equal(counts_df, [(1, "a", 1), (2, "b", 2), (2, "c", 1), (3, "", 2)])


def test_merges_only_rows_with_duplicate_ids(spark):
    docs = make_documents(spark, ROWS).select("doc_id", "text")
    merged_df = merge_duplicate_ids(
        docs, lambda grouped: grouped.agg(F.count("*").cast("string").alias("text"))
    )
    assert_rows_equal(merged_df, [(1, "a"), (2, "3"), (3, "2")])
