"""Exact copies across several arrivals that share one state."""

import pytest
from pyspark.sql import functions as F

from laborlens.llm.exact_dedup import find_exact_copies, sha256

# Made-up texts: the second arrival repeats some of the first, one of them with more blanks.
FIRST = [(1, "a b"), (2, "ab"), (3, "c"), (3, "c"), (4, None)]
SECOND = [(0, "ab"), (5, "a  b  "), (6, "d"), (7, " "), (8, "c")]


def colliding(body):
    """The same digest for all texts."""
    return F.when(F.length(body) >= 0, "x")


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_a_later_arrival_is_compared_with_earlier_ones(spark, tmp_dir, digest):
    def arrive(rows):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
        found = find_exact_copies(docs, digest, f"{tmp_dir}/state").collect()
        return sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found)

    assert arrive(FIRST) == [(1, 1, 2, True), (2, 1, 2, False), (3, 3, 2, False), (3, 3, 2, True), (4, 4, 1, True)]
    assert arrive(SECOND) == [(0, 5, 4, False), (5, 5, 4, True), (6, 6, 1, True), (7, 7, 2, True), (8, 3, 3, False)]
    assert arrive([]) == []
