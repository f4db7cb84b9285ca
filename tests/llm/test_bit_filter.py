"""Test that the Bloom filter has no false negatives and remains selective as it fills."""

import numpy as np
import pytest

from dyadlake.llm import bit_filter
from dyadlake.llm.bit_filter import BlockedBloomFilter, without
from tests.support import column, explain_plan

N_HASHES = 4000


def make_hashes_df(spark, start, stop):
    return spark.range(start, stop).selectExpr("xxhash64(id) AS value")


@pytest.mark.parametrize(
    ("max_bits", "most_strays"),
    [(2**27, 0.001), (2**16, 0.01), (2**14, 0.2), (2**8, 1)],
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, max_bits, most_strays
):
    monkeypatch.setattr(bit_filter, "MAX_BITS", max_bits)
    bloom = BlockedBloomFilter(make_hashes_df(spark, 0, N_HASHES))
    matches = bloom.may_hold(
        np.array(column(make_hashes_df(spark, 0, 10 * N_HASHES), "value"))
    )
    assert matches[:N_HASHES].all()
    assert matches[N_HASHES:].mean() <= most_strays
    assert bloom.cells.nbytes * 8 <= max_bits


def test_empty_filter_matches_nothing(spark):
    assert (
        not BlockedBloomFilter(make_hashes_df(spark, 0, 0))
        .may_hold(np.arange(-500, 500))
        .any()
    )


@pytest.mark.parametrize(
    ("max_bits", "is_used"), [(2**27, True), (2**9, True), (2**6, False)]
)
def test_anti_join_is_exact_at_any_filter_saturation(
    spark, monkeypatch, max_bits, is_used
):
    monkeypatch.setattr(bit_filter, "MAX_BITS", max_bits)
    unmatched_df = without(spark.range(900), spark.range(0, 900, 3), ["id"])
    assert column(unmatched_df, "id", "id") == [n for n in range(900) if n % 3]
    assert ("Python" in explain_plan(unmatched_df)) == is_used
