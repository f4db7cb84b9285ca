"""Tests that vectorized enrichment produces exactly the same rows as window functions."""

import random
from operator import itemgetter

import pyarrow as pa
import pytest

from dyadlake.operators import sorted_matches
from dyadlake.operators.enrichment import Sizes, enrich_rounds
from dyadlake.schemas import SIDE_KEYS
from dyadlake.settings import MAX_GROUP_ROWS
from dyadlake.sources.batches import BatchTable
from tests.support import (
    arrow_table,
    make_input_df,
    match,
    records,
    rewrite_row,
    session_settings,
)


@pytest.fixture(scope="module")
def log():
    """Generate synthetic played rounds with gaps, rewrites, null payoffs and boundary values."""
    rng, rows = random.Random(7), []
    for run_id, match_id, length in [
        ("a", 0, 90),
        ("a", 1, 1),
        ("b", 1, 30),
        ("b", 2, 9),
    ]:
        moves = ("".join(rng.choices("CD", k=length)) for _ in "ab")
        for row in match(*moves, run_id=run_id, match_id=match_id):
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                null_override = {
                    rng.choice(
                        ["payoff_a", "payoff_b", "cumulative_a", "reasoning_a"]
                    ): None
                }
                rows.append(
                    rewrite_row(
                        row, action_a=rng.choice("CD"), reasoning_b="é", **null_override
                    )
                )
    rows += [
        rewrite_row(rows[-1], round=n, payoff_a=1) for n in (-(2**31), -7, 0, 2**31 - 1)
    ]
    return [
        *rows,
        rows[0],
        rewrite_row(rows[0], run_id="c", payoff_a=None, payoff_b=None),
    ]


@pytest.mark.parametrize("sizes", [(50, 100), (1, 1), (3, 7)])
def test_enrichment_is_independent_of_batch_boundaries(spark, log, sizes, monkeypatch):
    windowed_df = enrich_rounds(
        make_input_df(spark, "match_rounds", log), Sizes(*sizes)
    )
    expected = records(windowed_df, *SIDE_KEYS, "round")
    sorted_rows = sorted(log, key=itemgetter("run_id", "match_id", "round", "row_seq"))
    monkeypatch.setattr(sorted_matches, "CHUNK_BYTES", 1)
    for batch_size in (1, 2, 3, 16, 1000):
        batches = arrow_table("match_rounds", sorted_rows).to_batches(batch_size)
        assert (
            pa.Table.from_batches(sorted_matches.enrich(batches, *sizes)).to_pylist()
            == expected
        )


@pytest.mark.parametrize(
    ("has_sink", "group_rows"), [(True, 1000), (True, 60), (False, 60)]
)
def test_silver_output_is_identical_across_write_strategies(
    spark, lake, log, has_sink, group_rows, monkeypatch
):
    if not has_sink:
        monkeypatch.setattr(BatchTable, "has_sink", lambda table: False)
    rounds_df = make_input_df(spark, "match_rounds", log)
    with session_settings(spark, {MAX_GROUP_ROWS: group_rows}):
        lake.silver.enrich_pending(rounds_df)
    expected = records(enrich_rounds(rounds_df), *SIDE_KEYS, "round")
    assert records(lake.silver.read(), *SIDE_KEYS, "round") == expected
    expected_counts = {
        run_id: sum(row["run_id"] == run_id for row in expected) for run_id in "abc"
    }
    assert (
        dict(lake.silver.runs().select("run_id", "n_rows").collect()) == expected_counts
    )
