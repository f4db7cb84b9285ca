"""Check bundled and join-based population dynamics and clubs against plain Python references."""

import random
from collections import defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from dyadlake.operators import ecology
from dyadlake.operators.totals import raw_totals
from dyadlake.plans import behaviour
from dyadlake.settings import MAX_BROADCAST_ROWS
from dyadlake.sources.inputs import read_table
from tests.support import (
    assert_same_rows,
    clean_sides,
    match,
    records,
    session_settings,
    write_tables,
)


def rows_by_pair(data_dir):
    runs = defaultdict(lambda: defaultdict(list))
    for rows in clean_sides(data_dir).values():
        for row in rows:
            runs[row["run_id"]][row["player"], row["opponent"]].append(row)
    return runs


def expected_shares(data_dir, generations, snapshot_interval):
    for run_id, pairs in rows_by_pair(data_dir).items():
        reciprocal_pairs = [pair for pair in pairs if pair[::-1] in pairs]
        mean_payoffs = {
            pair: fmean(row["payoff"] for row in pairs[pair])
            for pair in reciprocal_pairs
        }
        players = {player for player, _ in mean_payoffs}
        shares = {player: 1 / len(players) for player in players}
        for generation in range(1, generations + 1):
            weights = {}
            for player in players:
                opponents = [
                    opponent
                    for opponent in players
                    if (player, opponent) in mean_payoffs
                ]
                shifted_payoffs = [
                    mean_payoffs[player, opponent] - min(mean_payoffs.values()) + 1
                    for opponent in opponents
                ]
                weights[player] = shares[player] * fmean(
                    shifted_payoffs, [shares[opponent] for opponent in opponents]
                )
            shares = {
                player: weights[player] / sum(weights.values()) for player in players
            }
            if generation % snapshot_interval == 0:
                snapshot_key = {"run_id": run_id, "generation": generation}
                yield from (
                    snapshot_key | {"player": player, "share": shares[player]}
                    for player in players
                )


def expected_clubs(data_dir):
    for run_id, pairs in rows_by_pair(data_dir).items():
        adjacency = {name: set() for pair in pairs for name in pair}
        for player, opponent in pairs:
            rows = pairs[player, opponent] + pairs.get((opponent, player), [])
            n_mutual_coop = sum(
                row["action"] == row["opponent_action"] == "C" for row in rows
            )
            if player != opponent and 10 * n_mutual_coop >= 9 * len(rows):
                adjacency[player].add(opponent)
                adjacency[opponent].add(player)
        for name in adjacency:
            component = {name}
            for _ in adjacency:
                component = component.union(
                    *(adjacency[member] for member in component)
                )
            club_stats = {
                "club": min(component),
                "club_size": len(component),
                "n_links": len(adjacency[name]),
            }
            yield {"run_id": run_id, "player": name, **club_stats}


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_population_shares_follow_replicator_dynamics(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = list(expected_shares(data_dir, 50, 10))
    assert_same_rows(records(behaviour.population_shares(spark, data_dir)), expected)


def test_population_shares_match_reference_with_join_fallback(spark, odd_dir):
    pairs = ecology.pair_payoffs(raw_totals(read_table(spark, odd_dir, "match_rounds")))
    with session_settings(spark, {MAX_BROADCAST_ROWS: 8}):
        shares = ecology.population_shares(pairs, generations=4, every=2)
    assert_same_rows(records(shares), list(expected_shares(odd_dir, 4, 2)))


def test_clubs_are_connected_components(spark, any_dir):
    clubs = records(behaviour.cooperation_clubs(spark, any_dir))
    assert_same_rows(clubs, list(expected_clubs(any_dir)))


@pytest.mark.parametrize("max_rows", [1000, 20], ids=["bundled", "through_joins"])
def test_long_chain_splits_at_edge_below_cooperation_threshold(
    spark, tmp_path, max_rows
):
    players = random.Random(1).sample([f"p{n:02}" for n in range(40)], 40)
    rounds = []
    for match_id, pair in enumerate(pairwise(players)):
        n_defections = 2 if match_id == 30 else 1
        rounds += match(
            "C" * 10,
            "C" * (10 - n_defections) + "D" * n_defections,
            *pair,
            match_id=match_id,
        )
    data_dir = write_tables(tmp_path, {"match_rounds": rounds})
    with session_settings(spark, {MAX_BROADCAST_ROWS: max_rows}):
        clubs = records(behaviour.cooperation_clubs(spark, data_dir))
    assert {row["club_size"] for row in clubs} == {31, 9}
    assert_same_rows(clubs, list(expected_clubs(data_dir)))
