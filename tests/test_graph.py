import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchmill.operators.graph import connected_components, page_rank
from matchmill.plans import match_graph
from tests.rows import log, won
from tests.support import assert_same_rows, records, stored, to_sorted_tuples


def load_decided_matches(data_dir):
    """Return (winner, loser, logged_at) for each deduplicated match won by one of its two distinct players."""
    matches = {row["event_id"]: row for row in stored(data_dir, "match_log")}.values()
    match_players = (({row["user_a"], row["user_b"]} - {None}, row) for row in matches)
    return [
        (row["winner"], (players - {row["winner"]}).pop(), row["logged_at"])
        for players, row in match_players
        if len(players) == 2 and row["winner"] in players
    ]


def compute_exact_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes.index(target), nodes.index(source)] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport_probs = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0), teleport_probs
    )
    return dict(zip(nodes, scores))


def test_connected_components_on_chain_star_and_isolated_node(spark):
    chain = [f"c{n:03}" for n in random.Random(2).sample(range(400), 400)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"fan{n}") for n in range(200)),
        ("alone", "alone"),
    ]
    components = to_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "a string, b string"))
    )

    assert len({node for node, _, _ in components}) == len(components) == 602
    assert Counter(
        (node[0], component, size) for node, component, size in components
    ) == {
        ("c", "c000", 400): 400,
        ("f", "fan0", 201): 200,
        ("h", "fan0", 201): 1,
        ("a", "alone", 1): 1,
    }


def test_connected_components_query_planning_scales_to_long_chains(spark):
    components_df = connected_components(
        spark.range(100_000).selectExpr("id", "id + 1")
    )
    assert to_sorted_tuples(components_df.groupBy("component", "size").count()) == [
        (0, 100_001, 100_001)
    ]


def test_page_rank_converges_on_chains_and_cycles(spark):
    edges = [(f"n{n}", f"n{n + 1}") for n in range(40)] + [
        ("n40", "n39"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
    ]
    edges += [(f"fan{n}", "n0") for n in range(300)] + [("n3", "sink")]
    scores_df = page_rank(
        spark.createDataFrame(
            [(*edge, 1) for edge in edges], ["source", "target", "weight"]
        )
    )
    assert dict(to_sorted_tuples(scores_df)) == pytest.approx(
        compute_exact_page_rank(edges), rel=1e-3
    )


def test_win_rank_equals_page_rank_of_decided_matches(spark, odd_dir):
    edges = [(loser, winner) for winner, loser, _ in load_decided_matches(odd_dir)]
    ranks = records(match_graph.player_win_rank(spark, odd_dir))

    assert {row["user_id"]: row["score"] for row in ranks} == pytest.approx(
        compute_exact_page_rank(edges), rel=1e-3
    )
    assert sum(row["score"] for row in ranks) == pytest.approx(1)
    losses, wins = (Counter(user_ids) for user_ids in zip(*edges))
    assert all(
        (row["wins"], row["losses"]) == (wins[row["user_id"]], losses[row["user_id"]])
        for row in ranks
    )


def test_weekly_ratings_match_sequential_elo_updates(spark, odd_dir):
    matches_by_week = defaultdict(list)
    for winner, loser, logged_at in load_decided_matches(odd_dir):
        matches_by_week[
            logged_at.date() - datetime.timedelta(logged_at.weekday())
        ].append((winner, loser))
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for week, matches in sorted(matches_by_week.items()):
        score_deltas = defaultdict(list)
        for winner, loser in matches:
            for player, opponent, score in ((winner, loser, 1), (loser, winner, 0)):
                score_deltas[player].append(
                    score
                    - 1 / (1 + 10 ** ((ratings[opponent] - ratings[player]) / 400))
                )
        for player, deltas in score_deltas.items():
            ratings[player] += min(32, 700 / len(deltas)) * sum(deltas)
            expected.append(
                {
                    "user_id": player,
                    "week_start": week,
                    "matches": len(deltas),
                    "rating": ratings[player],
                }
            )
    assert_same_rows(
        records(match_graph.player_rating_weekly(spark, odd_dir)), expected
    )


def test_win_trading_rings_connect_pairs_that_meet_thresholds(spark, tables):
    short_wins = (
        [("b", "a")] * 3
        + [("b", "c")] * 9
        + [("c", "b")]
        + [("d", "c")] * 8
        + [("c", "d")]
        + [("e", "f")] * 2
    )
    matches = [won(*pair, duration=29) for pair in short_wins] + [
        won("e", "f", duration=30)
    ]
    rings_df = match_graph.win_trading_rings(spark, tables(match_log=log(matches)))
    assert to_sorted_tuples(rings_df) == [
        ("a", "a", 3, 1, 0),
        ("b", "a", 3, 2, 12),
        ("c", "a", 3, 1, 1),
    ]
