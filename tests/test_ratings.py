"""Tests that compare the rating models with single-node reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from courtbook.models import elo
from courtbook.models.elo import team_elo_ratings
from courtbook.models.ratings import (
    adjusted_plus_minus,
    team_strength_ratings,
    team_win_pagerank,
)
from tests.building import write_tables
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    index_by_key,
    collect_rows,
)
from tests.explaining import written_plans


@pytest.fixture(params=["odd", "small"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("games_per_block", [20, 10_000])
def test_elo_matches_sequential_replay(spark, tables, games_per_block):
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    games = collect_rows(run_reference_query(tables, "decided_games"))
    for game in sorted(games, key=lambda game: (game["game_date"], game["game_id"])):
        home, away = (
            (game["season"], game[f"{side}_team_id"]) for side in ("home", "away")
        )
        row = {
            "game_id": game["game_id"],
            "season": game["season"],
            "home_before": ratings[home],
            "away_before": ratings[away],
        }
        win_prob = 1 / (1 + 10 ** ((ratings[away] - ratings[home] - 100) / 400))
        rating_delta = 20 * ((game["home_score"] > game["away_score"]) - win_prob)
        ratings[home] += rating_delta
        ratings[away] -= rating_delta
        expected.append(
            {
                **row,
                "home_expected": win_prob,
                "home_after": ratings[home],
                "away_after": ratings[away],
            }
        )
    assert_same_rows(
        team_elo_ratings(spark, tables, games_per_block), expected, tolerance=0
    )


def test_elo_replays_each_game_once(spark, odd, monkeypatch):
    n_replayed = spark.sparkContext.accumulator(0)
    replay = elo._replay
    monkeypatch.setattr(
        elo,
        "_replay",
        lambda games, entries: n_replayed.add(len(games)) or replay(games, entries),
    )
    assert team_elo_ratings(spark, odd, games_per_block=20).count() == n_replayed.value


def test_elo_replays_connected_components_separately(spark, tmp_path, monkeypatch):
    """Teams 1 to 4 form one connected component. Only a game in the next season connects them to 5 and 6."""
    matchups = [
        (2020, 1, 2),
        (2020, 5, 6),
        (2020, 3, 4),
        (2020, 6, 5),
        (2020, 2, 3),
        (2021, 4, 5),
    ]
    games = [
        dict(
            game_id=n,
            game_date=datetime(year, 1, 1),
            home_team_id=a,
            away_team_id=b,
            home_score=9,
            away_score=8,
        )
        for n, (year, a, b) in enumerate(matchups)
    ]
    replay = elo._replay

    def record_replay(games, entries):
        (tmp_path / f"group {sorted(games['game_id'].to_pylist())}").touch()
        return replay(games, entries)

    monkeypatch.setattr(elo, "_replay", record_replay)
    assert team_elo_ratings(spark, write_tables(tmp_path, games=games)).count() == len(
        games
    )
    assert {path.name for path in tmp_path.glob("group *")} == {
        "group [0, 2, 4]",
        "group [1, 3]",
        "group [5]",
    }


def test_strength_ratings_match_closed_form_solution(spark, tables):
    results = collect_rows(run_reference_query(tables, "team_results"))
    team_idx = {
        team: n
        for n, team in enumerate({(row["season"], row["team_id"]) for row in results})
    }
    matchups = np.zeros((len(team_idx), len(team_idx)))
    margins = np.zeros(len(team_idx))
    for row in results:
        matchups[
            team_idx[row["season"], row["team_id"]],
            team_idx[row["season"], row["opponent_id"]],
        ] += 1
        margins[team_idx[row["season"], row["team_id"]]] += row["margin"]
    n_games = matchups.sum(axis=1)
    strength = np.linalg.solve(np.diag(n_games + 5) - matchups, margins)

    actual = index_by_key(team_strength_ratings(spark, tables), "season", "team_id")
    assert actual.keys() == team_idx.keys()
    for team, n in team_idx.items():
        expected = [
            n_games[n],
            margins[n] / n_games[n],
            100 + strength[n],
            100 + matchups[n] @ strength / n_games[n],
        ]
        assert list(actual[team].values())[2:] == pytest.approx(expected, rel=1e-4)


def test_pagerank_matches_closed_form_solution(spark, tables):
    results = collect_rows(run_reference_query(tables, "team_results"))
    team_idx = {team: n for n, team in enumerate({row["team_id"] for row in results})}
    wins = np.zeros((len(team_idx), len(team_idx)))
    for row in results:
        wins[team_idx[row["team_id"]], team_idx[row["opponent_id"]]] += row["won"]
    losses = wins.sum(axis=0)
    transition_matrix = np.where(
        losses > 0, wins / np.maximum(losses, 1), 1 / len(team_idx)
    )
    scores = np.linalg.solve(
        np.eye(len(team_idx)) - 0.85 * transition_matrix, np.full(len(team_idx), 0.15)
    )

    actual = index_by_key(team_win_pagerank(spark, tables), "team_id")
    assert actual.keys() == team_idx.keys()
    for team, n in team_idx.items():
        assert list(actual[team].values())[1:] == pytest.approx(
            [wins[n].sum(), losses[n], scores[n]], rel=1e-3
        )


def test_adjusted_plus_minus_matches_ridge_regression(spark, tables, tmp_path):
    lineups = defaultdict(list)
    for row in collect_rows(run_reference_query(tables, "appearances")):
        lineups[row["game_id"], row["team_id"]].append(
            (row["person_id"], row["num_minutes"])
        )
    exposures = []
    margins = []
    n_games = Counter()
    minutes = Counter()
    for game in collect_rows(run_reference_query(tables, "decided_games")):
        sides = {
            5: lineups[game["game_id"], game["home_team_id"]],
            -5: lineups[game["game_id"], game["away_team_id"]],
        }
        if all(sides.values()):
            exposures.append(
                {
                    person_id: weight * n / sum(dict(side).values())
                    for weight, side in sides.items()
                    for person_id, n in side
                }
            )
            margins.append(game["home_score"] - game["away_score"])
            n_games.update(exposures[-1].keys())
            minutes.update(dict(sides[5] + sides[-5]))
    design = np.array(
        [
            [*(row.get(person_id, 0.0) for person_id in n_games), 1.0]
            for row in exposures
        ]
    )
    *coefs, intercept = np.linalg.solve(
        design.T @ design + np.diag([10.0] * len(n_games) + [0.0]), design.T @ margins
    )

    actual = index_by_key(
        adjusted_plus_minus(spark, tables, str(tmp_path)), "person_id"
    )
    assert actual.keys() == n_games.keys()
    for person_id, coef in zip(n_games, coefs):
        assert list(actual[person_id].values())[1:] == pytest.approx(
            [n_games[person_id], minutes[person_id], coef], abs=0.05
        )
    assert spark.read.parquet(str(tmp_path / "home_constant.parquet")).first()[
        0
    ] == pytest.approx(intercept, abs=0.05)


@pytest.mark.parametrize(
    "job",
    [team_elo_ratings, team_strength_ratings, team_win_pagerank, adjusted_plus_minus],
)
def test_empty_input_returns_no_ratings(spark, empty, job):
    assert job(spark, empty).isEmpty()


def test_pagerank_iterations_do_not_broadcast(spark, odd):
    with written_plans() as plans:
        team_win_pagerank(spark, odd)
    iteration_plans = [plan for plan in plans if "CollectMetrics" in plan]
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)
