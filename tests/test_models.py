"""Model tests: holdout accuracy, target leakage, and agreement with brute-force results."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from courtbook.analytics.sketches import approx_distinct_players, merge_player_sketches
from courtbook.crosscheck import build_reference_sql
from courtbook.models.anomalies import LINE_MEASURES, box_score_anomalies
from courtbook.models.forecasts import home_win_model, player_points_forecast
from courtbook.models.imputation import attendance_imputation, position_classifier
from courtbook.models.projection import career_projection, career_projection_backtest
from courtbook.models.styles import (
    STYLE_MEASURES,
    player_archetypes,
    similar_player_seasons,
)
from tests.building import game, line, write_tables
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    index_by_key,
    collect_rows,
    run_sql,
    to_sorted_tuples,
)
from tests.explaining import get_query_plan
from tests.odd_league import generate_edge_case_league


def evaluation(spark, output_dir) -> list[dict]:
    return collect_rows(spark.read.parquet(str(output_dir / "evaluation.parquet")))


def split_at_latest_season(data_dir: str, query_name: str, label_expr: str) -> dict:
    sql = f"""
        WITH examples AS (SELECT {label_expr} AS answer, season = max(season) OVER () AS held_out
            FROM ({build_reference_sql(query_name)}) WHERE answer IS NOT NULL)
        SELECT avg(answer) FILTER (NOT held_out) AS mean, count(*) FILTER (held_out) AS n FROM examples"""
    return collect_rows(run_sql(data_dir, sql))[0]


def test_home_win_model_beats_home_win_rate_baseline(spark, medium, tmp_path):
    labels, probs = np.array(
        to_sorted_tuples(
            home_win_model(spark, medium, str(tmp_path)),
            "home_won",
            "home_win_probability",
        )
    ).T
    split_stats = split_at_latest_season(
        medium, "decided_games", "(home_score > away_score)::INTEGER"
    )
    loss, baseline_loss = (
        -np.log(np.where(labels, p, 1 - p)).mean() for p in (probs, split_stats["mean"])
    )
    assert len(labels) == split_stats["n"] and 0 < probs.min() and probs.max() < 1
    assert loss < 0.98 * baseline_loss
    assert_same_rows(
        evaluation(spark, tmp_path),
        [
            {
                "n_predictions": len(labels),
                "log_loss": loss,
                "baseline_log_loss": baseline_loss,
            }
        ],
    )


def test_points_forecast_beats_mean_baseline(spark, small, tmp_path):
    forecasts_df = player_points_forecast(spark, small, str(tmp_path))
    actual, predicted = np.array(
        to_sorted_tuples(forecasts_df, "points", "predicted_points")
    ).T
    split_stats = split_at_latest_season(small, "appearances", "points")
    assert len(actual) == split_stats["n"] and predicted.min() >= 0
    assert (
        abs(actual - predicted).mean() < 0.8 * abs(actual - split_stats["mean"]).mean()
    )
    assert (tmp_path / "model" / "metadata").exists()


def test_position_classifier_beats_majority_class_baseline(spark, small, tmp_path):
    pairs = to_sorted_tuples(
        position_classifier(spark, small, str(tmp_path)),
        "listed_position",
        "predicted_position",
    )
    assert {predicted for _, predicted in pairs} == {"guard", "forward", "center"}
    labelled = [pair for pair in pairs if pair[0]]
    majority_count = max(Counter(label for label, _ in labelled).values())
    assert sum(
        label == predicted for label, predicted in labelled
    ) - majority_count > 0.25 * len(labelled)
    assert len(evaluation(spark, tmp_path)) == 3


def test_attendance_imputation_halves_mean_baseline_error(spark, small):
    rows = np.array(
        to_sorted_tuples(
            attendance_imputation(spark, small),
            "known_attendance",
            "estimated_attendance",
        ),
        dtype=float,
    )
    actual, estimated = rows[~np.isnan(rows[:, 0])].T
    assert (
        len(rows) == len(run_sql(small, "FROM games"))
        and np.isfinite(rows[:, 1]).all()
        and rows[:, 1].min() > 0
    )
    assert abs(actual - estimated).mean() < 0.5 * abs(actual - actual.mean()).mean()


def tamper_with_last_days(tables: dict) -> set:
    """Overwrite outcomes at or after a fixed cutoff in place; return the IDs of games at or before it."""
    cutoff = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    game_dates = {
        row["game_id"]: row["game_date"] for row in tables["games"] if row["game_date"]
    }
    for row in tables["games"] + tables["player_statistics"]:
        if game_dates.get(row["game_id"], datetime.min) >= cutoff:
            row.update(
                {
                    name: 300
                    for name in ("away_score", "points", "num_minutes")
                    if (row.get(name) or 0) > 0
                }
            )
    return {game_id for game_id, game_date in game_dates.items() if game_date <= cutoff}


def tamper_with_one_crowd(tables: dict) -> set:
    row = next(row for row in tables["games"] if (row["attendance"] or 0) > 0)
    row["attendance"] = 2_000_000
    return {row["game_id"]}


@pytest.mark.parametrize(
    ("job", "tamper", "key", "prediction"),
    [
        (home_win_model, tamper_with_last_days, ["game_id"], "home_win_probability"),
        (
            player_points_forecast,
            tamper_with_last_days,
            ["game_id", "person_id"],
            "predicted_points",
        ),
        (
            attendance_imputation,
            tamper_with_one_crowd,
            ["game_id"],
            "estimated_attendance",
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, odd, tmp_path, job, tamper, key, prediction
):
    tables = generate_edge_case_league(seed=1)
    game_ids = tamper(tables)
    original = index_by_key(job(spark, odd), *key)
    perturbed = index_by_key(job(spark, write_tables(tmp_path, **tables)), *key)
    keys_to_compare = [k for k, row in original.items() if row["game_id"] in game_ids]
    assert keys_to_compare and original != perturbed
    assert [original[k][prediction] for k in keys_to_compare] == [
        perturbed[k][prediction] for k in keys_to_compare
    ]


def test_position_classifier_excludes_own_label_from_training(spark, tmp_path):
    players = [
        {"person_id": n, "height": 70 + n % 3, "is_guard": True} for n in range(30)
    ]
    players.append({"person_id": 30, "height": 90, "is_center": True})
    source = write_tables(
        tmp_path, players=players, player_statistics=[line(n, 1) for n in range(31)]
    )
    assert set(
        to_sorted_tuples(position_classifier(spark, source), "predicted_position")
    ) == {("guard",)}


@pytest.mark.parametrize(
    "job",
    [
        home_win_model,
        player_points_forecast,
        position_classifier,
        attendance_imputation,
        career_projection,
        player_archetypes,
    ],
)
def test_models_handle_single_game_and_empty_input(spark, empty, tmp_path, job):
    stat_line = line(1, 1, num_minutes=100, **dict.fromkeys(STYLE_MEASURES, 1))
    source = write_tables(
        tmp_path,
        games=[game(1, datetime(2025, 1, 1))],
        players=[{"person_id": 1}],
        player_statistics=[stat_line],
    )
    assert (
        len(collect_rows(job(spark, source))),
        len(collect_rows(job(spark, empty))),
    ) == (1, 0)


@pytest.fixture(scope="module")
def profiles(small) -> dict[tuple, np.ndarray]:
    rate_exprs = ", ".join(f"sum({name}) / sum(num_minutes)" for name in STYLE_MEASURES)
    sql = f"""
        SELECT person_id, season, [{rate_exprs}] AS rates FROM ({build_reference_sql("appearances")})
        WHERE {" + ".join(STYLE_MEASURES)} IS NOT NULL GROUP BY ALL HAVING sum(num_minutes) >= 100"""
    rows = to_sorted_tuples(run_sql(small, sql))
    vectors = np.array([row[2] for row in rows])
    return dict(
        zip(
            (row[:2] for row in rows),
            (vectors - vectors.mean(axis=0)) / vectors.std(axis=0),
        )
    )


def test_similar_seasons_match_brute_force_nearest_neighbours(spark, small, profiles):
    actual = index_by_key(
        similar_player_seasons(spark, small), "person_id", "season", "neighbour_no"
    )
    person_ids = np.array([person_id for person_id, _ in profiles])
    vectors = np.array(list(profiles.values()))
    assert len(actual) == 5 * len(profiles)
    for (person_id, season), vector in profiles.items():
        rows = [actual[person_id, season, rank] for rank in range(1, 6)]
        expected_distances = np.sort(
            np.linalg.norm(vectors[person_ids != person_id] - vector, axis=1)
        )[:5]
        assert [row["distance"] for row in rows] == pytest.approx(expected_distances)
        neighbour_vectors = [
            profiles[row["other_person_id"], row["other_season"]] for row in rows
        ]
        assert np.linalg.norm(neighbour_vectors - vector, axis=1) == pytest.approx(
            expected_distances
        )


def test_archetype_clusters_are_compact_converged_and_deterministic(
    spark, small, profiles, tmp_path
):
    actual = index_by_key(
        player_archetypes(spark, small, str(tmp_path)), "person_id", "season"
    )
    vectors = np.array(list(profiles.values()))
    clusters = np.array([actual[key]["archetype"] for key in profiles])
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(clusters)), clusters]
    assert [actual[key]["distance"] for key in profiles] == pytest.approx(
        assigned_distances
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.5 * (vectors**2).sum()
    assert spark.read.parquet(str(tmp_path / "archetype_means.parquet")).count() == 6
    assert_same_rows(player_archetypes(spark, small), actual.values())


def test_anomaly_scores_match_per_season_squared_mahalanobis_distance(spark, small):
    rows_by_season, expected = defaultdict(list), []
    for row in collect_rows(run_reference_query(small, "appearances")):
        if all(row[name] is not None for name in LINE_MEASURES):
            rows_by_season[row["season"]].append(row)
    for rows in (rows for rows in rows_by_season.values() if len(rows) >= 100):
        vectors = np.array([[row[name] for name in LINE_MEASURES] for row in rows])
        deviations = vectors - vectors.mean(axis=0)
        scores = (
            deviations @ np.linalg.inv(np.cov(vectors.T, bias=True)) * deviations
        ).sum(axis=1)
        expected += [
            {
                **{name: row[name] for name in ("person_id", "game_id", "season")},
                "anomaly_score": float(score),
            }
            for row, score in zip(rows, scores)
            if score > 30
        ]
    assert expected
    assert_same_rows(box_score_anomalies(spark, small), expected)


def test_season_with_collinear_features_has_no_anomalies(spark, tmp_path):
    counts = np.random.default_rng(4).integers(1, 9, size=(200, 6))
    counts[0] = 900
    counts[:, 0] = 2 * counts[:, 3] + counts[:, 4]
    stat_lines = [
        line(n, 1, **dict(zip(LINE_MEASURES, row)))
        for n, row in enumerate(counts.tolist())
    ]
    source = write_tables(
        tmp_path, games=[game(1, datetime(2025, 1, 1))], player_statistics=stat_lines
    )
    assert box_score_anomalies(spark, source).isEmpty()


def test_projection_intervals_cover_most_actual_career_totals(spark, tmp_path):
    rng, players, stat_lines, career_totals = np.random.default_rng(5), [], [], {}
    for person_id in range(900):
        debut, n_seasons, points = (
            int(rng.integers(1960, 2011)),
            int(rng.integers(2, 12)),
            int(rng.integers(2, 30)),
        )
        players.append(
            {
                "person_id": person_id,
                "birth_date": date(debut - 22, 1, 1) if person_id % 9 else None,
            }
        )
        stat_lines += [
            line(person_id, season, points=points)
            for season in range(debut, debut + n_seasons)
        ]
        career_totals[person_id] = points * n_seasons
    games = [game(season, datetime(season, 12, 1)) for season in range(1960, 2025)]
    source = write_tables(
        tmp_path, games=games, players=players, player_statistics=stat_lines
    )

    projections = index_by_key(
        career_projection(spark, source, as_of_season=2010), "person_id"
    )
    assert projections.keys() == {
        row["person_id"] for row in stat_lines if row["game_id"] == 2010
    }
    columns = (
        "points_so_far",
        "final_points_low",
        "final_points_median",
        "final_points_high",
    )
    points_so_far, low, median, high = np.array(
        [[row[name] for name in columns] for row in projections.values()]
    ).T
    final_points = np.array([career_totals[person_id] for person_id in projections])
    assert ((points_so_far <= low) & (low <= median) & (median <= high)).all()
    assert 0.7 <= ((low <= final_points) & (final_points <= high)).mean() <= 0.95
    assert (
        abs(median - final_points).mean()
        < 0.7 * abs(points_so_far - final_points).mean()
    )


def test_right_censored_careers_do_not_shorten_projection(spark, tmp_path):
    leagues = {10: (range(2000, 2010), 45), 20: ([1990], 300), 30: ([2024], 1)}
    games, stat_lines = [], []
    for team, (seasons, n_players) in leagues.items():
        games += [
            game(season, datetime(season, 12, 1), team, team + 1) for season in seasons
        ]
        stat_lines += [
            line(n - 1000 * team, season, team)
            for season in seasons
            for n in range(n_players)
        ]
    projections_df = career_projection(
        spark, write_tables(tmp_path, games=games, player_statistics=stat_lines), k=1
    )
    assert to_sorted_tuples(
        projections_df, "remaining_seasons_median", "final_points_median"
    ) == [(9, 50)]


@pytest.mark.parametrize(("last_recorded", "share_beyond"), [(1992, 3 / 4), (1993, 0)])
def test_censored_career_contributes_only_observed_seasons(
    spark, tmp_path, last_recorded, share_beyond
):
    """Of four careers, one ends after one season, one is right-censored after two, and two last at least three."""
    leagues = {10: range(1970, 1972), 20: range(1990, last_recorded + 1), 30: [2024]}
    careers = [
        (10, [1970]),
        (10, [1970, 1971]),
        *[(20, [1990, 1991, 1992])] * 2,
        (30, [2024]),
    ]
    source = write_tables(
        tmp_path,
        games=[
            game(year, datetime(year, 12, 1), team, team + 1)
            for team, years in leagues.items()
            for year in years
        ],
        player_statistics=[
            line(person_id, year, team)
            for person_id, (team, years) in enumerate(careers)
            for year in years
        ],
    )
    [row] = collect_rows(career_projection(spark, source, k=4))
    assert [
        row[f"remaining_seasons_{quantile}"] for quantile in ("low", "median", "high")
    ] == [0, 2, 2]
    assert (
        row["n_comparables"],
        row["horizon_seasons"],
        row["share_beyond_horizon"],
    ) == (4, 2, share_beyond)


def test_projection_includes_remainder_of_current_season(spark, tmp_path):
    game_dates = [
        datetime(2023, 11, 1),
        datetime(2024, 2, 1),
        datetime(2024, 4, 1),
        datetime(2024, 11, 2),
    ]
    games = [game(n, game_date) for n, game_date in enumerate(game_dates)]
    source = write_tables(
        tmp_path, games=games, player_statistics=[line(1, 0), line(2, 3)]
    )
    assert to_sorted_tuples(
        career_projection(spark, source), "points_so_far", "final_points_median"
    ) == [(5, 15)]


def test_projection_backtest_is_calibrated_and_beats_baseline(spark, small):
    results = collect_rows(career_projection_backtest(spark, small))
    assert len(results) == 5
    for row in results:
        assert 0.72 <= row["share_in_range"] <= 0.92
        assert row["absolute_error"] < 0.7 * row["baseline_absolute_error"]


def test_approx_distinct_players_is_accurate_and_matches_stored_sketches(
    spark, small, tmp_path
):
    sql = f"""
        SELECT team_id, season, count(*) AS n, count(DISTINCT person_id) AS n_players
        FROM ({build_reference_sql("appearances")}) WHERE team_id IS NOT NULL GROUP BY GROUPING SETS (team_id, season, ())"""
    expected = index_by_key(run_sql(small, sql), "team_id", "season")
    actual = index_by_key(
        approx_distinct_players(spark, small, str(tmp_path)), "team_id", "season"
    )
    assert actual.keys() == expected.keys()
    for group_key, row in actual.items():
        assert row["n_appearances"] == expected[group_key]["n"]
        assert row["approx_players"] == pytest.approx(
            expected[group_key]["n_players"], rel=0.05, abs=2
        )
    assert_same_rows(
        merge_player_sketches(
            spark.read.parquet(str(tmp_path / "player_sketches.parquet"))
        ),
        actual.values(),
    )


def test_partition_count_scales_with_number_of_comparables(spark, odd, monkeypatch):
    expected = to_sorted_tuples(career_projection(spark, odd, k=20))
    monkeypatch.setattr(
        "courtbook.models.projection.COMPARABLES_PER_TASK", len(expected)
    )
    monkeypatch.setattr("courtbook.operators.neighbours.ROWS_PER_TASK", len(expected))
    projections_df = career_projection(spark, odd, k=20)
    plan = get_query_plan(projections_df)
    assert to_sorted_tuples(projections_df) == expected
    assert re.search(r"hashpartitioning\(owner#\w+, 20\)", plan)
    assert int(re.search(r"hashpartitioning\([^)]*shard#\w+, (\d+)\)", plan)[1]) > 20
