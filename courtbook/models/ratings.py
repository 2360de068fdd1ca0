"""Jointly estimated team and player ratings: team strength, PageRank and adjusted plus-minus."""

import logging

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.functions.expressions import with_exprs, named_exprs, union_all
from courtbook.ingest.flatten import PLAYERS_ON_COURT
from courtbook.operators.joins import skew_join
from courtbook.operators.linear import MAX_ITERATIONS, ConvergenceError, solve
from courtbook.operators.sparse import SparseMatrix
from courtbook.sources.tables import DatasetLike, write_result
from courtbook.workspace import materialize, materialize_measured, release

log = logging.getLogger(__name__)

# Shrink each team's strength towards the mean by adding this many zero-margin pseudo-games.
PRIOR_GAMES = 5
STRENGTH_TOLERANCE = 0.002
DAMPING = 0.85
PAGERANK_RELATIVE_TOLERANCE = 0.0009
PAGERANK_CHECKPOINT_INTERVAL = 6
EFFECT_PENALTY = 10
EFFECT_TOLERANCE = 0.045


def team_strength_ratings(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Rate teams per season by scoring margin, adjusted for strength of schedule. The mean rating is 100."""
    results = facts.team_results(facts.decided_games(spark, data))
    matchups = materialize(
        results.groupBy("season", "team_id", "opponent_id")
        .agg(*named_exprs(n="count(*)", margins="sum(margin)"))
        .selectExpr(
            "struct(season, team_id) AS team",
            "struct(season, opponent_id AS team_id) AS id",
            "n",
            "margins",
        )
    )
    system = matchups.groupBy(*named_exprs(id="team")).agg(
        *named_exprs(
            target="double(sum(margins))",
            ridge=f"sum(n) + {PRIOR_GAMES}D",
            diagonal=f"sum(n) + {PRIOR_GAMES}D",
        )
    )

    def multiply_off_diagonal(strengths: DataFrame) -> DataFrame:
        return matchups.join(strengths, "id").selectExpr(
            "team AS id", "-n * value AS product"
        )

    # The matrix is diagonally dominant by a margin of PRIOR_GAMES, which bounds the error.
    strengths = solve(
        system,
        multiply_off_diagonal,
        PRIOR_GAMES * STRENGTH_TOLERANCE,
        norm="max(abs(residual))",
    )
    schedules = (
        matchups.join(strengths, "id")
        .groupBy(*named_exprs(id="team"))
        .agg(
            *named_exprs(
                n_games="sum(n)",
                mean_margin="sum(margins) / sum(n)",
                schedule_rating="100 + sum(n * x) / sum(n)",
            )
        )
    )
    return schedules.join(strengths, "id").selectExpr(
        "id.season",
        "id.team_id",
        "n_games",
        "mean_margin",
        "100 + x AS rating",
        "schedule_rating",
    )


def team_win_pagerank(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute all-time team PageRank on a graph with edges from losers to winners.

    Unbeaten teams are dangling nodes. Redistributing their rank uniformly only scales all scores by
    the same factor, so the iterations skip it and the final scores are normalized to a mean of 1.
    """
    results = facts.team_results(facts.decided_games(spark, data))
    teams = results.groupBy("team_id").agg(
        *named_exprs(wins="count_if(won)", losses="count_if(NOT won)")
    )
    loss_counts = (
        results.filter("NOT won")
        .groupBy("team_id", "opponent_id")
        .agg(*named_exprs(n="count(*)"))
    )
    edges = skew_join(loss_counts, teams, "team_id").selectExpr(
        "team_id", "opponent_id AS receiver", "n / losses AS share"
    )
    edges = materialize(
        union_all(
            [edges, teams.selectExpr("team_id", "team_id AS receiver", "0D AS share")]
        )
    )

    reset_prob = 1 - DAMPING
    aggs = named_exprs(
        score=f"{reset_prob}D + {DAMPING}D * sum(share * score)",
        before="max(if(team_id = receiver, score, NULL))",
    )
    scores = edges.filter("team_id = receiver").selectExpr("team_id", "1D AS score")
    for _ in range(MAX_ITERATIONS // PAGERANK_CHECKPOINT_INTERVAL):
        prev_scores = scores
        for _ in range(PAGERANK_CHECKPOINT_INTERVAL):
            # Avoid a broadcast join, which would collect all scores on the driver in every iteration.
            new_scores = (
                skew_join(edges, scores.hint("shuffle_hash"), "team_id")
                .groupBy("receiver")
                .agg(*aggs)
            )
            scores = new_scores.withColumnRenamed("receiver", "team_id")
        scores, metrics = materialize_measured(
            scores,
            moved="coalesce(max(abs(score - before)), 0D)",
            mean="coalesce(avg(score), 1D)",
        )
        release(prev_scores)
        # Each score's relative error is at most moved / reset_prob, and normalization at most doubles it.
        if 2 * metrics["moved"] / reset_prob <= PAGERANK_RELATIVE_TOLERANCE:
            return teams.join(scores, "team_id").selectExpr(
                *teams.columns, f"score / {metrics['mean']}D AS score"
            )
    raise ConvergenceError(f"The scores did not settle within {MAX_ITERATIONS} steps")


def adjusted_plus_minus(
    spark: SparkSession, data: DatasetLike, output: str | None = None
) -> DataFrame:
    """Estimate each player's effect on the final margin, controlling for teammates and opponents.

    Fits a ridge regression with one coefficient per player. The coefficients do not fit on one machine,
    so they stay in a DataFrame. The intercept (home advantage) is written as ``home_constant``.
    """
    design_matrix = materialize(_build_design_matrix(spark, data))
    ridge = f"if(id IS NULL, 0D, {EFFECT_PENALTY}D)"
    system, metrics = materialize_measured(
        design_matrix.groupBy("id").agg(
            *named_exprs(
                target="sum(exposure * home_margin)",
                ridge=ridge,
                diagonal=f"{ridge} + sum(exposure * exposure)",
            ),
            *named_exprs(
                n_games="count(*)",
                total_minutes="sum(num_minutes)",
                net_exposure="sum(exposure)",
            ),
        ),
        coupling="coalesce(sqrt(sum(net_exposure * net_exposure)) / max(n_games), 1D)",
    )
    # With the intercept eliminated, every eigenvalue is at least the penalty, so the residual bounds the error.
    # The elimination scales the residual norm by at most ``coupling``, the norm of the mean row.
    with SparseMatrix(
        design_matrix.selectExpr(
            "neighbourhood", "game_id AS row_id", "id", "exposure AS weight"
        )
    ) as matrix:
        coefficients = matrix.solve(
            system, EFFECT_PENALTY * EFFECT_TOLERANCE / metrics["coupling"]
        )
    intercept = write_result(
        coefficients.filter("id IS NULL").selectExpr("x AS home_constant"),
        output,
        "home_constant",
    )
    log.info("Adjusted plus-minus: %s", intercept.first())
    return system.join(coefficients, "id").selectExpr(
        "id AS person_id", "n_games", "total_minutes", "x AS effect"
    )


def _build_design_matrix(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Build the design matrix in long format, one row per game and player. A null ``id`` marks the intercept."""
    stat_lines = facts.played_lines(spark, data)
    team_minutes = stat_lines.groupBy("game_id", "team_id").agg(
        *named_exprs(minutes="sum(num_minutes)")
    )
    team_games = skew_join(team_minutes, facts.decided_games(spark, data), "game_id")
    minutes_exprs = {
        f"{side}_minutes": f"sum(if(team_id = {side}_team_id, minutes, 0))"
        for side in ("home", "away")
    }
    game_columns = [
        "game_id",
        "home_margin",
        "greatest(home_team_id, away_team_id) AS neighbourhood",
    ]
    totals = team_games.groupBy(
        "game_id", "home_margin", "home_team_id", "away_team_id"
    ).agg(*named_exprs(**minutes_exprs))
    games = materialize(totals.filter("home_minutes > 0 AND away_minutes > 0"))
    signed_share = (
        "num_minutes / if(team_id = home_team_id, home_minutes, -away_minutes)"
    )
    appearances = skew_join(stat_lines, games.hint("shuffle_hash"), "game_id").filter(
        "team_id IN (home_team_id, away_team_id)"
    )
    exposure_expr = f"{PLAYERS_ON_COURT} * ({signed_share}) AS exposure"
    player_entries = appearances.selectExpr(
        *game_columns, exposure_expr, "person_id AS id", "num_minutes"
    )
    return union_all(
        [player_entries, games.selectExpr(*game_columns, "1D AS exposure")]
    )
