"""Impute missing player positions and game attendance.

Rows are hashed into folds by id, and each fold is predicted from the labels of the others. Labelled
rows therefore get out-of-fold predictions, which estimate the accuracy of the imputed values.
"""

import json
from collections.abc import Mapping
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.analytics.league import arena_capacities
from courtbook.functions.expressions import with_exprs, labels_where, named_exprs
from courtbook.models.evaluation import report_errors
from courtbook.operators.cleaning import POSITIONS
from courtbook.operators.linear import Moments, moments_by
from courtbook.sources.tables import DatasetLike, read_table
from courtbook.workspace import materialize, materialize_measured

N_FOLDS = 5
POSITION_MEASURES = (
    "points",
    "rebounds_total",
    "assists",
    "steals",
    "blocks",
    "three_pointers_attempted",
)

# Grouping keys for the attendance effects, from coarsest to finest.
ATTENDANCE_FACTORS = (
    "capacity IS NULL",
    "game_type, dayofweek(cast(game_date AS DATE)) IN (1, 6, 7)",
    "arena_id, if(arena_id IS NULL, home_team_id, NULL)",
    "arena_id, home_team_id",
)
# Default for arenas with unknown capacity; the first factor corrects its bias.
ASSUMED_CAPACITY = 5_000
# Sum logarithms as fixed-point integers so that estimates do not depend on task order.
_LOG_SCALE = 1_000_000


def position_classifier(
    spark: SparkSession, data: DatasetLike, output: str | None = None
) -> DataFrame:
    """Predict each player's position from height, weight and box scores using linear discriminant analysis.

    All models are derived from moments computed per fold and position in a single pass.
    Writes the held-out accuracy per position to ``evaluation``.
    """
    rates = {
        name: f"sqrt(abs(try_divide(sum({name}), sum(if({name} IS NULL, 0, num_minutes)))))"
        for name in POSITION_MEASURES
    }
    features = ["height", "body_weight", *rates]
    listed_positions = labels_where(
        {position: f"is_{position}" for position in POSITIONS}
    )
    players, means = materialize_measured(
        read_table(spark, data, "players")
        .join(
            facts.played_lines(spark, data)
            .groupBy("person_id")
            .agg(*named_exprs(**rates)),
            "person_id",
        )
        .selectExpr(
            "person_id",
            f"if(size({listed_positions}) = 1, get({listed_positions}, 0), NULL) AS listed_position",
            f"int(pmod(xxhash64(person_id), {N_FOLDS})) AS fold",
            *features,
        ),
        **{name: f"coalesce(avg({name}), 0D)" for name in features},
    )
    centred = with_exprs(
        players,
        **{name: f"coalesce({name} - {means[name]:.9g}D, 0D)" for name in features},
    )
    moments = moments_by(
        centred.filter("listed_position IS NOT NULL"),
        ["fold", "listed_position"],
        features,
    )

    models_json = json.dumps(
        [_fit_discriminants(moments, fold, len(features)) for fold in range(N_FOLDS)]
    )
    with_weights = with_exprs(
        centred,
        weights=f"from_json('{models_json}', 'array<array<array<double>>>')[fold]",
    )

    def build_score_expr(class_idx: int) -> str:
        terms = " + ".join(
            f"weights[{class_idx}][{i}] * {name}"
            for i, name in enumerate([*features, "1"])
        )
        return f"struct({terms} AS score, '{POSITIONS[class_idx]}' AS label)"

    argmax_expr = (
        f"greatest({', '.join(map(build_score_expr, range(len(POSITIONS))))}).label"
    )
    predictions = with_weights.selectExpr(
        "person_id", "listed_position", f"{argmax_expr} AS predicted_position"
    )
    labelled = predictions.filter("listed_position IS NOT NULL")
    report_errors(
        labelled,
        output,
        ["listed_position"],
        accuracy="int(listed_position = predicted_position)",
    )
    return predictions


def _fit_discriminants(
    moments: Mapping[tuple, Moments], test_fold: int, n_features: int
) -> list[list[float]]:
    """Fit LDA on all folds except ``test_fold`` and return each position's weights followed by its intercept."""
    class_stats = {}
    for position in POSITIONS:
        if fold_stats := [
            moments[key]
            for key in sorted(moments)
            if key[0] != test_fold and key[1] == position
        ]:
            class_stats[position] = reduce(add, fold_stats)
    n = sum(stats.n for stats in class_stats.values())
    pooled_cov = sum(
        (stats.covariance * stats.n / n for stats in class_stats.values()),
        1e-9 * np.eye(n_features),
    )

    def fit_discriminant(stats: Moments | None) -> list[float]:
        if stats is None:
            return [0.0] * n_features + [np.finfo(float).min]
        weights = np.linalg.solve(pooled_cov, stats.mean)
        return [*weights, np.log(stats.n / n) - weights @ stats.mean / 2]

    return [fit_discriminant(class_stats.get(position)) for position in POSITIONS]


def attendance_imputation(
    spark: SparkSession, data: DatasetLike, output: str | None = None
) -> DataFrame:
    """Estimate each game's attendance as capacity times effects for game type and weekend, arena and home team.

    Effects are fitted sequentially in log space. Each is the mean residual left by the previous
    effects, shrunk slightly towards zero. Writes the held-out error to ``evaluation``.
    """
    games, stats = materialize_measured(
        read_table(spark, data, "games")
        .join(arena_capacities(spark, data), "arena_id", "left")
        .selectExpr(
            "game_id",
            "if(attendance > 0, attendance, NULL) AS known_attendance",
            f"int(pmod(xxhash64(game_id), {N_FOLDS})) AS fold",
            f"bigint(ln(coalesce(capacity, {ASSUMED_CAPACITY})) * {_LOG_SCALE}) AS estimate",
            *(
                f"xxhash64(string(struct({factor}))) AS factor_{i}"
                for i, factor in enumerate(ATTENDANCE_FACTORS)
            ),
        ),
        mean="coalesce(avg(known_attendance), 0D)",
    )
    other_folds = f"explode(array_remove(sequence(0, {N_FOLDS - 1}), fold))"
    train_df = with_exprs(
        games.filter("known_attendance IS NOT NULL"), fold=other_folds
    )
    residual_sum = f"sum(bigint(ln(known_attendance) * {_LOG_SCALE}) - estimate)"

    def apply_effects(df: DataFrame, effects: DataFrame) -> DataFrame:
        joined = df.join(effects, effects.columns[:2], "left")
        return with_exprs(joined, estimate="estimate + coalesce(effect, 0)").drop(
            "effect"
        )

    for i in range(len(ATTENDANCE_FACTORS)):
        grouped = train_df.groupBy("fold", f"factor_{i}")
        effects = materialize(
            grouped.agg(
                *named_exprs(effect=f"bigint({residual_sum} / (count(*) + 0.25D))")
            )
        )
        train_df = apply_effects(train_df, effects)
        games = apply_effects(games, effects)

    estimates = materialize(
        games.selectExpr(
            "game_id",
            "known_attendance",
            f"exp(estimate / {_LOG_SCALE}) AS estimated_attendance",
        )
    )
    report_errors(
        estimates.filter("known_attendance IS NOT NULL"),
        output,
        absolute_error="abs(known_attendance - estimated_attendance)",
        baseline_absolute_error=f"abs(known_attendance - {stats['mean']}D)",
    )
    return estimates
