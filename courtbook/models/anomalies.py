"""Detect player box score lines that are outliers for their season."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.analytics.players import MAIN_MEASURES
from courtbook.functions.expressions import (
    all_not_null,
    with_exprs,
    prevent_inlining,
    create_literal_df,
)
from courtbook.operators.linear import Moments, moments_by
from courtbook.sources.tables import DatasetLike, write_result

LINE_MEASURES = (
    *MAIN_MEASURES,
    "field_goals_attempted",
    "free_throws_attempted",
    "num_minutes",
)
MIN_LINES = 100
# A correlation matrix with an eigenvalue below this threshold is numerically singular.
SINGULARITY_THRESHOLD = 1e-10

_MODEL_SCHEMA = "season int, n_lines bigint, mean array<double>, covariance array<array<double>>, whitening array<double>"


def box_score_anomalies(
    spark: SparkSession,
    data: DatasetLike,
    output: str | None = None,
    threshold: float = 30.0,
) -> DataFrame:
    """Return appearances whose squared Mahalanobis distance from the season mean exceeds ``threshold``.

    Writes each season's mean and covariance, in `LINE_MEASURES` order, to ``season_models``.
    Seasons with fewer than `MIN_LINES` lines or a singular covariance matrix produce no anomalies.
    """
    appearances = facts.appearances(spark, data).filter(all_not_null(LINE_MEASURES))
    model_rows = [
        {
            "season": season,
            "n_lines": moments.n,
            "mean": moments.mean.tolist(),
            "covariance": moments.covariance.tolist(),
            "whitening": _whitening_matrix(moments),
        }
        for (season,), moments in moments_by(
            appearances, ["season"], LINE_MEASURES
        ).items()
    ]
    models = write_result(
        create_literal_df(spark, model_rows, _MODEL_SCHEMA), output, "season_models"
    )

    # Use scalar columns and one projection per step to keep the generated code small enough to compile.
    n_features = len(LINE_MEASURES)
    weights = models.selectExpr(
        "season",
        *(f"mean[{j}] AS mean_{j}" for j in range(n_features)),
        *(
            f"coalesce(whitening[{i * n_features + j}], 0D) AS weight_{i}_{j}"
            for i in range(n_features)
            for j in range(i + 1)
        ),
    )
    deviations = {
        f"offset_{j}": f"coalesce({name} - mean_{j}, 0D)"
        for j, name in enumerate(LINE_MEASURES)
    }
    components = (
        " + ".join(f"weight_{i}_{j} * offset_{j}" for j in range(i + 1))
        for i in range(n_features)
    )
    score_expr = " + ".join(f"pow({component}, 2)" for component in components)
    scored = with_exprs(appearances.join(weights, "season"), **deviations).selectExpr(
        "person_id",
        "game_id",
        "season",
        f"{prevent_inlining(score_expr)} AS anomaly_score",
    )
    return scored.filter(f"anomaly_score > {threshold}D")


def _whitening_matrix(moments: Moments) -> list[float] | None:
    """Return the lower-triangular Cholesky whitening matrix, flattened in row-major order.

    Returns None if there are too few samples or the covariance matrix is singular.
    """
    variances = np.diag(moments.covariance)
    if moments.n < MIN_LINES or variances.min() <= 0:
        return None
    if (
        np.linalg.eigvalsh(
            moments.covariance / np.sqrt(np.outer(variances, variances))
        )[0]
        < SINGULARITY_THRESHOLD
    ):
        return None
    return np.linalg.inv(np.linalg.cholesky(moments.covariance)).ravel().tolist()
