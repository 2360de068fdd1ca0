"""Forecast the latest season with models trained on earlier seasons.

Features use only data from prior days. Each job saves its model, scores with the reloaded copy, and
writes its error to ``evaluation`` alongside a baseline that always predicts the training mean.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.functions.dates import day_number
from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.models.evaluation import report_errors
from courtbook.sources.folders import replacing
from courtbook.sources.tables import DatasetLike
from courtbook.workspace import materialize, materialize_measured, create_scratch_folder

# Shrink team form with this many zero-margin pseudo-games, so that a new team starts as average.
PRIOR_GAMES = 8
# Round predictions to this many decimal places; further digits only reflect task order.
DECIMAL_PLACES = 5


def decayed_prior_totals(df: DataFrame, key: str, **sums: str) -> DataFrame:
    """Return running totals over prior days for each key and ``day`` in the input, decayed by half per season.

    The window runs over daily aggregates, so its size is bounded by the number of days, not games.
    """
    daily = df.groupBy(key, "season", "day").agg(
        *named_exprs(**{name: f"sum({sql})" for name, sql in sums.items()})
    )
    # Clamp the exponent so that a mistyped year cannot overflow or underflow a double.
    weighted = with_exprs(
        daily, weight="pow(2, least(greatest(season - 2000, -900), 900))"
    )
    prior_window = f"OVER (PARTITION BY {key} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    totals = (
        f"coalesce(sum({name} * weight) {prior_window}, 0) / weight AS {name}"
        for name in sums
    )
    return weighted.selectExpr(key, "day", *totals)


def home_win_model(
    spark: SparkSession, data: DatasetLike, output: str | None = None
) -> DataFrame:
    """Predict each latest-season game's home-win probability using logistic regression on both teams' form."""
    output_dir = output or create_scratch_folder(spark, "model")
    games = with_exprs(facts.decided_games(spark, data), day=day_number("game_date"))
    form = decayed_prior_totals(
        facts.team_results(games),
        "team_id",
        n="1",
        margin="margin",
        hosted="if(at_home, 1, -1)",
    )
    form_exprs = [f"{name} / (n + {PRIOR_GAMES})" for name in ("margin", "hosted")]
    form = materialize(
        form.selectExpr("team_id", "day", f"array({', '.join(form_exprs)}) AS form")
    )
    for side in ("home", "away"):
        games = games.join(
            form.toDF(f"{side}_team_id", "day", f"{side}_form"),
            [f"{side}_team_id", "day"],
        )

    features = [f"home_form[{i}] - away_form[{i}]" for i in range(len(form_exprs))]
    estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5)
    scored, home_win_rate = _fit_and_score(
        games, ["game_id"], "home_margin > 0", features, estimator, output_dir
    )

    def clip_probability(probability: str) -> str:
        return f"least(greatest({probability}, {10**-DECIMAL_PLACES}D), 1 - {10**-DECIMAL_PLACES}D)"

    def log_loss(probability: str) -> str:
        return f"-ln(if(home_won, {probability}, 1 - {probability}))"

    probability = clip_probability(f"round(prediction, {DECIMAL_PLACES})")
    predictions = scored.select(
        "game_id", *named_exprs(home_won="label = 1", home_win_probability=probability)
    )
    baseline = clip_probability(f"{home_win_rate}D")
    report_errors(
        predictions,
        output_dir,
        log_loss=log_loss("home_win_probability"),
        baseline_log_loss=log_loss(baseline),
    )
    return predictions


def player_points_forecast(
    spark: SparkSession, data: DatasetLike, output: str | None = None
) -> DataFrame:
    """Forecast each player's points in each latest-season game using linear regression on their prior games."""
    output_dir = output or create_scratch_folder(spark, "model")
    lines = with_exprs(
        facts.appearances(spark, data).filter("points IS NOT NULL"),
        day=day_number("game_date"),
    )
    history = decayed_prior_totals(
        lines, "person_id", n="1", scored="points", minutes="num_minutes"
    )
    # The first feature lets the model shrink towards a typical player when there are few prior games.
    features = [f"{total} / (n + 0.5D)" for total in ("1", "scored", "minutes")]
    keys = ["person_id", "game_id"]
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    scored, mean = _fit_and_score(
        lines.join(history, ["person_id", "day"]),
        keys,
        "points",
        features,
        estimator,
        output_dir,
    )
    predictions = scored.select(
        *keys,
        *named_exprs(
            points="int(label)",
            predicted_points=f"greatest(round(prediction, {DECIMAL_PLACES}), 0D)",
        ),
    )
    metrics = {
        "absolute_error": "abs(points - predicted_points)",
        "baseline_absolute_error": f"abs(points - {mean}D)",
    }
    report_errors(predictions, output_dir, **metrics)
    return predictions


def _fit_and_score(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    features: Sequence[str],
    estimator: Estimator,
    output_dir: str,
) -> tuple[DataFrame, float]:
    """Train on earlier seasons and return the latest season with a ``prediction``, plus the mean training label."""
    spark = df.sparkSession
    examples, stats = materialize_measured(
        df.selectExpr(
            *keys,
            "season",
            f"double({label}) AS label",
            f"array({', '.join(features)}) AS inputs",
        ),
        latest="coalesce(max(season), 0)",
    )
    train_df = examples.filter(f"season < {stats['latest']}")
    test_df = examples.filter(f"season = {stats['latest']}")
    label_mean, has_variance = train_df.selectExpr(
        "coalesce(avg(label), 0.5D)", "min(label) < max(label)"
    ).first()

    def with_features(split_df: DataFrame) -> DataFrame:
        return split_df.withColumn("features", array_to_vector("inputs"))

    model = (
        estimator.fit(with_features(train_df))
        if has_variance
        else _constant_model(label_mean)
    )
    with replacing(spark, f"{output_dir}/model") as staging_dir:
        model.save(staging_dir)
    scored = type(model).load(f"{output_dir}/model").transform(with_features(test_df))
    if "probability" in scored.columns:
        scored = scored.withColumn("prediction", vector_to_array("probability")[1])
    return scored, label_mean


def _constant_model(value: float) -> Transformer:
    """Return a constant predictor, used when there is no earlier season or all training labels are equal."""
    return SQLTransformer(statement=f"SELECT *, {value}D AS prediction FROM __THIS__")
