"""Playing styles: per-minute player-season profiles, nearest-neighbour search and clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.analytics.players import HEADLINE_MEASURES
from courtbook.functions.expressions import all_not_null, with_exprs, named_exprs
from courtbook.operators.linear import standardize
from courtbook.operators.neighbours import find_nearest_neighbours
from courtbook.sources.tables import DatasetLike, write_result
from courtbook.workspace import materialize

STYLE_MEASURES = (*HEADLINE_MEASURES, "three_pointers_attempted")
RATE_COLUMNS = [f"{name}_per_minute" for name in STYLE_MEASURES]
MIN_MINUTES = 100
LEAST_PARTITIONS = 4
PROFILES_PER_PARTITION = 50_000


def season_profiles(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute six per-minute rates and their z-score ``vector`` for player seasons with at least ``MIN_MINUTES``."""
    rate_exprs = {
        rate: f"sum({name}) / sum(num_minutes)"
        for rate, name in zip(RATE_COLUMNS, STYLE_MEASURES)
    }
    seasons = (
        facts.appearances(spark, data)
        .filter(all_not_null(STYLE_MEASURES))
        .groupBy("person_id", "season")
        .agg(*named_exprs(total_minutes="sum(num_minutes)", **rate_exprs))
    )
    return standardize(seasons.filter(f"total_minutes >= {MIN_MINUTES}"), RATE_COLUMNS)


def similar_player_seasons(
    spark: SparkSession, data: DatasetLike, k: int = 5
) -> DataFrame:
    """Find each player season's ``k`` nearest neighbours among all seasons of other players."""
    points = season_profiles(spark, data).selectExpr(
        "person_id AS owner", "season AS tag", "vector"
    )
    return find_nearest_neighbours(points, points, k).selectExpr(
        "owner AS person_id",
        "tag AS season",
        "other_owner AS other_person_id",
        "other_tag AS other_season",
        "neighbour_no",
        "distance",
    )


def player_archetypes(
    spark: SparkSession,
    data: DatasetLike,
    output: str | None = None,
    n_archetypes: int = 6,
) -> DataFrame:
    """Cluster player seasons by playing style and write each cluster's mean rates as ``archetype_means``."""
    clustered = materialize(_with_archetype(season_profiles(spark, data), n_archetypes))
    centroid = ", ".join(f"avg(vector[{i}])" for i in range(len(RATE_COLUMNS)))
    cluster_means = clustered.groupBy("archetype").agg(
        *named_exprs(
            n_profiles="count(*)",
            **{rate: f"avg({rate})" for rate in RATE_COLUMNS},
            centre=f"array({centroid})",
        )
    )
    squared_distance = " + ".join(
        f"pow(vector[{i}] - centre[{i}], 2)" for i in range(len(RATE_COLUMNS))
    )
    return clustered.join(
        write_result(cluster_means, output, "archetype_means"), "archetype"
    ).selectExpr(
        "person_id",
        "season",
        "total_minutes",
        "archetype",
        f"sqrt({squared_distance}) AS distance",
    )


def _with_archetype(profiles: DataFrame, n_archetypes: int) -> DataFrame:
    n_profiles, has_variance = profiles.selectExpr(
        "count(*)", "min(vector) < max(vector)"
    ).first()
    if not has_variance:
        return with_exprs(profiles, archetype="0")
    # K-means initialization samples row by row, so it is only reproducible with deterministic partitioning and order.
    partitioned = profiles.repartition(
        LEAST_PARTITIONS + n_profiles // PROFILES_PER_PARTITION, "person_id", "season"
    )
    points = partitioned.sortWithinPartitions("person_id", "season").withColumn(
        "features", array_to_vector("vector")
    )
    model = KMeans(
        k=n_archetypes, seed=0, maxIter=100, tol=0.01, predictionCol="archetype"
    ).fit(points)
    return model.transform(points).drop("features")
