"""Distribution summaries whose size does not grow with the number of games."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.analytics.players import MAIN_MEASURES
from courtbook.functions.expressions import all_not_null, with_exprs, named_exprs
from courtbook.sources.tables import DatasetLike, write_result
from courtbook.workspace import materialize_measured

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_BITS = 14
PERCENTILES = (25, 50, 75, 90, 99)


def approx_distinct_players(
    spark: SparkSession, data: DatasetLike, output: str | None = None
) -> DataFrame:
    """Estimate distinct player counts per team, per season and overall.

    Writes one HyperLogLog sketch per team and season, then merges them to produce all estimates.
    """
    sketches = (
        facts.appearances(spark, data)
        .filter("team_id IS NOT NULL")
        .groupBy("team_id", "season")
        .agg(
            *named_exprs(
                n_appearances="count(*)",
                players=f"hll_sketch_agg(person_id, {SKETCH_BITS})",
            )
        )
    )
    return merge_player_sketches(write_result(sketches, output, "player_sketches"))


def merge_player_sketches(sketches: DataFrame) -> DataFrame:
    merged = sketches.groupingSets(
        [["team_id"], ["season"], []], "team_id", "season"
    ).agg(
        *named_exprs(
            n_appearances="sum(n_appearances)",
            approx_players="hll_sketch_estimate(hll_union_agg(players))",
        )
    )
    grain_expr = "CASE WHEN team_id IS NOT NULL THEN 'team' WHEN season IS NOT NULL THEN 'season' ELSE 'all' END"
    return merged.selectExpr(f"{grain_expr} AS grain", "*")


def approx_stat_quantiles(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute percentiles of single-game stats by season, for comparing a stat line with its era.

    Box score measures are small integers, so a histogram is exact and smaller than a sketch.
    """
    unpivoted = facts.appearances(spark, data).unpivot(
        "season", [*MAIN_MEASURES, "num_minutes"], "measure", "value"
    )
    value_counts = (
        unpivoted.filter("value IS NOT NULL")
        .groupBy("season", "measure", "value")
        .agg(*named_exprs(n="count(*)"))
    )
    cumulative_counts = with_exprs(
        value_counts,
        through="sum(n) OVER (PARTITION BY season, measure ORDER BY value)",
        n_values="sum(n) OVER (PARTITION BY season, measure)",
    )
    return (
        with_exprs(cumulative_counts, percentile=f"explode(array{PERCENTILES})")
        .filter(
            "100 * (through - n) < percentile * n_values AND percentile * n_values <= 100 * through"
        )
        .selectExpr(
            "season", "measure", "percentile", "n_values", "value AS approx_value"
        )
    )


def approx_common_stat_lines(
    spark: SparkSession, data: DatasetLike, least_share: float = 0.002
) -> DataFrame:
    """Return the points-rebounds-assists combinations that make up at least ``least_share`` of all stat lines.

    Cardinality is low, so each task's partial aggregate is small and counts can be computed exactly.
    """
    player_stats = facts.played_lines(spark, data).filter(all_not_null(MAIN_MEASURES))
    counts, metrics = materialize_measured(
        player_stats.groupBy(*MAIN_MEASURES).agg(*named_exprs(approx_count="count(*)")),
        n="coalesce(sum(approx_count), 0)",
    )
    return with_exprs(counts, n_total=f"{metrics['n']}L").filter(
        f"approx_count / n_total >= {least_share}D"
    )
