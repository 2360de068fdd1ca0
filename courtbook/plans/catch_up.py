"""Backfill unprocessed nightly loads, oldest first."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.expressions import create_literal_df, named_exprs, union_all
from courtbook.ingest import schedule
from courtbook.plans.refresh import Refresh, refresh_nights
from courtbook.schemas import TEAMS
from courtbook.sources.folders import Location
from courtbook.sources.tables import DatasetLike, read_table, ensure_writable

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "run_date date, table_name string, inserted bigint, updated bigint, rows_after bigint"


def catch_up_refresh(
    spark: SparkSession,
    data: DatasetLike,
    first: date | None = None,
    last: date | None = None,
    mode: str = schedule.CATCH_UP_MODE,
    nights_per_commit: int = 7,
) -> DataFrame:
    """Process pending run dates in order and report upsert counts per run date and table.

    Run dates are batched into commits. The latest record per key takes precedence, so this gives the
    same result as one commit per date with far fewer rewrites. Dates are checkpointed after their
    commit, so an interrupted job resumes from the first date without a checkpoint.

    Args:
        first: The earliest run date to process. Defaults to the earliest with landed pages.
        last: The latest run date to process. Defaults to the latest with landed pages.
    """
    schedule.window_of(mode)
    dataset = ensure_writable(spark, data)
    checkpoint_dir = Location(spark, f"{dataset.warehouse}/finished_nights/{mode}")
    checkpoints = set(checkpoint_dir.names())
    backlog = [
        run_date
        for run_date in schedule.landed_nights(read_table(spark, dataset, "game_pages"))
        if (first or run_date) <= run_date <= (last or run_date)
        and f"{run_date}.json" not in checkpoints
    ]
    reports = [create_literal_df(spark, [], _REPORT_SCHEMA)]
    for start in range(0, len(backlog), nights_per_commit):
        run_dates = backlog[start : start + nights_per_commit]
        result = refresh_nights(spark, dataset, run_dates, mode)
        for run_date in run_dates:
            checkpoint_dir.add_json(f"{run_date}.json", {"records": result.records})
        log.info("Finished the nights from %s to %s", run_dates[0], run_dates[-1])
        reports.append(_count_upserts_by_night(spark, result, run_dates))
    return union_all(reports)


def _count_upserts_by_night(
    spark: SparkSession, result: Refresh, run_dates: Sequence[date]
) -> DataFrame:
    """Count upserts per run date and table. A new key is an insert on its first date and an update on later ones."""
    date_spine = [
        {"run_date": run_date, "table_name": name}
        for run_date in run_dates
        for name in result.before
    ]
    count_inputs = [
        create_literal_df(spark, date_spine, "run_date date, table_name string")
    ]
    for name, staged in result.batch.staged.items():
        label = f"'{name}' AS table_name"
        key = list(staged.table.key)
        first_seen = staged.accepted.groupBy(key).agg(
            *named_exprs(run_date="min(run_date)")
        )
        count_inputs += [
            result.before[name].selectExpr(
                f"DATE '{run_dates[0]}' AS run_date", label, "1 AS stored"
            ),
            staged.accepted.selectExpr("run_date", label, "1 AS accepted"),
            first_seen.join(result.before[name], key, "left_anti").selectExpr(
                "run_date", label, "1 AS inserted"
            ),
        ]
    count_exprs = {
        name: f"count({name})" for name in ("stored", "accepted", "inserted")
    }
    totals = (
        union_all(count_inputs)
        .groupBy("run_date", "table_name")
        .agg(*named_exprs(**count_exprs))
    )
    return totals.selectExpr(
        "run_date",
        "table_name",
        "inserted",
        f"if(table_name = '{TEAMS.name}', 0, accepted - inserted) AS updated",
        "sum(stored + inserted) OVER (PARTITION BY table_name ORDER BY run_date) AS rows_after",
    )
