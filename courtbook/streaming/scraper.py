"""Streaming jobs that monitor scraper health, outages and box score latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from courtbook.functions.dates import (
    day_number,
    epoch_micros,
    floor_to_minutes,
    seconds_between,
)
from courtbook.functions.expressions import (
    all_not_null,
    with_exprs,
    named_exprs,
    union_all,
)
from courtbook.ingest.documents import parse_pages
from courtbook.ingest.embedded_json import HTTP_OK
from courtbook.operators.joins import skew_join
from courtbook.schemas import GAME_PAGES, Table, columns_of_type
from courtbook.sources.tables import DatasetLike
from courtbook.streaming.feeds import StreamJob, StreamOptions
from courtbook.workspace import materialize, materialize_measured

HEALTH_WINDOW_MINUTES = 15
BURST_GAP_MINUTES = 5
LATENCY_HORIZON_DAYS = 4

_FETCH_COLUMNS = {
    name: data_type for name, data_type in GAME_PAGES.columns.items() if name != "html"
}
_BURST_GAP_INTERVAL = f"INTERVAL {BURST_GAP_MINUTES} MINUTES"
_BUCKET_KEY = ["status", "slot"]
_HEALTH_COUNTS = {
    "n_fetches": "true",
    "n_retries": "attempt > 1",
    "n_timeouts": "http_status IS NULL",
    "n_http_errors": f"http_status != {HTTP_OK}",
    "n_documents": "has_document",
    "n_unusable": f"http_status = {HTTP_OK} AND NOT has_document",
}

FETCH_HEALTH = Table(
    "fetch_health",
    {
        "window_start": "timestamp_ntz",
        **dict.fromkeys(_HEALTH_COUNTS, "bigint"),
        "success_share": "double",
    },
    key=("window_start",),
    range_key=epoch_micros("window_start"),
)
FAILURES = Table(
    "failures", _FETCH_COLUMNS, GAME_PAGES.key, range_key=epoch_micros("fetched_at")
)
BURSTS = Table(
    "failure_bursts",
    {
        "http_status": "int",
        **columns_of_type("timestamp_ntz", "started_at ended_at"),
        **columns_of_type("bigint", "n_fetches n_games"),
    },
    key=("http_status", "started_at"),
    range_key=epoch_micros("started_at"),
)
FETCHES = Table(
    "fetches",
    {**_FETCH_COLUMNS, "has_document": "boolean"},
    GAME_PAGES.key,
    range_key="game_id",
)
LATENCIES = Table(
    "schedule_latency",
    {
        "game_id": "bigint",
        "scheduled_at": "timestamp_ntz",
        "n_fetches": "bigint",
        "first_document_at": "timestamp_ntz",
        "latency_seconds": "bigint",
    },
    key=("game_id", "scheduled_at"),
    range_key="game_id",
)


def _parse_fetches(pages: DataFrame) -> DataFrame:
    return parse_pages(pages).selectExpr(
        *_FETCH_COLUMNS, "outcome = 'ok' AS has_document"
    )


def stream_fetch_health(
    spark: SparkSession, data: DatasetLike, options: StreamOptions | None = None
) -> DataFrame:
    """Maintain a table of fetches, retries, failures and success rate per 15-minute window."""
    job = StreamJob(spark, data, options)
    counts = (
        _parse_fetches(job.feed("game_pages"))
        .dropDuplicates(list(GAME_PAGES.key))
        .groupBy(
            *named_exprs(
                window_start=floor_to_minutes("fetched_at", HEALTH_WINDOW_MINUTES)
            )
        )
        .agg(
            *named_exprs(
                **{
                    name: f"count_if({condition})"
                    for name, condition in _HEALTH_COUNTS.items()
                }
            )
        )
    )
    health = job.table(FETCH_HEALTH)
    job.run(
        with_exprs(counts, success_share="n_documents / n_fetches"),
        lambda batch_df, _: health.upsert(materialize(batch_df, spark)),
        output_mode="update",
    )
    return health.read()


def _time_bucket_sql(timestamp_col: str) -> str:
    return f"floor({epoch_micros(floor_to_minutes(timestamp_col, BURST_GAP_MINUTES))} / {BURST_GAP_MINUTES * 60_000_000})"


def _with_bucket_key(failures: DataFrame) -> DataFrame:
    return with_exprs(
        failures, status="struct(http_status)", slot=_time_bucket_sql("fetched_at")
    )


def failure_bursts(failures: DataFrame) -> DataFrame:
    """Sessionize distinct failed fetches into bursts with the same status and no gap over five minutes.

    Failures in the same five-minute bucket always belong to the same burst, so the window functions
    process only one row per bucket, regardless of how many fetches an outage affects.
    """
    bucketed = _with_bucket_key(failures)
    window_spec = "OVER (PARTITION BY status ORDER BY slot)"
    bucket_bounds = bucketed.groupBy(_BUCKET_KEY).agg(
        *named_exprs(first_at="min(fetched_at)", last_at="max(fetched_at)")
    )
    bucket_bounds = with_exprs(
        bucket_bounds,
        continues=f"first_at <= lag(last_at) {window_spec} + {_BURST_GAP_INTERVAL}",
    )
    bucket_bounds = with_exprs(
        bucket_bounds, started_at=f"max(if(continues, NULL, first_at)) {window_spec}"
    )
    aggregations = named_exprs(
        ended_at="max(fetched_at)",
        n_fetches="count(*)",
        n_games="count(DISTINCT game_id)",
    )
    return (
        bucketed.join(bucket_bounds, _BUCKET_KEY)
        .groupBy(*BURSTS.key)
        .agg(*aggregations)
    )


def stream_failure_bursts(
    spark: SparkSession, data: DatasetLike, options: StreamOptions | None = None
) -> DataFrame:
    """Maintain a table of outages and throttling episodes. A late-arriving failure may merge two bursts.

    Each batch re-sessionizes only its own failures and those in the affected bursts of the same status.
    """
    job = StreamJob(spark, data, options)
    failures = job.table(FAILURES)
    bursts = job.table(BURSTS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_failures = materialize(batch_df.distinct(), spark)
        failures.upsert(new_failures)
        affected_bursts, time_range = materialize_measured(
            _find_affected_bursts(bursts.read(), new_failures),
            since="string(min(started_at))",
            until="string(max(ended_at))",
        )
        regrouped = new_failures
        if time_range["since"]:
            failures_in_range = failures.read().filter(
                f"fetched_at BETWEEN '{time_range['since']}' AND '{time_range['until']}'"
            )
            burst_failures = skew_join(
                _with_bucket_key(failures_in_range),
                _explode_nearby_buckets(affected_bursts).drop("http_status"),
                _BUCKET_KEY,
            )
            burst_failures = burst_failures.filter(
                "fetched_at BETWEEN started_at AND ended_at"
            ).select(new_failures.columns)
            regrouped = burst_failures.union(new_failures).distinct()
        regrouped = materialize(failure_bursts(regrouped))
        bursts.replace(
            union_all([affected_bursts, regrouped]).select(*BURSTS.key), regrouped
        )

    job.run(
        job.feed("game_pages", list(_FETCH_COLUMNS)).filter(
            f"NOT http_status <=> {HTTP_OK}"
        ),
        process_batch,
    )
    return bursts.read()


def _explode_nearby_buckets(bursts: DataFrame) -> DataFrame:
    buckets_sql = f"explode(sequence({_time_bucket_sql('started_at')} - 1, {_time_bucket_sql('ended_at')} + 1))"
    return with_exprs(bursts, status="struct(http_status)", slot=buckets_sql)


def _find_affected_bursts(bursts: DataFrame, new_failures: DataFrame) -> DataFrame:
    """Return the bursts that contain a new failure or are within the gap threshold of one."""
    bucket_bounds = (
        _with_bucket_key(new_failures)
        .groupBy(_BUCKET_KEY)
        .agg(*named_exprs(first_at="min(fetched_at)", last_at="max(fetched_at)"))
    )
    candidates = _explode_nearby_buckets(bursts).join(bucket_bounds, _BUCKET_KEY)
    affected_bursts = candidates.filter(
        f"last_at >= started_at - {_BURST_GAP_INTERVAL} AND first_at <= ended_at + {_BURST_GAP_INTERVAL}"
    )
    return affected_bursts.select(*BURSTS.key, "ended_at").distinct()


def compute_schedule_latencies(schedule: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compute each schedule entry's fetch count and time to first document over the following four days.

    The range join is binned: a fetch is compared only with entries in its own or the previous four-day bin.
    """

    def time_bin_sql(timestamp_col: str) -> str:
        return f"floor({day_number(timestamp_col)} / {LATENCY_HORIZON_DAYS})"

    binned_fetches = fetches.selectExpr(
        "game_id AS fetched_game",
        "fetched_at",
        "has_document",
        f"explode(array({time_bin_sql('fetched_at')} - 1, {time_bin_sql('fetched_at')})) AS period",
    )
    join_condition = expr(
        f"""game_id = fetched_game AND {time_bin_sql("scheduled_at")} = period
        AND fetched_at BETWEEN scheduled_at AND scheduled_at + INTERVAL {LATENCY_HORIZON_DAYS} DAYS"""
    )
    aggregations = named_exprs(
        n_fetches="count(fetched_at)",
        first_document_at="min(if(has_document, fetched_at, NULL))",
    )
    fetch_stats = (
        schedule.join(binned_fetches, join_condition, "left")
        .groupBy(*LATENCIES.key)
        .agg(*aggregations)
    )
    return with_exprs(
        fetch_stats,
        latency_seconds=seconds_between("scheduled_at", "first_document_at"),
    )


def stream_schedule_latency(
    spark: SparkSession, data: DatasetLike, options: StreamOptions | None = None
) -> DataFrame:
    """Maintain a table of box score latency per scheduled game, regardless of which feed arrives first."""
    job = StreamJob(spark, data, options)
    fetches = job.table(FETCHES)
    latencies = job.table(LATENCIES)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_rows = materialize(batch_df.distinct(), spark)
        fetches.upsert(new_rows.filter("scheduled_at IS NULL"))
        existing = latencies.read_around(new_rows).join(
            new_rows, "game_id", "left_semi"
        )
        schedule_entries = (
            union_all([existing, new_rows.filter("scheduled_at IS NOT NULL")])
            .select(*LATENCIES.key)
            .distinct()
        )
        latencies.upsert(
            materialize(
                compute_schedule_latencies(
                    schedule_entries, fetches.read_around(new_rows)
                )
            )
        )

    schedule = job.feed("league_schedule").selectExpr(
        "game_id", "game_date_time_est AS scheduled_at"
    )
    job.run(
        union_all(
            [
                schedule.filter(all_not_null(LATENCIES.key)),
                _parse_fetches(job.feed("game_pages")),
            ]
        ),
        process_batch,
    )
    return latencies.read()
