"""Tests for the nightly refresh, restart recovery and catch-up refresh."""

from datetime import date, datetime, timedelta

import pytest
from courtbook.plans.catch_up import catch_up_refresh
from courtbook.plans.loads import load_games
from courtbook.plans.recovery import nightly_refresh_restart
from courtbook.sources.tables import Dataset, read_table
from tests.building import (
    RUN_DATE,
    document,
    game,
    line,
    make_schedule_entry,
    page,
    make_team_side,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    index_by_key,
    collect_rows,
)
from tests.explaining import partitioned_writes
from tests.odd_league import generate_edge_case_league

PREVIOUS_RUN_DATE = RUN_DATE - timedelta(days=1)


def filter_requested_pages(tables: dict, is_requested) -> dict:
    """Return the tables with only the pages requested on their run date, so a plain load matches a refresh."""
    schedule = [
        (row["game_id"], row["game_date_time_est"]) for row in tables["league_schedule"]
    ]
    pages = [
        page_row
        for page_row in tables["game_pages"]
        if any(
            game_id == page_row["game_id"]
            and game_time
            and is_requested(page_row["run_date"], game_time.date())
            for game_id, game_time in schedule
        )
    ]
    return {**tables, "game_pages": pages}


def get_expected_staged_counts(
    data_dir: str, table_name: str, run_date: date
) -> tuple[int, int]:
    """Return the accepted and rejected row counts for a run date, according to the reference SQL."""
    if table_name == "teams":
        return 0, 0
    rows = [
        row
        for row in collect_rows(run_reference_query(data_dir, f"staged_{table_name}"))
        if row["run_date"] == run_date
    ]
    n_rejected = sum(
        any(
            row.get(reason)
            for reason in ("repeated", "overflows", "too_long", "unreadable")
        )
        for row in rows
    )
    return len(rows) - n_rejected, n_rejected


@pytest.fixture(scope="module")
def last_night(tmp_path_factory) -> str:
    tables = filter_requested_pages(
        generate_edge_case_league(seed=1),
        lambda run_date, game_date: run_date == RUN_DATE
        and 1 <= (run_date - game_date).days <= 3,
    )
    return write_tables(tmp_path_factory.mktemp("last_night"), **tables)


@pytest.mark.parametrize("job", [catch_up_refresh])
def test_unknown_mode_raises(spark, empty, job):
    with pytest.raises(ValueError, match="Unknown mode"):
        job(spark, empty, mode="last_week")


@pytest.fixture
def corrected(tmp_path) -> Dataset:
    """Game 1 is fetched in two runs with a score correction in between; game 2 is fetched only in the first."""
    pages = [
        page(1, document(1, make_team_side(1, 50)), PREVIOUS_RUN_DATE),
        page(2, night=PREVIOUS_RUN_DATE),
        page(1, document(1, make_team_side(1, 111))),
    ]
    schedule = [
        make_schedule_entry(game_id, PREVIOUS_RUN_DATE - timedelta(days=1))
        for game_id in (1, 2)
    ]
    provisional_games = [game(2, datetime(2025, 3, 13), home_score=7)]
    source = write_tables(
        tmp_path / "source",
        game_pages=pages,
        league_schedule=schedule,
        games=provisional_games,
    )
    return Dataset(source, str(tmp_path / "warehouse"))


def test_load_games_is_idempotent(spark, corrected):
    assert_same_rows(load_games(spark, corrected), load_games(spark, corrected))


def test_interrupted_refresh_and_restart_skip_sort_for_single_range_table(
    spark, tmp_path
):
    source = write_tables(
        tmp_path, league_schedule=[make_schedule_entry(1)], game_pages=[page(1)]
    )
    with partitioned_writes() as sort_keys:
        summary = index_by_key(
            nightly_refresh_restart(spark, source), "phase", "table_name"
        )
    assert [
        summary[phase, "player_statistics"]["n_rows"]
        for phase in ("stopped", "restarted")
    ] == [0, 2]
    assert not sort_keys
