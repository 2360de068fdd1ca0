"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from courtbook.cli import find_jobs
from courtbook.crosscheck import has_reference_sql
from courtbook.operators import sequences
from tests.comparing import assert_same_rows, run_reference_query

JOBS = {name: job for name, job in find_jobs().items() if has_reference_sql(name)}
ORDERED_JOBS = """
    career_milestones coach_tenures player_rolling_form player_team_stints playoff_series
    record_progression season_record_audit team_streaks
""".split()
JOBS_WITH_ACTIONS = """
    approx_common_stat_lines database_batch_load database_table_import export_games_csv load_players
    missed_games pending_games player_identity_clusters publish_dataset restore_sql_dump schedule_window
    stream_failure_bursts team_streaks teammate_components teammate_pairs teammate_separation time_slices
""".split()
CASES = [(dataset, name) for dataset in ("odd", "small") for name in JOBS]
CASES += [("empty", name) for name in JOBS_WITH_ACTIONS]


@pytest.fixture(scope="module")
def outcomes(spark, request, odd, small, empty):
    """Yield a future of the Spark and reference results for each selected case.

    Cases run concurrently because small jobs leave most cores idle.
    """
    dataset_paths = {"odd": odd, "small": small, "empty": empty}

    def run_case(dataset: str, name: str) -> tuple:
        return JOBS[name](spark, dataset_paths[dataset]).toArrow(), run_reference_query(
            dataset_paths[dataset], name
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_matches_reference_when_large_keys_are_split_into_blocks(
    spark, odd, many_blocks, monkeypatch, name
):
    monkeypatch.setattr(sequences, "CHUNK_ROWS", 12)
    assert_same_rows(JOBS[name](spark, odd), run_reference_query(odd, name))


@pytest.mark.parametrize("players_per_part", [1, 3])
def test_teammate_pairs_match_reference_with_oversized_lineups(
    spark, odd, players_per_part
):
    pairs_df = JOBS["teammate_pairs"](spark, odd, players_per_part=players_per_part)
    assert_same_rows(pairs_df, run_reference_query(odd, "teammate_pairs"))


@pytest.mark.parametrize(
    "other",
    [
        [],
        [{"n": 1, "x": 0.5}] * 2,
        [{"n": 1, "x": 0.501}],
        [{"n": None, "x": 0.5}],
        [{"n": 1}],
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"n": 1, "x": 0.5}], other)
