"""Tests for the CSV exports, read back with the Python standard library."""

import csv
import gzip
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from courtbook.operators.temporal import compute_slice_bounds
from courtbook.plans.release import refresh_then_publish
from courtbook.sources.tables import Dataset, read_table
from tests.building import game, make_team_history, line, make_schedule_entry, page
from tests.comparing import to_sorted_tuples

# Synthetic strings that CSV readers and writers commonly mishandle.
EDGE_CASE_STRINGS = [
    "a,b",
    '"',
    '""',
    'x\\"y',
    "end\\",
    " pad ",
    "a\r\nb",
    "a\rb",
    "\n",
    "NULL",
    "#note",
    "\t",
    "é🏀",
    "\\N",
]


def records(export_dir: Path) -> list[dict]:
    rows = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def assert_newest_first(rows: list[dict]) -> None:
    sort_keys = [
        (datetime.fromisoformat(str(row["game_date"])), int(row["game_id"]))
        for row in rows
    ]
    assert sort_keys and sort_keys == sorted(sort_keys, reverse=True)


def test_slice_bounds_step_back_from_previous_bound():
    bounds = compute_slice_bounds(
        datetime(1996, 2, 28, 19), datetime(2024, 2, 29, 19), 14
    )
    assert [lower for lower, _ in bounds] == [
        datetime(year, 2, 28, 19) for year in (2010, 1996, 1982)
    ]
    with pytest.raises(ValueError):
        compute_slice_bounds(datetime(2000, 1, 1), datetime(2001, 1, 1), 0)


def test_release_defaults_to_gzip_and_matches_uncompressed_output(
    spark, tiny, tmp_path
):
    def read_lines(release_dir: Path, decompress) -> list[tuple]:
        part_files = release_dir.rglob("part-*")
        contents = (
            (path.parent.relative_to(release_dir), decompress(path.read_bytes()))
            for path in part_files
        )
        return sorted(
            (export, text_line)
            for export, content in contents
            for text_line in content.splitlines()
        )

    gzip_dir = tmp_path / "packed"
    uncompressed_dir = tmp_path / "plain"
    row_counts = to_sorted_tuples(refresh_then_publish(spark, tiny, str(gzip_dir)))
    assert {path.suffix for path in gzip_dir.rglob("part-*")} == {".gz"}
    assert (
        to_sorted_tuples(
            refresh_then_publish(spark, tiny, str(uncompressed_dir), compression="none")
        )
        == row_counts
    )
    assert read_lines(gzip_dir, gzip.decompress) == read_lines(uncompressed_dir, bytes)
    sizes = [
        sum(path.stat().st_size for path in root.rglob("part-*"))
        for root in (gzip_dir, uncompressed_dir)
    ]
    assert 3 * sizes[0] < sizes[1]


def test_unknown_compression_raises_before_refresh(spark, tiny, tmp_path):
    with pytest.raises(ValueError, match="compression"):
        refresh_then_publish(spark, Dataset(tiny, str(tmp_path)), compression="rar")
    assert not list(tmp_path.iterdir())
