"""Test the CLI in-process using the shared test SparkSession."""

import pytest

from courtbook.cli import main
from tests.building import make_schedule_entry, page


def test_stream_options_are_forwarded(spark, empty, tmp_path):
    assert (
        main(
            [
                "stream_failure_bursts",
                empty,
                "--folder",
                str(tmp_path),
                "--backlog-batches",
                "1",
            ]
        )
        == 0
    )
    assert (tmp_path / "progress").exists()
