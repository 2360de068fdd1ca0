"""Helpers for inspecting physical query plans."""

import io
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

_stdout_lock = threading.Lock()


def get_query_plan(df: DataFrame) -> str:
    with _stdout_lock, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input columns of each exchange in a plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) \w*Exchange\nInput \[\d+\]: \[(.*)\]", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Yield a list that captures the plan of every DataFrame written to Parquet in this context."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


@contextmanager
def partitioned_writes() -> Iterator[list[str]]:
    """Yield a list that captures the columns that writes in this context are partitioned, and thus sorted, by."""
    partition_columns = []
    original_partition_by = DataFrameWriter.partitionBy
    with patch.object(
        DataFrameWriter,
        "partitionBy",
        lambda writer, *cols: partition_columns.extend(cols)
        or original_partition_by(writer, *cols),
    ):
        yield partition_columns


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and count the shuffle records written. It must have been planned with AQE disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += map(node.children().apply, range(node.children().size()))
    return total
