"""Stream a table's files as they arrive and process them in micro-batches.

These jobs use no watermark because late pages must never be dropped. Each job stores its checkpoint
and tables in one directory, and resumes from the checkpoint when restarted with that directory.
"""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtbook.schemas import Table
from courtbook.sources.folders import Location
from courtbook.sources.tables import DatasetLike, as_dataset, read_source, write_parquet
from courtbook.sources.versioned import VersionedTable
from courtbook.workspace import SHUFFLE_SETTING, create_scratch_folder, scratch_scope

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming job.

    Attributes:
        folder: Directory for the checkpoint and tables. Defaults to scratch space, for a trial run.
        poll_every: Trigger interval, such as ``"1 minute"``, for a long-running job. By default the job
            stops after processing all files available at startup.
        backlog_batches: Approximate minimum number of micro-batches to split that backlog into.
        batch_bytes: Maximum input bytes per micro-batch, unless a single file is larger.
        state_partitions: State partition count, fixed on the first run. Defaults to the session's shuffle partitions.
    """

    folder: str | None = None
    poll_every: str | None = None
    backlog_batches: int = 3
    batch_bytes: int = 64 << 30
    state_partitions: int | None = None


class StreamJob:
    """One run of a streaming job."""

    def __init__(
        self, spark: SparkSession, data: DatasetLike, options: StreamOptions | None
    ):
        self.spark = spark
        self.dataset = as_dataset(data)
        self.options = options or StreamOptions()
        self.folder = self.options.folder or create_scratch_folder(spark, "stream")

    def table(self, table: Table) -> VersionedTable:
        return VersionedTable(self.spark, table, f"{self.folder}/{table.name}")

    def feed(self, name: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Read a table's directory as a stream. A single-file table is first split into multiple files."""
        backlog_df = read_source(self.spark, self.dataset, name).select(*columns)
        parallelism = self.spark.sparkContext.defaultParallelism
        n_batches = self.options.backlog_batches
        landing = Location(self.spark, self.dataset.path(name))
        if landing.is_file():
            landing = Location(self.spark, f"{self.folder}/landing/{name}")
            if not landing.exists():
                rows_per_file = math.ceil(
                    backlog_df.count() / (n_batches * parallelism)
                )
                write_parquet(backlog_df, landing.path, maxRecordsPerFile=rows_per_file)
        max_bytes = self.options.batch_bytes
        if not self.options.poll_every:
            # Files are not split across micro-batches, so allow some headroom above an even split.
            max_bytes = min(max_bytes, int(landing.size() / (n_batches - 0.5)) + 1)
        reader = self.spark.readStream.schema(backlog_df.schema)
        return reader.option("maxBytesPerTrigger", max_bytes).parquet(landing.path)

    def run(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Pass each micro-batch and its batch ID to ``handler``, which must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        interval = self.options.poll_every
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with self._state_partitioning():
            query = writer.start(checkpointLocation=f"{self.folder}/progress")
        query.awaitTermination()

    @contextmanager
    def _state_partitioning(self) -> Iterator[None]:
        """Temporarily set the shuffle partition count, which a query copies at startup to partition its state."""
        with _START_LOCK:
            original_partitions = self.spark.conf.get(SHUFFLE_SETTING)
            self.spark.conf.set(
                SHUFFLE_SETTING, self.options.state_partitions or original_partitions
            )
            try:
                yield
            finally:
                self.spark.conf.set(SHUFFLE_SETTING, original_partitions)
