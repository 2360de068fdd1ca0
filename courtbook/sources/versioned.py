"""Versioned, copy-on-write Parquet tables.

A table is range-partitioned by key, with one directory per range. An update writes new directories
for the affected ranges and then commits a JSON manifest listing the current directories. Readers see
the previous version until that commit, and DataFrames read before it remain valid afterwards.
Each table supports only one writer at a time.
"""

import bisect
import math
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from courtbook.functions.expressions import with_exprs
from courtbook.operators import merge
from courtbook.operators.ranges import range_index_sql, compute_split_points
from courtbook.schemas import Table
from courtbook.sources.folders import Location
from courtbook.workspace import map_concurrently

RANGE_BYTES = 1 << 30
# Spark cannot split one map task's output for a shuffle partition, so salt each range into this many buckets.
PIECES_PER_RANGE = 16
_SEED = "seed"


@dataclass(frozen=True)
class Version:
    """The manifest of one table version.

    Attributes:
        bounds: Inclusive lower bound of each range except the first.
        folders: Each range's directory, relative to the table root; None for an empty range.
    """

    number: int
    bounds: list[int]
    folders: list[str | None]


@dataclass(frozen=True)
class VersionDiff:
    """Rows in the partitions that were removed, left unchanged and added between two versions."""

    replaced: DataFrame
    untouched: DataFrame
    written: DataFrame


class VersionedTable:
    """A keyed table stored in ``folder``. Reads use the Parquet data at ``seed`` until the first update."""

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        folder: str,
        seed: str | None = None,
        range_bytes: int = RANGE_BYTES,
    ):
        self.spark = spark
        self.table = table
        self.folder = folder
        self.seed = seed
        self.range_bytes = range_bytes
        self._versions = Location(spark, f"{folder}/versions")

    def current(self) -> Version:
        manifest = self._versions.read_latest_json()
        return (
            Version(**manifest)
            if manifest
            else Version(0, [], [_SEED if self.seed else None])
        )

    def read(self, version: Version | None = None) -> DataFrame:
        return self._read((version or self.current()).folders)

    def read_around(
        self, keys_df: DataFrame, version: Version | None = None
    ) -> DataFrame:
        """Read only the range partitions that cover the given keys."""
        version = version or self.current()
        return self._read(
            [version.folders[index] for index in self._touched(version, keys_df)]
        )

    def change_since(self, base_version: Version) -> VersionDiff:
        old, new = (
            set(filter(None, version.folders))
            for version in (base_version, self.current())
        )
        return VersionDiff(
            *(
                self._read(sorted(folders))
                for folders in (old - new, old & new, new - old)
            )
        )

    def prepare(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> Version:
        """Stage the next version, which is not visible to readers until `commit`.

        Args:
            keys_df: The range keys of all rows to insert, update or delete.
            transform: Computes the new contents of the affected ranges from their current rows.
        """
        version = self.current()
        affected_ranges = self._touched(version, keys_df)
        bounds = self._split_grown_ranges(version, affected_ranges)
        data_dir = f"rows-{version.number + 1}-{uuid.uuid4().hex}"
        output = Location(self.spark, self._path(data_dir))
        self.write(
            transform(
                self._read([version.folders[index] for index in affected_ranges])
            ),
            bounds,
            output.path,
        )

        written_partitions = set(output.names())
        if (
            not bounds
            and self._read(
                [f"{data_dir}/{name}" for name in written_partitions]
            ).isEmpty()
        ):
            written_partitions = set()
        folders = []
        old_indices = [
            0,
            *(bisect.bisect_right(version.bounds, bound) for bound in bounds),
        ]
        for index, old_index in enumerate(old_indices):
            name = f"key_range={index}"
            if old_index in affected_ranges:
                folders.append(
                    f"{data_dir}/{name}" if name in written_partitions else None
                )
            elif name in written_partitions:
                raise ValueError(
                    f"The change to {self.table.name} has rows outside the given keys"
                )
            else:
                folders.append(version.folders[old_index])
        return Version(version.number + 1, bounds, folders)

    def write(self, df: DataFrame, bounds: list[int], path: str) -> None:
        df = df.select(*self.table.columns)
        if bounds:
            salt_expr = f"pmod(xxhash64({self.table.range_key}), {PIECES_PER_RANGE})"
            salted_df = with_exprs(
                df, key_range=self._range_of_row(bounds), _piece=salt_expr
            )
            rebalanced_df = salted_df.hint("rebalance", "key_range", "_piece").drop(
                "_piece"
            )
            sorted_df = rebalanced_df.sortWithinPartitions(
                "key_range", expr(self.table.range_key)
            )
            sorted_df.write.partitionBy("key_range").parquet(path)
        else:
            # A partitioned write would buffer all of a task's rows in memory to sort them, even for one range.
            df.write.parquet(f"{path}/key_range=0")

    def commit(self, version: Version | None) -> None:
        """Make a prepared version the current one. Passing None is a no-op."""
        if version:
            self._versions.add_next_json(asdict(version), version.number)

    def upsert(self, batch_df: DataFrame) -> None:
        """Update or insert one row per key in the batch."""
        self.commit(
            self.prepare(
                batch_df,
                lambda existing_df: merge.upsert(existing_df, batch_df, self.table.key),
            )
        )

    def replace(self, keys_df: DataFrame, new_df: DataFrame) -> None:
        """Replace all existing rows that match a group key in ``keys_df`` with ``new_df``."""
        self.commit(
            self.prepare(
                keys_df,
                lambda existing_df: merge.replace_groups(existing_df, keys_df, new_df),
            )
        )

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by the current version, for the deployment's retention policy."""
        root = Location(self.spark, self.folder)
        data_dirs = [name for name in root.names() if name.startswith("rows-")]
        folders = {
            f"{data_dir}/{name}"
            for data_dir in data_dirs
            for name in (root / data_dir).names()
        }
        return [
            self._path(folder)
            for folder in sorted(folders - set(self.current().folders))
        ]

    def _path(self, folder: str) -> str:
        return self.seed if folder == _SEED else f"{self.folder}/{folder}"

    def _size(self, folder: str) -> int:
        return Location(self.spark, self._path(folder)).size()

    def _read(self, folders: list[str | None]) -> DataFrame:
        paths = [self._path(folder) for folder in folders if folder]
        if paths:
            return self.spark.read.schema(self.table.ddl).parquet(*paths)
        null_exprs = (
            f"cast(NULL AS {data_type}) AS {name}"
            for name, data_type in self.table.columns.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _range_of_row(self, bounds: list[int]) -> str:
        return range_index_sql([self.table.range_key], [[bound] for bound in bounds])

    def _touched(self, version: Version, keys_df: DataFrame) -> set[int]:
        if not version.bounds:
            return {0}
        return {
            row[0]
            for row in keys_df.selectExpr(self._range_of_row(version.bounds))
            .distinct()
            .collect()
        }

    def _split_grown_ranges(
        self, version: Version, affected_ranges: set[int]
    ) -> list[int]:
        """Return the next version's bounds, splitting affected ranges that exceed twice the target size."""
        folders = [
            folder for index in affected_ranges if (folder := version.folders[index])
        ]
        sizes = dict(zip(folders, map_concurrently(self.spark, self._size, folders)))
        oversized_folders = [
            folder for folder, size in sizes.items() if size > 2 * self.range_bytes
        ]
        if not oversized_folders:
            return version.bounds
        n_ranges = math.ceil(
            sum(sizes[folder] for folder in oversized_folders) / self.range_bytes
        )
        split_points = compute_split_points(
            self._read(oversized_folders), [self.table.range_key], n_ranges
        )
        return sorted({*version.bounds, *(point[0] for point in split_points)})
