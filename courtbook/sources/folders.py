"""File utilities for any Hadoop-compatible file system that Spark uses."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, as returned by `DataFrame.inputFiles`."""
        java_uri = _get_java_class(spark, "java.net.URI")(uri)
        return cls(
            spark,
            _get_java_class(spark, "org.apache.hadoop.fs.Path")(java_uri).toString(),
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """List this directory's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create_temporary(self, until_exit: bool = True) -> None:
        """Create this directory, which must not exist. By default it is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._made_here = True
        if until_exit:
            self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory created by `create_temporary`."""
        if not self._made_here:
            raise PermissionError(f"{self.path} is not a temporary folder of this run")
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def shelf_beside(self) -> "Location":
        """Return a sibling backup location, so that uploads of a published directory exclude replaced files."""
        return Location(
            self.spark, self._files.makeQualified(self._path).toString() + SUPERSEDED
        )

    @contextmanager
    def temporary_child(self) -> Iterator["Location"]:
        """Yield a new hidden subdirectory that is deleted when the ``with`` block exits."""
        child = self / f"_draft-{uuid.uuid4().hex}"
        self._files.mkdirs(child._path)
        try:
            yield child
        finally:
            self._files.delete(child._path, True)

    def install(
        self, name: str, staging_dir: "Location | None", shelf: "Location | None" = None
    ) -> None:
        """Replace the subdirectory ``name`` with its staged version, or an empty directory if none was staged.

        Existing contents are moved under the backup directory ``shelf`` (by default this directory's
        ``_superseded``) so that they can be restored.
        """
        self._files.mkdirs(self._path)
        target = self / name
        if target.exists():
            backup_dir = (shelf or self / SUPERSEDED) / generate_run_name()
            self._files.mkdirs(backup_dir._path)
            target._move(backup_dir / name)
        if staging_dir and (staging_dir / name).exists():
            (staging_dir / name)._move(target)
        else:
            self._files.mkdirs(target._path)

    def read_json(self):
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, value) -> None:
        """Atomically write a new JSON file to this directory."""
        temp_file = self / f".{uuid.uuid4().hex}"
        target = self / name
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(bytearray(json.dumps(value, default=str), "utf-8"))
        finally:
            stream.close()
        temp_file._move(target)

    def read_latest_json(self):
        """Read the highest-numbered JSON file in this directory, or return None if there is none."""
        names = self.names()
        return (self / names[-1]).read_json() if names else None

    def add_next_json(self, value, sequence_number: int | None = None) -> None:
        """Write a numbered JSON file, by default the next in sequence. Raise if the number is already in use."""
        if sequence_number is None:
            sequence_number = (
                max(
                    (int(name.removesuffix(".json")) for name in self.names()),
                    default=0,
                )
                + 1
            )
        self.add_json(f"{sequence_number:012d}.json", value)

    def _move(self, target: "Location") -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")


@contextmanager
def replacing(
    spark: SparkSession, path: str, shelf: Location | None = None
) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` only if the block succeeds."""
    parent, name = split_path(spark, path)
    with parent.temporary_child() as staging_dir:
        yield f"{staging_dir.path}/{name}"
        parent.install(name, staging_dir, shelf)


def split_path(spark: SparkSession, path: str) -> tuple[Location, str]:
    parent, name = posixpath.split(path.rstrip("/"))
    return Location(spark, parent or "."), name


def generate_run_name() -> str:
    """Generate a unique name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
