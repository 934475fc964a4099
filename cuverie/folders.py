"""Append-only folders of atomically committed loads, on any Hadoop-compatible file system.

A load is written to a hidden staging folder and then renamed to ``load=N``, so readers never see a partial load on
file systems with atomic directory renames. Published loads are never modified or deleted.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple

from pyspark.sql import SparkSession

# Tag for a full snapshot of the table, which supersedes all earlier loads.
FULL_LOAD_TAG = "full"

# A load tagged "since-N" supersedes only the earlier loads numbered N or higher.
SINCE_TAG_PREFIX = "since-"

# Hidden marker file indicating that a folder is safe to replace.
_REPLACEABLE_MARKER = "_replaceable"

_LOAD_PATH_PATTERN = re.compile(r"/(load=([0-9]+)(?:-([\w-]+))?)(?=[,}])")


class Load(NamedTuple):
    number: int
    tag: str
    path: str

    @property
    def first_number(self) -> int:
        """The number of the oldest load whose rows are included in this one."""
        if self.tag.startswith(SINCE_TAG_PREFIX):
            return int(self.tag.removeprefix(SINCE_TAG_PREFIX))
        return 1 if self.tag == FULL_LOAD_TAG else self.number


class NothingToPublish(Exception):
    """Raise inside ``Folder.new_load`` to discard the staged load without an error."""


def current(loads: list[Load]) -> list[Load]:
    """Return the loads that have not been superseded by a later one."""
    active_loads = []
    for load in reversed(loads):
        if not active_loads or load.number < active_loads[-1].first_number:
            active_loads.append(load)
    return active_loads[::-1]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _next_load_name(loads: list[Load], tag: str) -> str:
    return f"load={loads[-1].number + 1 if loads else 1:06d}" + (
        f"-{tag}" if tag else ""
    )


class Folder:
    """A path on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._as_path = self._java_class("org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def full_path(self) -> str:
        """Return the fully qualified URI, as required by tasks and the catalog."""
        return self._files.makeQualified(self._root).toString()

    def names(self, pattern: str) -> list[str]:
        """List the names of the direct children that match a glob pattern."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def entry_count(self) -> int:
        """Count the non-hidden direct children, or return 1 if the path is a file."""
        return 1 if self._files.isFile(self._root) else len(self._matching("[^._]*"))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._root).getLength()

    def rename(self, target: str) -> None:
        """Rename this folder to ``target``, which must not exist."""
        destination = self._as_path(target)
        renamed = not self._files.exists(destination) and self._files.rename(
            self._root, destination
        )
        # If the target is created concurrently, Hadoop moves the folder inside it and still reports success.
        if not renamed or self._files.exists(
            self._as_path(destination, self._root.getName())
        ):
            raise FileExistsError(
                f"could not publish {target}; is another job writing there?"
            )

    def loads(self) -> list[Load]:
        """List all published loads, oldest first."""
        if not (statuses := self._matching("load=*")):
            return []
        # Fetch the listing as a single string; one Py4J call per name would slow down a long-running stream.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        matches = _LOAD_PATH_PATTERN.findall(
            self._java_class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        )
        return sorted(
            Load(int(number), tag, f"{self.path}/{name}")
            for name, number, tag in matches
        )

    def current_loads(self) -> list[Load]:
        return current(self.loads())

    def current_paths(self) -> list[str]:
        """Return the input paths that cover exactly the current loads, or an empty list if there are none."""
        loads = self.loads()
        if len(loads) > 1 and current(loads) == loads:
            return [self.path]
        return [load.path for load in current(loads)]

    @contextmanager
    def new_load(self, tag: str = "", part: str = "") -> Iterator[str]:
        """Yield a staging path and, on success, commit it (or its subfolder ``part``) as the next load."""
        loads = self.loads()
        if self.entry_count() > len(loads):
            raise ValueError(
                f"{self.path} holds files that are not loads; choose another location"
            )
        with self._staging_in(self.path) as staging:
            yield staging.path
            if self.loads() != loads:
                raise FileExistsError(
                    f"another job wrote to {self.path} during this load"
                )
            Folder(self.spark, f"{staging.path}/{part}").rename(
                f"{self.path}/{_next_load_name(loads, tag)}"
            )

    @contextmanager
    def new_content(self) -> Iterator[str]:
        """Yield a staging path and, on success, replace this folder with it.

        Output of an earlier call is archived as the next load of ``<path>_replaced``. Any other existing content raises
        ``ValueError``.
        """
        if self.entry_count() and not self._files.exists(
            self._as_path(self._root, _REPLACEABLE_MARKER)
        ):
            raise ValueError(
                f"{self.path} holds files that are not loads or exports; choose another location"
            )
        with self._staging_in(
            self._files.makeQualified(self._root).getParent().toString()
        ) as staging:
            yield staging.path
            self._files.createNewFile(self._as_path(staging._root, _REPLACEABLE_MARKER))
            self.retire_to(f"{self.path}_replaced")
            staging.rename(self.path)

    @contextmanager
    def new_parts(self, partition_names: Iterable[str]) -> Iterator[str]:
        """Yield a staging path and, on success, overwrite the partitions (subfolders) that were written to it.

        Overwritten partitions are archived in ``<path>_replaced``, as are those in ``partition_names`` even if they
        have no replacement. All other partitions are left untouched.
        """
        self.create()
        with self._staging_in(self.path) as staging:
            yield staging.path
            staged_names = staging.names("[^._]*")
            for name in sorted({*partition_names, *staged_names}):
                Folder(self.spark, f"{self.path}/{name}").retire_to(
                    f"{self.path}_replaced/{name}"
                )
                if name in staged_names:
                    Folder(self.spark, f"{staging.path}/{name}").rename(
                        f"{self.path}/{name}"
                    )

    def retire_to(self, archive_path: str) -> None:
        """Archive this folder, if it exists, by moving it to ``archive_path`` as the next load."""
        if self.exists():
            archive = Folder(self.spark, archive_path)
            archive.create()
            self.rename(
                f"{archive.path}/{_next_load_name(archive.loads(), FULL_LOAD_TAG)}"
            )

    @contextmanager
    def _staging_in(self, parent: str) -> Iterator["Folder"]:
        staging = Folder(self.spark, f"{parent}/_staging-{uuid.uuid4().hex}")
        try:
            with suppress(NothingToPublish):
                yield staging
        finally:
            # Only the staging folder owned by this call is ever deleted.
            self._files.delete(staging._root, True)

    def _matching(self, pattern: str):
        return (
            self._files.globStatus(self._as_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)


class PlainParquetFolder(Folder):
    """A flat Parquet folder, where each load's files are moved in next to the existing ones.

    Files are moved one at a time, so an interruption can leave a partial load. This is suitable for rows that record
    their own source.
    """

    def loads(self) -> list[Load]:
        return [Load(1, "", self.path)]

    @contextmanager
    def new_load(self, tag: str = "", part: str = "") -> Iterator[str]:
        if self._files.isFile(self._root) or self._matching("*=*"):
            raise ValueError(
                f"only an unpartitioned folder of Parquet files can be extended, which {self.path} is not"
            )
        with self._staging_in(self.path) as staging:
            yield staging.path
            for status in Folder(self.spark, f"{staging.path}/{part}")._matching(
                "part-*"
            ):
                Folder(self.spark, status.getPath().toString()).rename(
                    f"{self.path}/{status.getPath().getName()}"
                )
