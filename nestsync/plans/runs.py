"""The run log of a store: who writes under which number, and whose output is complete.

A run takes its number before it writes anything, by creating a file that no other run can
create again, so runs and streams that share a store never write to one place. Readers
pass over what runs wrote that haven't finished, whether they are still busy or have stopped for good.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from threading import Lock

from pyspark.sql import SparkSession

_claiming = Lock()  # on a local disk, creating a file is not atomic between threads


@dataclass(frozen=True)
class Run:
    number: int
    started_at: datetime
    finished: bool
    failed: bool


class RunLog:
    """Files `N.claimed`, then `N.finished` or `N.failed`, in a folder for each run N."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _at(self, name: str = ""):
        """The file system of the log and the path of one of its files."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _create(self, name: str) -> bool:
        files, path = self._at(name)
        return files.createNewFile(path)

    def runs(self) -> dict[int, Run]:
        """All runs that have claimed a number."""
        files, path = self._at()
        found = {s.getPath().getName(): s.getModificationTime() for s in files.listStatus(path)} if files.exists(path) else {}
        return {run: Run(run, datetime.fromtimestamp(millis / 1000, timezone.utc), f"{run}.finished" in found, f"{run}.failed" in found)
                for name, millis in found.items() if name.endswith(".claimed") for run in [int(name.removesuffix(".claimed"))]}

    def unfinished(self) -> list[int]:
        """Numbers of runs whose output must not be read: busy, stopped and failed ones."""
        return sorted(run.number for run in self.runs().values() if not run.finished)

    def claim(self, after: int, count: int = 1) -> int:
        """Take `count` successive numbers beyond `after` and all others taken; returns the first."""
        with _claiming:
            first = max([after, *self.runs()]) + 1
            while not all(self._create(f"{first + k}.claimed") for k in range(count)):
                first = max(self.runs()) + 1
            return first

    def finish(self, run: int) -> None:
        """Let readers see what a run wrote."""
        self._create(f"{run}.finished")

    def fail(self, run: int) -> None:
        """Record that a run has given up; what it wrote stays hidden."""
        self._create(f"{run}.failed")
