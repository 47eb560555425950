"""A commit log for publishing output atomically.

Spark's overwrite mode clears the target before writing, so a failed job loses the existing data
and a job cannot overwrite the table it reads. Instead, jobs write to a new folder and then add a
numbered commit file that records the current state. Readers use the highest version. The log is
append-only, with optimistic concurrency: if two writers start from one version, the second fails.
"""

import bisect
import json
import uuid

from pyspark.sql import SparkSession

from barwright.sources.paths import resolve_hadoop_path


class CommitLog:
    """The commit log at a path, on any file system supported by the session's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files, _ = resolve_hadoop_path(spark, self.path)
        self._version: int | None = None

    @property
    def version(self) -> int:
        """The next commit version, following the one this instance first read or last wrote."""
        if self._version is None:
            self._version = self._count()
        return self._version

    def latest(self) -> dict | None:
        """Return the state recorded by the latest commit, or None if there are no commits."""
        commit_count = self._count()
        self._version = commit_count if self._version is None else self._version
        if not commit_count:
            return None
        stream = self._files.open(self._commit_file(commit_count - 1))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def label(self) -> str | None:
        """Return the latest commit's run or batch label, the idempotency key for retries."""
        return (self.latest() or {}).get("label")

    def commit(self, label: str | None, **state) -> None:
        """Commit ``state`` as the next version, failing if another writer committed it first."""
        temp_path = self._hadoop_path(f"{self.path}/_commits/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps({"label": label, **state}).encode()))
        finally:
            stream.close()
        commit_path = self._commit_file(self.version)
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise OSError(
                f"Could not commit to {self.path}; is another job writing there?"
            )
        self._version += 1

    @staticmethod
    def new_folder() -> str:
        """Return a unique data folder name, relative to the log's path."""
        return f"data/{uuid.uuid4().hex}"

    def subfolders(self, folder: str) -> list[str]:
        """List the immediate subfolders of ``folder``. All paths are relative to the log's path."""
        parent = self._hadoop_path(f"{self.path}/{folder}")
        entries = self._files.listStatus(parent) if self._files.exists(parent) else []
        return [
            f"{folder}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        ]

    def size(self, folder: str) -> int:
        """Return the size in bytes of ``folder``, which is relative to the log's path."""
        return self._files.getContentSummary(
            self._hadoop_path(f"{self.path}/{folder}")
        ).getLength()

    def _commit_file(self, version: int):
        return self._hadoop_path(f"{self.path}/_commits/{version:010d}.json")

    def _count(self) -> int:
        """Count commits by binary search, as streaming creates too many to list on every batch."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(upper_bound), True, key=is_missing)
