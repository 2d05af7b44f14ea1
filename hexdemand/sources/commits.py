"""An append-only commit log for atomic updates to a small JSON document."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from hexdemand.sources import files


class CommitLog:
    """A folder of versioned JSON files, where the highest version is current.

    Each commit adds a file and never modifies an earlier one, so a writer failure at any point
    leaves the last committed document intact. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        self._seen = (0, "{}")

    def current(self) -> dict:
        """Return the latest committed document, or an empty dict if there are no commits."""
        return json.loads(self._catch_up()[1])

    def commit(self, document: dict) -> None:
        version = self._catch_up()[0] + 1
        text = json.dumps(document, sort_keys=True)
        files.create_text(self._spark, self._path(version), text)
        self._seen = (version, text)

    def _catch_up(self) -> tuple[int, str]:
        """Refresh the cache and return the latest version and its JSON text.

        Versions are contiguous, so exponential search finds the latest without listing the folder.
        """
        cached_version, text = self._seen
        version, step = cached_version, 1
        while step:
            if files.exists(self._spark, self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != cached_version:
            text = files.read_text(self._spark, self._path(version))
            self._seen = (version, text)
        return version, text

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
