"""Small versioned JSON records that can be updated safely on any file system."""

import json
from typing import Any

from pyspark.sql import SparkSession

from pitchledger.sources.folders import Folder


class Journal:
    """An append-only log of numbered, immutable files.

    The latest entry is found by binary search, without listing the directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known = 0

    def last(self) -> Any:
        """Return the latest record, or None if the journal is empty."""
        count = self._count()
        return (
            json.loads(self._folder.read_bytes(_format_entry_filename(count)))
            if count
            else None
        )

    def add(self, record: Any) -> None:
        """Append ``record`` as the latest entry."""
        self._folder.write_bytes(
            _format_entry_filename(self._count() + 1), json.dumps(record).encode()
        )

    def _count(self) -> int:
        step = 1
        while self._folder.holds(_format_entry_filename(self._known + step)):
            self._known += step
            step *= 2
        while step := step // 2:
            self._known += step * self._folder.holds(
                _format_entry_filename(self._known + step)
            )
        return self._known


def _format_entry_filename(entry_number: int) -> str:
    return f"{entry_number:010d}.json"
