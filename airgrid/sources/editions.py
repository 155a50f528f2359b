"""Published results that are replaced as a whole: numbered editions, of which the latest complete one counts.

A new edition is written beside the older ones and marked once it is complete, so
readers never see half of one, and a run that stops leaves the edition before it in
force. Older editions are left to whoever keeps the folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from airgrid.sources.files import children, exists, write_file

PREFIX = "edition-"
COMPLETE = "_COMPLETE"


class Editions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _names(self) -> list[str]:
        return [n for n in children(self.spark, self.root) if n.startswith(PREFIX)]

    def latest(self) -> str | None:
        """Folder of the edition in force; none before the first is complete."""
        for name in reversed(self._names()):
            if exists(self.spark, f"{self.root}/{name}/{COMPLETE}"):
                return f"{self.root}/{name}"
        return None

    def publish(self, write: Callable[[str], None]) -> str:
        """Let `write` fill the folder of a new edition, then put it in force."""
        last = int(self._names()[-1].removeprefix(PREFIX)) if self._names() else 0
        folder = f"{self.root}/{PREFIX}{last + 1:08d}"
        write(folder)
        write_file(self.spark, f"{folder}/{COMPLETE}")
        return folder
