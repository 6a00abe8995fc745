"""Replace a directory atomically by writing a full new generation alongside the old one, then committing it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledger_metrics.sources import files

_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Generations:
    """Numbered subdirectories, where the latest committed one is live. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def live(self) -> str | None:
        return next(
            (
                path
                for path in reversed(self._all())
                if files.exists(self.spark, f"{path}/{_COMMIT_MARKER}")
            ),
            None,
        )

    def following(self) -> str:
        """Return the next generation's path. Uncommitted directories left by a killed writer are never reused."""
        latest_number = max(
            (int(path.rpartition("/")[2]) for path in self._all()), default=0
        )
        return f"{self.folder}/{latest_number + 1:09d}"

    def publish(self, generation_path: str) -> None:
        files.touch(self.spark, f"{generation_path}/{_COMMIT_MARKER}")

    def superseded(self) -> list[str]:
        """Return the paths of generations older than the live one, for a retention policy to expire."""
        live_path = self.live() or ""
        return [path for path in self._all() if path < live_path]

    def _all(self) -> list[str]:
        return [
            f"{self.folder}/{name}"
            for name in files.entries(self.spark, self.folder)
            if name.isdecimal()
        ]
