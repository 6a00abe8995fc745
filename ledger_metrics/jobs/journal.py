"""Track which height ranges a job has started and completed.

Spark commits a write file by file, so a job that is interrupted mid-commit can leave gaps below the
highest stored height. The journal lets the next run resume from before those gaps.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from ledger_metrics.operators.ranges import HeightRange
from ledger_metrics.sources import files
from ledger_metrics.sources.generations import Generations
from ledger_metrics.sources.store import Store

ENTRY_NAME = re.compile(
    r"(?P<number>\d{9})-(?P<state>begun|done)-(?P<start>\d+)-(?P<end>\d+)"
)

# Once a folder has this many entries and no unfinished range, the next run rolls over to a new folder.
VOLUME_ENTRIES = 500


class Journal:
    """A job's progress log: empty marker files in ``journal/<job>``, named like ``000000007-begun-100-900``.

    After a rollover, entries go to ``volumes/<number>`` subfolders, and only the latest one is listed.
    """

    def __init__(self, store: Store, job: str) -> None:
        self.spark = store.spark
        self._first_volume = store.path(f"journal/{job}")
        self._volumes = Generations(store.spark, f"{self._first_volume}/volumes")

    @property
    def folder(self) -> str:
        return self._volumes.live() or self._first_volume

    def resume_from(self, stored_resume_height: int | None) -> int | None:
        """Return the resume height implied by the stored data, or an unfinished run's progress if that is lower."""
        unfinished: list[HeightRange] = []
        for entry in self._entries():
            heights = HeightRange(int(entry["start"]), int(entry["end"]))
            if entry["state"] == "begun":
                unfinished.append(heights)
            else:
                unfinished = [
                    (
                        HeightRange(heights.end, pending.end)
                        if heights.start <= pending.start <= heights.end
                        else pending
                    )
                    for pending in unfinished
                    if pending.start < heights.start or pending.end > heights.end
                ]
        starts = [heights.start for heights in unfinished]
        return min(
            starts if stored_resume_height is None else [*starts, stored_resume_height],
            default=None,
        )

    @contextmanager
    def covering(self, heights: HeightRange) -> Iterator[Callable[[int], None]]:
        """Mark the range as ``begun`` on entry, and as ``done`` if the context exits without an error.

        Yields a callback that records intermediate progress up to a given height.
        """
        if len(self._entries()) >= VOLUME_ENTRIES and self.resume_from(None) is None:
            self._volumes.publish(self._volumes.following())
        run_number = (
            max((int(entry["number"]) for entry in self._entries()), default=0) + 1
        )

        def record_progress(height: int) -> None:
            files.touch(
                self.spark,
                f"{self.folder}/{run_number:09d}-done-{heights.start}-{height}",
            )

        files.touch(
            self.spark,
            f"{self.folder}/{run_number:09d}-begun-{heights.start}-{heights.end}",
        )
        yield record_progress
        record_progress(heights.end)

    def _entries(self) -> list[re.Match[str]]:
        return [
            entry
            for name in files.entries(self.spark, self.folder)
            if (entry := ENTRY_NAME.fullmatch(name))
        ]
