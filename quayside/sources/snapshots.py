"""Versioned table snapshots, stored as numbered folders.

A snapshot is either full (the whole table) or partial (some partitions). It is committed by writing the
corresponding marker file, so the table can be recovered from the folders alone, even if the catalog is lost.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quayside.sources.locations import Location

_WHOLE, _PARTIAL = "_WHOLE", "_PARTIAL"


class SnapshotStore:
    """Manages the snapshots in a table's folder. Snapshot 0 is the initial table and needs no commit marker."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._next_number: int | None = None

    def new_folder(self) -> str:
        """Return the path for the next snapshot. Existing snapshots are listed only once, as there may be many."""
        self._next_number = self._next_number or max(self._numbers(), default=0) + 1
        while Location(self._spark, self._folder_of(self._next_number)).exists():
            self._next_number += 1
        return self._folder_of(self._next_number)

    def mark_complete(self, folder: str, *, partial: bool = False) -> None:
        """Commit a snapshot by writing its marker file."""
        Location(self._spark, f"{folder}/{_PARTIAL if partial else _WHOLE}").touch()

    def start_over(self) -> None:
        """Supersede any existing snapshots by committing an empty full snapshot."""
        if Location(self._spark, self._folder).exists():
            self.mark_complete(self.new_folder())

    def current(self) -> list[str]:
        """Return the latest full snapshot, followed by subsequent partial snapshots, oldest first."""
        partial_snapshots = []
        for folder in map(self._folder_of, reversed(self._numbers())):
            if self.is_whole(folder):
                return [folder, *reversed(partial_snapshots)]
            if Location(self._spark, f"{folder}/{_PARTIAL}").exists():
                partial_snapshots.append(folder)
        return [self._folder_of(0), *reversed(partial_snapshots)]

    def are_several(self) -> bool:
        """Return whether any snapshot was written after the initial one."""
        return any(self._numbers())

    def marked_after(self, last_seen_number: int) -> list[str]:
        """Return the committed snapshots newer than ``last_seen_number``, oldest first."""
        newer_folders = (
            self._folder_of(number)
            for number in self._numbers()
            if number > last_seen_number
        )
        return [
            folder
            for folder in newer_folders
            if {_WHOLE, _PARTIAL} & set(Location(self._spark, folder).names())
        ]

    def is_whole(self, folder: str) -> bool:
        """Return whether the folder is committed as a full snapshot."""
        return Location(self._spark, f"{folder}/{_WHOLE}").exists()

    def partitions(self, folders: list[str]) -> dict[str, str]:
        """Map each ``column=value`` partition in the snapshots to its path. Later snapshots override earlier ones."""
        return {
            name: f"{folder}/{name}"
            for folder in folders
            for name in Location(self._spark, folder).names()
            if "=" in name
        }

    def superseded(self) -> list[str]:
        """Return the snapshots that hold no current rows and are older than the newest snapshot in use."""
        current_snapshots = self.current()
        active_folders = {
            current_snapshots[0],
            *(
                folder.rpartition("/")[0]
                for folder in self.partitions(current_snapshots).values()
            ),
        }
        folders = map(self._folder_of, self._numbers())
        return [
            folder
            for folder in folders
            if folder < max(active_folders) and folder not in active_folders
        ]

    def _numbers(self) -> list[int]:
        return [
            int(name)
            for name in Location(self._spark, self._folder).names()
            if name.isdecimal()
        ]

    def _folder_of(self, number: int) -> str:
        return f"{self._folder}/{number:010d}"
