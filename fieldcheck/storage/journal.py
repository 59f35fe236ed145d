"""An append-only commit log with one sequentially numbered JSON file per entry."""

from __future__ import annotations

import json
from typing import Any

from fieldcheck.storage.folder import Folder


class CommitLog:
    """A log snapshot taken when opened. ``spark.read.json`` can read the directory as a table.

    Each append creates a single file, so changes to multiple tables commit atomically. Concurrency
    is optimistic: a writer with a stale snapshot reuses an existing sequence number and fails with
    ``FileExistsError``.
    """

    def __init__(self, folder: Folder, location: str):
        self._folder = folder
        self._location = location
        self._length = len(folder.glob(f"{location}/*.json"))

    @property
    def entries(self) -> list[dict[str, Any]]:
        """All entries, oldest first."""
        return [
            self._read(sequence_number)
            for sequence_number in range(1, self._length + 1)
        ]

    @property
    def last(self) -> dict[str, Any] | None:
        """The latest entry, or None if the log is empty."""
        return self._read(self._length) if self._length else None

    def append(self, entry: dict[str, Any]) -> None:
        """Commit an immutable entry to the log."""
        self._folder.create_text(self._file(self._length + 1), json.dumps(entry) + "\n")
        self._length += 1

    def _read(self, sequence_number: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(self._file(sequence_number)))

    def _file(self, sequence_number: int) -> str:
        return f"{self._location}/{sequence_number:08d}.json"
