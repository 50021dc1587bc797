"""A key-value store with atomic multi-key commits, backed by small JSON files in a folder.

Each name has its own log of numbered entries with a single writer, so jobs never contend for a file. A release
appends an entry for each of its names and then writes one empty commit marker. Entries are visible only once the
marker exists, so readers never see a partially written release.
"""

from __future__ import annotations

import hashlib
import json
import re
import threading
import uuid
from collections.abc import Mapping
from typing import Any

from tripmart.storage.files import Folder

_MARKERS_DIR = "notes"
_COMPLETE_MARKER = "complete"


class Releases:
    def __init__(self, folder: Folder):
        self._folder = folder
        self._lock = threading.Lock()
        self._last_numbers: dict[str, int] = {}
        self._released: dict[str, tuple[int, Any]] = {}

    def names(self) -> list[str]:
        """Return the sorted names that have a committed value."""
        first_entries = (
            f"{_MARKERS_DIR}/{folder}/{1:012d}.json"
            for folder in self._folder.names(_MARKERS_DIR)
        )
        names = (
            json.loads(self._folder.read_note(path))["name"]
            for path in first_entries
            if self._folder.exists(path)
        )
        return sorted(name for name in names if self.latest(name) is not None)

    def latest(self, name: str) -> Any:
        """Return the latest committed value of ``name``, or None."""
        with self._lock:
            cached_seq_no, value = self._released.get(name, (0, None))
            for seq_no in range(self._last_number(name), cached_seq_no, -1):
                entry = json.loads(self._folder.read_note(self._note(name, seq_no)))
                if self._folder.exists(f"{_COMPLETE_MARKER}/{entry['release']}"):
                    self._released[name] = seq_no, entry["value"]
                    return entry["value"]
            return value

    def release(self, values: Mapping[str, Any]) -> None:
        release_id = uuid.uuid4().hex
        with self._lock:
            for name, value in values.items():
                entry = json.dumps(
                    {"name": name, "release": release_id, "value": value}
                )
                if not self._folder.create_note(
                    self._note(name, self._last_number(name) + 1), entry
                ):
                    raise RuntimeError(f"Another job is writing {name}.")
            self._folder.create_file(f"{_COMPLETE_MARKER}/{release_id}", b"")

    def _last_number(self, name: str) -> int:
        """Find the last sequence number by exponential search, to avoid listing a long log."""
        seq_no, step = self._last_numbers.get(name, 0), 1
        while step:
            if self._folder.exists(self._note(name, seq_no + step)):
                seq_no, step = seq_no + step, 2 * step
            else:
                step //= 2
        self._last_numbers[name] = seq_no
        return seq_no

    @staticmethod
    def _note(name: str, seq_no: int) -> str:
        slug = re.sub(r"[^a-z0-9]+", "_", name)[:60]
        digest = hashlib.sha256(name.encode()).hexdigest()[:16]
        return f"{_MARKERS_DIR}/{slug}-{digest}/{seq_no:012d}.json"
