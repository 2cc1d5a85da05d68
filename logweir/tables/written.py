"""Track the data files that this run wrote for a table. A run may delete only its own files."""

import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from logweir.storage import ManagedFolders, Storage


@dataclass
class _TrackerState:
    writes: set[str] = field(default_factory=set)
    file_sizes: dict[str, Mapping[str, int]] = field(default_factory=dict)
    unused_since: dict[str, float] = field(default_factory=dict)


# Keyed by table location, so that all handles to the same table in this run share their state.
_TRACKER_STATES: dict[str, _TrackerState] = {}


class WrittenFileTracker:
    """Tracks the files this run wrote for a table, on any volume, and when they became unused.

    State is held only in memory, so persisted metadata cannot cause other files to be deleted.
    """

    def __init__(self, storage: Storage, table_location: str):
        self._record = _TRACKER_STATES.setdefault(table_location, _TrackerState())
        self._own = ManagedFolders(storage, self._record.writes)

    def new_write(self, parent: str, prefix: str) -> str:
        """Allocate the location for a new write."""
        return self._own.new(parent, prefix)

    def note(self, folder: str, file_sizes: Mapping[str, int]) -> None:
        """Record the files that were just written to `folder`."""
        self._record.file_sizes[folder] = file_sizes

    def switch(self, added: Iterable[str], dropped: Iterable[str]) -> None:
        """Record a commit. A folder that is both dropped and added stays in use."""
        unused_since = self._record.unused_since
        added = set(added)
        for folder in added:
            unused_since.pop(folder, None)
        for folder in set(dropped) - added:
            if folder in self._record.file_sizes:
                unused_since[folder] = time.monotonic()

    def delete_unused(self, grace_seconds: float) -> int:
        """Delete files unused for at least `grace_seconds` and return the number of bytes freed."""
        state = self._record
        cutoff = time.monotonic() - grace_seconds
        freed_bytes = 0
        for folder, unused_since in list(state.unused_since.items()):
            if unused_since <= cutoff:
                self._own.remove_files(folder, state.file_sizes[folder])
                del state.unused_since[folder]
                freed_bytes += sum(state.file_sizes.pop(folder).values())
        return freed_bytes
