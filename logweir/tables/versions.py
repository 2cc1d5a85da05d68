"""Version log that tracks the file groups of a table.

Parquet has no atomic append or rewrite, so every write goes to a new directory and is committed
by a small numbered JSON log entry that lists the added and removed file groups. Readers never see
a partial write, and a job that fails midway leaves the table unchanged.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import starmap
from typing import NamedTuple
from urllib.parse import unquote

from logweir.storage import Journal, Storage
from logweir.tables.spec import TableSpec

VERSIONS_DIR = "_versions"

# Every Nth log entry lists all file groups, so opening a table reads at most N entries.
CHECKPOINT_INTERVAL = 32

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FileGroup(NamedTuple):
    """The files that one insert wrote to one partition.

    `path` has the form 'write_id=.../insert_no=...[/column=value]' and is relative to `volume`, or
    to the table's data directory if `volume` is None. `folded` means that keys are unique within
    the group and across all folded groups. `compacted` means that the files have been rewritten
    to their target size.
    """

    path: str
    volume: str | None
    file_total: int
    size_bytes: int
    folded: bool = False
    compacted: bool = False

    @property
    def _values(self) -> list[str]:
        values = [
            unquote(segment.partition("=")[2]) for segment in self.path.split("/")
        ]
        return [value for value in values if value != _NULL_PARTITION]

    @property
    def key(self) -> str:
        """The identifier that links rows to their source file group."""
        return "_".join(self._values)

    @property
    def write_id(self) -> str:
        return self._values[0]

    @property
    def insert_no(self) -> int:
        return int(self._values[1])

    @property
    def partition(self) -> str | None:
        """The partition value as a string."""
        return next(iter(self._values[2:]), None)


def _group_by_attribute(
    file_groups: Iterable[FileGroup], attribute: str
) -> dict[str | None, list[FileGroup]]:
    grouped: dict[str | None, list[FileGroup]] = {}
    for file_group in file_groups:
        grouped.setdefault(getattr(file_group, attribute), []).append(file_group)
    return grouped


def group_by_partition(
    file_groups: Iterable[FileGroup],
) -> dict[str | None, list[FileGroup]]:
    return _group_by_attribute(file_groups, "partition")


def group_by_volume(
    file_groups: Iterable[FileGroup],
) -> dict[str | None, list[FileGroup]]:
    return _group_by_attribute(file_groups, "volume")


class TransactionId(NamedTuple):
    """Idempotency key that identifies a write, so that retries can be detected."""

    writer: str
    sequence: int


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table.

    `applied` holds each writer's last committed sequence number, `inserted` the file groups of
    rows inserted in this version, and `volumes` every volume that the table has ever used.
    """

    number: int
    table_id: str
    spec: TableSpec
    folders: tuple[FileGroup, ...] = ()
    applied: Mapping[str, int] = field(default_factory=dict)
    inserted: tuple[FileGroup, ...] = ()
    volumes: tuple[str, ...] = ()


def _exclude_file_groups(
    file_groups: Iterable[FileGroup], to_exclude: Iterable[FileGroup]
) -> tuple[FileGroup, ...]:
    excluded = set(to_exclude)
    return tuple(file_group for file_group in file_groups if file_group not in excluded)


def _apply_log_entry(
    before: tuple[FileGroup, ...], note: Mapping
) -> tuple[FileGroup, ...]:
    if "folders" in note:
        return tuple(starmap(FileGroup, note["folders"]))
    return (
        *_exclude_file_groups(before, starmap(FileGroup, note["dropped"])),
        *starmap(FileGroup, note["added"]),
    )


class VersionLog:
    """The transaction log of a table, with one numbered entry per version."""

    def __init__(self, storage: Storage, location: str):
        self._journal = Journal(storage, f"{location}/{VERSIONS_DIR}")
        self._latest: TableVersion | None = None

    def _notes_up_to(self, number: int, cached_number: int) -> list[dict]:
        """Read the log entries after the cached version, or from the last checkpoint if newer."""
        entries = []
        while number > cached_number and not (entries and "folders" in entries[-1]):
            entries.append(self._journal.read(number))
            number -= 1
        return entries[::-1]

    def latest(self) -> TableVersion | None:
        """Return the current version, or None if the log is empty."""
        number = self._journal.count()
        cached = self._latest
        if entries := self._notes_up_to(number, cached.number if cached else 0):
            last_entry = entries[-1]
            self._latest = TableVersion(
                number,
                last_entry["table_id"],
                TableSpec.from_json(last_entry["spec"]),
                reduce(_apply_log_entry, entries, cached.folders if cached else ()),
                last_entry["applied"],
                tuple(FileGroup(**file_group) for file_group in last_entry["inserted"]),
                tuple(last_entry.get("volumes", ())),
            )
        return self._latest

    def publish(self, version: TableVersion) -> None:
        """Commit the next version. Raise FileExistsError if its number already exists."""
        previous = self._latest or version
        volumes = {*previous.volumes, *group_by_volume(version.folders)} - {None}
        version = replace(version, volumes=tuple(sorted(volumes)))
        entry = {
            "table_id": version.table_id,
            "spec": version.spec.to_json(),
            "applied": version.applied,
            "inserted": [file_group._asdict() for file_group in version.inserted],
            "volumes": version.volumes,
        }
        if version.number % CHECKPOINT_INTERVAL == 1:
            entry["folders"] = version.folders
        else:
            entry["added"] = _exclude_file_groups(version.folders, previous.folders)
            entry["dropped"] = _exclude_file_groups(previous.folders, version.folders)
        self._journal.add(entry, version.number)
        self._latest = version
