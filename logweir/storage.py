"""Directory listings and small metadata files on any filesystem that Spark can access."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_COLLECTIONS = "org.apache.commons.collections4"
_THREAD_POOL = ThreadPoolExecutor(16, "logweir-storage")

# Empty marker file that Spark creates when a write completes.
_SUCCESS_MARKER = "_SUCCESS"

# Hadoop option for a conditional upload, which the store rejects if the path already exists.
_CONDITIONAL_CREATE_OPTION = "fs.option.create.conditional.overwrite"

_LOCAL_SCHEME = "file:"


def escape_glob(location: str) -> str:
    """Escape characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def _write_and_close(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _write_text_atomically(temp_path: Path, target_path: Path, text: str) -> None:
    """Write a temp file and hard-link it to the target, or rename it if links are unsupported."""
    target_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(text.encode())
    try:
        target_path.hardlink_to(temp_path)
    except OSError as error:
        if target_path.exists():
            raise FileExistsError(str(target_path)) from error
        temp_path.rename(target_path)
    finally:
        temp_path.unlink(missing_ok=True)


class StorageEntry(NamedTuple):
    """A file or directory, identified by its absolute location."""

    location: str
    is_folder: bool
    size: int


class Storage:
    """Wrapper for the Hadoop FileSystem API using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, location: str):
        path = self._path_class(location)
        return path.getFileSystem(self._conf), path

    def qualify(self, location: str) -> str:
        """Return the fully qualified location, including its scheme."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def file_uri(self, location: str) -> str:
        """Return the absolute, percent-encoded URI, as reported in Spark's file metadata."""
        return self._path_class(self.qualify(location)).toUri().toString()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def is_file(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.isFile(path)

    def make_folder(self, location: str) -> None:
        fs, path = self._resolve(location)
        fs.mkdirs(path)

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under `directory` that match a glob."""
        fs, path = self._resolve(f"{escape_glob(directory)}/{pattern}")
        depth = pattern.count("/") + 1
        matches = [status.getPath().toString() for status in fs.globStatus(path) or ()]
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def _texts(self, java_objects, getter: str) -> list[str]:
        """Fetch a property of many Java objects as strings, avoiding slow per-object Py4J calls."""
        transformer = getattr(
            self._jvm, f"{_COLLECTIONS}.TransformerUtils"
        ).invokerTransformer(getter)
        values = getattr(self._jvm, f"{_COLLECTIONS}.CollectionUtils").collect(
            java_objects, transformer
        )
        joined = getattr(self._jvm, "org.apache.commons.lang3.StringUtils").join(
            values, "\0\0"
        )
        return joined.split("\0\0") if joined else []

    def children(self, directories: Iterable[str]) -> list[StorageEntry]:
        """List the immediate children of `directories` in parallel, skipping missing ones."""

        def list_directory(directory: str):
            fs, path = self._resolve(directory)
            return fs.listStatus(path) if fs.exists(path) else None

        all_statuses = getattr(self._jvm, "java.util.ArrayList")()
        add_all = getattr(self._jvm, f"{_COLLECTIONS}.CollectionUtils").addAll
        array_iterator = getattr(self._jvm, f"{_COLLECTIONS}.iterators.ArrayIterator")
        for statuses in _THREAD_POOL.map(list_directory, directories):
            if statuses is not None:
                add_all(all_statuses, array_iterator(statuses))
        columns = (
            self._texts(all_statuses, getter)
            for getter in ("getPath", "isDirectory", "getLen")
        )
        entries = zip(*columns, strict=True)
        return [
            StorageEntry(path, is_dir == "true", int(size))
            for path, is_dir, size in entries
        ]

    def list_files(self, directory: str) -> dict[str, int]:
        """Recursively list file sizes by relative path, including empty and hidden files."""
        root = self.qualify(directory).rstrip("/")
        sizes, pending_dirs = {}, [root]
        while entries := pending_dirs and self.children(pending_dirs):
            files = (entry for entry in entries if not entry.is_folder)
            sizes |= {file.location[len(root) + 1 :]: file.size for file in files}
            pending_dirs = [entry.location for entry in entries if entry.is_folder]
        return sizes

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, location: str, text: str) -> None:
        """Create a file atomically. Raise FileExistsError if it already exists.

        Only one concurrent writer to a path succeeds. A rename would overwrite that writer's file
        on local disks and S3, so these use a hard link and a conditional upload, respectively.
        """
        location = self.qualify(location)
        temp_location = f"{location}.{uuid.uuid4().hex}.draft"
        if location.startswith(_LOCAL_SCHEME):
            _write_text_atomically(
                Path(temp_location.removeprefix(_LOCAL_SCHEME)),
                Path(location.removeprefix(_LOCAL_SCHEME)),
                text,
            )
            return
        fs, path = self._resolve(location)
        try:
            if fs.hasPathCapability(path, _CONDITIONAL_CREATE_OPTION):
                _write_and_close(
                    fs.createFile(path).must(_CONDITIONAL_CREATE_OPTION, True).build(),
                    text,
                )
            else:
                _write_and_close(
                    fs.create(self._path_class(temp_location), False), text
                )
                self.rename(temp_location, location)
        except (OSError, Py4JJavaError) as error:
            if fs.exists(path):
                raise FileExistsError(location) from error
            raise

    def rename(self, source: str, destination: str) -> None:
        """Rename a file or directory. Raise FileExistsError if the destination exists."""
        fs, path = self._resolve(destination)
        if fs.exists(path):
            raise FileExistsError(destination)
        if not fs.rename(self._path_class(source), path):
            raise OSError(f"could not rename {source} to {destination}")


class Journal:
    """Append-only log of small JSON files in a directory, numbered from 1, written atomically."""

    def __init__(self, storage: Storage, directory: str):
        self._storage = storage
        self._folder = directory
        self._known = 0

    def _file(self, number: int) -> str:
        return f"{self._folder}/{number:012d}.json"

    def count(self) -> int:
        """Return the last entry's number, using O(log n) existence checks instead of a listing."""
        number, stride = self._known, 1
        while stride:
            if self._storage.exists(self._file(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        self._known = number
        return number

    def read(self, number: int):
        return json.loads(self._storage.read_text(self._file(number)))

    def add(self, entry: object, number: int | None = None) -> int:
        """Write entry `number` (by default the next). Raise FileExistsError if it exists."""
        number = number or self.count() + 1
        self._storage.publish_text(self._file(number), json.dumps(entry))
        self._known = number
        return number


class ManagedFolders:
    """Allocates unique directories and handles all data deletion in the library.

    A path can be deleted only if it is within a directory allocated during this run, by this
    instance or one that shares its `owned_dirs` set. This ensures that locations taken from
    arguments, configuration or data are never deleted.
    """

    def __init__(self, storage: Storage, owned_dirs: set[str] | None = None):
        self._storage = storage
        self._made = set() if owned_dirs is None else owned_dirs

    def new(self, parent: str, prefix: str) -> str:
        """Allocate and return a unique directory path under `parent`."""
        directory = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._made.add(directory)
        return directory

    def owns(self, location: str) -> bool:
        parts = location.split("/")
        ancestors = ("/".join(parts[: end + 1]) for end in range(len(parts)))
        return ".." not in parts and not self._made.isdisjoint(ancestors)

    def _resolve(self, location: str):
        if not self.owns(location):
            raise PermissionError(f"{location} was not made by this run")
        return self._storage._resolve(location)

    def remove(self, location: str, at_exit: bool = False) -> None:
        """Delete a managed path, either immediately or when the application exits."""
        fs, path = self._resolve(location)
        if at_exit:
            fs.deleteOnExit(path)
        else:
            fs.delete(path, True)

    def remove_files(self, directory: str, filenames: Iterable[str]) -> None:
        """Delete files from a managed directory, then prune any managed directories left empty."""
        list(
            _THREAD_POOL.map(self.remove, (f"{directory}/{name}" for name in filenames))
        )
        while self.owns(directory):
            remaining = {
                posixpath.basename(entry.location)
                for entry in self._storage.children([directory])
            }
            if remaining - {_SUCCESS_MARKER}:
                return
            self.remove(directory)
            directory = posixpath.dirname(directory)
