"""Task-side file access for what Spark's readers and writers do not support: zip archives and exact file names.

A location is a path on a shared mount or a URI (`file:`, `hdfs:`, `s3a:`, `gs:`), never percent-encoded.
Qualify user-supplied paths with `workspace.locate` first, since Spark may resolve a path without a scheme
against a different file system.
"""

import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterable
from typing import BinaryIO, Self

from pyarrow import fs

BLOCK_BYTES = 1 << 20
MAX_FILE_NAME_BYTES = 255

_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*|)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class StorageError(Exception):
    """A storage read failed. Unlike corrupt content, this must fail the task so that Spark retries it."""


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a location and the path within it."""
    uri_match = _URI.fullmatch(location)
    if uri_match is None:
        return fs.LocalFileSystem(), os.path.abspath(location)
    scheme, authority, path = uri_match.groups(default="")
    if scheme == "file":
        return fs.LocalFileSystem(), posixpath.normpath(path)
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, prefix = _filesystem_cache[root_uri]
    return filesystem, (prefix.rstrip("/") + path).rstrip("/")


def _split_path(relative_path: str) -> tuple[str, ...]:
    return tuple(
        part for part in relative_path.split("/") if part not in ("", ".", "..")
    )


def inside(folder: str, relative_path: str) -> str:
    """Join `relative_path` to `folder`, dropping empty, `.` and `..` segments to prevent path traversal."""
    return "/".join([folder.rstrip("/"), *_split_path(relative_path)])


def _get_file_info(location: str) -> fs.FileInfo:
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path)


def exists(location: str) -> bool:
    return _get_file_info(location).type != fs.FileType.NotFound


def file_size(location: str) -> int | None:
    """Return the size in bytes of the file at `location`, or None if there is no such file."""
    info = _get_file_info(location)
    return info.size if info.is_file else None


def entries(folder: str) -> list[fs.FileInfo]:
    """List the files and folders directly under `folder`. Return an empty list if it does not exist."""
    filesystem, path = resolve(folder)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def can_create_files(folder: str, relative_paths: Iterable[str]) -> bool:
    """Return whether all paths can be created as files, with no overlong names or file/folder conflicts."""
    file_paths = set(map(_split_path, relative_paths))
    parent_paths = {
        parts[:depth] for parts in file_paths for depth in range(len(parts))
    }

    def any_has_type(file_type: fs.FileType, paths: set[tuple[str, ...]]) -> bool:
        return any(
            _get_file_info(inside(folder, "/".join(parts))).type == file_type
            for parts in paths
        )

    if file_paths & parent_paths or any(
        len(part.encode()) > MAX_FILE_NAME_BYTES
        for parts in file_paths
        for part in parts
    ):
        return False
    return not any_has_type(fs.FileType.File, parent_paths) and not any_has_type(
        fs.FileType.Directory, file_paths
    )


def make_folder(folder: str) -> None:
    filesystem, path = resolve(folder)
    filesystem.create_dir(path)


def move(source: str, target: str) -> None:
    """Rename a file within one file system, creating the target's parent folder if needed."""
    filesystem, path = resolve(target)
    filesystem.create_dir(posixpath.dirname(path))
    filesystem.move(resolve(source)[1], path)


class _StoredFile(io.RawIOBase):
    def __init__(self, file: BinaryIO):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except ValueError as error:
            # The zip reader seeks before the start of very small archives and expects OSError, as from a local file.
            raise OSError(str(error)) from error

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


def open_file(location: str) -> BinaryIO:
    """Open a file for reading as a buffered, seekable binary stream."""
    filesystem, path = resolve(location)
    return io.BufferedReader(_StoredFile(filesystem.open_input_file(path)), 1 << 16)


class AtomicFileWriter:
    """Context manager that writes hidden temporary files and renames them, in order, on successful exit.

    Readers never see a partial file at its final path, and a retried task overwrites its earlier output.
    """

    def __init__(self, folder: str):
        self._folder = folder
        self._pending: list[tuple[str, str]] = []

    def create(self, relative_path: str) -> BinaryIO:
        temp_location = inside(self._folder, f".{uuid.uuid4().hex}.partial")
        filesystem, path = resolve(temp_location)
        filesystem.create_dir(posixpath.dirname(path))
        self._pending.append((temp_location, inside(self._folder, relative_path)))
        return filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 16
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            while exc_type is None and self._pending:
                move(*self._pending[0])
                del self._pending[0]
        finally:
            for temp_location, _target in self._pending:
                if exists(temp_location):
                    filesystem, path = resolve(temp_location)
                    filesystem.delete_file(path)
