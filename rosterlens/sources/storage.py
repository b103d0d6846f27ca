"""File operations on shared storage, using the same URIs as Spark.

Built on Arrow's file systems, so it works on executors as well as on the driver.
"""

import errno
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][A-Za-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*|)",
    re.DOTALL,
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Cache one file system per store, because reconnecting for every file would take longer than reading it.
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class StoredFile(NamedTuple):
    """File metadata from a directory listing."""

    uri: str
    file_name: str
    size_bytes: int
    modified_ms: int


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, using the cluster's default file system if ``path`` has no scheme."""
    if not _URI_PATTERN.fullmatch(path):
        default_fs = _URI_PATTERN.fullmatch(
            spark.sql("SET fs.defaultFS").collect()[0].value
        )
        if default_fs is None or default_fs["scheme"] == "file":
            path = f"file:{os.path.abspath(path)}"
        elif path.startswith("/"):
            path = f"{default_fs['scheme']}://{default_fs['host']}{path}"
        else:
            raise ValueError(f"give an absolute path or a URI instead of {path!r}")
    return path.rstrip("/")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to its file system and path. As in Spark, the path is not percent-decoded."""
    parts = _URI_PATTERN.fullmatch(uri)
    if parts is None or parts["scheme"] == "file":
        return fs.LocalFileSystem(), parts["path"] if parts else uri
    store_uri = f"{_ARROW_SCHEMES.get(parts['scheme'], parts['scheme'])}://{parts['host'] or ''}/"
    if store_uri not in _filesystem_cache:
        _filesystem_cache[store_uri] = fs.FileSystem.from_uri(store_uri)
    filesystem, root = _filesystem_cache[store_uri]
    return filesystem, root.rstrip("/") + parts["path"]


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[StoredFile]:
    """List a folder's files ending in ``suffix``, sorted by name, without recursing or reading their contents.

    Spark's file sources skip empty files and names that start with '_' or '.', but these must be
    tracked in a landing folder too. A missing folder is treated as empty, as on object stores.
    """
    folder = qualify_path(spark, folder)
    filesystem, path = resolve_filesystem(folder)
    return sorted(
        StoredFile(
            f"{folder}/{entry.base_name}",
            entry.base_name,
            entry.size,
            (entry.mtime_ns or 0) // 10**6,
        )
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        if entry.is_file and entry.base_name.endswith(suffix)
    )


def create_folder(uri: str) -> Callable[[], None]:
    """Create a folder, failing if it exists, and return a cleanup function that deletes it recursively."""
    if exists(uri):
        raise FileExistsError(uri)
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)

    def cleanup() -> None:
        with suppress(FileNotFoundError):
            filesystem.delete_dir(path)

    return cleanup


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading as a seekable binary stream."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``uri`` on success, so task retries are safe."""
    filesystem, path = resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.attempt"
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def write_bytes(uri: str, content: bytes) -> None:
    """Create a file with the given content."""
    with create_file(uri) as stream:
        stream.write(content)


def find_unused_uri(folder: str, file_name: str) -> str:
    """Return an unused URI for ``file_name`` in ``folder``, trying 'a (2).csv' and so on if 'a.csv' exists."""
    stem, suffix = posixpath.splitext(file_name)
    uri, copy_number = f"{folder}/{file_name}", 1
    while exists(uri):
        copy_number += 1
        uri = f"{folder}/{stem} ({copy_number}){suffix}"
    return uri


def move_file(source: str, target: str) -> None:
    """Move a file, using copy and delete across stores or devices. The target appears only when complete."""
    (source_fs, source_path), (target_fs, target_path) = resolve_filesystem(
        source
    ), resolve_filesystem(target)
    if source_fs.equals(target_fs):
        target_fs.create_dir(posixpath.dirname(target_path))
        try:
            target_fs.move(source_path, target_path)
            return
        except OSError as error:
            if error.errno != errno.EXDEV:
                raise
    with open_file(source) as source_stream, create_file(target) as target_stream:
        shutil.copyfileobj(source_stream, target_stream)
    source_fs.delete_file(source_path)
