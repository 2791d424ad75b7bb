"""File operations on the storage Spark writes to: local, HDFS or an object store. Usable inside tasks."""

import hashlib
import json
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# A path or a URI.
AnyPath = str | os.PathLike

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]+):(?://([^/]*))?(/.*)", re.DOTALL)
_MAX_SEGMENT = 180


def qualify_path(spark: SparkSession, path: AnyPath) -> str:
    """Resolve `path` to a fully qualified URI as Spark would, so all executors refer to the same location."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. The target must not already exist."""
    sc = spark.sparkContext
    src, dst = (sc._jvm.org.apache.hadoop.fs.Path(path) for path in (source, target))
    filesystem = src.getFileSystem(sc._jsc.hadoopConfiguration())
    if filesystem.exists(dst) or not (
        filesystem.mkdirs(dst.getParent()) and filesystem.rename(src, dst)
    ):
        raise OSError(f"Cannot rename {source} to {target}")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified URI."""
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def safe_name(text: str) -> str:
    """Sanitise untrusted text into a file name, preventing path traversal and names that Spark treats as hidden."""
    escaped = (
        re.sub(r"\A[._]", lambda match: f"%{ord(match[0]):02X}", quote(text, safe=""))
        or "%"
    )
    if len(escaped) <= _MAX_SEGMENT:
        return escaped
    stem, extension = posixpath.splitext(escaped)
    return hashlib.sha256(stem.encode()).hexdigest() + extension[: _MAX_SEGMENT // 2]


def safe_path(text: str) -> str:
    """Return a relative path with each segment sanitised by `safe_name`."""
    return "/".join(map(safe_name, text.split("/")))


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at `uri`."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_names(uri: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    filesystem, path = resolve_filesystem(uri)
    return [
        entry.base_name
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    ]


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so a failed task leaves no partial file at `uri`."""
    filesystem, path = resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def link_or_copy(uri: str, target: str) -> None:
    """Hard-link an immutable file to `target`, falling back to a copy."""
    (source_fs, source_path), (target_fs, target_path) = resolve_filesystem(
        uri
    ), resolve_filesystem(target)
    if isinstance(source_fs, fs.LocalFileSystem) and isinstance(
        target_fs, fs.LocalFileSystem
    ):
        source_fs.create_dir(posixpath.dirname(target_path))
        with suppress(OSError):
            os.link(source_path, target_path)
            return
    with open_file(uri) as source, create_file(target) as sink:
        shutil.copyfileobj(source, sink)


def write_if_absent(uri: str, content: bytes) -> None:
    """Write a file unless it already exists."""
    if not exists(uri):
        with create_file(uri) as stream:
            stream.write(content)


def write_json(uri: str, document: object) -> None:
    """Write a JSON document unless the file already exists. NaN and infinity raise `ValueError`."""
    write_if_absent(
        uri,
        (
            json.dumps(document, indent=2, ensure_ascii=False, allow_nan=False) + "\n"
        ).encode(),
    )


def read_json(uri: str) -> dict:
    """Read a small JSON document."""
    with open_file(uri) as stream:
        return json.loads(stream.read())
