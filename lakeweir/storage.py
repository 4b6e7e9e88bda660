"""File access by URI that also works inside tasks, where Hadoop's file systems are out of reach.

Nothing here overwrites a file, and nothing deletes one but a failed write its own draft.
"""

import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

from lakeweir import s3a

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*|)",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = {"s3", "gcs"}
_EPOCH = datetime(1970, 1, 1)
_CHUNK_BYTES = 8 * 1024 * 1024
_SINGLE_PUT_BYTES = 128 * 1024 * 1024

# Both travel to the tasks with the functions of this module.
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}
_s3a_settings: dict[str, str] = {}


def configure_s3a(settings: dict[str, str]) -> None:
    """Reach S3 stores as these ``fs.s3a.*`` settings of the session say."""
    if settings != _s3a_settings:
        _s3a_settings.clear()
        _s3a_settings.update(settings)
        _filesystem_cache.clear()


def has_scheme(location: str) -> bool:
    return _URI.fullmatch(location) is not None


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location and the path in it. As in Hadoop, paths are not percent-encoded."""
    uri = _URI.fullmatch(location)
    if uri is None or uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"] if uri else location
    store = f"{_ARROW_SCHEMES.get(uri['scheme'], uri['scheme'])}://{uri['authority'] or ''}/"
    if store not in _filesystem_cache:
        is_s3 = store.startswith("s3:")
        _filesystem_cache[store] = (
            _open_bucket(uri["authority"]) if is_s3 else fs.FileSystem.from_uri(store)
        )
    filesystem, base = _filesystem_cache[store]
    return filesystem, base.rstrip("/") + uri["path"]


def is_object_store(location: str) -> bool:
    """Whether the store has no real folders, and renames a file by copying it."""
    return resolve(location)[0].type_name in _OBJECT_STORES


def info(location: str) -> fs.FileInfo:
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path)


def modified_at(entry: fs.FileInfo) -> datetime | None:
    """The UTC time, to the microsecond, at which a file was last written; none for anything but a file."""
    return (
        _EPOCH + timedelta(microseconds=entry.mtime_ns // 1000)
        if entry.is_file
        else None
    )


def exists(location: str) -> bool:
    return info(location).type != fs.FileType.NotFound


def entries(folder: str, recursive: bool = False) -> list[fs.FileInfo]:
    """The files and folders in a folder; none if it does not exist."""
    filesystem, path = resolve(folder)
    return filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )


def iter_entries(folder: str) -> Iterator[fs.FileInfo]:
    """Like ``entries``. A mounted file system is read entry by entry; Arrow lists other stores a folder at a time."""
    filesystem, path = resolve(folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from entries(folder)
        return
    with suppress(FileNotFoundError), os.scandir(path) as found:
        yield from (filesystem.get_file_info(entry.path) for entry in found)


def list_relative_paths(location: str) -> list[str]:
    """What follows the location in the names of all files under it, or just the empty text if it is a file."""
    if info(location).is_file:
        return [""]
    _, path = resolve(location)
    return [
        entry.path.removeprefix(path)
        for entry in entries(location, recursive=True)
        if entry.is_file
    ]


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = resolve(location)
    return filesystem.open_input_file(path)


def open_text(location: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(open_file(location), "utf-8")


def read_bytes(location: str) -> bytes:
    with open_file(location) as file:
        return file.read()


def create_file(
    location: str, chunks: Iterable[bytes], modified: datetime | None = None
) -> None:
    """Write a new file that appears only once it is complete. Only a mounted file system takes over ``modified``.

    An object store shows a single upload whole, so it gets a file directly if that can be held in memory until its
    last chunk is made. Arrow cannot abandon an upload that has begun, so any other file goes through a draft.
    """
    chunks, held, size = iter(chunks), [], 0
    if is_object_store(location):
        while size <= _SINGLE_PUT_BYTES and (chunk := next(chunks, None)) is not None:
            held.append(chunk)
            size += len(chunk)
        if size <= _SINGLE_PUT_BYTES:
            if exists(location):
                raise FileExistsError(location)
            _write(location, held, modified)
            return
    draft = f"{posixpath.dirname(location)}/.{uuid.uuid4().hex}.draft"
    try:
        _write(draft, chain(held, chunks), modified)
        move(draft, location)
    except Exception:
        filesystem, path = resolve(draft)
        with suppress(OSError):
            filesystem.delete_file(path)
        raise


def write_bytes(
    location: str, content: bytes, modified: datetime | None = None
) -> None:
    create_file(location, [content], modified)


def copy(source: str, target: str) -> None:
    """Give a file that never changes a second name in its store, unless that is taken. No bytes are handed out."""
    if exists(target):
        return
    (filesystem, source_path), (_, target_path) = resolve(source), resolve(target)
    _create_parent(filesystem, target_path)
    if filesystem.type_name in _OBJECT_STORES:
        filesystem.copy_file(source_path, target_path)
        return
    if isinstance(filesystem, fs.LocalFileSystem):
        with suppress(OSError):
            os.link(source_path, target_path)
            return
    with open_file(source) as file:
        create_file(target, iter_chunks(file))


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(lambda: stream.read(_CHUNK_BYTES), b"")


def move(source: str, target: str) -> None:
    """Rename a file, or a real folder, within one store, refusing a target that exists."""
    # A rename by copying that was stopped leaves the same bytes under both names, and may be finished.
    if exists(target) and not (
        is_object_store(source) and _have_same_bytes(source, target)
    ):
        raise FileExistsError(target)
    filesystem, target_path = resolve(target)
    _create_parent(filesystem, target_path)
    filesystem.move(resolve(source)[1], target_path)


def _open_bucket(bucket: str) -> tuple[fs.FileSystem, str]:
    options = s3a.build_arrow_options(_s3a_settings, bucket)
    if "region" not in options and "endpoint_override" not in options:
        options["region"] = fs.resolve_s3_region(bucket)
    return fs.S3FileSystem(**options), bucket


def _write(location: str, chunks: Iterable[bytes], modified: datetime | None) -> None:
    filesystem, path = resolve(location)
    _create_parent(filesystem, path)
    with filesystem.open_output_stream(path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    if modified is not None and isinstance(filesystem, fs.LocalFileSystem):
        nanoseconds = (modified - _EPOCH) // timedelta(microseconds=1) * 1000
        os.utime(path, ns=(nanoseconds, nanoseconds))


def _have_same_bytes(first: str, second: str) -> bool:
    with open_file(first) as one, open_file(second) as other:
        return one.size() == other.size() and all(
            chunk == other.read(len(chunk)) for chunk in iter_chunks(one)
        )


def _create_parent(filesystem: fs.FileSystem, path: str) -> None:
    if filesystem.type_name not in _OBJECT_STORES:
        filesystem.create_dir(posixpath.dirname(path))
