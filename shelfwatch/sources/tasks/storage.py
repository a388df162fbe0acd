"""List, open and write individual files on shared storage."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

EMPTY = "empty"
HIDDEN = "hidden"
UNREADABLE = "unreadable"

ROWS_PER_BATCH = 2000
_BATCH_BYTES = 4 << 20
_ATTEMPTS = 3


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to a filesystem and the path within it."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


@contextmanager
def new_file(storage: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is renamed to ``path`` on success.

    Readers never see a partial file, and a retried task simply overwrites it.
    """
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with storage.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    storage.move(temp_path, path)


def write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``(path, content)`` row as a file under ``root``."""
    storage, base_path = resolve_filesystem(root)
    created_dirs = set()
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            parent = f"{base_path}/{path.rpartition('/')[0]}"
            if parent not in created_dirs:
                storage.create_dir(parent)
                created_dirs.add(parent)
            with new_file(storage, f"{base_path}/{path}") as stream:
                stream.write(content.as_py() or b"")
        yield batch.select(["path"])


class _DirectoryTree:
    """Lists and opens files under a root folder.

    A *location* is a path relative to the root, stored as bytes because file names may not be valid UTF-8.
    """

    def __init__(self, root: str):
        self._storage, self._base = resolve_filesystem(root)
        self._is_mounted = isinstance(self._storage, fs.LocalFileSystem)

    def _path(self, location: bytes) -> bytes:
        return f"{self._base}/".encode() + location

    def open(self, location: bytes) -> BinaryIO:
        path = self._path(location)
        return (
            open(path, "rb")
            if self._is_mounted
            else self._storage.open_input_file(path.decode())
        )

    def children(self, location: bytes) -> Iterator[tuple[bytes, bool, int | None]]:
        """Yield ``(name, is_folder, size)`` for each entry. The size is only set for regular files."""
        if self._is_mounted:
            with os.scandir(self._path(location)) as entries:
                for entry in entries:
                    size = entry.stat().st_size if os.path.isfile(entry) else None
                    yield entry.name, size is None and os.path.isdir(entry), size
        else:
            for info in self._storage.get_file_info(
                fs.FileSelector(self._path(location).decode().rstrip("/"))
            ):
                yield info.base_name.encode(), info.type == fs.FileType.Directory, info.size

    def blame(self, error: OSError) -> str:
        """Format a per-file error, or re-raise it as a storage failure if the root is also unreachable."""
        if self._storage.get_file_info(self._base).type != fs.FileType.Directory:
            raise error
        return f"{type(error).__name__}: {error.strerror or error}"


def _list_entries(tree: _DirectoryTree, folder: bytes, suffix: bytes) -> Iterator[dict]:
    try:
        for name, is_folder, size in tree.children(folder):
            if name.startswith(b".") or not (
                is_folder or name.lower().endswith(suffix)
            ):
                continue
            entry = {
                "location": folder + b"/" + name if folder else name,
                "size": size,
                "is_folder": is_folder,
            }
            if is_folder:
                yield entry
            elif any(
                part.startswith(b"_") and b"=" not in part
                for part in entry["location"].split(b"/")
            ):
                yield entry | {"problem": HIDDEN}
            elif size is None:
                yield entry | {
                    "problem": UNREADABLE,
                    "detail": "Not a regular file, or a link that leads to none.",
                }
            else:
                yield entry | {"problem": None if size else EMPTY}
    except OSError as error:
        if not folder:
            raise
        yield {
            "location": folder,
            "is_folder": True,
            "problem": UNREADABLE,
            "detail": tree.blame(error),
        }


def open_folders(
    root: str, ending: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder entry into its subfolders and files, optionally filtering files by the extension ``ending``.

    Names starting with a dot are temporary or system files and are skipped. Files that are ``empty``, or
    ``hidden`` by a leading underscore like Spark's own metadata files, are flagged as such in ``problem``.
    """
    tree = _DirectoryTree(root)
    suffix = f".{ending}".lower().encode() if ending else b""
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        folders = batch["location"].filter(batch["is_folder"]).to_pylist()
        child_entries = (
            entry for folder in folders for entry in _list_entries(tree, folder, suffix)
        )
        for entries in batched(child_entries, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(entries), batch.schema)


def _visit_file(
    tree: _DirectoryTree,
    visit: Callable[..., Iterator[dict]],
    location: bytes,
    arguments: dict,
) -> Iterator[dict]:
    for _ in range(_ATTEMPTS):
        has_yielded = False
        try:
            with tree.open(location) as stream:
                for outcome in visit(stream, **arguments):
                    has_yielded = True
                    yield outcome
            return
        except OSError as error:
            # Rows already yielded cannot be rolled back, so the whole task has to be retried.
            if has_yielded:
                raise
            error_message = tree.blame(error)
    yield {"fault": UNREADABLE, "failure": error_message}


def visit_files(
    root: str,
    visit: Callable[..., Iterator[dict]],
    outcome_type: pa.DataType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Call ``visit`` on the open file for each ``(row, location, arguments)``, emitting ``(row, outcome)`` per result.

    A row with a null location gets one empty outcome. A file that fails on every attempt gets one with a ``fault``.
    Outcomes are emitted in small batches.
    """
    tree = _DirectoryTree(root)

    def build_output_batch(
        batch: pa.RecordBatch, buffer: list[tuple[int, dict]]
    ) -> pa.RecordBatch:
        indices, outcomes = zip(*buffer)
        return pa.record_batch(
            {
                "row": batch["row"].take(list(indices)),
                "outcome": pa.array(outcomes, outcome_type),
            }
        )

    for batch in batches:
        buffer, n_bytes = [], 0
        for index, file_args in enumerate(
            batch.select(["location", "arguments"]).to_pylist()
        ):
            for outcome in (
                [{}]
                if file_args["location"] is None
                else _visit_file(tree, visit, **file_args)
            ):
                buffer.append((index, outcome))
                n_bytes += len(outcome.get("content", b""))
                if n_bytes >= _BATCH_BYTES or len(buffer) == ROWS_PER_BATCH:
                    yield build_output_batch(batch, buffer)
                    buffer, n_bytes = [], 0
        if buffer:
            yield build_output_batch(batch, buffer)
