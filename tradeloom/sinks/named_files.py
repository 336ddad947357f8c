"""Write binary payloads to individually named files directly from the executors."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tradeloom.execution import register_module_by_value
from tradeloom.paths import ClusterPath

register_module_by_value(__name__)

Decoder = Callable[[bytes], Iterable[bytes]]


def save_files(
    files_df: DataFrame, folder: ClusterPath, decode: Decoder | None = None
) -> None:
    """Write each ``payload`` to its relative ``path``. Rows with the same path must have the same payload.

    Existing files are skipped and new ones are renamed into place once complete, so task retries and
    reruns are idempotent. ``decode`` converts a payload into the chunks to write. Uses Arrow
    filesystems because Spark's writers do not allow custom file names.
    """
    location = folder.qualified()

    def save_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open_filesystem(location)
        for batch in batches:
            for path, payload in zip(batch["path"], batch["payload"]):
                _save(
                    filesystem,
                    root,
                    path.as_py(),
                    decode(payload.as_py()) if decode else [payload.as_buffer()],
                )
            yield batch.select(["path"])

    files_df.select("path", "payload").mapInArrow(
        save_partition, "path string"
    ).write.save(format="noop", mode="append")


def _open_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def _save(
    filesystem: fs.FileSystem, root: str, path: str, chunks: Iterable[bytes]
) -> None:
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} does not name a file below {root}")
    target = f"{root}/{path}"
    if filesystem.get_file_info(target).type != fs.FileType.NotFound:
        return
    parent = posixpath.dirname(target)
    temp_path = f"{parent}/_{uuid.uuid4().hex}.part"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, target)
