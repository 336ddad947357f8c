"""Decompress payloads, detecting the format from magic bytes rather than file names.

A payload starting with ``PK`` is a zip archive, and only its first member is read. If the result starts
with the gzip magic bytes, it is decompressed as gzip. The final content must be UTF-8 text.
"""

from __future__ import annotations

import gzip
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit, replace, right, split
from pyspark.sql.types import BooleanType

from tradeloom.execution import register_module_by_value
from tradeloom.sources.payloads import decode_payloads
from tradeloom.sources.schemas import LONG, build_schema

register_module_by_value(__name__)

CHUNK_BYTES = 4 << 20
# A line longer than this is not tabular data and is rejected to avoid exhausting worker memory.
MAX_LINE_BYTES = 256 << 20

_CHUNK_SCHEMA = build_schema(
    "first_line_no",
    "starts_content",
    "text",
    "error",
    first_line_no=LONG,
    starts_content=BooleanType(),
)

# Exceptions that the zip, gzip and UTF-8 readers raise on corrupt input.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_files(files_df: DataFrame) -> DataFrame:
    """Decompress each ``payload`` into chunks of complete lines, keeping the other columns.

    A readable file produces at least one row with the chunk's ``text``, its ``first_line_no``, and
    ``starts_content``, which is true if all preceding lines are empty. A file that fails at any point
    produces a single row with the ``error``. Memory use is independent of the decompressed size.
    """
    return decode_payloads(files_df, _iter_chunk_rows, _CHUNK_SCHEMA)


def split_chunk_lines(text: str = "text") -> Column:
    """Split a chunk into lines on LF or CRLF. A trailing newline does not produce an extra line."""
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    is_last_empty = right(text, lit(1)).isin("\n", "")
    return F.slice(lines, 1, array_size(lines) - is_last_empty.cast("int"))


def unpacked_bytes(payload: bytes) -> Iterator[bytes]:
    """Yield the decompressed payload in chunks that end on line boundaries."""
    stream = io.BufferedReader(io.BytesIO(payload))
    if payload.startswith(b"PK"):
        archive = zipfile.ZipFile(stream)
        if not archive.infolist():
            raise ValueError("the zip is empty")
        stream = io.BufferedReader(archive.open(archive.infolist()[0]))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    while chunk := stream.read(CHUNK_BYTES):
        rest_of_line = stream.readline(MAX_LINE_BYTES + 1)
        if len(rest_of_line) > MAX_LINE_BYTES:
            raise ValueError(f"a line is longer than {MAX_LINE_BYTES} bytes")
        yield chunk + rest_of_line


def _iter_chunk_rows(payload: bytes | None) -> Iterator[dict]:
    try:
        if payload is None:
            raise ValueError("there is no content")
        # Corruption may be at the very end, so multi-chunk files are validated in one pass and emitted in a second.
        text_chunks = (chunk.decode() for chunk in unpacked_bytes(payload))
        first_chunk = "".join(islice(text_chunks, 1))
        has_more_chunks = sum(1 for _ in text_chunks) > 0
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"first_line_no": 1, "error": f"{type(error).__name__}: {error}"}
        return
    line_no, all_empty = 1, True
    for text in (
        map(bytes.decode, unpacked_bytes(payload)) if has_more_chunks else [first_chunk]
    ):
        yield {"first_line_no": line_no, "starts_content": all_empty, "text": text}
        line_no += text.count("\n")
        all_empty = all_empty and not text.replace("\r\n", "").strip("\n")
