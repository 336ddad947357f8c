"""Output file formats, with the read and write options needed for a lossless round trip."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    only_column: str | None = None


PARQUET = FileFormat("parquet", {"compression": "zstd"})

# Multiline CSV files cannot be split across tasks, so limit the number of records per file.
CSV = FileFormat(
    "csv",
    write_options={
        "header": "true",
        "escape": '"',
        "comment": "\x00",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        "maxRecordsPerFile": "1000000",
    },
    # Null is written as an empty field and the empty string as "". Spark reads both as null unless
    # nullValue is set to a different sentinel.
    read_options={
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": "\x01null\x01",
    },
)

# Lines are written verbatim. Other columns are used only for partitioning and sorting.
TEXT = FileFormat("text", read_options={"lineSep": "\n"}, only_column="line_text")
