"""Delimiter and encoding settings for delivered text files."""

from __future__ import annotations

import codecs
import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import decode, translate

from tradeloom.errors import InputError
from tradeloom.functions.text import ColumnOrName, as_column
from tradeloom.paths import ClusterPath

DIALECT_FILE = "_dialect.json"

_LATIN_1 = "ISO-8859-1"
_NON_ASCII_BYTES = bytes(range(128, 256))


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect. ``encoding`` must be UTF-8 or a single-byte ASCII superset, such as Windows-1252.

    Spark supports few single-byte encodings, so they are read as Latin-1 and then transcoded.
    """

    delimiter: str = ","
    encoding: str = "utf-8"

    def __post_init__(self):
        try:
            chars = bytes(range(256)).decode(self.encoding, "replace")
        except LookupError as error:
            raise InputError(f"{self.encoding!r} is not an encoding") from error
        if (
            len(self.delimiter) != 1
            or len(chars) != 256
            or chars[:128] != bytes(range(128)).decode()
        ):
            raise InputError(
                f"{self} needs a delimiter of one character, and UTF-8 or a single-byte encoding"
            )

    @classmethod
    def of(cls, folder: ClusterPath) -> Dialect:
        """Load the dialect from the folder's ``_dialect.json``, defaulting to comma-separated UTF-8."""
        config_path = folder / DIALECT_FILE
        return (
            cls(**json.loads(config_path.read_text()))
            if config_path.exists()
            else cls()
        )

    @property
    def is_utf8(self) -> bool:
        return codecs.lookup(self.encoding).name == "utf-8"

    @property
    def csv_options(self) -> dict[str, str]:
        return {
            "sep": self.delimiter,
            "encoding": "UTF-8" if self.is_utf8 else _LATIN_1,
        }

    def cell(self, text: ColumnOrName) -> Column:
        """Decode a cell that was read with ``csv_options``."""
        if self.is_utf8:
            return as_column(text)
        return translate(
            text,
            _NON_ASCII_BYTES.decode(_LATIN_1),
            _NON_ASCII_BYTES.decode(self.encoding, "replace"),
        )

    def line(self, raw: Column) -> Column:
        """Decode a line that Spark's text reader passed through as raw bytes."""
        return raw if self.is_utf8 else self.cell(decode(raw.cast("binary"), _LATIN_1))
