"""File name parsing, and name sanitization for file systems and data warehouses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    contains,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    sha2,
    substring,
    substring_index,
    translate,
    when,
)

from tradeloom.functions.text import (
    ColumnOrName,
    as_column,
    remove_control_chars,
    empty_to_null,
    or_else,
    trim,
)

# Matches the date range in file names from the retail portals and the warehouse.
DATE_RANGE = r"(\d{4}-\d\d-\d\d)_sd_(\d{4}-\d\d-\d\d)"

MAX_FILE_NAME_LENGTH = 180


def extract_name_part(name: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match in a name, or null if there is no match."""
    return empty_to_null(regexp_extract(name, f"(?s){pattern}", group))


def is_lock_file(name: ColumnOrName) -> Column:
    """Check for the dollar sign that identifies Office lock and temporary files."""
    return contains(name, lit("$"))


def is_workbook(name: ColumnOrName) -> Column:
    return lower(name).endswith(".xlsx")


def with_extension(name: ColumnOrName, extension: str) -> Column:
    return regexp_replace(name, r"\.[^.]*\z", extension)


def sync_conflict_original_name(name: ColumnOrName) -> Column:
    """The CSV file that this one would be a sync-conflict copy of: ``a-Desk 7.csv`` gives ``a.csv``.

    Null for a name without a dash. It is a copy only if that other file exists.
    """
    return when(contains(name, lit("-")), regexp_replace(name, r"-[^-]*\z", ".csv"))


def safe_file_name(name: ColumnOrName, fallback: str = "download") -> Column:
    """Sanitize a sender-supplied file name into a basename with no invalid file system characters."""
    basename = substring_index(translate(or_else(name), "\\", "/"), "/", -1)
    sanitized = trim(remove_control_chars(regexp_replace(basename, r'[<>:"|?*]', "_")))
    truncated = substring(rtrim(sanitized, lit(".")), 1, MAX_FILE_NAME_LENGTH)
    return or_else(empty_to_null(truncated), fallback)


def safe_column_name(name: ColumnOrName) -> Column:
    """Replace each character that is invalid in a warehouse column name with an underscore."""
    return regexp_replace(name, "[^A-Za-z0-9_]", "_")


def folder_label(*texts: ColumnOrName) -> Column:
    """Build a folder name that uniquely identifies the given values.

    Values are joined with ``+``. Safe values are unchanged; others become a sanitized prefix plus a
    hash, which prevents path traversal and invalid file system names.
    """
    return concat_ws(
        "+", *(_sanitize_label(as_column(text), 200 // len(texts)) for text in texts)
    )


def _sanitize_label(text: Column, max_length: int) -> Column:
    safe_chars = r"A-Za-z0-9 ._()\-"
    prefix = substring(
        regexp_replace(text, f"[^{safe_chars}]", "_"), 1, max_length - 33
    )
    hashed = concat(prefix, lit("~"), substring(sha2(text, 256), 1, 32))
    return when(
        text.rlike(rf"^(?!\.)[{safe_chars}]{{1,{max_length}}}\z"), text
    ).otherwise(or_else(hashed, "~"))
