"""Process text files stored as one row per line. One file can dominate a feed, so files are split across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    min_by,
    sort_array,
    struct,
)

from tradeloom.functions.text import replace_each
from tradeloom.operators.choosing import top_n_per_key
from tradeloom.operators.digests import ordered_digests
from tradeloom.operators.joins import match
from tradeloom.operators.ordering import get_block_id, with_running_total

FILE_KEY = ("feed", "account", "file_name")


def filter_feed_lines(lines_df: DataFrame, *feeds: str) -> DataFrame:
    return lines_df.filter(col("feed").isin(*feeds))


def drop_empty_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out empty lines."""
    return lines_df.filter("line_text != ''")


def get_first_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line in ``lines_df`` as ``header_id`` and ``header_text``."""
    return lines_df.groupBy(*FILE_KEY).agg(
        F.min("line_id").alias("header_id"),
        min_by("line_text", "line_id").alias("header_text"),
    )


def extract_banners(lines_df: DataFrame, line_count: int) -> DataFrame:
    """Collect each file's first ``line_count`` lines into a ``banner`` array. ``header_id`` is the last one's ID."""
    return (
        top_n_per_key(lines_df, FILE_KEY, ["line_id"], line_count)
        .groupBy(*FILE_KEY)
        .agg(
            F.max("line_id").alias("header_id"),
            sort_array(collect_list(struct("line_id", "line_text")))["line_text"].alias(
                "banner"
            ),
        )
    )


def get_lines_after_header(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join lines to ``headers_df`` on the file key and keep those after ``header_id``."""
    return match(lines_df, headers_df, FILE_KEY).filter("line_id > header_id")


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge CSV records whose quoted cells span multiple lines, joining the lines with a space.

    The result has the input columns plus ``line_count``. ``line_id`` identifies the record's first line
    and ``line_text`` holds the full record. A record ends at the first newline outside quotes, or at
    end of file. A line with an odd number of quotes opens or closes a multiline record, so a running
    count of such lines assigns each line to its record.
    """
    quote_count = length("line_text") - length(replace_each("line_text", [('"', "")]))
    counted_df = with_running_total(
        lines_df.withColumn("odd", quote_count % 2),
        FILE_KEY,
        "line_id",
        col("odd"),
        "odd_so_far",
    )
    is_single_line = expr("odd = 0 AND odd_so_far % 2 = 0")
    single_line_df = counted_df.filter(is_single_line).select(
        *lines_df.columns, lit(1).alias("line_count")
    )
    multiline_df = (
        counted_df.filter(~is_single_line)
        .groupBy(*FILE_KEY, expr("(odd_so_far + 1) DIV 2 AS record_no"))
        .agg(
            F.min("line_id").alias("line_id"),
            _concat_lines_in_order(" ").alias("line_text"),
            count("*").cast("int").alias("line_count"),
        )
    )
    return single_line_df.unionByName(multiline_df.drop("record_no"))


def compute_file_digests(lines_df: DataFrame) -> DataFrame:
    """Compute each file's ``line_count`` and ``content_md5``, hashing every line with a trailing LF."""
    blocks_df = lines_df.groupBy(*FILE_KEY, get_block_id("line_id").alias("block")).agg(
        concat(_concat_lines_in_order("\n"), lit("\n")).alias("text"),
        count("*").alias("count"),
    )
    digests_df = ordered_digests(blocks_df, FILE_KEY, "block", "md5")
    return digests_df.withColumnsRenamed(
        {"count": "line_count", "digest": "content_md5"}
    )


def _concat_lines_in_order(separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct("line_id", "line_text")))["line_text"], separator
    )
