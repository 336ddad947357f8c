"""Data quality checks run on staged data before publishing. Each check returns a list of violations."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradeloom.errors import CheckFailed
from tradeloom.operators.compare import find_removed_keys

log = logging.getLogger(__name__)

MAX_EXAMPLES_IN_MESSAGE = 6


def evaluate_checks(subject: str, violations: list[str], strict: bool) -> bool:
    """Return True if there are no violations. Otherwise log them, or raise ``CheckFailed`` if ``strict``."""
    if violations and strict:
        raise CheckFailed(subject, violations)
    for violation in violations:
        log.warning("%s: %s", subject, violation)
    return not violations


def check_columns(
    staged: Sequence[str], published: Sequence[str], may_add: Collection[str] = ()
) -> list[str]:
    """Check that no column is dropped and only those in ``may_add`` are added, as readers rely on the schema."""
    dropped = [
        f"column {name} would be dropped" for name in published if name not in staged
    ]
    return dropped + [
        f"column {name} would be added"
        for name in staged
        if name not in (*published, *may_add)
    ]


def check_min_percent(
    count: int, total: int, min_percent: int, label: str
) -> list[str]:
    """Check that ``count`` is at least ``min_percent`` of ``total``. The threshold is inclusive."""
    return (
        []
        if 100 * count >= min_percent * total
        else [f"{label}: {count} of {total} is under {min_percent}%"]
    )


def check_key_coverage(
    staged_df: DataFrame, published_df: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Check that every published key, such as an account and month, is present in the staged data."""
    return describe_key_violations(
        find_removed_keys(published_df, staged_df, keys), "would be lost"
    )


def check_uniqueness(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Check that there are no duplicate keys."""
    return describe_key_violations(
        df.groupBy(*keys).count().filter(col("count") > 1).select(*keys), "is repeated"
    )


def describe_key_violations(keys_df: DataFrame, message: str) -> list[str]:
    """Return a message for each of the first few violating keys. The list is empty only if there are none."""
    sample_keys = keys_df.orderBy(*keys_df.columns).take(MAX_EXAMPLES_IN_MESSAGE)
    return [f"({', '.join(map(str, key))}) {message}" for key in sample_keys]
