"""Streaming deduplication for data with skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Keep one row per key, treating nulls as equal.

    Keys stay in state indefinitely unless ``state_ttl`` sets an interval such as ``30 days``. The
    interval is measured in processing time, not event time, so no row is dropped for arriving late.

    Spark's streaming deduplication shuffles every row to the task that holds its key's state. To limit
    skew, rows are first deduplicated map-side, so a hot key sends only one row per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(list(keys))).append_column(
                "_place", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("_place", "min")])
            yield batch.take(first_indices["_place_min"].combine_chunks())

    batch_deduplicated_df = df.mapInArrow(deduplicate_batches, df.schema)
    if state_ttl is None:
        return batch_deduplicated_df.dropDuplicates(list(keys))
    watermarked_df = batch_deduplicated_df.withColumn(
        "_seen_at", current_timestamp()
    ).withWatermark("_seen_at", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_seen_at")
