"""Read file formats that Spark does not support natively by decoding their bytes on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BATCH_CHARACTERS = 4 << 20
_MAX_BATCH_ROWS = 4096


def read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one row per non-empty file. File contents are read only if the query uses ``payload``."""
    return spark.read.load(paths, "binaryFile", recursiveFileLookup="true").select(
        "_metadata.file_path",
        col("modificationTime").alias("file_time"),
        col("length").alias("size_bytes"),
        col("content").alias("payload"),
    )


def decode_payloads(
    files_df: DataFrame,
    decoder: Callable[[bytes], Iterable[dict]],
    decoded_schema: StructType,
) -> DataFrame:
    """Expand each ``payload`` into the rows produced by ``decoder``, keeping the file's other columns.

    Rows are emitted in small batches, so memory use does not grow with a payload's decoded size.
    """
    output_schema = StructType(
        [
            *(field for field in files_df.schema if field.name != "payload"),
            *decoded_schema,
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffered_rows, buffered_chars = [], 0
            for row in (
                {**file, **row}
                for file in batch.to_pylist()
                for row in decoder(file.pop("payload"))
            ):
                buffered_rows.append(row)
                buffered_chars += sum(
                    len(value) for value in row.values() if isinstance(value, str)
                )
                if (
                    buffered_chars >= _MAX_BATCH_CHARACTERS
                    or len(buffered_rows) >= _MAX_BATCH_ROWS
                ):
                    yield pa.RecordBatch.from_pylist(buffered_rows, schema=arrow_schema)
                    buffered_rows, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(buffered_rows, schema=arrow_schema)

    return files_df.mapInArrow(decode_partition, output_schema)
