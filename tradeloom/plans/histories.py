"""Build all-time reports by unioning rows rebuilt from raw tables with frozen years that have no raw files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BooleanType, StructField, StructType

from tradeloom.errors import InputError
from tradeloom.operators.shaping import conform_to_schema, union_by_name
from tradeloom.paths import ClusterPath

FROZEN = "origin=frozen"
REBUILT = "origin=rebuilt"


def add_frozen_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField("frozen", BooleanType())])


def origin_label() -> Column:
    return when(col("frozen"), "frozen").otherwise("rebuilt")


def union_frozen_history(rebuilt_df: DataFrame, frozen: Sequence[str]) -> DataFrame:
    """Union the rebuilt rows with the ``frozen`` Parquet reports, adding a boolean ``frozen`` column.

    Columns are matched by name, missing columns are null, and rows are not deduplicated. Frozen
    reports are read-only; a missing one raises ``InputError``, as the job would otherwise erase that year.
    """
    spark = rebuilt_df.sparkSession
    if missing_paths := [
        path for path in frozen if not ClusterPath(spark, path).exists()
    ]:
        raise InputError(f"the frozen report(s) {', '.join(missing_paths)} are missing")
    frozen_dfs = (
        conform_to_schema(spark.read.parquet(path), rebuilt_df.schema)
        for path in frozen
    )
    flagged_dfs = (df.withColumn("frozen", lit(True)) for df in frozen_dfs)
    return union_by_name(rebuilt_df.withColumn("frozen", lit(False)), *flagged_dfs)
