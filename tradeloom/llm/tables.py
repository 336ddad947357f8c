"""DataFrame helpers shared by the corpus operators. All of them execute in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from tradeloom.execution import materialize

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder and cap the session's Arrow batches at 4 MB unless already set.

    With Spark's 64 MB default, every running task holds several times that amount off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(4 << 20))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize_and_release_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize the result of an expensive phase to shared storage and release its shuffle files.

    Spark only cleans up shuffle files on driver JVM garbage collection, and never those of the most
    recent query. Without this, shuffle files from every phase of a job would accumulate on disk.
    """
    materialized = materialize(df, label)
    df.sparkSession.range(0).collect()
    df.sparkSession._jvm.System.gc()
    return materialized


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id: the one whose JSON representation sorts last.

    Duplicates are expected to be rare, and only the id column is shuffled to find them.
    """
    df = df.filter(isnotnull(key))
    duplicate_ids = materialize(
        df.groupBy(key).count().filter("count > 1").select(key), "repeated-ids"
    )
    row = struct("*")
    candidates = df.join(duplicate_ids, key, "left_semi").select(
        key, row.alias("row"), to_json(row).alias("form")
    )
    deduplicated = (
        candidates.groupBy(key).agg(max_by("row", "form").alias("row")).select("row.*")
    )
    return df.join(duplicate_ids, key, "left_anti").union(deduplicated)


def with_struct_fields(df: DataFrame, struct_col: Column, schema: str) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    tmp_col = "_" * (1 + max(map(len, df.columns)))
    names = StructType.fromDDL(schema).names
    return (
        df.withColumn(tmp_col, struct_col)
        .withColumns({name: col(tmp_col)[name] for name in names})
        .drop(tmp_col)
    )


def with_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum of each column in ``values``, per group and ordered by ``order_by``.

    Rows are range-partitioned to spread large groups across tasks, then materialized so retries
    cannot change the sampled range boundaries. Each partition's sums start from an offset row
    holding the group's totals from the preceding partitions.
    """
    ranged = (
        df.withColumns(values)
        .repartitionByRange(*group_by, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    ranged = materialize(ranged, "ranges")

    def sum_preceding(window) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: coalesce(F.sum(name).over(frame), lit(0)) for name in values}

    partition_offsets = (
        ranged.groupBy(*group_by, "_range")
        .agg(*(F.sum(name).alias(name) for name in values))
        .withColumns(
            {
                **sum_preceding(Window.partitionBy(*group_by).orderBy("_range")),
                "_opens": lit(True),
            }
        )
    )
    return (
        ranged.unionByName(partition_offsets, allowMissingColumns=True)
        .withColumns(
            sum_preceding(
                Window.partitionBy(*group_by, "_range").orderBy(
                    desc("_opens"), *order_by
                )
            )
        )
        .filter(isnull("_opens"))
        .drop("_range", "_opens")
    )


def uniform(seed: int | str, *columns: Column | str) -> Column:
    """Return a deterministic pseudorandom value in the open interval (0, 1) by hashing ``seed`` and ``columns``."""
    return (shiftrightunsigned(xxhash64(lit(str(seed)), *columns), 12) + 0.5) / float(
        1 << 52
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the ``text`` and labels for up to ``max_rows`` labelled ids, sampled by id hash.

    The limit keeps the labels small enough to broadcast, so the texts are never shuffled.
    """
    matched_labels = deduplicate_by_id(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        uniform("sample", "doc_id"), "doc_id"
    ).limit(max_rows)
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
