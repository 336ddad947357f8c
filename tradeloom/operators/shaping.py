"""Helpers for building DataFrames and conforming them to a schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct, when
from pyspark.sql.types import NumericType, StringType, StructType

from tradeloom.errors import MissingColumnsError
from tradeloom.functions.text import quote_identifier


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in schema order. Missing columns and failed casts become null."""
    existing_cols = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"try_cast({quote_identifier(field.name) if field.name.lower() in existing_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
            for field in schema
        )
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns while preventing predicate pushdown.

    Spark pushes a regular filter toward the scan by inlining the expressions behind its columns,
    which would reparse the text for every column reference, and per line rather than per file.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls with 0 in numeric columns and the empty string in string columns. Null dates are unchanged."""
    defaults = {
        field.name: "" if isinstance(field.dataType, StringType) else 0
        for field in df.schema
        if isinstance(field.dataType, (StringType, NumericType))
    }
    return df.fillna(defaults)


def require_columns(
    existing_cols: Sequence[str], required_cols: Sequence[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` if a required column is missing, so it is not silently read as null."""
    missing = [name for name in required_cols if name not in existing_cols]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the column(s) {', '.join(missing)}"
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0, numPartitions=1).select(), schema)


def records(*rows: dict[str, object]) -> Column:
    """Build an array of structs from dicts of columns or literals. Use ``inline`` to expand it into rows."""
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def create_parameter_df(
    spark: SparkSession, rows: Sequence[dict[str, object]]
) -> DataFrame:
    """Create a small DataFrame from job parameters, such as reporting periods."""
    return spark.range(1, numPartitions=1).select(inline(records(*rows)))
