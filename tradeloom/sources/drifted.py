"""Read Parquet datasets, such as monthly partitions, whose schemas have drifted over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tradeloom.errors import InputError
from tradeloom.operators.shaping import conform_to_schema, union_by_name

# Conflicting types within a family are widened to the paired type; any other mix falls back to string.
_COMMON_TYPES = (
    (IntegralType, LongType()),
    (NumericType, DoubleType()),
    ((DateType, TimestampNTZType, TimestampType), TimestampNTZType()),
)


def read_with_schema_drift(
    spark: SparkSession,
    locations: Sequence[str],
    type_overrides: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Read the datasets into one DataFrame with the union of their columns, matched case-insensitively.

    Files within a dataset must share a schema. Spark's own schema merging fails on type conflicts;
    here each column is cast to its type in ``type_overrides``, or else to a common wider type, and
    is null for datasets that lack it. Datasets with identical schemas are read in a single scan.
    """
    if not locations:
        raise InputError("there is no stored set to read")
    by_schema: dict[StructType, list[str]] = {}
    for location in sorted(locations):
        by_schema.setdefault(spark.read.parquet(location).schema, []).append(location)
    merged_schema = merge_schemas(list(by_schema), type_overrides or {})
    return union_by_name(
        *(
            conform_to_schema(spark.read.schema(schema).parquet(*paths), merged_schema)
            for schema, paths in by_schema.items()
        )
    )


def merge_schemas(
    schemas: Sequence[StructType], type_overrides: Mapping[str, DataType]
) -> StructType:
    """Return the union of the columns, preserving the order and casing of their first occurrence."""
    fields_by_name: dict[str, list[StructField]] = {}
    for field in (field for schema in schemas for field in schema):
        fields_by_name.setdefault(field.name.lower(), []).append(field)
    return StructType(
        [
            StructField(
                fields[0].name,
                type_overrides.get(fields[0].name)
                or _find_common_type({f.dataType for f in fields}),
            )
            for fields in fields_by_name.values()
        ]
    )


def _find_common_type(types: set[DataType]) -> DataType:
    types = types - {NullType()} or {StringType()}
    if len(types) == 1:
        return types.pop()
    candidates = (
        common
        for family, common in _COMMON_TYPES
        if all(isinstance(dtype, family) for dtype in types)
    )
    return next(candidates, StringType())
