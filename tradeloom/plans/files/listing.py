"""Read the object store listing. Each path (dataset, folder and file name) is unique."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.sources.inputs import read_input


def dataset(stored_files: DataFrame, name: str) -> DataFrame:
    return stored_files.filter(col("dataset") == name)


def read_dataset(spark: SparkSession, inputs: str, name: str) -> DataFrame:
    return dataset(read_input(spark, inputs, "stored_files"), name)
