"""Read datasets from a job's input folder.

Each input is either a landed table, ``<name>.parquet``, or a folder ``<name>/`` of raw files as
delivered. See ``raw_files`` for the layout of those folders.
"""

from __future__ import annotations

from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from tradeloom.errors import InputError, MissingColumnsError
from tradeloom.execution import materialize
from tradeloom.operators.joins import semi_join
from tradeloom.operators.shaping import create_empty_df, require_columns
from tradeloom.paths import ClusterPath
from tradeloom.sources import raw_files
from tradeloom.sources.payloads import read_files
from tradeloom.sources.schemas import INPUT_SCHEMAS, build_schema

# Lineage columns identifying a row's source file and the run that landed it.
_ARRIVAL_KEY = ("file_path", "run")
_MISSING_SENTINEL = "\U0010ffff absent"


def read_input(
    spark: SparkSession,
    inputs: str,
    name: str,
    *,
    optional: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Read an input with its declared schema.

    A missing ``optional`` input returns an empty DataFrame. A missing declared column raises
    ``MissingColumnsError`` unless ``lenient`` is set, in which case it is read as null.
    """
    folder = ClusterPath(spark, inputs)
    schema = INPUT_SCHEMAS[name]
    if (folder / f"{name}.parquet").exists():
        return read_landed(spark, inputs, name, lenient=lenient).selectExpr(
            *schema.names
        )
    if (folder / name).exists():
        return raw_files.read_raw_files(folder / name, lenient=lenient).selectExpr(
            *schema.names
        )
    if optional:
        return create_empty_df(spark, schema)
    raise InputError(f"{inputs} has neither {name}.parquet nor a folder {name}")


def read_landed(
    spark: SparkSession,
    inputs: str,
    name: str,
    *extra_exprs: str,
    lenient: bool = False,
) -> DataFrame:
    """Read a landed input and append ``extra_exprs``, which may reference the Parquet ``_metadata`` column.

    If a raw file was landed more than once, only the rows from its latest arrival are returned.
    """
    location = f"{inputs}/{name}.parquet"
    schema = INPUT_SCHEMAS[name]
    actual_cols = spark.read.parquet(location).columns
    if not lenient:
        require_columns(actual_cols, schema.names, name)
    if not set(_ARRIVAL_KEY) <= set(actual_cols):
        return spark.read.schema(schema).parquet(location).selectExpr("*", *extra_exprs)
    arrivals_df = spark.read.schema(
        StructType([*schema, *build_schema(*_ARRIVAL_KEY)])
    ).parquet(location)
    return get_latest_arrivals(arrivals_df.selectExpr("*", *extra_exprs))


def get_latest_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Return the rows from the latest ``run`` for each ``file_path``."""
    latest_runs_df = materialize(
        arrivals_df.groupBy("file_path").agg(F.max("run").alias("run")), "arrivals"
    )
    return semi_join(arrivals_df, latest_runs_df, _ARRIVAL_KEY)


def read_upload(
    spark: SparkSession, inputs: str, name: str
) -> tuple[DataFrame, list[str]]:
    """Read an input for validation, returning the data and any column mismatches with the declared schema."""
    try:
        return read_input(spark, inputs, name), landed_column_problems(
            spark, inputs, name
        )
    except MissingColumnsError as error:
        return read_input(spark, inputs, name, lenient=True), [str(error)]


def landed_column_problems(spark: SparkSession, inputs: str, name: str) -> list[str]:
    """Report a landed input's unexpected and missing columns, including string columns missing from any one file.

    A missing string column defaults to a sentinel that sorts after all other strings, so Parquet
    statistics prune the valid files and only their footers are read.
    """
    landed_path = ClusterPath(spark, inputs) / f"{name}.parquet"
    schema = INPUT_SCHEMAS[name]
    if not landed_path.exists():
        return []
    actual_cols = spark.read.parquet(str(landed_path)).columns
    string_cols = [field.name for field in schema if field.dataType == StringType()]
    default_metadata = {"EXISTS_DEFAULT": f"'{_MISSING_SENTINEL}'"}
    sentinel_schema = StructType(
        [
            StructField(col, StringType(), metadata=default_metadata)
            for col in string_cols
        ]
    )
    missing_exprs = [f"{col} = '{_MISSING_SENTINEL}'" for col in string_cols]
    invalid_df = (
        spark.read.schema(sentinel_schema)
        .parquet(str(landed_path))
        .filter(" OR ".join(missing_exprs))
    )
    missing_in_any_file = compress(
        string_cols,
        invalid_df.selectExpr(*(f"bool_or({expr})" for expr in missing_exprs)).first(),
    )
    changes = {
        "lacks": set(schema.names).difference(actual_cols).union(missing_in_any_file),
        "has gained": set(actual_cols).difference(
            schema.names, _ARRIVAL_KEY, ["file_time"]
        ),
    }
    return [
        f"{name} {change} the column(s) {', '.join(sorted(names))}"
        for change, names in changes.items()
        if names
    ]


def compute_input_fingerprint(spark: SparkSession, inputs: str, *names: str) -> str:
    """Return a short hash that changes whenever a file in these inputs is added, removed or rewritten."""
    candidates = (
        ClusterPath(spark, inputs) / f"{name}{suffix}"
        for name in names
        for suffix in (".parquet", "")
    )
    files_df = read_files(spark, [str(path) for path in candidates if path.exists()])
    (combined_hash,) = files_df.agg(
        bit_xor(xxhash64("file_path", "size_bytes", "file_time"))
    ).first()
    return f"{(combined_hash or 0) % (1 << 64):016x}"


def find_unreadable_files(spark: SparkSession, inputs: str, name: str) -> DataFrame:
    """Return the raw files that ``read_input`` skips, each with a ``reason``. Empty for a landed table."""
    folder = ClusterPath(spark, inputs)
    if (folder / f"{name}.parquet").exists():
        return create_empty_df(
            spark, build_schema(*raw_files.PATH_LEVELS[name], "reason")
        )
    return raw_files.unreadable(folder / name).drop("file_path")


def stream_input(
    spark: SparkSession, inputs: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landed input as a stream of incoming Parquet files."""
    landed_path = ClusterPath(spark, inputs) / f"{name}.parquet"
    if not landed_path.exists():
        raise InputError(f"{inputs} has no {name}.parquet to follow")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a folder or a glob, so a single-file table is passed as a glob.
    stream_df = reader.parquet(
        str(landed_path)
        if landed_path.is_folder()
        else f"{inputs}/{{{landed_path.name}}}"
    )
    return stream_df.selectExpr(*INPUT_SCHEMAS[name].names)
