import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.rough_inputs import write_fuzzed_copy
from tests.support import InputBuilder
from tradeloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # The optimising JIT compiler and full GCs cost more than they save on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+DisableExplicitGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins to mimic execution on large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def written_columns(monkeypatch):
    """Record the column names of the scratch tables and journals that a test writes to Parquet."""
    columns = set()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        columns.update(writer._df.columns)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return columns


@pytest.fixture(scope="session")
def samples():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def rough(samples, tmp_path_factory):
    """Write a copy of the sample tables with fuzzed values, lines and names, in multiple files per table."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_fuzzed_copy(samples / "sf0.01", data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def inputs(tmp_path):
    return InputBuilder(tmp_path / "inputs")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"
