"""Tests for table publishing: atomic commits, backups and crash safety."""

import csv
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error

from tests.support import (
    list_backups,
    list_part_files,
    read_published_column,
    read_published_csv,
    values,
)
from tradeloom.errors import CheckFailed
from tradeloom.execution import (
    run_concurrently,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from tradeloom.formats import CSV
from tradeloom.functions.names import folder_label
from tradeloom.paths import ClusterPath
from tradeloom.sinks.commits import write_commit
from tradeloom.sinks.guards import check_columns, evaluate_checks, check_min_percent
from tradeloom.sinks.named_files import save_files
from tradeloom.sinks.outputs import OutputFolder, Table, unused_folders


class SimulatedCrash(Exception):
    """Simulates a failure of the machine running a job."""


@pytest.fixture
def table(spark, output):
    return Table(OutputFolder(spark, str(output)), "sales", sliced_by={"month": "m"})


def sales(spark, **units):
    return spark.createDataFrame(list(units.items()), "m string, units int")


def test_overwrites_only_partitions_with_new_rows(spark, table, output):
    table.replace(sales(spark, jan=1, feb=2))
    january_files = list_part_files(output / "sales/month=jan")
    assert table.replace_slices(sales(spark, feb=20), also_empty=["month=mar"]) == [
        "month=feb",
        "month=mar",
    ]
    assert values(table.read()) == [("feb", 20), ("jan", 1)]
    assert list_part_files(output / "sales/month=jan") == january_files
    assert spark.read.parquet(*table.folders(["month=mar"])).columns == ["m", "units"]
    assert read_published_column(list_backups(output / "sales"), "units") == [2]


def test_reads_only_requested_partitions(spark, table):
    table.replace(sales(spark, jan=1, feb=2))
    assert all(
        "month=feb" in path
        for path in table.read(slices=["month=feb", "month=dec"]).inputFiles()
    )
    assert table.read(slices=["month=dec"]).columns == ["m", "units"]


def test_expired_backups_are_listed_but_not_deleted(spark, table, output):
    for units in range(4):
        table.replace_slices(sales(spark, jan=units))
    (expired_backup,) = table.expired_backups(2, "month=jan")
    assert read_published_column([Path(expired_backup)], "units") == [0]
    assert read_published_column(list_backups(output / "sales"), "units") == [0, 1, 2]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.replace(sales(spark, jan=1))
    with pytest.raises(Exception, match="boom"):
        table.draft("run").write(
            sales(spark, jan=2).withColumn("units", raise_error("boom").cast("int"))
        )
    assert not table.draft("run").is_written() and values(table.read()) == [("jan", 1)]
    table.draft("run").write(sales(spark, jan=3)).publish()
    assert values(table.read()) == [("jan", 3)]


@pytest.mark.parametrize("step", ["write_text", "move_to"])
@pytest.mark.parametrize("is_done", [False, True])
def test_interrupted_publish_is_atomic(
    spark, table, output, monkeypatch, step, is_done
):
    original_df = table.replace(sales(spark, jan=1, feb=2, mar=3, apr=4))
    draft = table.stage(sales(spark, jan=10, feb=20))
    original_method = getattr(ClusterPath, step)

    def simulate_crash(path, argument):
        if is_done:
            original_method(path, argument)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ClusterPath, step, simulate_crash)
        draft.publish_slices(retire=["month=mar"])

    is_committed = is_done and step == "move_to"
    assert read_published_column(output / "sales", "units") == (
        [4, 10, 20] if is_committed else [1, 2, 3, 4]
    )
    assert values(original_df, "units") == [1, 2, 3, 4]
    assert read_published_column(output, "units") == [1, 2, 3, 4, 10, 20]


def test_conflicting_commit_from_stale_state_fails(spark, table):
    table.replace(sales(spark, jan=1))
    stale_state = table.state()
    table.replace(sales(spark, jan=2))
    with pytest.raises(FileExistsError):
        write_commit(
            table.path, stale_state.followed_by("other", "", [], ["month=jan"], None)
        )
    assert values(table.read(), "units") == [2]


def test_registers_unversioned_partitions_and_lists_unused_versions(spark, output):
    for month in ("jan", "feb"):
        sales(spark, **{month: 1}).write.parquet(str(output / f"sales/month={month}"))
    table = Table(
        OutputFolder(spark, str(output)),
        "sales",
        sliced_by={"month": "m"},
        keeps_backups=False,
    )
    for units in (2, 3):
        table.replace_slices(sales(spark, feb=units))
    assert values(table.read()) == [("feb", 3), ("jan", 1)]
    assert read_published_column(
        [Path(folder) for folder in unused_folders(spark, str(output))], "units"
    ) == [2]


def test_partition_values_cannot_cause_path_traversal(spark, output):
    table = Table(
        OutputFolder(spark, str(output)),
        "sales",
        sliced_by={"chain": folder_label("m")},
    )
    df = sales(spark, **{"../../x": 1, "": 2, "é*": 3, "a b": 4})
    for _ in range(2):
        assert table.replace_slices(df) == table.slices_of(df)
    assert values(table.read(slices=table.slices())) == values(df)
    assert [path.name for path in output.parent.iterdir()] == ["output"]
    assert {
        len(path.relative_to(output / "sales/_versions").parts)
        for path in output.rglob("part-*")
    } == {3}


def test_csv_round_trip_preserves_values(spark, output):
    texts = [
        None,
        "",
        " a ",
        "a\r\nb",
        "a\rb",
        "a\nb",
        '"',
        'a\\"b',
        "\\",
        "#x",
        "\N{BYTE ORDER MARK}a",
        "\x00a",
        ",",
        "NA",
    ]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)], "a string, n int, b string"
    )
    assert values(
        Table(OutputFolder(spark, str(output)), "texts", CSV).replace(df)
    ) == values(df)
    assert {
        int(row["n"]): row["a"] for row in read_published_csv(output / "texts")
    } == {n: text or "" for n, text in enumerate(texts)}


def test_large_partition_preserves_sort_order_across_part_files(
    spark, output, many_partitions
):
    df = spark.range(5000).selectExpr(
        "if(id % 50 = 0, 'cold', 'hot') AS m", "hash(id) AS n"
    )
    table = Table(
        OutputFolder(spark, str(output)),
        "sorted",
        CSV,
        sliced_by={"month": "m"},
        sorted_by=["n"],
    )
    table.replace_slices(df)
    written_values = [
        int(row["n"]) for row in read_published_csv(output / "sorted/month=hot")
    ]
    assert len(list_part_files(output / "sorted/month=hot")) > 3
    assert written_values == sorted(written_values) and len(written_values) == 4900


def test_task_opens_partition_files_before_consuming_all_input(spark, table, output):
    def generate_mixed_month_batches(_):
        for _ in range(50):
            part_file_count = len(list(output.rglob("part-*")))
            yield pa.record_batch(
                {
                    "m": ["jan", "feb"] * 25_000,
                    "files_begun": [part_file_count] * 50_000,
                }
            )

    published_df = table.replace(
        spark.range(1, numPartitions=1).mapInArrow(
            generate_mixed_month_batches, "m string, files_begun long"
        )
    )
    totals_df = published_df.groupBy("m").agg(count("*"), F.max("files_begun"))
    assert values(totals_df) == [("feb", 1_250_000, 2), ("jan", 1_250_000, 2)]


def test_task_writes_all_partitions_when_count_exceeds_open_file_limit(
    spark, table, output
):
    df = spark.range(300, numPartitions=1).selectExpr(
        "string(id % 100) AS m", "id AS units"
    )
    assert values(table.replace(df)) == values(df)
    assert len(table.slices()) == 100 and read_published_column(
        output / "sales/month=77", "units"
    ) == [77, 177, 277]


def test_partitioned_write_supports_observation_and_preserves_session_state(
    spark, table
):
    original_conf = spark.conf.getAll
    original_tables = spark.catalog.listTables()
    observation = Observation()
    table.replace(
        sales(spark, jan=1, feb=2).observe(observation, F.sum("units").alias("units"))
    )
    assert observation.get == {"units": 3}
    assert (spark.conf.getAll, spark.catalog.listTables()) == (
        original_conf,
        original_tables,
    )


def test_empty_csv_table_includes_header(spark, output):
    Table(OutputFolder(spark, str(output)), "none", CSV, sorted_by=["m"]).replace(
        sales(spark, jan=1).filter("units > 1")
    )
    (part_file,) = list_part_files(output / "none")
    assert list(csv.reader(part_file.read_text().splitlines())) == [["m", "units"]]


def test_save_files_skips_existing_files_and_rejects_path_traversal(spark, output):
    def save(path, payload):
        save_files(
            spark.createDataFrame([(path, payload)], "path string, payload binary"),
            ClusterPath(spark, str(output)),
        )

    save("a/é.csv.gz", b"first")
    save("a/é.csv.gz", b"second")
    assert [path.read_bytes() for path in (output / "a").iterdir()] == [b"first"]
    with pytest.raises(Exception, match="does not name a file below"):
        save("../escaped", b"")


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        ((file,),) = run_concurrently(
            spark, lambda: materialize(spark.range(1, numPartitions=1)).inputFiles()
        )
        assert (
            get_checkpoint_folder(spark).removeprefix("file:") in file
            and ClusterPath(spark, file).exists()
        )
    assert not ClusterPath(spark, file).exists()
    assert ClusterPath(spark, get_checkpoint_folder(spark)).exists()


def test_schema_and_min_percent_checks():
    assert check_columns(["b", "a", "c"], ["a", "b"], may_add=["c"]) == []
    assert check_columns(["a", "c"], ["a", "b"]) == [
        "column b would be dropped",
        "column c would be added",
    ]
    assert (
        check_min_percent(90, 100, 90, "rows") == []
        and check_min_percent(0, 0, 90, "rows") == []
    )
    assert not evaluate_checks(
        "table", check_min_percent(89, 100, 90, "rows"), strict=False
    )
    with pytest.raises(CheckFailed, match="89 of 100 is under 90%"):
        evaluate_checks("table", check_min_percent(89, 100, 90, "rows"), strict=True)
