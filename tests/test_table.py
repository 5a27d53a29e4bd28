"""Tests for table storage and scratch space."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bankstrata.sources.files import Folder
from bankstrata.sources.scratch import materialize, materialize_result, scratch_scope
from tests.build import at, make_df
from tests.compare import collect_sorted_rows
from tests.shuffles import list_scratch_tables

TABLE_SCHEMA = "id int, time timestamp_ntz, part string"


@pytest.fixture
def table(lake):
    return lake.table("things", TABLE_SCHEMA, ["part"])


@pytest.fixture
def things(spark):
    return lambda partition, *ids: make_df(
        spark, TABLE_SCHEMA, [(n, at(n), partition) for n in ids]
    ).coalesce(1)


def collect_ids(df) -> list[int]:
    return [n for (n,) in collect_sorted_rows(df, "id")]


def test_missing_table_reads_as_empty_only_with_declared_schema(lake, table):
    assert not table.exists()
    assert table.read().columns == ["id", "time", "part"] and table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        lake.table("undeclared").read()


def read_ids_from_parquet(table) -> list[int]:
    """Return sorted IDs read directly from every Parquet file under the table's directory."""
    result = duckdb.sql(f"SELECT id FROM '{table.path}/**/*.parquet' ORDER BY id")
    return [n for (n,) in result.fetchall()]


def test_create_persists_schema_and_preserves_existing_rows(lake, things):
    table = lake.table("things", TABLE_SCHEMA)
    table.create()
    assert lake.table("things").read().dtypes == table.read().dtypes
    table.append(things("a", 1))
    table.create()
    assert collect_ids(table.read()) == [1]


def test_failed_write_commits_neither_rows_nor_metadata(table, things):
    table.append(things("a", 1), {"step": 1})
    failing_df = things("a", 2, 3).withColumn(
        "id", F.when(F.col("id") == 3, F.raise_error("x"))
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df.withColumn("id", F.col("id").cast("int")), {"step": 2})
    assert collect_ids(table.read()) == read_ids_from_parquet(table) == [
        1
    ] and table.notes() == {"step": 1}


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A lost executor, made up for the test")

    table = lake.table("numbers")
    df = spark.range(30_000, numPartitions=3)
    write_result = table.append(df.mapInArrow(fail_first_attempt, df.schema))
    assert write_result.rows == 30_000 and collect_ids(table.read()) == list(
        range(30_000)
    )


def test_stale_reader_fails_instead_of_returning_partial_data(table, things):
    table.append(things("a", 1))
    stale_df = table.read()
    table.replace(stale_df.withColumn("id", F.col("id") + 1))
    assert collect_ids(table.read()) == read_ids_from_parquet(table) == [2]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stale_df.collect()


@pytest.mark.parametrize("renames", range(6))
def test_commit_interrupted_at_any_rename_is_recovered(
    lake, table, things, monkeypatch, renames
):
    original_move, move_counter = Folder.move, count()

    def move_until_failure(folder, names, target):
        for name in names:
            if next(move_counter) == renames:
                raise OSError("A stop, made up for the test")
            original_move(folder, [name], target)

    table.append(
        things("a", 1).union(things("b", 2)).union(things("c", 3)), {"step": 1}
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", move_until_failure)
        table.replace_where(
            F.col("part") < "c", things("b", 4).union(things("c", 5)), {"step": 2}
        )
    monkeypatch.setattr("bankstrata.sources.table.ABANDONED_AFTER", timedelta(0))
    reopened_table = lake.table("things", TABLE_SCHEMA, ["part"])
    assert (
        collect_ids(reopened_table.read()) == read_ids_from_parquet(table) == [3, 4, 5]
    )
    assert reopened_table.notes() == {"step": 2}


def test_concurrent_file_creation_succeeds_for_exactly_one_thread(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    texts = list("abcdefgh")
    with ThreadPoolExecutor(len(texts)) as pool:
        for name in map(str, range(20)):
            results = pool.map(partial(folder.create_text, name), texts)
            assert [text for text, created in zip(texts, results) if created] == [
                folder.read_text(name)
            ]


def test_partition_overwrite_preserves_files_in_other_partitions(table, things):
    table.append(things("a", 1).union(things("b", 2)))
    untouched_files = {file for file in table.read().inputFiles() if "part=a" in file}
    table.replace_where(F.col("part") == "b", things("b", 3))
    table.replace_where(F.col("part") == "b", things("b", 4))
    assert collect_ids(table.read()) == [1, 4] and untouched_files < set(
        table.read().inputFiles()
    )


def test_replaced_files_are_archived_unless_written_by_same_job(
    spark, lake, table, things
):
    table.append(things("a", 1).union(things("b", 2)))
    table.replace_where(F.col("part") == "b", things("b", 3))
    assert table.unused_folders() == []
    reopened_table = lake.table("things", TABLE_SCHEMA, ["part"])
    reopened_table.replace_where(F.col("part") == "b", things("b", 4))
    (unused_dir,) = lake.table("things").unused_folders()
    assert collect_ids(spark.read.parquet(f"{unused_dir}/replaced")) == [
        3
    ] and read_ids_from_parquet(table) == [1, 4]


def test_empty_append_commits_only_metadata(lake, things):
    table = lake.table("things", TABLE_SCHEMA)
    table.append(things("a", 1), {"first": 1})
    table.append(things("a"), {"second": 2})
    assert len(table.read().inputFiles()) == 1 and table.notes() == {
        "first": 1,
        "second": 2,
    }


def test_derived_partition_columns_are_filterable_but_not_returned(lake, things):
    table = lake.dated_table("things", TABLE_SCHEMA, "time")
    table.append(things("a", 1, 2))
    is_second_day = F.col("event_date") == at(2).date()
    assert collect_sorted_rows(table.read(is_second_day)) == [(2, at(2), "a")]
    table.replace_where(is_second_day, things("a", 3))
    assert collect_ids(table.read()) == [1, 3]


def test_seed_data_is_copied_without_modifying_source(lake, things, tmp_path):
    things("a", 1).union(things("b", 2)).write.parquet(str(tmp_path / "old"))
    seed_files = set((tmp_path / "old").iterdir())
    table = lake.table(
        "things", TABLE_SCHEMA, ["part"], starting_rows=str(tmp_path / "old")
    )
    assert collect_ids(table.read()) == [1, 2]
    table.replace_where(F.col("part") == "b", things("b", 3))
    assert (
        read_ids_from_parquet(table) == [1, 3]
        and set((tmp_path / "old").iterdir()) == seed_files
    )


def test_scratch_data_is_stored_in_checkpoint_dir_until_scope_exits(spark, things):
    def create_scratch_file() -> Path:
        return Path(materialize(things("a", 1)).inputFiles()[0].removeprefix("file://"))

    outer_file = create_scratch_file()
    with scratch_scope():
        scoped_file = create_scratch_file()
        assert (
            scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_file.exists()
        )
    assert (
        outer_file.exists()
        and create_scratch_file().exists()
        and not scoped_file.parent.exists()
    )


def test_materialized_result_outlives_intermediate_scratch_tables(spark, things):
    def double_ids():
        return materialize(
            materialize(things("a", 1, 2)).withColumn("id", F.col("id") * 2)
        )

    tables_before = list_scratch_tables(spark)
    with scratch_scope():
        result_df = materialize_result(double_ids)
        assert len(list_scratch_tables(spark) - tables_before) == 1 and collect_ids(
            result_df
        ) == [2, 4]
    assert list_scratch_tables(spark) == tables_before
