"""Test that table writes are atomic and only touch the affected files."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import LongType, StructType

from tests.support import bag, day, create_df, settings
from tillhouse import schemas
from tillhouse.sources.scratch import SHARED_FOLDER_SETTING, computed_once, materialize
from tillhouse.sources.table import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "a table [1] 100%"), StructType().add("id", LongType())
    )


def ids(rows):
    return sorted(row.id for row in rows.collect())


def failing(rows):
    return rows.where(assert_true(col("id") != 3).isNull())


def test_append_matches_columns_by_name_and_fills_defaults(spark, warehouse):
    dim_table = warehouse.dim_customers
    dim_table.append(
        create_df(spark, "city string, customer_id int", [("Aville", 1)]),
        run_time=day(1),
    )
    assert dim_table.read().schema == schemas.DIM_CUSTOMERS
    assert bag(dim_table.read()) == bag(
        [(1, None, None, "Aville", None, True, day(1), None)]
    )
    with pytest.raises(ValueError, match="no column named town"):
        dim_table.append(create_df(spark, "town string", []))


def test_create_is_idempotent_and_validates_schema(spark, table):
    table.create()
    table.append(spark.range(2))
    table.create()
    assert ids(table.read()) == [0, 1]
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, table.path, schemas.DAILY_SALES).create()


def test_replace_from_same_table_preserves_snapshot_isolation(spark, table):
    table.append(spark.range(3))
    old_df = table.read()
    old_paths = table.live_paths()
    table.replace(old_df.withColumn("id", col("id") + 10))
    assert (ids(old_df), ids(table.read())) == ([0, 1, 2], [10, 11, 12])
    assert table.retired_paths() == old_paths


def test_failed_write_leaves_rows_and_progress_unchanged(spark, table):
    table.append(spark.range(5), progress={"feed": 1})
    failing_writes = [
        lambda: table.append(failing(spark.range(9)), progress={"feed": 2}),
        lambda: table.replace(failing(spark.range(9)), {"feed": 2}),
        lambda: table.revise(failing, col("id") < 2, {"feed": 2}),
    ]
    for write in failing_writes:
        with pytest.raises(PySparkException):
            write()
        assert (ids(table.read()), table.snapshot().progress) == (
            [0, 1, 2, 3, 4],
            {"feed": 1},
        )


def test_concurrent_write_conflict_fails_second_commit(spark, table):
    table.append(spark.range(2))

    def delete_with_concurrent_append(rows):
        Table(spark, table.path, table.schema).append(spark.range(5, 6))
        return rows.limit(0)

    with pytest.raises(FileExistsError):
        table.rewrite(lambda rows: rows, delete_with_concurrent_append)
    assert ids(table.read()) == [0, 1, 5]


def test_rewrite_preserves_unaffected_and_external_files(spark, table, tmp_path):
    external_path = str(tmp_path / "outside")
    spark.range(3).write.parquet(external_path)
    table.adopt(external_path)
    table.adopt(external_path)
    table.append(spark.range(10, 12))
    appended_path = table.live_paths()[-1]
    table.rewrite(lambda rows: rows.where("id = 1"), lambda rows: rows.where("id != 1"))
    assert ids(table.read()) == [0, 2, 10, 11]
    assert appended_path in table.live_paths()
    assert (ids(spark.read.parquet(external_path)), table.retired_paths()) == (
        [0, 1, 2],
        [],
    )


def test_revise_does_not_rescan_finalized_rows(spark, table):
    table.append(spark.range(4))
    files_read = []

    def decrement_ids(rows):
        files_read[:] = rows.inputFiles()
        return rows.withColumn("id", col("id") - 1)

    for _ in range(2):
        table.revise(decrement_ids, col("id") == 0, {})
    assert ids(table.read()) == [0, 0, 0, 1]
    assert files_read and all("version=2/rows" in path for path in files_read)


def test_compaction_preserves_rows_and_is_not_treated_as_new_data(spark, table):
    for start in (0, 10, 20):
        table.append(spark.range(start, start + 2))
    table.compact("id")
    table.append(spark.range(30, 31))
    snapshot = table.snapshot()
    assert len(snapshot.parts) == 2
    assert [ids(table.read(parts)) for parts in snapshot.split_at(3)] == [
        [0, 1, 10, 11, 20, 21],
        [30],
    ]
    assert snapshot.split_at(2) is None


def test_materialize_uses_shared_folder_and_only_temporary_results_are_deleted(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
            with computed_once(materialized_df) as temp_df:
                assert ids(materialize(temp_df)) == [0, 1, 2]
                assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 1
    assert ids(materialized_df) == [0, 1, 2]
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
