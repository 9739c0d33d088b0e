"""Tests for warehouse writes: partition isolation, atomicity and failure recovery."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error

from hazeline.sources.folders import scratch_space, get_shared_folder
from hazeline.sources.merge import upsert
from hazeline.sources.swaps import TableFolder
from hazeline.sources.tables import AIR_QUALITY_HOURLY as AIR
from hazeline.sources.tables import CITIES, WEATHER_ALERTS
from hazeline.sources.warehouse import Warehouse, read_table
from tests.support import air, city, make_df, hour, values, write_tables

OLD_WEEK, THIS_WEEK = "2025-10-13", "2025-10-27"


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(AIR, make_df(spark, AIR, [air(1, -336, 10), air(1, 0, 20)]))
    return warehouse


def files(directory) -> set[Path]:
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def test_missing_table_reads_as_empty_and_create_writes_schema(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        dict(warehouse.read(AIR).dtypes) == AIR.types and warehouse.read(AIR).isEmpty()
    )
    warehouse.create(AIR)
    assert (
        AIR.types.items()
        <= dict(spark.read.parquet(f"{tmp_path}/{AIR.name}.parquet").dtypes).items()
    )


def test_upsert_preserves_files_in_unaffected_partitions(spark, warehouse):
    original_files = files(warehouse.root)
    upsert(warehouse, AIR, make_df(spark, AIR, [air(1, 0, 21), air(2, 500, 30)]))
    assert values(warehouse.read(AIR), "us_aqi") == [10, 21, 30]
    assert {path.parent.name for path in original_files & files(warehouse.root)} == {
        f"week={OLD_WEEK}"
    }


def test_read_between_prunes_partitions(spark, warehouse):
    monday_offset = -120
    for since, until, expected_aqi, expected_weeks in [
        (hour(monday_offset), None, [20], {THIS_WEEK}),
        (None, hour(monday_offset), [10], {OLD_WEEK}),
        (hour(-336), hour(0), [10], {OLD_WEEK, THIS_WEEK}),
        (hour(500), None, [], set()),
    ]:
        df = warehouse.read_between(AIR, since, until)
        assert {
            Path(path).parent.name.removeprefix("week=") for path in df.inputFiles()
        } == expected_weeks
        branch_df = Warehouse.branch(spark, warehouse.root).read_between(
            AIR, since, until
        )
        assert values(df, "us_aqi") == values(branch_df, "us_aqi") == expected_aqi


def test_upsert_removes_moved_row_from_old_partition(spark, warehouse):
    warehouse.replace(
        WEATHER_ALERTS,
        make_df(spark, WEATHER_ALERTS, [{"alert_id": "A", "ingested_at": None}]),
    )
    upsert(
        warehouse,
        WEATHER_ALERTS,
        make_df(spark, WEATHER_ALERTS, [{"alert_id": "A", "ingested_at": hour(0)}]),
    )
    assert values(warehouse.read(WEATHER_ALERTS), "alert_id", "ingested_at") == [
        ("A", hour(0))
    ]


def test_failed_rewrite_preserves_existing_rows(warehouse):
    with pytest.raises(Exception, match="task lost"):
        warehouse.rewrite(
            AIR,
            lambda: [THIS_WEEK],
            lambda df: df.withColumn("pm10", raise_error("task lost")),
        )
    assert values(warehouse.read(AIR), "us_aqi") == [10, 20]


def test_rewrite_rejects_rows_outside_selected_partitions(spark, warehouse):
    with pytest.raises(Exception, match="outside the weeks"):
        warehouse.rewrite(
            AIR, lambda: [THIS_WEEK], lambda _: make_df(spark, AIR, [air(2, -336, 99)])
        )
    assert values(warehouse.read(AIR), "us_aqi") == [10, 20]


class SimulatedCrash(BaseException):
    """Simulates an application crash by bypassing `except Exception` handlers."""


def interrupt_partition_overwrite(
    monkeypatch, steps: int, error_type: type[BaseException]
) -> None:
    """Simulate Spark's dynamic overwrite (a delete then a rename per partition), failing after `steps` operations."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, mode=None):
        staging_dir = Path(path, ".spark-staging-1")
        original_write(
            writer.option("partitionOverwriteMode", "static"), str(staging_dir)
        )
        for step, partition_dir in enumerate(
            sorted(2 * list(staging_dir.glob("week=*")))[:steps]
        ):
            if step % 2:
                partition_dir.rename(Path(path, partition_dir.name))
            else:
                shutil.rmtree(Path(path, partition_dir.name), ignore_errors=True)
        if error_type is not SimulatedCrash:
            (staging_dir / "_SUCCESS").unlink()
        raise error_type

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)


@pytest.mark.parametrize("steps", [0, 1, 2, 4])
def test_interrupted_swap_exposes_new_data_and_completes_on_next_write(
    spark, warehouse, monkeypatch, steps
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        interrupt_partition_overwrite(patch, steps, SimulatedCrash)
        warehouse.replace(AIR, make_df(spark, AIR, [air(1, 0, 21), air(1, 500, 30)]))
    assert values(read_table(spark, warehouse.root, AIR), "us_aqi") == [21, 30]
    assert values(warehouse.read(AIR, [OLD_WEEK, THIS_WEEK]), "us_aqi") == [21]

    (Warehouse.append if steps == 1 else upsert)(
        warehouse, AIR, make_df(spark, AIR, [air(2, 0, 40)])
    )
    for df in (warehouse.read(AIR), spark.read.parquet(warehouse.folder(AIR).path)):
        assert values(df, "us_aqi") == [21, 30, 40]


def test_staged_partition_is_recovered_without_swap_manifest(spark, warehouse):
    table_dir = Path(warehouse.folder(AIR).path)
    staging_dir = table_dir / ".spark-staging-1"
    partition_name = f"week={THIS_WEEK}"
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    (table_dir / partition_name).rename(staging_dir / partition_name)
    assert values(warehouse.read(AIR), "us_aqi") == [10, 20]
    upsert(warehouse, AIR, make_df(spark, AIR, [air(2, 0, 30)]))
    assert (
        values(warehouse.read(AIR), "us_aqi")
        == values(spark.read.parquet(str(table_dir)), "us_aqi")
        == [10, 20, 30]
    )


def test_unrecoverable_swap_blocks_reads_until_table_is_replaced(
    spark, warehouse, monkeypatch
):
    df = make_df(spark, AIR, [air(1, 0, 21)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        interrupt_partition_overwrite(patch, 1, OSError)
        warehouse.replace(AIR, df)
    with pytest.raises(RuntimeError, match="replace the table"):
        warehouse.read(AIR)
    assert values(warehouse.replace(AIR, df), "us_aqi") == [21]


def test_unpartitioned_table_overwrite_is_atomic(spark, warehouse):
    def inject_failure(df):
        return df.withColumn("country", raise_error("task lost").cast("string"))

    warehouse.replace(CITIES, make_df(spark, CITIES, [city(1)]))
    with pytest.raises(Exception, match="task lost"):
        warehouse.replace(CITIES, inject_failure(make_df(spark, CITIES, [city(2)])))
    assert values(spark.read.parquet(warehouse.folder(CITIES).path), "city_id") == [1]

    with pytest.raises(Exception, match="task lost"):
        TableFolder(spark, warehouse.folder(CITIES).path).overwrite(
            make_df(spark, CITIES, [city(3)]), inject_failure
        )
    assert values(warehouse.read(CITIES), "city_id") == [3]
    warehouse.append(CITIES, make_df(spark, CITIES, [city(4)]))
    assert values(spark.read.parquet(warehouse.folder(CITIES).path), "city_id") == [
        3,
        4,
    ]
    assert values(
        warehouse.replace(CITIES, warehouse.read(CITIES).filter("city_id = 4")),
        "city_id",
    ) == [4]


def test_branch_inherits_rows_without_modifying_origin(spark, tmp_path):
    origin_dir = write_tables(
        tmp_path, air_quality_hourly=[air(1, -336, 10), air(1, 0, 20)]
    )
    original_contents = {path: path.read_bytes() for path in files(origin_dir)}
    branch = Warehouse.branch(spark, origin_dir)
    assert values(branch.read(AIR, [OLD_WEEK]), "us_aqi") == [10]
    upsert(branch, AIR, make_df(spark, AIR, [air(1, 0, 21)]))
    assert values(Warehouse(spark, branch.root).read(AIR), "us_aqi") == [10, 21]
    assert {path: path.read_bytes() for path in files(origin_dir)} == original_contents


def test_upsert_rejects_unpartitioned_export(spark, tmp_path):
    export = Warehouse(
        spark, write_tables(tmp_path, air_quality_hourly=[air(1, 0, 20)])
    )
    with pytest.raises(ValueError, match="not partitioned by week"):
        upsert(export, AIR, make_df(spark, AIR, [air(1, 0, 21)]))


def test_scratch_space_uses_shared_dir_and_deletes_only_its_own_files(spark):
    with scratch_space(spark) as outer:
        outer_df = outer.save(spark.range(3))
        with scratch_space(spark) as inner:
            inner.save(spark.range(3))
        assert Path(inner.folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert not Path(inner.folder).exists() and outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
