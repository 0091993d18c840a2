"""Tests for VersionedTable, output replacement and the shared work folder."""

import random
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from curbline.sources import files
from curbline.sources.csv import write_csv_folder
from curbline.sources.tables import write_table
from curbline.sources.versioned import VersionedTable
from tests.support import (
    read_sorted_lines,
    get_physical_plan,
    collect_sorted_rows,
    stopping_before_rename_to,
    write_lines,
)


def make_key_value_df(spark, mapping):
    columns = {
        "key": pa.array(list(mapping), pa.int64()),
        "value": pa.array(list(mapping.values()), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def test_upserts_match_reference_dict_across_compaction_levels(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        ["key"],
        cluster_by="key div 4",
        fold=3,
        retention=timedelta(0),
    )
    rng, expected, layer_counts = random.Random(1), {}, []
    for version in range(12):
        previous_state = dict(expected)
        deletes = dict.fromkeys(rng.sample(range(12), 4))
        upserts = {key: rng.choice([None, version]) for key in rng.sample(range(12), 4)}
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        table.upsert(
            version,
            make_key_value_df(spark, upserts),
            make_key_value_df(spark, deletes),
            facts={"size": len(expected)},
        )

        lookup_keys_df = make_key_value_df(spark, dict.fromkeys([1, 2, 11, 99]))
        assert dict(collect_sorted_rows(table.read())) == expected
        assert dict(
            collect_sorted_rows(table.lookup(lookup_keys_df, ["key"], before=version))
        ) == {key: value for key, value in previous_state.items() if key in (1, 2, 11)}
        assert table.facts() == {"size": len(expected)}
        layer_counts.append(len(table.latest().layers))
    assert layer_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2]
    assert len(list(tmp_path.iterdir())) <= 6


def test_snapshots_stay_readable_within_retention_period(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], fold=2)
    snapshots = []
    for version in (*range(6), *range(5, 12)):
        table.upsert(version, make_key_value_df(spark, {0: version}))
        snapshots.append(table.read())
    assert [
        collect_sorted_rows(snapshots[index], "value") for index in (0, 1, 2, 12)
    ] == [[(0,)], [(1,)], [(2,)], [(11,)]]
    assert len(list(tmp_path.iterdir())) == 12


def test_lookup_across_many_clusters_uses_pruning_and_broadcast_join(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], cluster_by="key")
    table.replace(0, make_key_value_df(spark, dict.fromkeys(range(9000), 1)))
    lookup_keys = [*range(0, 3000, 2), 8990]
    matched_df = table.lookup(
        make_key_value_df(spark, dict.fromkeys(lookup_keys)), ["key"]
    )
    assert (
        "BroadcastHashJoin" in get_physical_plan(matched_df)
        and "_cluster" in get_physical_plan(matched_df).split("PushedFilters")[1]
    )
    assert collect_sorted_rows(matched_df, "key") == [(key,) for key in lookup_keys]


def test_zero_retention_keeps_last_three_snapshots_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], retention=timedelta(0))
    snapshots = []
    for version in range(5):
        table.replace(version, make_key_value_df(spark, {0: version}))
        snapshots.append(table.read())
    assert [
        collect_sorted_rows(snapshot_df, "value") for snapshot_df in snapshots[2:]
    ] == [[(2,)], [(3,)], [(4,)]]
    assert len(list(tmp_path.iterdir())) == 3


@pytest.mark.parametrize("fold", [3, 8], ids=["folding", "adding a layer"])
def test_failed_upsert_preserves_previous_version_and_can_be_retried(
    spark, tmp_path, fold
):
    table = VersionedTable(spark, str(tmp_path), ["key"], fold=fold)
    for version in range(2):
        table.upsert(version, make_key_value_df(spark, {version: 0}))
    value = F.when(F.col("id") < 2, 9).otherwise(F.raise_error("lost")).cast("long")
    failing_df = spark.range(3).select(F.col("id").alias("key"), value.alias("value"))
    with pytest.raises(SparkRuntimeException):
        table.upsert(2, failing_df)
    assert (table.latest().number, collect_sorted_rows(table.read())) == (
        1,
        [(0, 0), (1, 0)],
    )
    for _ in range(2):
        table.upsert(2, make_key_value_df(spark, {1: 5}))
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 5)]


def test_upsert_rejects_out_of_order_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in range(2):
        table.upsert(version, make_key_value_df(spark, {version: 0}))
    for version in (0, 3):
        with pytest.raises(ValueError, match="at version 1"):
            table.upsert(version, make_key_value_df(spark, {7: 7}))


@pytest.mark.parametrize("write", [write_table, write_csv_folder])
def test_overwrite_replaces_partial_output_but_not_unrelated_files(
    spark, tmp_path, write
):
    notes_path = write_lines(tmp_path / "home/notes.txt", ["keep me"])
    for path in (notes_path, str(tmp_path / "home")):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), path)
    assert read_sorted_lines(notes_path) == ["keep me"]

    stale_paths = [
        write_lines(tmp_path / "out" / name, [])
        for name in ("part-0", "_temporary/0", "day=1/part-0")
    ]
    write(spark.range(1), str(tmp_path / "out"))
    assert not any(Path(path).exists() for path in stale_paths)


@pytest.mark.parametrize(
    "write, kind", [(write_table, "parquet"), (write_csv_folder, "csv")]
)
def test_overwrite_can_read_from_target_and_preserves_it_on_failure(
    spark, tmp_path, write, kind
):
    def read_output():
        return spark.read.schema("id long").format(kind).load(path)

    path = str(tmp_path / "out")
    write(spark.range(3), path)
    write(read_output().select((F.col("id") + 10).alias("id")), path)
    with pytest.raises(SparkRuntimeException):
        write(
            spark.range(3).select(
                F.when(F.col("id") < 2, 0).otherwise(F.raise_error("lost")).alias("id")
            ),
            path,
        )
    assert collect_sorted_rows(read_output()) == [(10,), (11,), (12,)]
    assert [child.name for child in tmp_path.iterdir()] == ["out"]


@pytest.mark.parametrize("through", ["table", "parent", "next write"])
def test_next_run_completes_interrupted_folder_replacement(spark, tmp_path, through):
    def fail(_):
        raise ConnectionError

    parent_dir = tmp_path / "job[1]"
    path = str(parent_dir / "out")
    spark.range(3).write.parquet(path)
    with stopping_before_rename_to(path):
        write_table(spark.range(10, 12), path)
    assert not list(parent_dir.glob("out/part-*"))
    if through == "next write":
        with pytest.raises(ConnectionError):
            files.replace_folder(spark, path, fail)
    else:
        files.finish_replacements(
            spark, path if through == "table" else str(parent_dir)
        )
    assert pq.read_table(path)["id"].to_pylist() == [10, 11] and [
        child.name for child in parent_dir.iterdir()
    ] == ["out"]


def test_work_folders_are_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first_dir, second_dir = (files.new_work_folder(spark, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(f"{checkpoint_dir}/")
    with files.scratch_folder(spark, "job") as scratch_dir:
        assert Path(scratch_dir).is_dir() and Path(scratch_dir).parent == Path(
            checkpoint_dir
        )
    assert not Path(scratch_dir).exists() and Path(checkpoint_dir).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
