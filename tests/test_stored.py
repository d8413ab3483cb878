"""Test stored and scratch tables under reruns, failures and compaction."""

import hashlib
import shutil
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from filmsieve.sources import stored
from filmsieve.sources.stored import VersionedTableStore, MergeOnReadTable
from filmsieve.workspace import (
    IterationCheckpoint,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tests.builders import make_df
from tests.compare import assert_rows


def make_amounts_df(spark, **amounts):
    return make_df(spark, amounts.items(), "key string, amount long")


def added_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_republish_replaces_table_without_affecting_existing_readers(spark, tmp_path):
    store = VersionedTableStore(spark, str(tmp_path))
    first_version_df = store.publish(
        "t", make_amounts_df(spark, a=1, b=2), partition_by=["key"]
    )
    store.publish(
        "t", make_amounts_df(spark, a=3), partition_by=["key"], notes={"run": 2}
    )
    assert_rows(store.read("t"), [("a", 3)])
    assert_rows(first_version_df, [("a", 1), ("b", 2)])
    assert store.notes("t") == {"run": 2}
    assert len(store.superseded()) == 1 and store.folder("t") not in store.superseded()


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    store = VersionedTableStore(spark, str(tmp_path))
    store.publish("t", spark.range(1))
    with pytest.raises(PySparkException):
        store.publish("t", spark.range(100).filter("assert_true(id < 90) IS NULL"))
    assert_rows(store.read("t"), [(0,)])
    assert store.superseded() == []


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    store = VersionedTableStore(spark, str(tmp_path))
    store.publish("t", make_amounts_df(spark), partition_by=["key"])
    assert store.read("t").dtypes == [("key", "string"), ("amount", "bigint")]
    with pytest.raises(FileNotFoundError):
        store.read("other")


def test_batch_writes_are_idempotent_across_compaction_and_retention(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), ["key"], added_up, found_by="key")
    table.compact_after = 1
    for batch_id in range(6):
        batch_df = make_amounts_df(spark, every=1, **{f"only{batch_id}": batch_id})
        for _ in range(2):
            table.add(batch_id, batch_df)
            for folder in table.superseded():
                shutil.rmtree(folder.removeprefix("file:"))
    assert len(list(tmp_path.glob("*/*"))) <= 3
    assert_rows(
        table.read(),
        [("every", 6), *[(f"only{batch_id}", batch_id) for batch_id in range(6)]],
    )
    assert_rows(added_up(table.versions_before(5, batch_df)), [("every", 5)])


def test_small_batch_lookup_avoids_full_table_scan(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), ["key"], added_up, found_by="key")
    source_df = spark.range(1_000_000, numPartitions=1)
    table.add(0, source_df.select(F.md5(F.col("id").cast("string")).alias("key"), "id"))
    matched_df = table.versions_before(
        1, make_amounts_df(spark, **{hashlib.md5(b"7").hexdigest(): 1})
    )
    assert 7 in {row.id for row in matched_df.collect()}
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 50_000


def test_new_batch_does_not_list_earlier_batch_directories(
    spark, tmp_path, monkeypatch
):
    table = MergeOnReadTable(spark, str(tmp_path), ["key"], added_up, found_by="key")
    table.add(0, make_amounts_df(spark, a=1))
    find_paths_spy = Mock(wraps=stored.find_paths)
    monkeypatch.setattr(stored, "find_paths", find_paths_spy)
    table.add(1, table.versions_before(1, make_amounts_df(spark, a=2)))
    assert not any(
        call.args[1].startswith(f"{tmp_path}/*")
        for call in find_paths_spy.call_args_list
    )


@pytest.mark.parametrize("name", ["", "../up", "a*"])
def test_publish_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        VersionedTableStore(spark, str(tmp_path)).publish(
            name, make_amounts_df(spark, a=1)
        )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1), "test")
    with scratch_scope():
        inner_df = materialize(outer_df, "test")
    assert_rows(outer_df, [(0,)])
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        inner_df.collect()


def test_iteration_checkpoint_deletes_previous_iteration(spark):
    checkpoint = IterationCheckpoint("test")
    first_df = checkpoint.advance(spark.range(3))
    second_df = checkpoint.advance(first_df.select((F.col("id") + 1).alias("id")))
    assert_rows(second_df, [(1,), (2,), (3,)])
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        first_df.collect()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
