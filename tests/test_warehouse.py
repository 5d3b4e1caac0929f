"""Tests for warehouse tables: replace, append, upsert, failure recovery and safe file cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from earshot.cluster.storage import (
    Folder,
    ScratchScope,
    materialize,
    create_scratch_folder,
)
from earshot.plans.tables import Tables
from earshot.sources.dataset import SourceError
from earshot.sources.warehouse import Warehouse
from tests.support import append_parquet_files, to_multiset, frame

TABLE = "raw.things"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


@pytest.fixture
def things(spark):
    return lambda *rows: frame(spark, rows, "id bigint, owner string")


def test_replace_can_read_from_target_table(warehouse, things):
    stored_df = warehouse.replace(TABLE, things((1, "a"), (2, "b")))
    warehouse.replace(TABLE, stored_df.where("id = 2"))
    assert to_multiset(warehouse.read(TABLE)) == to_multiset([(2, "b")])


def test_failed_write_preserves_previous_version(spark, warehouse, things, tmp_path):
    stored_df = warehouse.replace(TABLE, things((1, "a")))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.replace(
            TABLE, stored_df.selectExpr("id", "string(raise_error('stopped')) owner")
        )
    reopened = Warehouse(spark, tmp_path)
    assert to_multiset(reopened.read(TABLE)) == to_multiset([(1, "a")])
    assert to_multiset(reopened.replace(TABLE, things((2, "b")))) == to_multiset(
        [(2, "b")]
    )
    assert len(reopened.superseded(TABLE)) == 2


def test_append_is_idempotent_for_replayed_batch(warehouse, things):
    warehouse.append(TABLE, "first", things((1, "a"), (1, "a")))
    replayed_df = warehouse.append(TABLE, "first", things((9, "z")))
    warehouse.append(TABLE, "second", things((1, "a")))
    assert to_multiset(replayed_df) == to_multiset([(1, "a")] * 2)
    assert to_multiset(warehouse.read(TABLE)) == to_multiset([(1, "a")] * 3)


@pytest.mark.parametrize("max_batches", [1, 100])
def test_upserts_by_different_keys_apply_in_order(spark, tmp_path, things, max_batches):
    warehouse = Warehouse(spark, tmp_path, "upserts_", max_batches)
    warehouse.replace(
        TABLE, things((1, "a"), (1, "b"), (2, "b"), (3, "c"), (None, "c"))
    )
    warehouse.upsert(TABLE, "one", things((1, "x")), "id", removed=things((3, None)))
    warehouse.upsert(TABLE, "two", things((7, "x"), (8, "x")), "owner")
    warehouse.append(TABLE, "three", things((3, "x")))
    warehouse.upsert(TABLE, "two", things((7, "x"), (8, "x")), "owner")
    expected = to_multiset([(2, "b"), (None, "c"), (7, "x"), (8, "x"), (3, "x")])
    assert to_multiset(Warehouse(spark, tmp_path).read(TABLE)) == expected
    assert to_multiset(spark.table("upserts_raw.things")) == expected
    assert to_multiset(warehouse.compact(TABLE)) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_upsert_key_matching_is_null_safe(spark, tmp_path, things):
    warehouse = Warehouse(spark, tmp_path, "null_keys_")
    warehouse.replace(TABLE, things((None, "a"), (1, "b")))
    warehouse.upsert(TABLE, "one", things((None, "x")), "id")
    for df in (warehouse.read(TABLE), spark.table("null_keys_raw.things")):
        assert to_multiset(df) == to_multiset([(None, "x"), (1, "b")])


def test_cleanup_removes_only_old_versions_from_current_run(
    spark, warehouse, things, tmp_path
):
    things((0, "earlier run")).write.parquet(f"{tmp_path}/raw/things/00000001-snapshot")
    for row_id in (1, 2, 3):
        Warehouse(spark, tmp_path).replace(TABLE, things((row_id, "this run")))
    remaining_versions = [Path(path).name for path in warehouse.superseded(TABLE)]
    assert remaining_versions == ["00000001-snapshot", "00000003-snapshot"]


def test_tables_can_be_read_by_name_in_sql(spark, tmp_path, things):
    warehouse = Warehouse(spark, tmp_path, catalog_prefix="shop_")
    warehouse.replace(TABLE, things((1, "a")))
    warehouse.replace(TABLE, things((2, "b")))
    assert to_multiset(spark.sql("SELECT * FROM shop_raw.things")) == to_multiset(
        [(2, "b")]
    )


def test_rejects_unknown_and_malformed_table_names(warehouse):
    with pytest.raises(LookupError):
        warehouse.read(TABLE)
    with pytest.raises(ValueError, match="Expected a name"):
        warehouse.read("raw.../elsewhere")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_temp_files_and_preserves_retained_data(spark):
    with ScratchScope() as scope:
        temp_df = materialize(spark.range(3))
        files = temp_df.inputFiles()
        retained_df = scope.keep(temp_df)
    assert retained_df.count() == 3 and not any(
        Folder(spark, file).exists() for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )


def test_validates_source_tables_against_declared_schema(spark, tmp_path):
    tables = Tables(spark, append_parquet_files(tmp_path, customers=()))
    with pytest.raises(SourceError, match="^table lexicon is missing$"):
        tables.require("customers", "lexicon")
    Tables(spark, tmp_path, starter_vocabulary=True).require("customers", "lexicon")
    spark.sql("SELECT '1' AS call_id").write.parquet(
        f"{tmp_path}/call_transcripts.parquet"
    )
    with pytest.raises(
        SourceError, match="purchases is missing.*call_id should be bigint"
    ):
        tables.require("purchases", "call_transcripts")
