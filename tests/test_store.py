import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from wavetally.schema import EVENT, LOCATION, MODEL_TABLES
from wavetally.storage import scratch
from wavetally.storage.store import ConcurrentChangeError, Store


def create_df_with_ids(spark, table, *ids):
    return create_df(spark, table, ({"id": key} for key in ids))


def append(store, table, *ids):
    with store.change() as txn:
        txn.append(table, create_df_with_ids(store.spark, table, *ids))


def test_written_rows_are_invisible_until_commit(spark, store):
    txn = store.begin()
    txn.append(EVENT, create_df_with_ids(spark, EVENT, 1))
    txn.write(EVENT)
    assert store.read(EVENT).isEmpty()
    txn.commit()
    assert collect_sorted_rows(Store(spark, store.root).read(EVENT), "id") == [(1,)]


def test_failed_table_write_aborts_entire_transaction(spark, store):
    failing_df = create_df_with_ids(spark, LOCATION, 1).withColumn(
        "country", F.raise_error("disk on fire")
    )
    with pytest.raises(Exception, match="disk on fire"), store.change() as txn:
        txn.append(EVENT, create_df_with_ids(spark, EVENT, 1))
        txn.append(LOCATION, failing_df)
    assert store.read(EVENT).isEmpty()


def test_snapshot_is_isolated_from_later_commits(store):
    append(store, EVENT, 1, 2)
    snapshot = store.snapshot()
    store.reset()
    append(store, EVENT, 9)
    assert collect_sorted_rows(snapshot.read(EVENT), "id") == [(1,), (2,)]
    assert collect_sorted_rows(store.read(EVENT), "id") == [(9,)]


def test_second_concurrent_commit_is_rejected(spark, store):
    stale_txn = store.begin()
    stale_txn.append(EVENT, create_df_with_ids(spark, EVENT, 1))
    append(store, EVENT, 2)
    with pytest.raises(ConcurrentChangeError):
        stale_txn.commit()
    assert collect_sorted_rows(store.read(EVENT), "id") == [(2,)]


def test_ids_are_not_reused_until_reset(spark, store):
    append(store, EVENT, 3, 8)
    append(store, EVENT)
    with store.change() as txn:
        txn.replace(EVENT, create_df_with_ids(spark, EVENT, 3))
    assert store.snapshot().last_id(EVENT) == 8
    store.reset()
    assert store.snapshot().last_id(EVENT) == 0


def test_reset_is_idempotent(store):
    initial_state = collect_sorted_rows(store.snapshot().describe(MODEL_TABLES))
    append(store, LOCATION, 5)
    store.reset()
    store.reset()
    assert len(initial_state) == 33
    assert collect_sorted_rows(store.snapshot().describe(MODEL_TABLES)) == initial_state


def test_scratch_scope_uses_shared_folder_and_deletes_only_its_own_files(
    spark, shared_folder
):
    (shared_folder / "theirs").write_text("stays")
    with scratch.scratch_scope(spark):
        [file] = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert file.startswith(shared_folder.as_uri())
    assert [path.name for path in shared_folder.iterdir()] == ["theirs"]


def test_shared_root_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(spark)
