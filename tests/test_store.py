"""Tests for Store: atomic commits, range-based file skipping and deleting only owned files."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date, timedelta
from itertools import combinations_with_replacement
from threading import Barrier
from types import SimpleNamespace

import pytest

from rowsmith.sources import store as store_module
from rowsmith.sources.folders import read_latest_record, publish_record
from rowsmith.sources.layouts import Clustered, Monthly, Part, Unsorted
from rowsmith.sources.scratch import shared_folder, snapshot
from rowsmith.sources.store import ConcurrentChangeError, Store, StoredTable
from tests.helpers import collect_multiset, make_df, get_physical_plan, collect_tuples

LEDGER_TABLE = StoredTable("ledger", "id bigint", Unsorted("id"))
CLUSTERED_TABLE = StoredTable("sorted", "id bigint", Clustered("id"))
MONTHLY_TABLE = StoredTable("dated", "sold date", Monthly("sold"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a [odd] 100% name"))


def ids(df):
    return sorted(key for (key,) in collect_tuples(df))


def test_failed_transaction_rolls_back_all_tables(spark, store, tmp_path):
    with store.change() as txn:
        txn.append(LEDGER_TABLE, spark.range(3))
    files = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.replace(LEDGER_TABLE, spark.range(10, 12))
        txn.append(CLUSTERED_TABLE, spark.range(5))
        assert ids(store.read(LEDGER_TABLE)) == [0, 1, 2]
        raise ZeroDivisionError
    reopened = Store(spark.newSession(), store.path)
    assert (ids(reopened.read(LEDGER_TABLE)), ids(reopened.read(CLUSTERED_TABLE))) == (
        [0, 1, 2],
        [],
    )
    assert set(tmp_path.rglob("*.parquet")) == files


def test_stale_transaction_fails_after_concurrent_commit(spark, store):
    with pytest.raises(ConcurrentChangeError), store.change() as stale_txn:
        stale_txn.append(LEDGER_TABLE, spark.range(1))
        with Store(spark, store.path).change() as concurrent_txn:
            concurrent_txn.append(LEDGER_TABLE, spark.range(5, 6))
    assert ids(store.read(LEDGER_TABLE)) == [5]


def test_only_one_concurrent_writer_publishes_each_version(spark, tmp_path):
    def publish(version, writer):
        barrier.wait()
        with suppress(FileExistsError):
            publish_record(spark, str(tmp_path), version, {"writer": writer})
            return writer

    barrier = Barrier(6)
    with ThreadPoolExecutor(6) as pool:
        for version in range(1, 11):
            [winner] = filter(None, pool.map(publish, [version] * 6, "abcdef"))
            assert read_latest_record(spark, str(tmp_path)) == (
                version,
                {"writer": winner},
            )


def test_duplicate_id_check_reads_one_file_of_large_batch(spark, store, monkeypatch):
    monkeypatch.setattr("rowsmith.sources.layouts.MAX_FOLDER_PART_ROWS", 100)
    with store.change() as txn:
        txn.append(LEDGER_TABLE, spark.range(0, 1_000, 1, 10))
    unseen_df = store.current().unseen(
        LEDGER_TABLE, make_df(spark, "id bigint", [(555,), (1_000,)])
    )
    assert ids(unseen_df) == [1_000] and len(unseen_df.inputFiles()) == 1
    assert "GreaterThanOrEqual(id,555)" in get_physical_plan(unseen_df)


def test_admit_deduplicates_within_and_across_batches(spark, store):
    batches = [[1, 1, 5, -(2**63)], [5, 3, 3, 2**63 - 1], [2**63 - 1, -(2**63), 1]]
    inserted_ids = []
    for batch in batches:
        with store.change() as txn:
            inserted_ids.append(
                ids(txn.admit(LEDGER_TABLE, make_df(spark, "id bigint", zip(batch))))
            )
    assert inserted_ids == [[-(2**63), 1, 5], [3, 2**63 - 1], []]
    assert store.current().number == 2


def test_key_matching_handles_overlapping_ranges_and_bigint_limits(spark):
    bounds = [-(2**63), -3, 0, 1, 7, 2**63 - 1]
    parts = [
        Part(low, high, "") for low, high in combinations_with_replacement(bounds, 2)
    ]
    keys = [*bounds, *range(-5, 9), 0]
    expected = [sum(part.low <= key <= part.high for key in keys) for part in parts]
    assert (
        LEDGER_TABLE.layout.hits(parts, make_df(spark, "id bigint", zip(keys)))
        == expected
    )


def test_rewrite_preserves_unaffected_files_and_disjoint_ranges(spark, store):
    new_df = make_df(spark, "id bigint", [(1,), (1_997,), (5_000,)])
    with store.change() as txn:
        txn.replace(CLUSTERED_TABLE, spark.range(0, 2_000, 2), tasks=5)
    before = store.current()
    with store.change() as txn:
        txn.rewrite(
            CLUSTERED_TABLE, new_df, lambda existing_df: existing_df.union(new_df)
        )
    after = store.current()
    files = after.parts(CLUSTERED_TABLE)
    assert len(before.paths() & after.paths()) == 3
    assert all(left.high < right.low for left, right in zip(files, files[1:]))
    assert ids(after.read(CLUSTERED_TABLE)) == sorted(
        [*range(0, 2_000, 2), 1, 1_997, 5_000]
    )
    assert ids(before.read(CLUSTERED_TABLE)) == list(range(0, 2_000, 2))
    range_df = after.read_range(CLUSTERED_TABLE, 1_000, 1_004)
    assert ids(range_df) == [1_000, 1_002, 1_004] and len(range_df.inputFiles()) == 1


def test_monthly_table_preserves_null_dates_and_prunes_partitions(spark, store):
    dates = [
        date(1969, 12, 31),
        date(2024, 1, 9),
        date(2024, 1, 31),
        date(2024, 2, 1),
        None,
    ]
    with store.change() as txn:
        txn.replace(MONTHLY_TABLE, make_df(spark, "sold date", zip(dates)))
    assert set(collect_multiset(store.read(MONTHLY_TABLE))) == set(zip(dates))
    january_df = store.current().read_range(
        MONTHLY_TABLE, date(2024, 1, 10), date(2024, 1, 31)
    )
    assert collect_tuples(january_df) == [(date(2024, 1, 31),)]
    assert ["month=2024-01-01" in path for path in january_df.inputFiles()] == [True]


def test_small_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_SMALL_PARTS", 2)
    for start in range(0, 12, 3):
        with store.change() as txn:
            txn.append(LEDGER_TABLE, spark.range(start, start + 3, 1, 3))
    assert ids(store.read(LEDGER_TABLE)) == list(range(12))
    assert len(store.current().parts(LEDGER_TABLE)) == 2


def test_replaced_files_are_deleted_unless_external(spark, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "theirs"))
    store = Store(spark, str(tmp_path), retention=timedelta(0))
    with store.change() as txn:
        txn.adopt(LEDGER_TABLE, str(tmp_path / "theirs"))
    for row_count in (1, 2):
        with store.change() as txn:
            txn.replace(LEDGER_TABLE, spark.range(row_count), tasks=1)
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 4
    assert len(list(tmp_path.glob("ledger-*/*.parquet"))) == 1
    assert [
        len(list(tmp_path.glob(pattern))) for pattern in ("ledger-*", "versions/*.json")
    ] == [1, 1]


def test_drop_preserves_files_adopted_from_scratch_space(spark):
    [file] = snapshot(spark.range(0, 4, 1, 1)).inputFiles()
    store = Store(spark, retention=timedelta(0))
    with store.change() as txn:
        txn.adopt(LEDGER_TABLE, file)
    with store.change() as txn:
        txn.drop(LEDGER_TABLE)
    assert spark.read.parquet(file).count() == 4


def test_snapshot_is_stable_and_stored_in_shared_directory(spark):
    random_df = snapshot(
        spark.range(20).selectExpr("reflect('java.lang.Math', 'random') AS value")
    )
    assert collect_multiset(random_df) == collect_multiset(
        random_df.where("value IS NOT NULL")
    )
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in random_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
