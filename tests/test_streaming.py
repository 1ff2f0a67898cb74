"""Test that streaming jobs match batch results regardless of batching, restarts and failures."""

import os
import shutil
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from stakelens.plans import streams
from stakelens.sources import filesystem
from stakelens.sources.register import FolderRegister
from stakelens.streaming.holdings import CurrentEdges, CurrentStakes
from stakelens.streaming.ingest import SnapshotIngest
from stakelens.streaming.monitors import (
    ChangeBursts,
    DailyChangeCounts,
    OwnerNotices,
    ThresholdAlerts,
)
from stakelens.streaming.tables import BatchTable
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.registers import DAYS, make_edge_case_tables, write_table

HOUR_MS = 3_600_000
JOBS = {
    "edges": (CurrentEdges, (), streams.STREAM_CURRENT_EDGES_SQL),
    "stakes": (CurrentStakes, (DAYS[0],), streams.STREAM_HOLDINGS_REFRESH_SQL),
    "counts": (DailyChangeCounts, (), streams.STREAM_DAILY_CHANGE_COUNTS_SQL),
    "alerts": (ThresholdAlerts, (), streams.STREAM_THRESHOLD_ALERTS_SQL),
    "bursts": (ChangeBursts, (), streams.STREAM_CHANGE_BURSTS_SQL),
    "notices": (OwnerNotices, (DAYS[0],), streams.STREAM_AFFECTED_OWNERS_SQL),
}


class FileStreamHarness:
    """Writes register files one at a time and streams them through a job to an output directory."""

    def __init__(self, spark, root):
        self.spark = spark
        self.folder = root / "register"
        self.output = root / "job"

    def deliver(self, rows, table_name="edge_changes"):
        table_dir = self.folder / f"{table_name}.parquet"
        path = table_dir / f"{len(list(table_dir.glob('*')))}.parquet"
        write_table(path, table_name, rows)
        return path

    def run(self, job_cls, *job_args):
        job = job_cls(FolderRegister(self.spark, self.folder), self.output, *job_args)
        return job.run(files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def make_change_row(change_id, ratio, hour, holder=1):
    return (
        change_id,
        "person",
        holder,
        2,
        ratio,
        ratio is None,
        hour * HOUR_MS,
        hour * HOUR_MS,
    )


@pytest.mark.parametrize("name", JOBS)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(inbox, monkeypatch, name):
    job_cls, job_args, sql = JOBS[name]
    tables = make_edge_case_tables(seed=2)
    change_log = tables["edge_changes"]
    for table_name in ("person_edges", "company_edges"):
        inbox.deliver(tables[table_name], table_name)
    inbox.deliver(change_log[:200])
    inbox.deliver(change_log[150:440])
    original_write = BatchTable.write

    def crash_after_writing(table, batch_id, *args, **kwargs):
        original_write(table, batch_id, *args, **kwargs)
        if batch_id == 1:
            raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(BatchTable, "write", crash_after_writing)
        inbox.run(job_cls, *job_args)
    inbox.deliver(change_log[440:] + change_log[:20])
    assert_matches_sql(inbox.run(job_cls, *job_args), sql, inbox.folder)


def test_ingest_resumes_from_checkpoint(inbox):
    tables = make_edge_case_tables(seed=2)
    person_edges = tables["person_edges"]
    company_edges = tables["company_edges"]
    inbox.deliver(person_edges[:300], "person_edges")
    inbox.deliver(company_edges, "company_edges")
    inbox.run(SnapshotIngest)
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commits_dir in inbox.output.glob("progress/*/commits"):
        shutil.rmtree(commits_dir)
    inbox.deliver(person_edges[300:], "person_edges")
    os.utime(inbox.deliver(company_edges[:50], "company_edges"), (0, 0))
    assert_matches_sql(
        inbox.run(SnapshotIngest), streams.STREAM_SNAPSHOT_INGEST_SQL, inbox.folder
    )


def test_out_of_order_change_does_not_undo_delete(inbox):
    inbox.deliver([make_change_row(1, "0.5", hour=1)])
    inbox.deliver([make_change_row(3, None, hour=3)])
    assert inbox.run(CurrentEdges).collect() == []
    inbox.deliver([make_change_row(2, "0.7", hour=2)])
    assert inbox.run(CurrentEdges).collect() == []
    inbox.deliver([make_change_row(4, "0.9", hour=3)])
    assert_rows_equal(inbox.run(CurrentEdges), [(1, 2, 0.9, 3 * HOUR_MS, 4)])


def test_late_change_replaces_threshold_alert(inbox):
    inbox.deliver(
        [make_change_row(1, "0.1", hour=1), make_change_row(3, "0.3", hour=3)]
    )
    assert_rows_equal(inbox.run(ThresholdAlerts), [(3, 25, 1, 2, "up", 0.1, 0.3)])
    inbox.deliver([make_change_row(2, "0.25", hour=2)])
    assert_rows_equal(inbox.run(ThresholdAlerts), [(2, 25, 1, 2, "up", 0.1, 0.25)])


def test_late_change_merges_two_bursts(inbox):
    hours = [0, 0, 1, 2, 14, 15, 15, 16]
    inbox.deliver(
        [make_change_row(n, "0.1", hour, holder=n % 2) for n, hour in enumerate(hours)]
    )
    assert_rows_equal(
        inbox.run(ChangeBursts),
        [(2, 0, 2 * HOUR_MS, 4, 2), (2, 14 * HOUR_MS, 16 * HOUR_MS, 4, 2)],
    )
    inbox.deliver([make_change_row(9, "0.1", hour=8, holder=9)])
    assert_rows_equal(inbox.run(ChangeBursts), [(2, 0, 16 * HOUR_MS, 9, 3)])


def test_table_upserts_and_deletes_by_key_across_snapshots(spark, frame, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "k int, v int", ["k"], batches_per_snapshot=2
    )
    batches = [
        [(1, 0), (1, 1), (2, 0)],
        [(3, 1)],
        [(1, 2)],
        [(2, None)],
        [(4, 4)],
        [(3, 5)],
    ]
    for batch_id, rows in enumerate(batches):
        updates_df = frame(rows, table.schema)
        table.write(batch_id, updates_df.dropna(), replacing=updates_df)
        if batch_id == 2:
            assert_rows_equal(table.read(before=2), [(1, 0), (1, 1), (2, 0), (3, 1)])
    assert_rows_equal(table.read(before=5), [(1, 2), (3, 1), (4, 4)])
    for folder in table.superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert sorted(path.name for path in tmp_path.glob("*/*")) == [
        "keys-5",
        "rows-5",
        "snapshot-4",
    ]
    assert_rows_equal(replace(table).read(), [(1, 2), (3, 5), (4, 4)])
    assert_rows_equal(table.read(), [(1, 2), (3, 5), (4, 4)])


def test_uncommitted_batch_is_ignored_and_rewritten_on_retry(spark, frame, tmp_path):
    table = BatchTable(spark, str(tmp_path), "k int, v int", ["k"])
    first_df, second_df, retry_df = (
        frame([(1, value)], table.schema) for value in range(3)
    )
    table.write(0, first_df, replacing=first_df)
    table.write(1, second_df, replacing=second_df)
    (success_marker,) = tmp_path.glob("*/rows-1/*/_SUCCESS")
    success_marker.unlink()
    assert_rows_equal(table.read(), [(1, 0)])
    table.write(1, retry_df, replacing=retry_df)
    table.write(1, second_df, replacing=second_df)
    assert_rows_equal(table.read(), [(1, 2)])


def test_key_lookup_prunes_buckets(spark, frame, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "k bigint, v bigint", ["k"], "k", bucket_rows=100
    )
    table.write(0, spark.range(3000).selectExpr("id div 2 AS k", "id AS v"))
    update_df = frame([(7, -1)], table.schema)
    table.write(1, update_df, replacing=update_df)
    result_df = table.rows_of(frame([(7,), (8,), (8,), (-5,)], "k bigint"))
    assert_rows_equal(result_df, [(7, -1), (8, 16), (8, 17)])
    assert len([path for path in result_df.inputFiles() if "bucket=" in path]) <= 3
    assert len(list(tmp_path.glob("*/rows-0/*/bucket=*"))) == 32
    assert table.read().count() == 2999
    assert table.rows_of(frame([], "k bigint")).collect() == []


def test_file_listings_do_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), "id bigint", batches_per_snapshot=2)
    original_glob, path_counts = filesystem.glob, []

    def counting_glob(session, pattern):
        path_counts[-1] += len(matches := original_glob(session, pattern))
        return matches

    monkeypatch.setattr(filesystem, "glob", counting_glob)
    for batch_id in range(12):
        path_counts.append(0)
        table.write(batch_id, spark.range(1, numPartitions=1))
    assert max(path_counts[8:]) <= max(path_counts[:6])
    assert table.read().count() == 12


def test_job_uses_rocksdb_state_store_in_new_session(spark, tmp_path):
    harness = FileStreamHarness(spark.newSession(), tmp_path)
    harness.deliver([make_change_row(1, "0.5", hour=1)] * 2)
    assert_rows_equal(harness.run(DailyChangeCounts), [("19700101", "person", 1, 0, 0)])
    assert "RocksDB" in (harness.output / "progress/changes/offsets/0").read_text()
