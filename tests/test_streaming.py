"""Streams end equal to the batch answer, however the input is split and restarted.

Each table is rewritten as several files in arrival order and fed one file
per micro-batch. Every stream is stopped after the first half of the files
and restarted on the same checkpoint after the rest arrive.
"""

from __future__ import annotations

import os
import shutil

import pytest

from scoreline.streaming import alerts, feeds, reports
from tests.compare import assert_same_rows, duck

PARTS = 4


def _split(spark, source: str, dest: str, table: str, order: str) -> list[str]:
    """Write ``table`` into ``PARTS`` files ordered by ``order``; return the file paths."""
    staging = os.path.join(dest, f"_{table}_staging")
    df = spark.read.parquet(f"{source}/{table}.parquet")
    df.repartitionByRange(PARTS, order).sortWithinPartitions(order).write.parquet(staging)
    return sorted(
        os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet")
    )


def _stage(source: str, dest: str, files: list[str], table: str) -> None:
    """Deliver files in order; the file stream takes them oldest first."""
    folder = os.path.join(dest, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for f in files:
        target = os.path.join(folder, os.path.basename(f))
        shutil.copy(f, target)
        arrival = 1_000_000_000 + files.index(f) + len(os.listdir(folder)) * 10
        os.utime(target, (arrival, arrival))


def _prepare(spark, source, dest, streamed: str, order: str, static: list[str]):
    for t in static:
        shutil.copy(f"{source}/{t}.parquet", os.path.join(dest, f"{t}.parquet"))
    return _split(spark, source, dest, streamed, order)


CASES = {
    "stream_average_score": (
        reports.start_stream_average_score, reports.average_score_result,
        reports.STREAM_AVERAGE_SCORE_SQL, "credit_reports", "received_at", []),
    "stream_score_distribution": (
        reports.start_stream_score_distribution, reports.score_distribution_result,
        reports.STREAM_SCORE_DISTRIBUTION_SQL, "credit_reports", "received_at", []),
    "stream_latest_bank_per_user": (
        reports.start_stream_latest_bank_per_user, reports.latest_bank_result,
        reports.STREAM_LATEST_BANK_PER_USER_SQL, "credit_reports", "received_at", []),
    "stream_daily_report_counts": (
        reports.start_stream_daily_report_counts, reports.daily_counts_result,
        reports.STREAM_DAILY_REPORT_COUNTS_SQL, "credit_reports", "received_at", []),
    "stream_report_ingest": (
        feeds.start_stream_report_ingest, feeds.report_ingest_result,
        feeds.STREAM_REPORT_INGEST_SQL, "report_feed", "feed_offset", ["credit_reports"]),
    "stream_account_upserts": (
        feeds.start_stream_account_upserts, feeds.account_upserts_result,
        feeds.STREAM_ACCOUNT_UPSERTS_SQL, "account_feed", "feed_offset", ["accounts"]),
    "stream_score_drop_alerts": (
        alerts.start_stream_score_drop_alerts, alerts.score_drop_alerts_result,
        alerts.STREAM_SCORE_DROP_ALERTS_SQL, "report_feed", "feed_offset", ["credit_reports"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_survives_restart_and_matches_batch(spark, data_dir, tmp_path, name, folder):
    start, result, sql, streamed, order, static = CASES[name]
    source = f"{data_dir}/{folder}"
    dest = str(tmp_path / "src")
    os.makedirs(dest)
    files = _prepare(spark, source, dest, streamed, order, static)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    _stage(source, dest, files[: PARTS // 2], streamed)
    start(spark, dest, out, ck, max_files_per_trigger=1, available_now=True)
    _stage(source, dest, files[PARTS // 2:], streamed)
    start(spark, dest, out, ck, max_files_per_trigger=1, available_now=True)

    # The expected-result SQL runs over the original, unsplit tables.
    assert_same_rows(result(spark, out), duck(source), sql)


def test_replaying_a_batch_adds_nothing(spark, data_dir, tmp_path):
    """Running the ingest stream again from a fresh checkpoint over the same output
    re-runs every batch; the appended reports stay the same."""
    source = f"{data_dir}/sf0.01"
    out = str(tmp_path / "out")
    feeds.start_stream_report_ingest(spark, source, out, str(tmp_path / "ck1"), available_now=True)
    first = sorted(feeds.report_ingest_result(spark, out).collect())
    feeds.start_stream_report_ingest(spark, source, out, str(tmp_path / "ck2"), available_now=True)
    assert sorted(feeds.report_ingest_result(spark, out).collect()) == first


def test_an_interrupted_seed_is_completed_on_restart(spark, data_dir, tmp_path):
    """A table holding only part of the seed (as after a failed first start) is completed."""
    from scoreline.plans.ingest import account_candidates, account_winners
    from scoreline.streaming.common import write_batch

    source = f"{data_dir}/odd"
    out = str(tmp_path / "out")
    stored = spark.read.parquet(f"{source}/accounts.parquet")
    partial = account_winners(account_candidates(stored.where("uuid < '8'"), None))
    write_batch(partial, f"{out}/accounts", -1)
    feeds.start_stream_account_upserts(spark, source, out, str(tmp_path / "ck"), available_now=True)
    assert_same_rows(feeds.account_upserts_result(spark, out), duck(source), feeds.STREAM_ACCOUNT_UPSERTS_SQL)


@pytest.mark.parametrize("name", ["stream_report_ingest", "stream_account_upserts", "stream_latest_bank_per_user", "stream_score_distribution", "stream_score_drop_alerts"])
def test_a_batch_lost_in_a_stop_is_written_again(spark, data_dir, tmp_path, name):
    """A stop during the last batch's write: its partition is gone and its commit missing."""
    start, result, sql, streamed, order, static = CASES[name]
    source, dest = f"{data_dir}/odd", str(tmp_path / "src")
    os.makedirs(dest)
    files = _prepare(spark, source, dest, streamed, order, static)
    _stage(source, dest, files, streamed)
    out, ck = tmp_path / "out", tmp_path / "ck"
    start(spark, dest, str(out), str(ck), max_files_per_trigger=1, available_now=True)

    last = max(int(p.name) for p in (ck / "commits").iterdir() if p.name.isdigit())
    (ck / "commits" / str(last)).unlink()
    (ck / "commits" / f".{last}.crc").unlink()
    lost = list(out.rglob(f"batch_id={last}/*"))
    assert lost
    for path in lost:
        path.unlink()
    older = {p: p.stat().st_mtime_ns for p in out.rglob("batch_id=*/*.parquet")}
    start(spark, dest, str(out), str(ck), max_files_per_trigger=1, available_now=True)
    assert_same_rows(result(spark, str(out)), duck(source), sql)
    assert all(p.stat().st_mtime_ns == t for p, t in older.items())  # other batches' files are left alone


def test_compacted_batches_give_the_same_result(spark, data_dir, tmp_path):
    from scoreline.streaming.common import compact

    source, dest = f"{data_dir}/odd", str(tmp_path / "src")
    os.makedirs(dest)
    start, result, sql, streamed, order, static = CASES["stream_score_distribution"]
    _stage(source, dest, _prepare(spark, source, dest, streamed, order, static), streamed)
    start(spark, dest, str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1, available_now=True)
    compact(spark, str(tmp_path / "out"), str(tmp_path / "small"), reports.merge_latest_bands)
    assert_same_rows(result(spark, str(tmp_path / "small")), duck(source), sql)


def test_report_ingest_does_not_depend_on_arrival_order(spark, data_dir, tmp_path):
    """Feed files delivered newest first still keep the lowest feed offset per report id."""
    source = f"{data_dir}/odd"
    dest = str(tmp_path / "src")
    os.makedirs(dest)
    files = _prepare(spark, source, dest, "report_feed", "feed_offset", ["credit_reports"])
    _stage(source, dest, list(reversed(files)), "report_feed")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feeds.start_stream_report_ingest(spark, dest, out, ck, max_files_per_trigger=1, available_now=True)
    assert_same_rows(feeds.report_ingest_result(spark, out), duck(source), feeds.STREAM_REPORT_INGEST_SQL)
